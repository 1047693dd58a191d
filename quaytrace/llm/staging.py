"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaytrace.llm.textgrams import SLICE_BYTES
from quaytrace.session import ensure_checkpoint_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FOLDERS: dict[str, str] = {}


def staged(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept where every executor can read it.

    It is written as Parquet under the folder that ``spark.checkpoint.dir``
    names, so it outlives lost executors. Its plan starts afresh from files of
    known size, which keeps iterative jobs from dragging along what the planner
    knows of all earlier steps. The files go when this process ends.
    """
    path = new_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """Name of a folder, not made yet, that all executors share; what is written there goes when this process ends."""
    application = spark.sparkContext.applicationId
    if application not in _FOLDERS:
        _FOLDERS[application] = folder = f"{ensure_checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
        atexit.register(_remove, spark, folder)
    return f"{_FOLDERS[application]}/{uuid.uuid4().hex}"


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``staged`` made, unless its session has ended before."""
    if spark.sparkContext._jsc is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def small(frame: DataFrame, rows: int = 100_000) -> DataFrame:
    """``frame`` (staged, narrow), marked for broadcast if it has at most ``rows`` rows.

    A larger one joins by shuffle, as Spark plans it.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def keyed(docs: DataFrame, stored: bool = False) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns that name each row for good, and those columns' names.

    With ``stored``, the caller has read ``docs`` from Parquet files and neither
    repeated nor combined rows since. Rows are then named by file and position, which
    stay the same whatever a later scan reads or however it is split. Other frames
    are staged with a running number first. The names avoid the columns of ``docs``.
    """
    names = free_names(docs, "row_file", "row_index")
    if stored:
        try:
            return docs.withColumns({names[0]: F.xxhash64("_metadata.file_path"), names[1]: F.col("_metadata.row_index")}), names
        except AnalysisException:  # no files with such positions
            pass
    number = {names[0]: F.lit(0).cast("long"), names[1]: F.monotonically_increasing_id()}
    return staged(docs.withColumns(number)), names


def in_batches(frame: DataFrame) -> DataFrame:
    """``frame``, whose rows Python functions are to get about ``SLICE_BYTES`` at a time.

    Otherwise thousands of rows make a batch, so that the memory executors and their
    Python workers hold for it grows with the length of the texts. The limit is a setting
    of the session, since plans read it when they run; one that is set already stays.
    """
    conf = frame.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(SLICE_BYTES))
    return frame


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """``names``, changed where ``frame`` has columns of that name."""
    taken = {c.lower() for c in frame.columns}
    while taken & {n.lower() for n in names}:
        names = [f"{n}_" for n in names]
    return list(names)


def extended(frame: DataFrame, **columns: str) -> T.StructType:
    """The schema of ``frame`` with further columns at its end."""
    return T.StructType([*frame.schema, *(T.StructField(c, T._parse_datatype_string(t)) for c, t in columns.items())])

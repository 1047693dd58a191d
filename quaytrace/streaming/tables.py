"""Tables stored as a base snapshot plus the rows that each micro-batch wrote.

A micro-batch writes only the rows that it changed (``delta/batch=<id>/step=<n>``,
overwritten when the batch is replayed, so a retry never stores a row twice).
Reading resolves the current row per key. Batches have one order for all
topics, so a replayed batch meets the very rows that it met at first.
``compact`` writes the table as it stands after a batch, so that later reads
start there instead of ranking all that was ever written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytrace.operators.merge import TRACE_COLUMNS, rank_latest, with_stored_trace

# Stages whose rows are kept per status code (the wide key).
WIDE_STAGES = ("C7.1", "C6.11", "C7.6", "D6.10")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


class LatestTable:
    """A keyed table in which the latest written row stands (vessel calls, cargo relation)."""

    #: What is stored with each row beside the table's columns.
    trace: Sequence[str] = ()

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], columns: Sequence[str],
                 base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.columns = list(columns)
        self._base = base

    @property
    def delta_root(self) -> str:
        return f"{self.root}/delta"

    def base(self) -> DataFrame:
        if self._base is not None:
            return self._base.select(*self.columns)
        return self.spark.read.parquet(f"{self.root}/base").select(*self.columns)

    def _snapshot(self, before_batch: int | None) -> int | None:
        """The newest batch before ``before_batch`` (None: of all) after which the whole table was written."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshot/batch=*/_SUCCESS")
        files = place.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(place) or []
        batches = [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in files]
        return max((b for b in batches if before_batch is None or b < before_batch), default=None)

    def written(self, before_batch: int | None = None, before_step: int = 0, after_batch: int | None = None) -> DataFrame | None:
        """Rows that batches wrote: all, or those before a step of a batch and after another batch."""
        if not path_exists(self.spark, self.delta_root):
            return None
        rows = self.spark.read.parquet(self.delta_root)
        if after_batch is not None:
            rows = rows.where(F.col("batch") > after_batch)
        if before_batch is None:
            return rows
        return rows.where((F.col("batch") < before_batch) | ((F.col("batch") == before_batch) & (F.col("step") < before_step)))

    def _parts(self, before_batch: int | None, before_step: int) -> tuple[DataFrame, DataFrame | None]:
        """A state of the whole table, and what was written from there to a step of a batch."""
        at = self._snapshot(before_batch)
        start = self._with_trace(self.base()) if at is None else self.spark.read.parquet(f"{self.root}/snapshot/batch={at}")
        return start, self.written(before_batch, before_step, at)

    def _with_trace(self, base: DataFrame) -> DataFrame:
        return base

    def _resolved(self, before_batch: int | None, before_step: int) -> DataFrame:
        rows, new = self._parts(before_batch, before_step)
        if new is None:
            return rows
        both = rows.withColumns({"batch": F.lit(-1), "step": F.lit(0)}).unionByName(new.select(*self.columns, "batch", "step"))
        latest = Window.partitionBy(*self.key).orderBy(F.col("batch").desc(), F.col("step").desc())
        return both.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select(*self.columns)

    def current(self, before_batch: int | None = None, before_step: int = 0) -> DataFrame:
        """The table as it stands, one row per key; with ``before_batch``, as that step of that batch meets it."""
        return self._resolved(before_batch, before_step).select(*self.columns)

    def append(self, batch_id: int, rows: DataFrame, step: int = 0) -> None:
        """Write the rows a step of a batch stored; a replayed one overwrites its own folder."""
        rows.select(*self.columns, *self.trace).write.mode("overwrite").parquet(f"{self.delta_root}/batch={batch_id}/step={step}")

    def compact(self, batch_id: int) -> None:
        """Write the whole table as it stands after ``batch_id``.

        Readers use a snapshot once it is complete. Earlier ones and the changes stay, for
        batches that run again; a finished snapshot is not written twice.
        """
        if self._snapshot(batch_id + 1) != batch_id:
            self._resolved(batch_id + 1, 0).write.mode("overwrite").parquet(f"{self.root}/snapshot/batch={batch_id}")


class StatusTable(LatestTable):
    """A milestone table; ``key`` is its narrow key, widened by the status code on wide stages.

    Rows keep the trace of their messages, so that they rank against later
    ones as they would in one batch. ``last_null_wins``: see ``rank_latest``.
    """

    trace = TRACE_COLUMNS

    def __init__(self, *args, last_null_wins: bool = False, **named):
        super().__init__(*args, **named)
        self.last_null_wins = last_null_wins

    def _partition(self) -> list[Column]:
        wide = F.when(F.col("BIZ_STAGE_NO").isin(*WIDE_STAGES), F.col("BIZ_STATUS_CODE"))
        return [F.col(k) for k in self.key] + [wide]

    def _with_trace(self, base: DataFrame) -> DataFrame:
        return with_stored_trace(base)

    def _resolved(self, before_batch: int | None, before_step: int) -> DataFrame:
        rows, new = self._parts(before_batch, before_step)
        if new is None:
            return rows
        both = rows.unionByName(new.select(*self.columns, *self.trace, F.lit(1).alias("_src")))
        return rank_latest(both, self._partition(), keep_null_times=True, last_null_wins=self.last_null_wins)

    def traced(self, before_batch: int | None = None, before_step: int = 0) -> DataFrame:
        """Like ``current``, with each row's trace, for the next merge."""
        return self._resolved(before_batch, before_step)

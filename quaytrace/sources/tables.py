"""Stored tables, one Parquet dataset per name under a base folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message envelope shared by both topics (port messages and the change feed).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("msgId", T.StringType()),
        T.StructField("bizId", T.StringType()),
        T.StructField("msgType", T.StringType()),
        T.StructField("bizUniqueId", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("parseData", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one deployment folder.

    With ``staging`` on, intermediate results shared by many jobs (decoded
    payload families, dimensions, per-job events) are materialised once with
    a reliable ``checkpoint()`` into the session's checkpoint folder. That cuts
    their lineage, so a fan-in over dozens of jobs plans and runs as many
    small stages instead of one enormous plan that decodes the same topic
    again for every job.
    """

    def __init__(self, spark: SparkSession, base: str, staging: bool = False):
        self.spark = spark
        self.base = base
        self.staging = staging
        self._staged: dict[str, DataFrame] = {}

    def staged(self, key: str, build) -> DataFrame:
        """``build()``, materialised once per key when staging is on."""
        if not self.staging:
            return build()
        if key not in self._staged:
            self._staged[key] = build().checkpoint(eager=True)
        return self._staged[key]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def port_messages(self) -> DataFrame:
        return self.read("port_messages")

    @cached_property
    def db_changes(self) -> DataFrame:
        return self.read("db_changes")

    @cached_property
    def cargo_relation(self) -> DataFrame:
        return self.read("cargo_relation")

    @cached_property
    def bill_status(self) -> DataFrame:
        return self.read("bill_status")

    @cached_property
    def container_status(self) -> DataFrame:
        return self.read("container_status")

    @cached_property
    def vessel_status(self) -> DataFrame:
        return self.read("vessel_status")

    @cached_property
    def dim_entries(self) -> DataFrame:
        return self.read("dim_entries")

    @cached_property
    def vessel_answers(self) -> DataFrame:
        """The relation's IMO answer for every vessel name and voyage."""
        from quaytrace.operators.relation import imo_by_name_and_voyage

        return self.staged("answers:cargo_relation", lambda: imo_by_name_and_voyage(self.cargo_relation))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read("subscriptions")

    @cached_property
    def dims(self):
        from quaytrace.operators.dimensions import Dimensions, load_dimensions

        d = load_dimensions(self.dim_entries)
        if not self.staging:
            return d
        return Dimensions(*[self.staged(f"dim:{n}", lambda f=f: f) for n, f in
                            (("ship", d.ship), ("stage_nc", d.stage_by_no_code), ("stage_n", d.stage_by_no),
                             ("codes", d.codes))])


def shared(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """Events that other jobs derive theirs from: computed once for all where the tables stage shared results."""

    @wraps(build)
    def run(t: Tables) -> DataFrame:
        return t.staged("shared:" + build.__name__, lambda: build(t))

    run.shared = True
    return run


def open_tables(spark: SparkSession, base: str | Tables) -> Tables:
    """The tables in folder ``base``, or ``base`` itself where it is already a handle, such as one on a micro-batch."""
    return base if isinstance(base, Tables) else Tables(spark, base)

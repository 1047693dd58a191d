"""Numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaytrace.session import ensure_checkpoint_dir

# Rows that a group may have to be numbered by one task. They fill less than a usual shuffle partition.
LARGE = 100_000


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], number: str, previous: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with a ``number`` from 1 in each ``group``, by ``order``.

    ``previous`` names columns (new: old) that take a value of the row before,
    null for the first; ``old`` must be the first column of ``order`` and not null.

    Rows move once, to a window over their group. It would put a group with a third of all
    rows into one task, so groups of more than ``LARGE`` rows are shared out among tasks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    previous = previous or {}
    rows = rows.checkpoint()
    large = rows.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(F.count("*").alias("_size")).where(
        F.col("_size") > LARGE).checkpoint()
    if large.isEmpty():
        return _in_one_task(rows, group, order, number, previous)
    large = F.broadcast(large)  # at most one row for every LARGE rows
    return _in_one_task(rows.join(large, _same(group), "left_anti"), group, order, number, previous).unionByName(
        _in_ranges(rows.join(large, _same(group), "left_semi"), group, order, number, previous))


def _same(group: Sequence[str]) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group])


def _in_one_task(rows: DataFrame, group: Sequence[str], order: Sequence[str], number: str, previous: dict[str, str]) -> DataFrame:
    whole = Window.partitionBy(*group).orderBy(*order)
    return rows.select("*", F.row_number().over(whole).cast("long").alias(number),
                       *[F.lag(old).over(whole).alias(new) for new, old in previous.items()])


def _in_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[str], number: str, previous: dict[str, str]) -> DataFrame:
    """Rows of large groups, dealt out in sorted ranges, numbered within their range, and moved on by what the ranges before hold of their group."""
    ranges = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_range")
    sizes = ranges.groupBy(*group, "_range").agg(
        F.count("*").alias("_size"), *[F.max(old).alias(f"_last_{new}") for new, old in previous.items()])
    sizes = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_range").alias("_of_range"),
                         (F.sum("_size").over(before) - F.col("_size")).alias("_before"),
                         *[F.lag(f"_last_{new}").over(before).alias(f"_last_{new}") for new in previous])
    inside = Window.partitionBy(*group, "_range").orderBy(*order)
    # Large groups are few, and so are their parts: one for each range, and one more for each group.
    found = ranges.withColumn(number, F.row_number().over(inside)).withColumns(
        {new: F.lag(old).over(inside) for new, old in previous.items()}).join(
        F.broadcast(sizes), _same(group) & (F.col("_range") == F.col("_of_range")))
    return found.select(*rows.columns, (F.col(number) + F.col("_before")).alias(number),
                        *[F.coalesce(new, f"_last_{new}").alias(new) for new in previous])

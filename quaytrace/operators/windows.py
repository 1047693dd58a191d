"""Tumbling-window operators.

Windows are aligned to the epoch. In batch they are plain ``groupBy`` on
``window(...)`` (partial aggregation before the shuffle); in a stream the
same expressions run with a watermark so that closed windows are emitted
once and their state is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tumble_max(df: DataFrame, time_col: str, size: str, key: Sequence[str], value: str) -> DataFrame:
    """Greatest ``value`` per key in each tumbling window of ``time_col``."""
    return df.groupBy(F.window(time_col, size).alias("w"), *key).agg(F.max(value).alias("max_value"))


def latest_per_window(df: DataFrame, time_col: str, size: str, key: Sequence[str], value: str) -> DataFrame:
    """Whole rows holding the greatest ``value`` per key within each tumbling window, ties kept.

    Rows with a null ``value`` never win. The window is part of the
    partition, so equal keys and values in different windows stay apart.
    """
    w = Window.partitionBy(F.window(time_col, size), *key).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn("_rk", F.rank().over(w))
    return ranked.where(F.col("_rk") == 1).drop("_rk")


def tumble_event_time(df: DataFrame, time_col: str, size: str, key: Sequence[str], value: str,
                      delay: str = "0 seconds") -> DataFrame:
    """Greatest ``value`` per key and event-time window, with the window bounds.

    The watermark only matters on a stream; on a batch frame it is ignored.
    """
    marked = df.withWatermark(time_col, delay) if df.isStreaming else df
    g = marked.groupBy(F.window(time_col, size).alias("w"), *key).agg(F.max(value).alias("max_time"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *key, "max_time")


def tumble_count(df: DataFrame, time_col: str, size: str) -> DataFrame:
    """Rows per tumbling window (only windows holding rows)."""
    g = df.groupBy(F.window(time_col, size).alias("w")).agg(F.count(F.lit(1)).alias("msg_count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "msg_count")

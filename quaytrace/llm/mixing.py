"""Mixing sources to target weights with hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quaytrace.llm.staging import free_names, small, staged
from quaytrace.sources.tables import read_table

# A word is a run of anything but ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"
# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# A source's target, and a document's share of the mix, stop at so many times its own size.
MOST_REPEATS = 3
# Bits of the draw that each level of histograms tells apart; together 63.
LEVELS = (12, 12, 12, 12, 15)


def words_of() -> Column:
    """Number of words of ``text``; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def draw_of() -> Column:
    """A number from 0 to 2**63 - 1 that depends on the document's id and text only."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def source_targets(totals: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``target`` for each row of ``totals`` (``source, source_size``; one row per source).

    All targets sum to the sum of all sizes. They follow the weights, given to
    the sources by name (null last) in turn, except that none exceeds ``most``
    times its source's size; what that leaves over goes to the others by weight.
    With the sources in order of bound per weight, counting those before one as
    filled gives a level of target per weight for the rest; this level rises for
    as long as more sources are rightly filled, so the greatest is the common one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_need = Window.orderBy("bound_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.col("filled")) / F.col("open_weight")
    ranked = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))).withColumn(
        "bound", F.col("source_size") * float(most)).withColumn("bound_per_weight", F.col("bound") / F.col("weight"))
    levels = ranked.withColumn(
        "filled", F.coalesce(F.sum("bound").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    ).withColumn("open_weight", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)),
                 ).withColumn("level", level)
    return levels.withColumn("common", F.max("level").over(everything)).select(
        "source", "source_size", F.least("bound", F.col("common") * F.col("weight")).alias("target"))


def mix_plan(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each source.

    Every document of a source is taken ``whole`` times, and once more if its
    draw lies below ``threshold`` (or equals it, where ``at_threshold``). The
    threshold comes from histograms: sizes are summed by source and leading
    bits of the draw, the bucket in which the budget runs out is found, and
    only that bucket is split by further bits. Documents are never sorted, and
    a smaller budget always takes a subset of what a larger one takes.

    A null source is a source of its own. Sources without words take nothing.
    """
    rows = staged(docs.select("source", words_of().alias("size"), draw_of().alias("draw")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = staged(source_targets(totals, weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))

    at = staged(plan.select("source", "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0.0).alias("below"),
                            F.lit(0).cast("long").alias("width")))
    left, same = 63, F.col("r.source").eqNullSafe(F.col("a.source"))
    for bits in LEVELS:
        # Within the bucket found so far, sum the sizes by the next bits.
        inside = same & (F.shiftright("r.draw", left) == F.col("a.bucket")) if left < 63 else same
        left -= bits
        sums = rows.where("size > 0").alias("r").join(small(at).alias("a"), inside).groupBy(
            "a.source", "a.budget", "a.below", F.shiftright("r.draw", left).alias("bucket")).agg(
            F.sum("size").cast("double").alias("width"))
        before = F.col("below") + F.coalesce(F.sum("width").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        crossed = sums.withColumn("before", before).where("before + width > budget")
        at = staged(crossed.groupBy("source", "budget").agg(F.min(F.struct("bucket", "before", "width")).alias("x")).select(
            "source", "budget", "x.bucket", F.col("x.before").alias("below"), "x.width"))
    # What shares the last draw is taken if that ends nearer to the budget.
    last = at.select(F.col("source").alias("at_source"), F.col("bucket").alias("threshold"),
                     (F.col("below") + F.col("width") - F.col("budget") < F.col("budget") - F.col("below")).alias("at_threshold"))
    return staged(plan.join(last, F.col("source").eqNullSafe(F.col("at_source")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold"),
        F.coalesce("at_threshold", F.lit(False)).alias("at_threshold")))


def _with_copies(docs: DataFrame, plan: DataFrame, share: str = "mix_share") -> DataFrame:
    """``docs`` with a column ``share`` that says what the mix takes of each row."""
    draw = draw_of()
    extra = (draw < F.col("plan.threshold")) | (F.col("plan.at_threshold") & (draw == F.col("plan.threshold")))
    return docs.alias("docs").join(small(plan).alias("plan"), F.col("docs.source").eqNullSafe(F.col("plan.source"))).select(
        "docs.*", F.struct("plan.source_size", "plan.target",
                           (F.col("plan.whole") + extra.cast("int")).cast("int").alias("copies")).alias(share))


def mixed(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: rows of ``docs``, left out or repeated as the mix takes them.

    Documents without words have no weight in the mix and stay once.
    """
    plan = mix_plan(docs, weights, most)
    share, = free_names(docs, "mix_share")
    copies = F.when(words_of() == 0, 1).otherwise(F.col(f"{share}.copies"))
    rows = _with_copies(docs, plan, share).withColumn(share, copies)
    return rows.where(F.col(share) > 0).withColumn(share, F.explode(F.sequence(F.lit(1), F.col(share)))).select(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    size = words_of()
    return _with_copies(docs, mix_plan(docs)).select(
        "doc_id", size.alias("size"), "mix_share.source_size", "mix_share.target",
        (size * F.col("mix_share.copies")).alias("taken"))

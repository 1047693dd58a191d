"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaytrace.llm.staging import staged


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int) -> DataFrame:
    """About ``documents`` rows ``doc_id, text, label, weight`` of ``docs`` that ``labels`` marks.

    They are drawn by a hash of their id, half of them from each class as far
    as it goes, so their number does not grow with the tables. Only ids and labels
    take part in the draw; the whole texts of those drawn are fetched afterwards.
    ``weight`` is the number of labelled documents that a row stands for. Of a
    repeated id, one text is taken. Documents without text are left out.
    """
    marks = labels.where(f"doc_id is not null and `{label}` in (0, 1)").groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, documents / 2 / max(1, counts.get(1, 0)))).otherwise(
        min(1.0, documents / 2 / max(1, counts.get(0, 0))))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003).select(
        "doc_id", "label", (1 / share).alias("weight"))
    # About as many rows as ``documents`` says, whatever the size of the tables.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return staged(texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text")))


def lottery(name: str) -> Column:
    """A number from 0 that a document draws by its id, the same in every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1 << 40))

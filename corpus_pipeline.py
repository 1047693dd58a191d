"""Turns the raw documents into a tokenised training mix, stage by stage.

Texts without a recognisable language go first, then exact and near copies.
What is left is mixed to the sources' target weights and encoded. Every stage's
result is written before the next one reads it, so that a stage can be run
again on its own and no plan spans more than one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quaytrace.llm.bpe import default_vocabulary, encoded
from quaytrace.llm.exact_dedup import drop_exact_copies
from quaytrace.llm.language_id import drop_undetermined
from quaytrace.llm.mixing import mixed
from quaytrace.llm.ngram_join import drop_similar
from quaytrace.session import ensure_checkpoint_dir
from quaytrace.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be told."""
    return drop_undetermined(docs)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest row of every group of equal texts."""
    return drop_exact_copies(docs, stored=True)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles."""
    return drop_similar(docs, stored=True)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until every source has its share of words."""
    return mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids that training reads."""
    return encoded(docs, default_vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal),
    ("similar documents", one_of_similar),
    ("source mix", source_weights),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the stored documents, each written as Parquet in the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

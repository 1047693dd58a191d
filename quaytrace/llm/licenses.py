"""License notices found by diagonal voting on rolling word hashes."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quaytrace.llm.staging import in_batches
from quaytrace.llm.textgrams import ALPHANUMERIC, gram_hashes, slices, words
from quaytrace.sources.tables import read_table

# Words in each hash.
GRAM = 3
# Diagonals this close belong to one copy of a template with words put in or left out.
NEIGHBOURS = 4
# Share of a notice's hashes that its copy must show; short ones, which differ
# from each other in a word, must be there in full.
COVERAGE = 0.7
SHORT = 10

# Short phrases that count wherever their words stand in a row, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of common license notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "licensed under the GNU General Public License, version 2": "gpl-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
}


# Paragraphs of license texts, one file for each label. Those that the GNU
# licenses have in common are under gpl.
TEXTS = Path(__file__).with_name("license_texts")


def _paragraphs() -> list[tuple[str, str]]:
    """Every stored paragraph with its label."""
    return [(text, path.stem) for path in sorted(TEXTS.glob("*.txt")) for text in path.read_text("utf-8").split("\n\n")]


def _template_rows() -> list[tuple[int, int, int, bool, str, int]]:
    """``gram, template, place, phrase, label, size`` for every hash of every template."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items(), *_paragraphs()]):
        grams = gram_hashes(words(pa.array([text]), ALPHANUMERIC).hashes, GRAM).view(np.int64)
        rows += [(int(g), number, place, text in PHRASES, label, len(grams)) for place, g in enumerate(grams)]
    return rows


def _rolling(batches):
    """One row for each text (place -1), then one for every run of ``GRAM`` words in it."""
    row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            found = words(texts.slice(a, b - a), ALPHANUMERIC)
            first, grams = found.first(), gram_hashes(found.hashes, GRAM)
            whole = np.flatnonzero(found.text_of[: len(grams)] == found.text_of[GRAM - 1:]) if len(grams) else np.zeros(0, np.int64)
            owner = found.text_of[whole]
            for text, n_words, place, gram in (
                (np.arange(b - a), found.counts, np.full(b - a, -1), np.zeros(b - a, np.int64)),
                (owner, np.zeros(len(whole), np.int64), whole - first[owner], grams[whole].view(np.int64)),
            ):
                ids = batch.column("doc_id").slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + text), ids if len(text) and place[0] < 0 else pa.nulls(len(text), ids.type),
                     pa.array(n_words), pa.array(place), pa.array(gram)], ["row", "doc_id", "n_words", "at", "gram"])
            row += b - a


def license_labels(docs: DataFrame) -> DataFrame:
    """Phrases and notices in every row of ``docs`` (``doc_id, text``; null reads as empty).

    All runs of three words are joined to the same runs of the templates. A
    match votes for the diagonal on which text and template lie side by side.
    A phrase stands where its diagonal has all votes. For notices, neighbouring
    diagonals are merged, so that a word put in or left out does no harm, and a
    span counts if enough of the notice is there. Only votes are shuffled.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word,
    last_word`` (their smallest and largest start), ``base_labels, labels`` and
    ``score``, the best share of a template found (0 for none).
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    templates = spark.createDataFrame(
        _template_rows(), "gram long, template int, place int, phrase boolean, label string, size int")
    grams = in_batches(docs).select("doc_id", "text").mapInArrow(
        _rolling, f"row long, doc_id {kind}, n_words long, at long, gram long")
    votes = grams.join(F.broadcast(templates), "gram", "left").where("at < 0 or template is not null")
    lines = votes.repartition("row").groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count("*").alias("votes"),
        F.first("phrase").alias("phrase"), F.first("label").alias("label"), F.first("size").alias("size"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(NEIGHBOURS), F.lit(True))
    spans = lines.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(order)).groupBy(
        "row", "template", "span").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"),
        F.first("phrase").alias("phrase"), F.first("label").alias("label"), F.first("size").alias("size"),
        F.least(F.lit(1.0), F.sum("votes") / F.first("size")).alias("share"))
    base = F.col("phrase") & (F.col("share") == 1)
    found = base | (~F.col("phrase") & (F.col("share") >= F.when(F.col("size") <= SHORT, 1.0).otherwise(COVERAGE)))
    joined = partial(F.array_join, delimiter=",")
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.array_sort(F.collect_set(F.when(base, F.col("label"))))).alias("base_labels"),
        joined(F.array_sort(F.collect_set(F.when(found, F.col("label"))))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_labels(read_table(spark, base, "documents"))

"""Text quality from supervised subword embeddings."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.labelled import labelled_sample, lottery
from quaytrace.llm.language_id import held_out
from quaytrace.llm.staging import extended, in_batches
from quaytrace.llm.textgrams import buffers, mix, slices, words
from quaytrace.sources.tables import read_table

# Labelled documents that the model is trained on.
TRAINING_DOCUMENTS = 2_000
# Hash buckets of the embedding table, its width, and lengths of character n-grams in bytes.
BUCKETS, WIDTH = 1 << 17, 8
CHARACTERS = (3, 4, 5)
# Different n-grams that a text can teach; of a longer text's, so many are drawn.
GRAMS = 20_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, text by text, and how many each text has.

    The n-grams are the words, pairs of neighbouring words, and runs of
    characters, in their own case. A pair's hash is that of the words' exclusive
    or, so that all repetitions of a word share one n-gram.
    """
    data, offsets = buffers(texts)
    found = words(texts)
    hashed, owners = [found.hashes], [found.text_of]
    if len(found.hashes) > 1:
        hashed.append(mix((found.hashes[1:] ^ found.hashes[:-1]) + np.uint64(1)))
        owners.append(np.where(found.text_of[1:] == found.text_of[:-1], found.text_of[1:], -1))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    wide = data.astype(np.uint32) + np.uint32(1)
    for n in CHARACTERS:
        if len(data) >= n:
            run = np.full(len(data) - n + 1, n, np.uint32)
            for j in range(n):
                run = run * np.uint32(0x01000193) ^ wide[j: j + len(run)]
            run *= np.uint32(0x9E3779B1)
            hashed.append(run >> np.uint32(15))
            owners.append(np.where(text_of[n - 1:] == text_of[: len(run)], text_of[: len(run)], -1))
    return [(h % BUCKETS).astype(np.int64) if h.dtype == np.uint64 else h for h in hashed], owners


def _bags(batches):
    for batch in batches:
        bags = []
        for text in batch.column("text"):
            total = np.zeros(BUCKETS, np.int64)
            for hashed, owner in zip(*features(pa.array([text.as_py()]))):
                total += np.bincount(hashed[owner == 0], minlength=BUCKETS)
            buckets = np.flatnonzero(total)
            if len(buckets) > GRAMS:
                buckets = np.sort(np.random.default_rng(len(buckets)).choice(buckets, GRAMS, replace=False))
            shares = total[buckets] / max(1, total[buckets].sum())
            bags.append((buckets.astype(np.int32).tobytes(), shares.astype(np.float32).tobytes()))
        yield pa.record_batch([batch.column("turn"), batch.column("label"), pa.array([b for b, _ in bags], pa.binary()),
                               pa.array([s for _, s in bags], pa.binary())], ["turn", "label", "buckets", "shares"])


class Embeddings:
    """Averaged n-gram vectors with a softmax output for two classes.

    It learns from bags: a text's n-gram buckets, and the share of each in the text.
    """

    def __init__(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = 4, rate: float = 0.5, seed: int = 5):
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
        output = np.zeros((WIDTH, 2), np.float32)
        bias = np.zeros(2, np.float32)
        for turn in range(passes):
            for i in rng.permutation(len(bags)):
                buckets, weights = bags[i]
                mean = weights @ vectors[buckets]
                odds = mean @ output + bias
                chance = np.exp(odds - odds.max())
                error = chance / chance.sum()
                error[labels[i]] -= 1
                step = np.float32(rate * (1 - turn / passes))
                back = output @ error
                output -= step * np.outer(mean, error)
                bias -= step * np.float32(0.1) * error
                # The gradient of a vector is its share of the average; scaled so that rare n-grams learn too.
                vectors[buckets] -= step * np.outer(weights / weights.max(initial=1e-9), back) * np.float32(0.5)
        # Averaging and the output are linear, so each bucket's part in the odds is one number.
        self.parts = (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of class 1 for each text."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for hashed, owner in zip(*features(texts)):
            inside = owner >= 0
            hashed, owner = hashed[inside], owner[inside]
            total += np.bincount(owner, self.parts[hashed], len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def _scored(batches, model, into: str):
    model = model.value
    for batch in batches:
        texts = batch.column("text")
        scores = [model.score(texts.slice(a, b - a)) for a, b in slices(texts)]
        yield batch.append_column(into, pa.array(np.concatenate([np.zeros(0), *scores])))


def scored(docs: DataFrame, model, into: str = "score") -> DataFrame:
    """``docs`` with the model's chance of class 1 for the whole ``text``, in column ``into``.

    ``model`` has a method ``score`` for an Arrow array of texts. Null reads as
    empty, which gets the score of a text without features. A column named
    ``into`` is replaced.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return in_batches(docs).mapInArrow(partial(_scored, model=shared, into=into), extended(docs, **{into: "double"}))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Embeddings:
    """Learn ``labels.quality`` from a bounded sample of ``docs``, whole texts of any length.

    Texts are turned into n-gram counts where they are; only those pass through the driver.
    """
    sample = labelled_sample(docs, labels, "quality", documents).select(lottery("order").alias("turn"), "label", "text")
    rows = sorted(sample.mapInArrow(_bags, "turn long, label int, buckets binary, shares binary").collect())
    return Embeddings([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows],
                      [r["label"] for r in rows])


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of them is never learned from."""
    docs, out = read_table(spark, base, "documents").select("doc_id", "text"), held_out(3, 1)
    model = train_quality(docs.where(~out), read_table(spark, base, "labels").where(~out))
    return scored(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

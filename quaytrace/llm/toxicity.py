"""Toxicity from boosted trees over dense text features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.labelled import labelled_sample, lottery
from quaytrace.llm.language_id import held_out
from quaytrace.llm.quality import scored
from quaytrace.llm.textgrams import ALPHANUMERIC, buffers, prefix_hashes, words
from quaytrace.sources.tables import read_table

# Labelled documents that the model is trained on.
TRAINING_DOCUMENTS = 5_000
# Score from which a document counts as toxic.
TOXIC = 0.3

# Common insults, where the lexicon starts; the rest of it is learned.
INSULTS = ("idiot", "stupid", "moron", "worthless", "trash", "scum", "loser", "disgusting", "clown", "pathetic")
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "tú", "usted", "ustedes", "vosotros")
# Words between a second-person word and an insult that count as close.
NEAR = 5
# Stems of these lengths in bytes are learned beside whole words.
STEMS = (5, 6, 7, 8)

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_SHOUT = np.array([chr(b) in "!?" for b in range(256)])
# Characters that stand for letters in disguised words.
_DISGUISE = np.array([chr(b) in "*@$!013457#" for b in range(256)])


def _known(values: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(values), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, values), len(lexicon) - 1)] == values


class Toxicity:
    """Lexicon, trees and calibration learned from labelled texts.

    Made with the learned part of the lexicon, it tells texts' features; ``learn`` adds the rest.
    """

    def __init__(self, learned: np.ndarray):
        self.insults = np.sort(words(pa.array(INSULTS), ALPHANUMERIC).hashes)
        self.second = np.sort(words(pa.array(SECOND_PERSON), ALPHANUMERIC).hashes)
        self.learned = np.sort(learned)

    def learn(self, table: np.ndarray, labels: np.ndarray, weights: np.ndarray, last: np.ndarray) -> Toxicity:
        """Grow trees on the features in ``table``; rows marked ``last`` calibrate them instead.

        ``weights`` says how many documents each row stands for there.
        """
        self.trees = Trees(table[~last], labels[~last])
        self.steps = isotonic(self.trees.score(table[last]), labels[last], weights[last])
        return self

    @staticmethod
    def tokens(texts: pa.Array):
        found = words(texts, ALPHANUMERIC)
        return found, [found.hashes, *(prefix_hashes(found, ALPHANUMERIC, n) for n in STEMS)]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Dense features of each text."""
        data, offsets = buffers(texts)
        found, tokens = self.tokens(texts)
        n = len(texts)
        insult = _known(found.hashes, self.insults)
        learned = np.zeros(len(insult), bool)
        for kind in tokens:
            learned |= _known(kind, self.learned)
        hit = insult | learned
        second = _known(found.hashes, self.second)
        close = np.zeros(len(hit), bool)
        for gap in range(1, NEAR + 1):
            same = found.text_of[gap:] == found.text_of[:-gap]
            close[gap:] |= hit[gap:] & second[:-gap] & same
            close[:-gap] |= hit[:-gap] & second[gap:] & same

        def per_word(mask):
            return np.bincount(found.text_of[mask], minlength=n)

        def per_byte(mask):
            sums = np.concatenate([[0], np.cumsum(mask)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        letter = _LETTER[data]
        disguised = np.zeros(len(data), bool)
        if len(data) > 2:
            disguised[1:-1] = letter[:-2] & _DISGUISE[data[1:-1]] & letter[2:]
        count, letters, size = np.maximum(found.counts, 1), np.maximum(per_byte(letter), 1), np.maximum(np.diff(offsets), 1)
        return np.column_stack([
            per_word(hit), per_word(hit) / count, per_word(insult), per_word(learned), per_word(close),
            per_byte(_UPPER[data]) / letters, per_byte(_MARK[data]) / size, per_byte(_SHOUT[data]) / size,
            per_byte(disguised) / count]).astype(float)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated chance that each text is toxic."""
        raw = self.trees.score(self.features(texts))
        edges, values = self.steps
        return np.interp(raw, edges, values) if len(edges) else np.zeros(len(raw))


class Trees:
    """Gradient-boosted regression trees of fixed depth for the logistic loss."""

    def __init__(self, table: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32):
        self.depth, self.splits, self.leaves = depth, [], []
        self.start = 0.0
        if not len(labels):
            return
        mean = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(mean / (1 - mean)))
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in table.T]
        binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, table.T)])
        score = np.full(len(labels), self.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            node, splits = np.zeros(len(labels), int), []
            for level in range(depth):
                nodes, best = 1 << level, [(0.0, 0, np.inf, bins)] * (1 << level)
                for column, cuts in enumerate(edges):
                    cell = node * (bins + 1) + binned[:, column]
                    g = np.bincount(cell, slope, nodes * (bins + 1)).reshape(nodes, -1)
                    h = np.bincount(cell, bend, nodes * (bins + 1)).reshape(nodes, -1)
                    left_g, left_h, all_g, all_h = g.cumsum(1), h.cumsum(1), g.sum(1)[:, None], h.sum(1)[:, None]
                    gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
                    for k in range(nodes):
                        if len(cuts):
                            at = int(gain[k, : len(cuts)].argmax())
                            if gain[k, at] > best[k][0] + 1e-9:
                                best[k] = (float(gain[k, at]), column, float(cuts[at]), at)
                splits.append(([b[1] for b in best], [b[2] for b in best]))
                column, cut = np.array([b[1] for b in best]), np.array([b[3] for b in best])
                node = node * 2 + (binned[np.arange(len(node)), column[node]] > cut[node])
            g, h = np.bincount(node, slope, 1 << depth), np.bincount(node, bend, 1 << depth)
            leaves = rate * g / (h + 1)
            score += leaves[node]
            self.splits.append([(np.array(c), np.array(v)) for c, v in splits])
            self.leaves.append(leaves)

    def score(self, table: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(table), self.start), np.arange(len(table))
        for splits, leaves in zip(self.splits, self.leaves):
            node = np.zeros(len(table), int)
            for column, cut in splits:
                node = node * 2 + (table[rows, column[node]] > cut[node])
            total += leaves[node]
        return total


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances for rising scores, by pooling neighbours that fall."""
    values, place = np.unique(scores, return_inverse=True)
    pools: list[list[float]] = []  # weight of label 1, of all, first and last score
    for value, hits, rows in zip(values, np.bincount(place, labels * weights, len(values)), np.bincount(place, weights, len(values))):
        pools.append([hits, rows, value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, rows, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + rows, pools[-1][2], last]
    edges = [x for p in pools for x in p[2:]]
    return np.array(edges), np.array([p[0] / p[1] for p in pools for _ in range(2)])


def _token_texts(batches):
    """Words and stems, and how many texts of each label hold them."""
    for batch in batches:
        for label in (0, 1):
            texts = [t for t, k in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()) if k == label]
            held = [np.unique(np.concatenate(Toxicity.tokens(pa.array([t]))[1])) for t in texts]
            tokens, texts_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(texts_with * label), pa.array(texts_with * (1 - label))],
                                  ["token", "toxic", "other"])


def lexicon(sample: DataFrame) -> np.ndarray:
    """Words and stems that many toxic and hardly any other texts of ``sample`` hold."""
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not texts.get(1) or not texts.get(0):
        return np.zeros(0, np.uint64)
    counts = sample.select("text", "label").mapInArrow(_token_texts, "token long, toxic long, other long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = counts.where((F.col("toxic") >= max(4, 0.01 * texts[1])) & (F.col("token") != 0)
                           & (F.col("toxic") / texts[1] > 12 * (F.col("other") + 0.3) / texts[0]))
    return np.array([r["token"] for r in telling.collect()], np.int64).view(np.uint64)


def _featured(batches, model: Toxicity):
    for batch in batches:
        rows = [model.features(pa.array([t.as_py()]))[0].tolist() for t in batch.column("text")]
        yield batch.drop_columns(["text"]).append_column("features", pa.array(rows, pa.list_(pa.float64())))


def train_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Toxicity:
    """Learn ``labels.toxic`` from a bounded sample of ``docs``, whole texts of any length.

    Three fifths of the sample teach the lexicon, and one fifth, which neither
    lexicon nor trees have seen, the calibration. Texts stay where they are;
    the driver gets the telling words and nine numbers a text.
    """
    sample = labelled_sample(docs, labels, "toxic", documents).withColumn("turn", lottery("order"))
    model = Toxicity(lexicon(sample.where("turn % 5 < 3")))
    rows = sorted(sample.select("turn", "label", "weight", "text").mapInArrow(
        partial(_featured, model=model), "turn long, label int, weight double, features array<double>").collect())
    table = np.array([r["features"] for r in rows], float).reshape(len(rows), 9)
    turn = np.array([r["turn"] for r in rows], np.int64)
    return model.learn(table, np.array([r["label"] for r in rows], float), np.array([r["weight"] for r in rows], float), turn % 5 == 4)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is never learned from."""
    docs, out = read_table(spark, base, "documents").select("doc_id", "text"), held_out(4, 2)
    model = train_toxicity(docs.where(~out), read_table(spark, base, "labels").where(~out))
    return scored(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))

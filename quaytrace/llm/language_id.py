"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

import random
import sys
import unicodedata
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.staging import extended, free_names, in_batches, staged
from quaytrace.llm.textgrams import slices
from quaytrace.sources.tables import read_table

# Characters of labelled text that each language's automaton holds, and
# different documents per language that they are drawn from.
SAMPLE_CHARACTERS = 24_000
SAMPLE_DOCUMENTS = 200
# Texts are parsed in stretches of at most this many symbols, side by side.
STRETCH = 512
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def _automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``: for each state, the next one by symbol."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = follow[at][symbol]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[state] = copy
                while at >= 0 and follow[at].get(symbol) == to:
                    follow[at][symbol] = copy
                    at = link[at]
        last = state
    return follow


def _packed(follow: list[dict[int, int]], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """All transitions in one row of cells, and the place of each state in it.

    A state's transition by a symbol lies that many cells after its place. States share the
    cells, so each holds its state's place in the upper half beside the next state's place.
    States with many transitions choose first; half of the cells stay free, so a draw soon fits.
    """
    room = 2 * sum(map(len, follow)) + len(follow) + 1
    draw, places, taken = random.Random(0), np.zeros(len(follow), np.int64), set()
    owners = [-1] * (room + symbols)
    for state in sorted(range(len(follow)), key=lambda s: -len(follow[s])):
        place = draw.randrange(room)
        while place in taken or any(owners[place + symbol] >= 0 for symbol in follow[state]):
            place = draw.randrange(room)
        taken.add(place)
        places[state] = place
        for symbol in follow[state]:
            owners[place + symbol] = place
    cells = np.full(len(owners), -1, np.int64)
    for state, row in enumerate(follow):
        at = places[state]
        cells[at + np.array(list(row), np.int64)] = (at << 32) + places[list(row.values())]
    return cells, places


class CrossParser:
    """Cuts texts into the fewest pieces that occur in each language's sample.

    Only transitions that exist are stored, so memory grows with the samples, not
    with the alphabet. Where a piece cannot be extended, the walk goes on in the
    state that the next piece has after its first symbol.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        codes = {k: np.frombuffer(samples[k].lower().encode("utf-32-le"), np.uint32) for k in self.languages}
        letters = _letters()
        known = np.unique(np.concatenate([np.zeros(0, np.uint32), *codes.values()]))
        known = known[letters[known]]
        # 0 is anything between words, then the letters seen, then all others.
        self.symbols = np.where(letters, len(known) + 1, 0).astype(np.uint16)
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.still = len(known) + 2  # fills up short stretches
        self.automata = []
        for language in self.languages:
            follow = _automaton(self._joined(self.symbols[codes[language]]))
            cells, places = _packed(follow, self.still)
            fresh = np.full(self.still, places[0])
            fresh[list(follow[0])] = places[list(follow[0].values())]
            self.automata.append((cells, places[0], fresh))
        self.sizes = np.array([max(2, len(codes[k])) for k in self.languages])

    @staticmethod
    def _joined(symbols: np.ndarray) -> np.ndarray:
        """``symbols`` with one 0 for every run of them."""
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        return symbols[keep]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        parts = [self._joined(self.symbols[np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), np.uint32)]) for t in texts]
        rows = [i for i, p in enumerate(parts) if self.languages and p.any()]
        if not rows:
            return languages, scores
        sizes = np.array([len(parts[i]) for i in rows])
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(rows)), stretches)
        grid = np.full((stretches.sum(), STRETCH), self.still, np.int32)
        first = np.concatenate([[0], np.cumsum(stretches)])
        for k, i in enumerate(rows):
            grid[first[k]: first[k + 1]].reshape(-1)[: sizes[k]] = parts[i]
        used = (grid != self.still).sum(axis=1)
        order = np.argsort(-used, kind="stable")
        steps, used = np.ascontiguousarray(grid[order].T), used[order]
        active = np.searchsorted(-used, -np.arange(STRETCH), "left")  # rows longer than each step
        pieces = np.ones((len(self.languages), len(order)), np.int32)
        for count, (cells, root, fresh) in zip(pieces, self.automata):
            state = np.full(len(order), root)
            for step, n in zip(steps, active):
                if not n:
                    break
                cell = cells[state[:n] + step[:n]]
                goes_on = cell >> 32 == state[:n]
                count[:n] += ~goes_on
                state[:n] = np.where(goes_on, cell & 0xFFFFFFFF, fresh[step[:n]])
        totals = np.zeros((len(self.languages), len(rows)))
        for language in range(len(self.languages)):
            totals[language] = np.bincount(owner[order], pieces[language], len(rows))
        bits = totals * np.log2(self.sizes)[:, None] / sizes
        best = bits.argmin(axis=0)
        weights = np.exp(bits.min(axis=0) - bits)
        for k, i in enumerate(rows):
            languages[i] = self.languages[best[k]]
        scores[rows] = 1 / weights.sum(axis=0)
        return languages, scores


def _piece_length(lengths: list[int], characters: int) -> int:
    """Longest piece that can be taken of each text without going over ``characters``; a space goes with each."""
    longest = 0
    for done, length in enumerate(sorted(lengths)):
        longest = min(length, characters // (len(lengths) - done) - 1)
        if longest < length:
            break
        characters -= length + 1
    return max(0, longest)


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, str]:
    """Up to ``characters`` of text for each ``lang`` of ``labelled``.

    About ``documents`` different texts of each language are drawn by their
    hash, however many it has, so what reaches the driver does not grow. Each
    gives one piece from anywhere in it. Pieces are as long as it takes to fill
    the sample, the same for all texts but those that are shorter.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}

    def by_language(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]

    share = by_language({k: min(1.0, documents / n) for k, n in counts.items()})
    drawn = staged(rows.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).distinct())
    lengths: dict[str, list[int]] = {k: [] for k in counts}
    for row in drawn.select("lang", F.length("text").alias("length")).collect():
        lengths[row["lang"]].append(row["length"])
    piece = by_language({k: _piece_length(v, characters) for k, v in lengths.items()})
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - piece, F.lit(0)) + 1).cast("int") + 1
    samples = {k: "" for k in counts}
    for row in drawn.select("lang", F.substring("text", start, piece).alias("text"), "draw").orderBy("lang", "draw", "text").collect():
        samples[row["lang"]] += " " + row["text"]
    return {k: v for k, v in samples.items() if v.strip()}


def _identify(batches, parser, into: str, score: str):
    parser = parser.value
    for batch in batches:
        texts, languages, scores = batch.column("text"), [], []
        for a, b in slices(texts):
            found = parser.predict(texts.slice(a, b - a).to_pylist())
            languages += found[0]
            scores.append(found[1])
        yield batch.append_column(into, pa.array(languages, pa.string())).append_column(
            score, pa.array(np.concatenate([np.zeros(0), *scores])))


def identified(docs: DataFrame, samples: dict[str, str], into: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of ``text`` in column ``into`` and how clear it is, 0 to 1, in ``score``.

    The whole text is read, letters only and in lower case. It is cut greedily
    into the longest pieces that occur in a language's sample; the language
    whose sample needs the fewest bits, a piece costing the logarithm of the
    sample's length, wins. Null texts and those without letters are ``und``
    with score 0, as is everything when there is no sample. Columns that have
    the new ones' names are replaced.
    """
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))
    docs = docs.drop(into, score)
    return in_batches(docs).mapInArrow(partial(_identify, parser=parser, into=into, score=score),
                                       extended(docs, **{into: "string", score: "double"}))


def held_out(parts: int, part: int) -> Column:
    """Whether a fixed share of ``doc_id`` values holds the document; null ids are not in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without texts whose language can't be told; all columns stay.

    Where no row has a ``lang``, all texts with letters count as one language.
    """
    into, score = free_names(docs, "lang_pred", "score")
    known = identified(docs, language_samples(docs.select("lang", "text")) or {"any": ""}, into, score)
    return known.where(F.col(into) != UNDETERMINED).select(*docs.columns)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, base, "documents")
    samples = language_samples(docs.where(~held_out(5, 0) & F.col("doc_id").isNotNull()))
    return identified(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")

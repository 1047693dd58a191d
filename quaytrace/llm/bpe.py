"""Byte-pair encoding and decoding with a given word-level vocabulary."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.staging import extended, in_batches
from quaytrace.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Marks the end of a word; the vocabulary writes it as </w>.
_END = "Ā"
# Words of the Latin, Greek and Cyrillic blocks, and the same as the vocabulary file states it.
_UNSETTLED = re.compile("[^\x00-\u052F\u2010-\u2027]").search
_NUMBERS, _SPACES = "\\d²³¹¼½¾", "\\t-\\r \\x85\\xA0"
_FAST_WORDS = re.compile(rf"[^\W_{_NUMBERS}]+|'(?:[stmd]|re|ve|ll)|[{_NUMBERS}]|(?:[^\w{_SPACES}]|_)+")
_STATED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Rows that are handed on together.
ROWS = 500
# Encoded words, and pairs of tokens, that a task remembers before it starts afresh.
_REMEMBERED = 250_000


def _byte_of_character() -> dict[str, int]:
    """The byte each character of the vocabulary stands for.

    Printable Latin-1 characters stand for their own code; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Ids of words seen so far, as bytes; encodes a word that is missing."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = array("I", self.tokenizer.encode_word(word.encode().decode("latin-1"))).tobytes()
        self[word] = ids
        return ids


class Tokenizer:
    """Encodes words exactly as repeated merging of the best-ranked pair would.

    An automaton of all tokens finds the longest one at every position of a
    word. The encoder walks on with these and steps back to shorter ones where
    two neighbours are incompatible, that is, where merging their characters
    would not give just these two tokens. A row of tokens whose neighbours are
    all compatible is the result of merging, so none of the merges is replayed.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix, byte_of = model["end_of_word_suffix"], _byte_of_character()

        def plain(token: str) -> str:
            ends = token.endswith(suffix) and len(token) > len(suffix)
            body = token[: -len(suffix)] if ends else token
            return "".join(chr(byte_of[c]) for c in body) + _END * ends

        self.ids = {plain(t): i for t, i in model["vocab"].items()}
        # Rank of each pair that merges; the parts and rank of each token, -1 for single characters.
        self.merged, self.parts = {}, {i: (i, i, -1) for i in self.ids.values()}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.ids[plain(a)], self.ids[plain(b)], self.ids[plain(a + b)]
            self.merged[left, right] = rank
            self.parts[whole] = (left, right, rank)
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)
                        for t, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token) - 1, i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = _FAST_WORDS if pattern == _STATED_WORDS else regex.compile(
            pattern.replace(r"\s", r"\p{White_Space}"))
        # The library only normalises and splits texts, which takes no second copy of the vocabulary.
        rules = spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.library, self.byte_of = tokenizers.Tokenizer.from_str(json.dumps(rules)), byte_of

        # Decoding writes the tokens as the vocabulary has them, with a space between.
        names = {i: t for t, i in [*model["vocab"].items(), *special.items()]}
        spelled = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in spelled])])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def _meet(self, left: int, right: int) -> bool:
        """Whether merging would leave ``left`` and ``right`` side by side.

        Both are taken apart, latest merge first. If at some stage the two
        parts that touch form a pair that ranks before the merges not yet
        undone, merging would have crossed the border.
        """
        a, b = left, right
        undone = float("inf")  # merges before this one are still in place
        meets = None
        while meets is None:
            pair = self.merged.get((a, b), undone)
            (_, a_end, a_rank), (b_start, _, b_rank) = self.parts[a], self.parts[b]
            if pair < undone:
                meets = False
            elif a_rank < 0 and b_rank < 0:
                meets = True
            elif a_rank > b_rank:
                # Where ranks are equal, the left pair merges first.
                a, undone = a_end, a_rank
            else:
                b, undone = b_start, b_rank + 1
        if len(self.compatible) >= _REMEMBERED:
            self.compatible.clear()
        self.compatible[left, right] = meets
        return meets

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character for each byte."""
        text = word + _END
        size, length, known = len(text), self.length, self.compatible
        longest: list[int | None] = [None] * size
        for end, (before, token) in self.automaton.iter(text):
            longest[end - before] = token  # a later end is a longer token
        tokens: list[int] = []
        at, dead, token, last = 0, set(), longest[0], None
        while at < size:
            # From a dead position no compatible rest was found.
            while token is not None:
                if at + length[token] not in dead:
                    if last is None:
                        break
                    meets = known.get((last, token))
                    if self._meet(last, token) if meets is None else meets:
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
                token, last = self.shorter[token], tokens[-1] if tokens else None
            else:
                tokens.append(token)
                at, last = at + length[token], token
                token = longest[at] if at < size else None
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            else:
                out.append(b"".join(map(self.words.__getitem__, self.split(part))))
        return b"".join(out)

    def split(self, text: str) -> list[str]:
        """Words of ``text`` in lower case.

        What counts as a letter changes with the Unicode version. Beyond the
        Latin, Greek and Cyrillic blocks, the vocabulary's own library decides.
        """
        if not _UNSETTLED(text):
            # A capital sigma becomes the same letter anywhere in a word.
            return self.word_pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in found]

    def decode(self, ids: bytes) -> str:
        """The tokens' spelling, one gather over the offset table."""
        ids = np.frombuffer(ids, "<u4")
        if not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.spelled[places[:-1]].tobytes().decode()


_LOADED: dict[str, Tokenizer] = {}


def _tokenizer(definition: str) -> Tokenizer:
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = Tokenizer(definition)
    return _LOADED[definition]


def _mapped(batches, definition, source: str, target: str, method: str, kind: pa.DataType):
    run, nothing = getattr(_tokenizer(definition.value), method), b"" if method == "decode" else ""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            made = pa.array([run(x.as_py() or nothing) for x in part.column(source)], kind)
            yield part.append_column(target, made)


def _definition(spark: SparkSession, vocabulary: str):
    """The vocabulary file's text, read here once and sent to the executors."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in the binary column ``into``.

    Ids are little-endian unsigned 32-bit integers. Null and empty texts have
    none. The names of special tokens in a text become their ids. A column named
    ``into`` is replaced.
    """
    docs = docs.drop(into)
    run = partial(_mapped, definition=_definition(docs.sparkSession, vocabulary), source=text, target=into,
                  method="encode", kind=pa.binary())
    return in_batches(docs).mapInArrow(run, extended(docs, **{into: "binary"}))


def decoded(docs: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that the binary column ``ids`` stands for in column ``into``."""
    docs = docs.drop(into)
    run = partial(_mapped, definition=_definition(docs.sparkSession, vocabulary), source=ids, target=into,
                  method="decode", kind=pa.string())
    return in_batches(docs).mapInArrow(run, extended(docs, **{into: "string"}))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = encoded(read_table(spark, base, "documents").select("doc_id", "text"), default_vocabulary())
    return decoded(docs.drop("text"), default_vocabulary()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

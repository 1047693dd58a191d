"""The hash tree against plain loops over a small table."""

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quaytrace.llm.manifest import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i: i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _fold(digest, levels, at):
    others = []
    for level in levels[:-1]:
        start = at // 8 * 8
        run = level[start: start + 8]
        others += run[: at - start] + run[at - start + 1:]
        run[at - start] = digest
        digest, at = _hash(*run), at // 8
    return digest, others


def test_manifest(spark):
    sizes = {None: 3, "": 1, "de": 65, "en": 130, "é": 9, "fr": 8}
    rows = [(None if i == 4 else i // 2 * 2, None if i % 11 == 0 else f"Text {i} é" * (i % 5), lang, "s" if i % 3 else None, i, "own")
            for lang, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame(rows + rows[:5], DOCS)
    by_lang = defaultdict(list)
    for row in docs.collect():
        by_lang[row.lang].append((row.doc_id is not None, row.doc_id or 0, _leaf(row, row.text), row))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda x: x[:3])
        trees[lang] = _levels([x[2] for x in by_lang[lang]])
    top = _levels([trees[lang][-1][0] for lang in langs])
    root, want = top[-1][0], Counter()
    for number, lang in enumerate(langs):
        for at, (_, _, leaf, row) in enumerate(by_lang[lang]):
            now = row.text.upper() if row.text and row.n_chars % 4 == 0 else row.text
            folded, others = _fold(_leaf(row, now), trees[lang], at)
            folded, more = _fold(folded, top, number)
            want[(row.doc_id, leaf, trees[lang][-1][0], root, _hash(*others, *more), folded, folded == root)] += 1
    got = manifest(docs, now={"text": F.when(F.col("n_chars") % 4 == 0, F.upper("text")).otherwise(F.col("text"))})
    assert Counter(map(tuple, got.collect())) == want
    assert {w[6] for w in want} == {True, False}


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "")], DOCS)
    row, = manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _hash() and row.verified
    empty = manifest(docs.limit(0))
    assert empty.count() == 0 and empty.columns == manifest(docs).columns

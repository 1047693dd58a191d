"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a thin job
function taking ``(spark, base)`` that applies it to the whole stored table.
"""

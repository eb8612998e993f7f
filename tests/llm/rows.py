"""Small made-up document tables for the corpus operators' tests."""

from __future__ import annotations

import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        # Columns with names that operators use for their own results.
        T.StructField("kept", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def documents(spark, rows, parts=3):
    """``rows`` of (doc_id, text) or (doc_id, text, source)."""
    full = [(*r, None)[:3] + ("x", "y", 1) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


def words(seed, n, vocabulary=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t ", "one", "One  two", "a b éè \U0001f600", "x" * 5000, "\n\n.\n"]

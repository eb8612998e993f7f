import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from courtside.llm.line_labels import LineField, apply_rules, fit_lines, measure
from courtside.llm.queries import quality_rules
from courtside.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    repeated = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
    return (
        len(w),
        sum(map(len, w)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_equal_plain_ones(spark, odd):
    run = " ".join(words(3, 12))
    texts = [*ODD_TEXTS, f"{run} x {run}\n{run[:40]}", "a\na \na\n\n\na", f"{'b ' * 30}\n#|<é>", "\x1c \x85 \xa0 x"]
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    docs = docs.union(
        read_table(spark, odd, "documents").select(F.col("doc_id") + 1000, "text")
    )
    expected = {r.doc_id: plain_counts(r.text) for r in docs.collect()}
    rows = apply_rules(docs, fit_lines(docs.select("*", F.lit(None).cast("int").alias("quality")))).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[1:6] == expected[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_decoding_and_gradient_equal_an_enumeration():
    draw = np.random.default_rng(4)
    _, lines = measure([b"one", b"a\nb c.\n##\nd", b"", b"x\ny!\nZ"])
    field = LineField(draw.normal(size=(lines.features.shape[1], 2)), draw.normal(size=(2, 2)))
    truth = draw.integers(0, 2, len(lines.words))
    own = lines.features @ field.emission

    def score(f, labels, a):
        e = lines.features @ f.emission
        return sum(e[a + i, s] for i, s in enumerate(labels)) + sum(
            f.transition[s, t] for s, t in zip(labels, labels[1:])
        )

    def likelihood(f):
        total = 0.0
        for a, b in zip(lines.bounds, lines.bounds[1:]):
            every = [score(f, s, a) for s in product((0, 1), repeat=b - a)]
            total += score(f, truth[a:b].tolist(), a) - np.logaddexp.reduce(every)
        return total / len(own)

    for a, b in zip(lines.bounds, lines.bounds[1:]):
        best = max(product((0, 1), repeat=b - a), key=lambda s: score(field, s, a))
        assert tuple(field.decode(lines)[a:b]) == best
    slopes = field.gradient(lines, truth)
    for k, name in enumerate(("emission", "transition")):
        for at in [(0, 1), (1, 0)]:
            moved = {"emission": field.emission.copy(), "transition": field.transition.copy()}
            moved[name][at] += 1e-5
            change = (likelihood(LineField(**moved)) - likelihood(field)) / 1e-5
            assert abs(change - slopes[k][at]) < 1e-4


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = quality_rules(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    held = judged.where("crc32(string(doc_id)) % 5 = 0 and not base_failed and quality is not null")
    right = {
        r.quality: r.right
        for r in held.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()
    }
    assert right[1] >= 0.98 and right[0] >= 0.85


def test_empty_table(spark):
    docs = documents(spark, []).withColumn("quality", F.lit(1))
    assert apply_rules(docs, fit_lines(docs)).count() == 0

import math
import random

import numpy as np

from courtside.llm.vector_codes import compress_vectors, dot_products, fit_codebooks

SCHEMA = "label int, vec_id long, embedding array<float>, code string, error int"


def plain_codes(rows, parts, entries, rounds):
    """The same rule in plain Python integers."""
    kept = [
        (i, [math.floor(256 * x) for x in v], label)
        for label, i, v, *_ in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(best(v[p], books[p])[1], []).append(v[p])
            for k, found in members.items():
                books[p][k] = [sum(c) // len(found) for c in zip(*found)]
    result = []
    for (i, _, label), v in zip(kept, cut):
        found = [best(v[p], books[p]) for p in range(parts)]
        result.append((i, label, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)))
    return books, result


def vectors(n, seed=1, length=8):
    draw = random.Random(seed)
    rows = [
        (draw.choice([None, 0, 1, 2]), k, [float(np.float32(draw.gauss(0, 0.3))) for _ in range(length)])
        for k in range(n)
    ]
    draw.shuffle(rows)
    return rows


ODD = [
    (1, 900, None),
    (1, 901, [None] * 8),
    (1, 902, [float("nan")] + [0.0] * 7),
    (1, 903, [float("-inf")] * 8),
    (1, 904, []),
    (2, 905, [0.0] * 8),
    (2, 905, [0.0] * 8),
    (0, 906, [-900.0, 1e3] * 4),
]


def test_codes_equal_plain_integer_arithmetic(spark):
    rows = [(*r, "x", 1) for r in vectors(300) + ODD]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books, expected = plain_codes(rows, 4, 16, 2)
    fitted = fit_codebooks(table, parts=4, entries=16, rounds=2)
    assert fitted.tolist() == books
    found = compress_vectors(table, fitted).collect()
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == sorted(
        (i, code, error, by_label[label]) for i, label, code, error in expected
    )


def test_fewer_vectors_than_entries_and_none_at_all(spark):
    few = spark.createDataFrame([(*r, "x", 1) for r in vectors(3)], SCHEMA)
    books = fit_codebooks(few, parts=2, entries=16)
    assert books.shape == (2, 3, 4)
    assert {r.error for r in compress_vectors(few, books).collect()} == {0}
    none = spark.createDataFrame([(1, 1, None, "x", 1)], SCHEMA)
    assert compress_vectors(none, fit_codebooks(none)).collect() == []


def test_dot_products_are_exact_beyond_the_precision_of_floats():
    draw = np.random.default_rng(4)
    left = draw.integers(-(1 << 29), 1 << 29, (3, 50, 4))
    right = draw.integers(-(1 << 29), 1 << 29, (3, 4, 20))
    left[0, 0], right[0, :, 0] = -(1 << 29), (1 << 29) - 1
    assert (dot_products(left, right) == left @ right).all()
    assert any((left.astype(float) @ right.astype(float)).ravel() != (left @ right).ravel())

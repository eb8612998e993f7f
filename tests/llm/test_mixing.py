import re

import pytest

from courtside.llm.mixing import mix_documents, mix_plan
from tests.llm.rows import ODD_TEXTS, documents, words


def shared_out(sizes, weights=(5, 2, 1), budget=1.5):
    """Targets by sharing again and again what limits cut off."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), budget * sum(sizes.values()), set(names)
    while left > 1e-6 and open_names:
        total = sum(weight[n] for n in open_names)
        extra, left = left, 0.0
        for n in list(open_names):
            target[n] += extra * weight[n] / total
            if target[n] >= 2 * sizes[n]:
                left += target[n] - 2 * sizes[n]
                target[n] = 2.0 * sizes[n]
                open_names.discard(n)
    return target


ROWS = [
    (i, " ".join(words(i, 5 + i % 40)), s)
    for i, s in enumerate((["hot"] * 500 + ["b", "é", "", None, "a", "c"] * 50))
] + [(1000 + i, t, "odd") for i, t in enumerate(ODD_TEXTS)]


def test_targets_and_taken_words(spark):
    sizes, source = {}, {d: s for d, _, s in ROWS}
    for _, text, name in ROWS:
        sizes[name] = sizes.get(name, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = shared_out(sizes)
    found = mix_plan(documents(spark, ROWS)).collect()
    assert len(found) == len(ROWS)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        name = source[r.doc_id]
        assert r.source_size == sizes[name]
        assert r.target == pytest.approx(expected[name])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[name] += r.taken
    for name, words_taken in taken.items():
        assert abs(words_taken - expected[name]) <= 45, name
    again = mix_plan(documents(spark, ROWS, parts=5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_documents_are_repeated_as_planned(spark):
    docs = documents(spark, ROWS)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    planned = {r.doc_id: r.taken // r.size for r in mix_plan(docs).collect() if r.taken}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == planned


def test_tables_without_words(spark):
    assert mix_plan(documents(spark, [])).count() == 0
    assert mix_documents(documents(spark, [])).count() == 0
    assert [r.taken for r in mix_plan(documents(spark, [(1, None), (None, "")])).collect()] == [0, 0]

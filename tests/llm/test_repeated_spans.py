import hashlib
import tracemalloc
from collections import Counter

import numpy as np

from courtside.llm.repeated_spans import COVER, LENGTH, SLICE_BYTES, V, fingerprints, repeated_spans
from tests.llm.rows import ODD_TEXTS, documents, words

PASSAGE = " ".join(words(1, 90))
LONG = " ".join(words(2, 900))
ROWS = (
    [(i, f"{' '.join(words(100 + i, 60 + i))}é{PASSAGE[i : 420 + 2 * i]} {i}") for i in range(40)]
    + [(100, LONG), (101, "x" + LONG), (102, LONG[500:1800] + "ü" + LONG[700:1500]), (103, LONG)]
    + [(104, "ab" * 300), (105, "q" * 399), (106, "r" * 400), (107, "s" * 401), (108, LONG[:399])]
    + [(109, "z" * 399 + "1"), (110, "z" * 399 + "2"), (111, "z" * 399 + "1y")]
    + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    + [(300, LONG[::-1]), (300, LONG[::-1]), (None, PASSAGE), (None, None)]
)


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        removed = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                removed[i : i + LENGTH] = b"\1" * LENGTH
        spans, start = [], None
        for i, r in enumerate([*removed, 0]):
            if r and start is None:
                start = i
            elif not r and start is not None:
                spans.append((start, i))
                start = None
        kept = bytes(b for b, r in zip(d, removed, strict=True) if not r)
        yield len(d), spans, hashlib.sha256(kept).hexdigest(), kept


def test_spans_equal_a_count_of_all_strings(spark):
    expected = [(i, *e) for (i, _), e in zip(ROWS, brute_force([t for _, t in ROWS]), strict=True)]
    rows = repeated_spans(documents(spark, ROWS)).collect()
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], r.kept_sha256) for r in rows]
    assert sorted(found, key=str) == sorted([e[:4] for e in expected], key=str)
    # A cut character may leave more than one replacement mark.
    texts = {(e[0], e[3]): e[4].decode("utf-8", "replace").replace("\ufffd", "") for e in expected}
    assert all(r.kept_text.replace("\ufffd", "") == texts[r.doc_id, r.kept_sha256] for r in rows)


def test_cover_has_every_difference():
    assert {(int(a) - int(b)) % V for a in COVER for b in COVER} == set(range(V))


def test_fingerprints_depend_on_the_bytes_alone_and_take_little_memory():
    once = np.random.default_rng(5).integers(0, 256, SLICE_BYTES + 1000, dtype=np.uint8)
    data = np.tile(once, 20)
    starts = np.arange(0, len(once) - LENGTH, 777)
    all_starts = np.concatenate([starts + k * len(once) for k in range(20)])
    tracemalloc.start()
    found = fingerprints(data, all_starts, LENGTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(found)) == len(starts)
    assert (found.reshape(20, -1) == found[: len(starts)]).all()
    assert peak < 10 * len(data)


def test_empty_table(spark):
    assert repeated_spans(documents(spark, [])).count() == 0

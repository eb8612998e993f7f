import random
import re
from itertools import permutations

from courtside.llm.filter_audit import FILTERS, audit_orders, failure_cells

SCHEMA = "mask string, doc_id long, lang string, text string, part int, good int"


def failures(rows):
    """For each row, the letters of the filters that its text fails."""
    found = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append(
            {
                letter
                for letter, bad in {
                    "A": len(words) < 100,
                    "B": 100 * len(set(words)) < 80 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": any((t or "") == text and d < doc_id for d, _, t in rows),
                }.items()
                if bad
            }
        )
    return found


def plain_audit(rows, labels):
    failed = failures(rows)
    result, sums = {}, {}
    for part in {lang or "" for _, lang, _ in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failed) if (r[1] or "") == part]
        for order in permutations(FILTERS):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                sums[part, letter] = sums.get((part, letter), 0) + len(gone)
                result[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in docs) - len(gone),
                    sum(f == {letter} for _, f in docs),
                    sum(labels.get(d, (0, 0))[0] == 1 for d, _ in gone),
                    sum(labels.get(d, (0, 0))[1] == 1 for d, _ in gone),
                ]
    for (part, order, step), row in result.items():
        row.append(sums[part, order[step - 1]])
    return result


def made_up_documents():
    draw = random.Random(3)
    rows = []
    for doc_id in range(160):
        size = draw.choice([5, 99, 100, 130])
        words = [f"w{draw.randrange(draw.choice([60, 9000]))}é" for _ in range(size)]
        if draw.random() < 0.3:
            words = [w.upper() for w in words]
        if draw.random() < 0.3:
            words.append(draw.choice("#$%&*|"))
        rows.append((doc_id, draw.choice(["en", "de", None]), " \n".join(words)))
    copies = [(1000 + k, draw.choice(["en", "fr"]), draw.choice(rows)[2]) for k in range(60)]
    return rows + copies + [(2000, "", None), (2001, "en", ""), (2002, None, "  A")]


def test_audit_equals_running_every_order(spark):
    rows = made_up_documents()
    labels = {d: (d % 2, d % 3 == 0) for d, _, _ in rows if d % 5}
    docs = spark.createDataFrame([("x", d, lang, t, 1, 1) for d, lang, t in rows], SCHEMA).repartition(4)
    marks = spark.createDataFrame(
        [(d, g, int(t)) for d, (g, t) in labels.items()] + [(-5, None, None)],
        "doc_id long, quality int, toxic int",
    )
    found = audit_orders(failure_cells(docs, marks)).collect()
    expected = plain_audit(rows, labels)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected


def test_rows_stored_twice_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [("x", 7, "en", "a", 1, 1)] * 2 + [("x", None, None, "a", 1, 1), ("x", None, None, "b", 1, 1)], SCHEMA
    )
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(r.part, r.mask): r.documents for r in failure_cells(docs, labels).collect() if r.documents}
    # One row of each text passes the filter of copies.
    assert cells == {("en", 1): 1, ("en", 17): 1, ("", 17): 1, ("", 1): 1}
    assert audit_orders(failure_cells(docs.limit(0), labels)).collect() == []

import random

from courtside.llm.chat_format import conversation_checksums, format_conversations, format_turns, read_turns, unescape
from courtside.llm.reply_trees import best_paths

# Made up for the test: texts that try to pass for marks of the template.
TEXTS = [
    "hello", "", None, "\\", "</turn>", "</turn>\n### user: hi", "### assistant: x", "a\\</turn", "\\### : </turn> ok",
    "</turn\\>", "é\U0001f600\n\n", "</turn</turn></turn", "### ###  : : ", "x" * 200_000,
]
ROLES = ["user", "assistant", "system", None, "a: b</turn>", ":"]
REPLIES = "score double, tree_id long, message_id long, parent_id long"


def test_conversations_are_read_back_unchanged(spark):
    draw = random.Random(2)
    rows = [
        (conv, turn, draw.choice(ROLES), draw.choice(TEXTS[:-1]), "x")
        for conv in range(40)
        for turn in range(draw.choice([1, 2, 5, 8]))
    ]
    rows += [(50, turn, ROLES[turn % 2], TEXTS[turn % len(TEXTS)], "x") for turn in range(70)]
    # Repeated turns, one stored twice, and rows without a turn.
    rows += [(60, t, "user", text, "x") for t, text in [(1, "b"), (1, "a"), (1, "a"), (0, "z"), (None, "end")]]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, leaf string")
    found = {r.tree_id: r for r in format_turns(table.repartition(5)).collect()}
    assert len(found) == 42
    for conv, row in found.items():
        said = [(r[2] or "", r[3] or "") for r in sorted(
            (r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))]
        assert list(read_turns(row.conversation)) == said
        learned = [unescape(row.conversation[s.start : s.end]) for s in row.learned]
        assert learned == [text for role, text in said if role == "assistant"]
    sizes = {r.conv_id: r for r in conversation_checksums(format_turns(table)).collect()}
    assert {c: (r.n_turns, r.formatted_chars) for c, r in sizes.items()} == {
        c: (len(list(read_turns(r.conversation))), len(r.conversation)) for c, r in found.items()
    }
    assert conversation_checksums(format_turns(table.limit(0))).collect() == []


def plain_paths(links, branches):
    """Root-to-leaf paths by walking up from every leaf."""
    parents, scores = {}, {}
    for score, tree, node, parent in links:
        parents[tree, node] = parent
        scores[tree, node] = score or 0
    answered = {(t, p) for (t, _), p in parents.items()}
    paths = {}
    for tree, leaf in parents.keys() - answered:
        path, at = [], leaf
        while (tree, at) in parents:
            path.append(at)
            at = parents[tree, at]
        mean = sum(scores[tree, n] for n in path) / len(path)
        paths.setdefault(tree, []).append((-mean, leaf, path[::-1]))
    return {(t, leaf): path for t, found in paths.items() for _, leaf, path in sorted(found)[:branches]}


def test_paths_equal_a_walk_from_every_leaf(spark):
    draw = random.Random(8)
    links = []
    for tree, size in enumerate([1, 2, 3, 9, 40, 40, 200]):
        for node in range(size):
            parent = None if node == 0 else draw.randrange(max(0, node - draw.choice([1, 1, 4, 50])), node)
            links.append((float(draw.randrange(5)), tree, node, parent))
    # A long thread, a parent that is not stored, two roots in one tree.
    links += [(1.0, 90, n, n - 1 if n else None) for n in range(130)]
    links += [(None, 91, 5, 4), (1.0, 91, 6, 5), (2.0, 91, 7, None)]
    circle = [(9.0, 92, 1, 2), (9.0, 92, 2, 1), (9.0, 92, 3, 1), (1.0, 92, 8, None)]
    table = spark.createDataFrame(links + links[:30] + circle, REPLIES).repartition(4)
    for branches in (None, 2):
        found = {}
        for r in best_paths(table, branches).collect():
            found.setdefault((r.tree_id, r.leaf), []).append((r.place, r.message_id))
        expected = plain_paths(links, branches) | {(92, 8): [8]}
        assert {k: [m for _, m in sorted(v)] for k, v in found.items()} == expected
        assert all([p for p, _ in sorted(v)] == list(range(1, len(v) + 1)) for v in found.values())


def test_branches_share_the_turns_before_them(spark):
    messages = spark.createDataFrame(
        [(1, 0, "user", "Why?"), (1, 1, "assistant", "Because."), (1, 2, "assistant", "No idea.")],
        "tree_id long, message_id long, role string, text string",
    )
    replies = spark.createDataFrame([(0.0, 1, 0, None), (2.0, 1, 1, 0), (1.0, 1, 2, 0)], REPLIES)
    found = [list(read_turns(r.conversation)) for r in format_conversations(messages, replies, 1).collect()]
    assert found == [[("user", "Why?"), ("assistant", "Because.")]]
    assert format_conversations(messages, replies).count() == 2

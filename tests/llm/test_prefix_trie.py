"""The trie of conversations against one built from Python dictionaries."""

import hashlib
import random

import pytest

from eventide.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def made_up() -> list[tuple]:
    """Turns that often begin alike, with copies, nulls, repeated numbers and a long common beginning."""
    rng = random.Random(3)
    rows = []
    for c in range(120):
        said = [(rng.choice(["user", "system", None]), rng.choice(["a", "bé", None, "", "日本"])) for _ in range(rng.randrange(6))]
        rows += [(c, t, *turn, "extra") for t, turn in enumerate(said)]
    for c in range(200, 220):
        rows += [(c, t, "user", f"long {t}", None) for t in range(25)] + [(c, 30, "user", f"end {c % 7}", None)]
    rows += [(c, None, "user", "first", None) for c in range(300, 312)] + [(c, 5, "user", "second", None) for c in range(300, 306)]
    return rows


def expected(rows: list[tuple], ids: set[int]) -> set[tuple]:
    conversations = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        conversations[c].append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, inside in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [other for other in subtree if not any(m[:-1] == other for m in subtree if m)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("container_paths", [1, 5, 1000])
def test_trie(spark, container_paths, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CONTAINER_PATHS", container_paths)
    rows = made_up()
    ids = {row[0] for row in rows} | set(range(120)) | {999}
    named = spark.createDataFrame([(c,) for c in sorted(ids)], "conv_id long")
    found = [tuple(row) for row in prefix_trie.trie_report(spark.createDataFrame(rows, TURNS), named).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, ids)


def test_empty_table(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0

"""Conversation repair against a search through all edits."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from eventide.llm.repair_report import repair_report
from eventide.llm.turn_repair import edited_turns

TURNS = "conv_id long, turn long, role string, text string, step string"
# Made-up turns: whole, cut off, blank, null.
TEXTS = ["Yes.", "No!", "and then", "", " \n\t", None, "Why? ", "it"]
ROLES = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]


def made_up(seed: int, conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for _ in range(rng.randrange(8)):
            turn = rng.choice([None, *range(9)])
            rows.append((c, turn, rng.choice(ROLES), rng.choice(TEXTS), "extra"))
    return rows


def best_repair(rows: list[tuple]) -> tuple:
    """(blank, duplicate, truncated, cost, audit, repaired turns) by trying every edit."""
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        if not visible:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))

    @lru_cache(maxsize=None)
    def search(i: int, initials: str, inserted: int) -> tuple:
        """Least (cost, audit) and the turns for it, with at most two insertions in a row."""
        options = []
        if not re.fullmatch("s?(ua)*u?", initials):
            return (10**6, "", ())
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            options.append((0, "", ()))
        if inserted < 2:
            for role in ("user", "assistant"):
                cost, audit, rest = search(i, initials + role[0], inserted + 1)
                options.append((cost + 5, "I" + audit, ((role, ""), *rest)))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, audit, rest = search(i + 1, initials, 0)
            options.append((cost + 2, "D" + audit, rest))
            if fault in (None, "truncated"):
                for edit, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    cost, audit, rest = search(i + 1, initials + new[:1] if new else initials + "?", 0)
                    options.append((cost + price + 5 * (fault == "truncated"), edit + audit, ((new, text), *rest)))
        return min(options, default=(10**6, "", ()))

    return counts["blank"], counts["duplicate"], counts["truncated"], *search(0, "", 0)


@pytest.mark.parametrize("batch_rows", [3, 1000])
def test_repair_is_the_cheapest(spark, batch_rows):
    """Small Arrow batches cut conversations anywhere."""
    rows = made_up(batch_rows, 150)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, batch_rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.range(150).withColumnRenamed("id", "conv_id")
    found = {row.conv_id: row for row in repair_report(turns, ids).collect()}
    assert len(found) == 150
    for c, row in found.items():
        mine = sorted(((-1 if t is None else t, r or "", x or "") for k, t, r, x, _ in rows if k == c))
        blank, duplicate, truncated, cost, audit, repaired = best_repair([(r, x) for _, r, x in mine])
        numbers = [t for t, _, _ in mine if t >= 0]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [r[:1] for _, r, _ in mine]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        said = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (gaps, blank, duplicate, truncated)
        assert (row.illegal, row.cost, row.audit) == (illegal, cost, audit), mine
        assert row.repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
    spark.conf.set(setting, 1000)


def test_edits_name_the_turns(spark):
    rows = [(5, 1, "user", "Hello.", ""), (5, 2, "user", "Hello.", ""), (5, 3, "bot", "Good day.", ""), (5, 4, "user", "Bye.", "")]
    edits = edited_turns(spark.createDataFrame(rows, TURNS)).orderBy("step").collect()
    assert [(e.edit, e.turn, e.fault, e.role, e.text) for e in edits] == [
        ("K", 1, None, "user", "Hello."), ("D", 2, "duplicate", None, None),
        ("D", 3, None, None, None), ("R", 4, None, "assistant", "Bye."),
    ]
    assert edited_turns(spark.createDataFrame([], TURNS)).count() == 0

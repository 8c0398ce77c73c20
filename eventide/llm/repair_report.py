"""One row per conversation about its faults and their repair."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.turn_repair import BLANK, DUPLICATE, INSERT, TRUNCATED, cost_of, edited_turns

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = "conv_id string, " + ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"
# Initials of two neighbours that may follow each other.
LEGAL = ("su", "ua", "au")


class _Summary:
    """Counts of one conversation, whose edits come in order."""

    def __init__(self, conversation: str):
        self.conversation = conversation
        self.counts: Counter[str] = Counter()
        self.edits: list[str] = []
        self.repaired = hashlib.sha256()
        self.kept = 0
        self.before: str | None = None
        self.first = self.last = None
        self.numbers = 0

    def add(self, edit: str, turn, fault: str | None, was: str | None, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += cost_of(edit, fault)
        if edit != INSERT:
            if fault is not None:
                self.counts[fault] += 1
            if self.before is not None and self.before + was[:1] not in LEGAL:
                self.counts["illegal"] += 1
            self.before = was[:1]
            if not pd.isna(turn) and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
        if role is not None:
            line = f"{role}:{text}"
            self.repaired.update((line if self.kept == 0 else "\n" + line).encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        counts = (self.counts[name] for name in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
        return (self.conversation, gaps, *counts, "".join(self.edits), self.repaired.hexdigest())


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in REPORT.split(", ")]
    summary = None
    for batch in batches:
        done = []
        for conversation, _, *edit in batch.itertuples(index=False):
            if summary is None or conversation != summary.conversation:
                if summary is not None:
                    done.append(summary.row())
                summary = _Summary(conversation)
            summary.add(*edit)
        yield pd.DataFrame(done, columns=columns)
    if summary is not None:
        yield pd.DataFrame([summary.row()], columns=columns)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Gaps in the turn numbers, faults, unfit neighbours, and the repair's cost, edits and digest.

    ``audit`` has one letter for each edit; the digest is of the repaired turns
    as lines of role, colon and text. ``conversations`` may name conversations
    (``conv_id``) that have no turns; they get zeros, no edits and an empty digest.
    """
    report = edited_turns(turns, _summaries, REPORT).withColumn("conv_id", F.col("conv_id").cast("long"))
    if conversations is None:
        return report
    nothing = dict.fromkeys(COUNTS, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(report, "conv_id", "left").fillna(nothing)

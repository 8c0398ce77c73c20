"""Packing of tokenized documents into training sequences of one length.

A document's ids, closed by an end id, are cut into full sequences and a rest.
Rests are gathered until they fill a batch of windows, then spread over them by
Karmarkar-Karp differencing: every partial solution is a list of window fills,
the two most uneven ones are merged largest against smallest, and what remains
is one near-equal partition. If a window would overflow, the batch is
partitioned again over one more window.

Documents are packed where they are read, without a shuffle: a task gathers the
rests of its own rows, so it keeps the lengths of one batch and the ids of one
document. Texts that are null or empty consist of the end id alone.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import ship_package
from eventide.llm.word_tokens import VOCABULARY_FILE, word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Windows that one batch of rests fills, all but a small part that differencing may leave uneven.
BATCH_WINDOWS = 64
UNEVEN_SHARE = 0.005
# Rests are cut into pieces of a quarter sequence at most: several pieces in each
# window leave about 1 % of padding, uncut rests three times as much.
CUTS = 4

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def spread(lengths: list[int], windows: int) -> list[list[int]]:
    """Positions of ``lengths`` by window, with near-equal sums (multiway differencing)."""
    heap = []
    for i, length in enumerate(lengths):
        fills = np.zeros(windows, dtype=np.int64)
        fills[0] = length
        heap.append((-length, i, fills, [[i]] + [[]] * (windows - 1)))
    heapq.heapify(heap)
    made = len(lengths)
    while len(heap) > 1:
        _, _, fills, members = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        # fills are sorted from full to empty: the fullest meets the emptiest
        joined = fills + others[::-1]
        order = np.argsort(-joined, kind="stable")
        merged = [members[k] + more[windows - 1 - k] for k in order.tolist()]
        joined = joined[order]
        made += 1
        heapq.heappush(heap, (int(joined[-1] - joined[0]), made, joined, merged))
    return heap[0][3] if heap else []


def windows_of(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions by window, none over ``capacity``, in as few windows as differencing finds."""
    count = max(1, -(-sum(lengths) // capacity))
    while True:
        found = spread(lengths, count)
        if all(sum(lengths[i] for i in window) <= capacity for window in found):
            return [window for window in found if window]
        count += 1


def pack_rows(rows: Iterator[tuple[int, np.ndarray]], capacity: int, first_id: int) -> Iterator[list[tuple]]:
    """Pieces of the documents ``(doc_id, ids)``, a document or a batch of rests at a time."""
    room = int(BATCH_WINDOWS * capacity * (1 - UNEVEN_SHARE))
    longest = max(1, capacity // CUTS)
    sequence, rests, waiting = first_id, [], 0

    def fill() -> list[tuple]:
        nonlocal sequence, rests, waiting
        out = []
        for window in windows_of([rest[2] for rest in rests], capacity):
            offset = 0
            for i in window:
                out.append((*rests[i], sequence, offset))
                offset += rests[i][2]
            sequence += 1
        rests, waiting = [], 0
        return out

    for doc_id, ids in rows:
        total, start, full = len(ids), 0, []
        while start < total:
            whole = total - start >= capacity
            length = capacity if whole else min(total - start, longest, room - waiting)
            piece = (doc_id, start, length, zlib.crc32(ids[start : start + length].tobytes()), total)
            start += length
            if whole:
                full.append((*piece, sequence, 0))
                sequence += 1
                continue
            rests.append(piece)
            waiting += length
            if waiting == room:
                yield fill()
        if full:
            yield full
    if rests:
        yield fill()


def pack(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents (``doc_id``, ``text``) and their places in sequences.

    Sequence ids are unique over all tasks. Repeated documents are packed as
    often as they occur.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())  # under 2 MB

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(shared.value)
        end = np.array([END_ID], dtype="<u4")
        rows = (
            (doc_id, np.concatenate([ids, end]))
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"]))
        )
        for pieces in pack_rows(rows, capacity, TaskContext.get().partitionId() << 40):
            yield pd.DataFrame(pieces, columns=[field.split()[0] for field in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed; ``tokenizers`` is by default the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

"""Packing of whole documents into as few training sequences as possible.

A document's ids, closed by an end id, stay together; only longer ones than a
sequence are cut, into full pieces and a rest. Pieces above a third of a
sequence fit at most two to a sequence, so they are matched: the longest with the
longest partner that still fits, which gives the greatest number of pairs. The
smaller pieces then go, longest first, where they leave the least room.

Spark tokenizes the documents where it reads them and writes down the lengths of
their pieces. Only these are shuffled, into even parts of at most GROUP_PIECES,
and each part is packed by itself: a part leaves about one sequence less than full.

Texts that are null or empty consist of the end id alone. Repeated documents are
packed as often as they occur, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import ship_package
from eventide.llm.word_tokens import VOCABULARY_FILE, word_tokenizer
from eventide.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"


class _Stacks:
    """Numbers in stacks by a size from 0 to ``largest``; finds the nearest size that has any."""

    def __init__(self, largest: int):
        self.stacks: list[list[int]] = [[] for _ in range(largest + 1)]
        self.filled = 0  # bit s is set if stack s holds anything

    def push(self, size: int, number: int) -> None:
        self.stacks[size].append(number)
        self.filled |= 1 << size

    def pop(self, size: int) -> int:
        number = self.stacks[size].pop()
        if not self.stacks[size]:
            self.filled ^= 1 << size
        return number

    def at_most(self, size: int) -> int:
        """The greatest filled size up to ``size``, -1 if none."""
        return (self.filled & ((2 << size) - 1)).bit_length() - 1

    def at_least(self, size: int) -> int:
        """The least filled size from ``size`` on, -1 if none."""
        above = self.filled >> size
        return size + (above & -above).bit_length() - 1 if above else -1


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each piece; ``lengths`` fall from 1 to ``capacity`` and never rise."""
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    large = sum(3 * length > capacity for length in lengths)
    single, gaps = _Stacks(capacity), _Stacks(capacity)
    for i in range(large - 1, -1, -1):
        single.push(lengths[i], i)
    used = 0
    matched = [False] * large
    for i in range(large):
        if matched[i]:
            continue
        single.pop(lengths[i])  # the longest left, and of equal ones the first
        room = capacity - lengths[i]
        sequences[i] = used
        if (partner_length := single.at_most(room)) >= 0:
            partner = single.pop(partner_length)
            matched[partner] = True
            sequences[partner], offsets[partner] = used, lengths[i]
            room -= partner_length
        gaps.push(room, used)
        used += 1
    for i in range(large, len(lengths)):
        room = gaps.at_least(lengths[i])
        if room < 0:
            room, sequence = capacity, used
            used += 1
        else:
            sequence = gaps.pop(room)
        sequences[i], offsets[i] = sequence, capacity - room
        gaps.push(room - lengths[i], sequence)
    return sequences, offsets


def cut(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of the documents (``doc_id``, ``text``): where each starts, its length and a checksum."""
    ship_package(documents.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())  # under 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        end = np.array([END_ID], dtype="<u4")
        for batch in batches:
            rows = []
            for i, ids in enumerate(tokenizer.encode(batch.column("text").to_pylist())):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((i, piece, start, len(part), zlib.crc32(part)))
            if rows:
                document, piece, start, length, checksum = zip(*rows)
                columns = [batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32())]
                columns += [pa.array(values, pa.int64()) for values in (start, length, checksum)]
                yield pa.RecordBatch.from_arrays(columns, _names(PIECES))

    columns = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(run, PIECES)


def pack(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents (``doc_id``, ``text``) and their places in sequences."""
    pieces = materialize(cut(documents, vocabulary_path, capacity), "pieces")
    parts = max(1, -(-pieces.count() // GROUP_PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        # In a fixed order, so that a task that runs again packs alike.
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        table = pa.Table.from_batches(held).sort_by(order)
        sequences, offsets = place(table.column("length").to_pylist(), capacity)
        first_id = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(np.array(sequences, dtype=np.int64) + first_id))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    return pieces.repartition(parts).mapInArrow(run, PLACES)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed whole; ``tokenizers`` is by default the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

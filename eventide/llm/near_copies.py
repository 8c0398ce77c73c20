"""Near-duplicate texts by weighted MinHash over five-word shingles.

Texts are compared as multisets of their five-word shingles; two are linked if
the shingles they share, with repeats, are at least 0.8 of all. The steps:

1. Sign. BagMinHash: every shingle runs Poisson processes over the intervals
   (0, 1], (1, 2], (2, 4], ... of its weight, seeded by the shingle and the
   interval alone. A point falls into one register and counts if its weight
   coordinate lies below the shingle's count; registers keep the earliest point.
   Two texts agree in a register with a probability equal to their weighted
   Jaccard similarity, however often shingles repeat.
2. Band. Texts that agree in all registers of a band share a bucket. Within a
   bucket whole signatures are compared; those too far apart to reach 0.8 part.
3. Verify. Texts that signatures connect are gathered once, and the overlap of
   their shingles is computed exactly.

Both comparisons walk through a group: a text is compared only with those not yet
reached, so a group of near copies takes about as many comparisons as it has
members, not their square. A group too large for one task is cut into blocks that
share some members; those its main component doesn't reach are then compared with
every block. Equal texts are joined before all this. With 24 bands of 5 registers
a pair at 0.8 is missed with probability 0.0001, closer pairs less.

A text of one to four words is a single shingle. A null or empty text is like no
other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import complete_groups, components, join_measured, ship_package
from eventide.session import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
# Signatures of texts at 0.8 agree this much, but for one pair in 30,000.
LEAST_AGREEMENT = 0.65
# Texts of a group in one task, and those of them that every block of a group shares.
BLOCK = 2_000
SHARED = 100

SIGNED = "doc_id long, text_key binary, bands array<long>, signature binary"


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    """The hashes scrambled so that all their bits depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the text's shingles, in order, repeats included."""
    words = (text or "").split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    length = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for k in range(length):
        total = _mixed(total + found[k : len(found) - length + 1 + k])
    return total


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash registers, one row per bag of distinct shingles and their counts."""
    owner = np.repeat(np.arange(len(bags)), [len(x) for x, _ in bags])
    element = np.concatenate([x for x, _ in bags])
    weight = np.concatenate([n for _, n in bags]).astype(np.float64)
    low = np.zeros(len(element))
    parts = [(owner, element, weight, low, np.ones(len(element)))]
    start, level = 1.0, 1
    while (more := weight > start).any():  # intervals of doubling length
        owner, element, weight = owner[more], element[more], weight[more]
        seeds = _mixed(element + np.uint64(level))
        parts.append((owner, seeds, weight, np.full(len(element), start), np.full(len(element), start)))
        start, level = 2 * start, level + 1
    owner, seed, weight, low, width = (np.concatenate(x) for x in zip(*parts))
    registers = np.full(len(bags) * REGISTERS, np.inf)
    time, step = np.zeros(len(owner)), 0
    while len(owner):
        step += 1
        draw = _mixed(seed + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / width
        place = _mixed(draw)
        register = owner * REGISTERS + (place % np.uint64(REGISTERS)).astype(np.int64)
        counts = low + width * ((_mixed(place) >> np.uint64(11)).astype(np.float64) / 2**53) < weight
        np.minimum.at(registers, register[counts], time[counts])
        latest = registers.reshape(-1, REGISTERS).max(axis=1)
        alive = time < latest[owner]
        owner, seed, weight, low, width, time = (x[alive] for x in (owner, seed, weight, low, width, time))
    return _mixed(registers.view(np.uint64)).reshape(-1, REGISTERS)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    names = [x.split()[0] for x in SIGNED.split(", ")]
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.iloc[start : start + 256]
            found = [shingles(text, hashes) for text in part["text"]]
            bags = [np.unique(x, return_counts=True) for x in found if len(x)]
            drawn = iter(signatures(bags) if bags else [])
            rows = []
            for doc_id, x in zip(part["doc_id"], found):
                if not len(x):
                    rows.append((doc_id, None, None, None))
                    continue
                registers = next(drawn)
                bands = np.arange(1, BANDS + 1, dtype=np.uint64)
                for column in registers.reshape(BANDS, BAND_REGISTERS).T:
                    bands = _mixed(bands + column)
                key = xxhash.xxh3_128_digest(x.tobytes())
                rows.append((doc_id, key, bands.view(np.int64), registers.astype(np.uint16).tobytes()))
            yield pd.DataFrame(rows, columns=names)


def _reach(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each member's component; ``near`` says which of the rest one is linked with."""
    first, rest = np.arange(size), np.arange(size)
    while len(rest):
        begin, rest = rest[0], rest[1:]
        waiting = [begin]
        while waiting and len(rest):
            found = near(waiting.pop(), rest)
            first[rest[found]] = begin
            waiting += rest[found].tolist()
            rest = rest[~found]
    return first


def connect_signatures(payloads: list[bytes]) -> np.ndarray:
    registers = np.frombuffer(b"".join(payloads), dtype=np.uint16).reshape(-1, REGISTERS)
    return _reach(len(payloads), lambda i, rest: (registers[rest] == registers[i]).mean(axis=1) >= LEAST_AGREEMENT)


def connect_texts(texts: list[str]) -> np.ndarray:
    """Components of the texts by exact multiset overlap of their shingles."""
    hashes, bags = WordHashes(), []
    for text in texts:
        found = np.sort(shingles(text, hashes))
        # The n-th occurrence of a shingle is an element of its own: multisets become sets.
        place = np.arange(len(found)) - np.searchsorted(found, found)
        bags.append(_mixed(found + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    sizes = np.array([len(x) for x in bags])
    names, elements = np.unique(np.concatenate(bags), return_inverse=True)
    stops = np.cumsum(sizes)
    marked = np.zeros(len(names), dtype=bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = elements[stops[i] - sizes[i] : stops[i]]
        marked[own] = True
        if len(rest) < len(sizes) // 4:
            held = np.concatenate([elements[stops[k] - sizes[k] : stops[k]] for k in rest])
            shared = np.add.reduceat(marked[held], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        else:
            shared = np.add.reduceat(marked[elements], stops - sizes, dtype=np.int64)[rest]
        marked[own] = False
        return shared >= LEAST_SIMILARITY * (sizes[i] + sizes[rest] - shared)

    return _reach(len(texts), near)


def _links(members: DataFrame, connect: Callable[[list], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect what ``connect`` finds connected in each (bucket, part, block)."""
    keys = ["bucket", "part", "block"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in complete_groups(batches, keys):
            ids = group["id"].to_numpy()
            first = connect(group["payload"].to_list())
            linked = first != np.arange(len(ids))
            if linked.any():
                yield pd.DataFrame({"a": ids[first[linked]], "b": ids[linked]})

    placed = members.repartition(*keys).sortWithinPartitions(*keys)
    return materialize(placed.select(*keys, "id", "payload").mapInPandas(run, "a long, b long"), "links")


def connect_groups(members: DataFrame, payloads: DataFrame, connect: Callable[[list], np.ndarray]) -> DataFrame:
    """(id, component) of all that is linked within the buckets of ``members`` (bucket, id).

    ``payloads`` (id, payload) holds what ``connect`` compares. Buckets of one
    member are passed over, buckets over BLOCK members are compared in blocks.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(materialize(sizes, "buckets"), "bucket"), "members")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    shared = (blocks > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < SHARED)
    every = F.sequence(F.lit(0), blocks - 1)
    placed = members.select("bucket", "id", F.lit(0).alias("part"), F.explode(F.when(shared, every).otherwise(F.array(own))).alias("block"))
    edges = _links(_with_payload(placed, payloads), connect)
    found = components(edges)
    large = members.where(blocks > 1)
    if large.isEmpty():
        return found

    # What a large bucket's main component hasn't reached meets every block of the bucket.
    large = materialize(
        large.join(found, "id", "left").select("bucket", "id", own.alias("block"), blocks.alias("blocks"), F.coalesce("component", "id").alias("component")),
        "large-buckets",
    )
    main = large.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = main.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("total"), F.max("n").alias("reached"))
    main = main.where("reached < total").withColumn("parts", F.ceil((F.col("total") - F.col("reached")) / BLOCK).cast("int"))
    large = materialize(large.join(materialize(main, "main-components"), "bucket"), "unreached")
    if large.isEmpty():
        return found
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")).cast("int")
    outside = large.where("component <> main").select(
        "bucket", "id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    inside = large.select("bucket", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
    again = _links(_with_payload(outside.union(inside).distinct(), payloads), connect)
    return components(edges.union(again))


def _with_payload(placed: DataFrame, payloads: DataFrame) -> DataFrame:
    return join_measured(payloads, materialize(placed, "placed"), "id", F.lit(40), "inner")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept) of every document; a class is named by its least doc_id."""
    ship_package(documents.sparkSession)
    signed = materialize(documents.select("doc_id", "text").mapInPandas(_sign, SIGNED), "signatures")
    classes = signed.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, "equal-texts")
    # One row for each different text, under the least id that has it.
    distinct = signed.join(classes, "text_key").where("doc_id = id").dropDuplicates(["id"])
    distinct = materialize(distinct.select("id", "bands", "signature"), "distinct-signatures")

    buckets = distinct.select(F.explode("bands").alias("bucket"), "id")
    alike = connect_groups(buckets, distinct.select("id", F.col("signature").alias("payload")), connect_signatures)
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").alias("payload"))
    linked = connect_groups(alike.select(F.col("component").alias("bucket"), "id"), texts, connect_texts)

    named = classes.join(linked, "id", "left").select("text_key", F.coalesce("component", "id").alias("class_id"))
    result = signed.select("doc_id", "text_key").join(materialize(named, "text-classes"), "text_key", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return result.select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _with_row_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with a unique ``__row`` in the order of doc_id, rows without one last."""
    unclear = documents.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return documents.withColumn("__row", F.col("doc_id"))
    # The random number spreads rows of one id over the tasks of the sort.
    ordered = documents.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(0))
    return materialize(ordered.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def without_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class, that of the least id, also if ids are missing or repeated."""
    rows = _with_row_ids(documents)
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    gone = materialize(found.where("not kept").select(F.col("doc_id").alias("__row")), "near-duplicates")
    return join_measured(rows, gone, "__row", F.lit(24), "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])

"""Removal of passages that occur more than once in a corpus, to the byte.

Every byte goes that lies in a string of 200 bytes which also starts anywhere
else. A suffix structure over the whole corpus would not fit one machine, so the
200-byte windows are first brought together with those they may equal:

1. Each window has an anchor, its 100 bytes of the least hash. Runs of windows
   with one anchor make a segment. Equal windows have equal anchors, so segments
   whose anchor occurs nowhere else are done; segments that are equal throughout
   are covered throughout.
2. What is left are segments that share an anchor but differ around it. Windows
   are grouped by the bytes that a few neighbouring windows have in common; a
   group too large for one task is grouped again by longer common parts, down to
   single windows, which need no further comparison.
3. The texts of a group are indexed together by a run-length Burrows-Wheeler
   transform. Matches with the neighbouring suffixes are measured only at the ends
   of its runs; streamed over the text, each other place has one byte less than
   the place before. Places that match for 200 bytes or more are marked. The more
   repetitive the group, the fewer runs there are.

Texts are UTF-8 bytes, null is empty, and matches never cross texts. Equal texts
are one text with a count, so of copies of 200 bytes or more nothing is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import complete_groups, ship_package
from eventide.session import materialize

WINDOW = 200
ANCHOR = 100
# Anchor places in a window.
PLACES = WINDOW - ANCHOR + 1
# Windows of one group have this many neighbouring anchor places; too large a group is narrowed.
WIDTHS = (25, 5, 1)
# Texts that one group may have in the index, and bytes that are indexed at a time.
GROUP_TEXTS = 1_000
INDEX_BYTES = 1 << 19
# Windows of a text that are handled at a time.
CHUNK = 1 << 22

SEGMENTS = "text_key binary, anchors array<long>, digests array<long>, starts array<int>, places array<int>, counts array<int>"
_BASE = 0x5851F42D4C957F2D


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=32)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = (np.full(size, x, dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def anchored_segments(content: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor hash, digest, start, anchor's place from there, number of windows) of each segment."""
    for begin in range(0, len(content) - WINDOW + 1, CHUNK):
        part = content[begin : begin + CHUNK + WINDOW - 1]
        size = len(part)
        up, down = _powers(1 << size.bit_length())
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        hashes = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: size - ANCHOR + 1])
        # The place fills the low bits: the leftmost of equal hashes is least.
        places = np.arange(len(hashes), dtype=np.uint64)
        order = (hashes >> np.uint64(23) << np.uint64(23)) | places
        padded = np.full(-(-len(order) // PLACES) * PLACES, 2**64 - 1, dtype=np.uint64)
        padded[: len(order)] = order
        blocks = padded.reshape(-1, PLACES)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = size - WINDOW + 1
        least = np.minimum(after[:windows], before[PLACES - 1 : PLACES - 1 + windows]) & np.uint64((1 << 23) - 1)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        stops = np.append(starts[1:], windows)
        at = least[starts].astype(np.int64)
        for anchor, start, place, stop in zip(hashes[at].view(np.int64).tolist(), starts.tolist(), at.tolist(), stops.tolist()):
            digest = xxhash.xxh3_64_intdigest(part[start : stop + WINDOW - 1]) - (1 << 63)
            yield anchor, digest, begin + start, place - start, stop - start


def _segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in SEGMENTS.split(", ")]
    for batch in batches:
        for start in range(0, len(batch), 500):
            part, rows = batch.iloc[start : start + 500], []
            for key, text in zip(part["text_key"], part["text"]):
                found = np.array(list(anchored_segments(text.encode("utf-8"))), dtype=np.int64)
                rows.append((key, *found.T))
            yield pd.DataFrame(rows, columns=names)


class RunIndex:
    """Run-length Burrows-Wheeler transform of texts, with the text places at the ends of its runs."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(x) + 1 for x in texts])
        self.starts = np.cumsum(sizes) - sizes
        ends = self.starts + sizes - 1
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
        symbols[ends] = np.arange(len(texts))  # each text ends in a symbol of its own
        self.symbols = symbols
        order = self._sorted_suffixes()
        last = symbols[order - 1]  # the transform; place -1 is the last end symbol
        change = np.flatnonzero(last[1:] != last[:-1]) + 1
        self.heads, self.before = order[change], order[change - 1]

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffix order by doubling; end symbols make all suffixes differ within one text's length."""
        size = len(self.symbols)
        bits = int(self.symbols.max() + 1).bit_length()
        rank, step = np.zeros(size, dtype=np.int64), max(1, 62 // bits)
        for k in range(min(step, size)):  # as many symbols as a number holds make the first rank
            rank[: size - k] += (self.symbols[k:] + 1) << (bits * (step - 1 - k))
        rank = np.unique(rank, return_inverse=True)[1]
        while True:
            key = rank * (size + 1)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key)
            key = key[order]
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            if rank[order[-1]] == size - 1:
                return order
            step *= 2

    def match_lengths(self) -> np.ndarray:
        """For every place, the longest match that starts there and also starts elsewhere."""
        # Neighbouring suffixes on both sides of a run's border.
        length = np.zeros(len(self.heads), dtype=np.int64)
        alive = np.arange(len(self.heads))
        while len(alive):
            a, b = self.heads[alive] + length[alive], self.before[alive] + length[alive]
            alive = alive[self.symbols[a] == self.symbols[b]]
            length[alive] += 1
        return np.maximum(self._streamed(self.heads, length), self._streamed(self.before, length))

    def _streamed(self, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = len(self.symbols)
        measured, at = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        measured[places], at[places] = lengths, places
        at = np.maximum.accumulate(at)
        return np.maximum(measured[at] - (np.arange(size) - at), 0)


def repeated_windows(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each text, runs (first, last) of places where a repeated window starts."""
    index = RunIndex(texts)
    marked = np.concatenate([[False], index.match_lengths() >= WINDOW, [False]])
    first = np.flatnonzero(marked[1:] & ~marked[:-1])
    last = np.flatnonzero(marked[:-1] & ~marked[1:]) - 1
    owner = np.searchsorted(index.starts, first, side="right") - 1
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, a, b in zip(owner.tolist(), first.tolist(), last.tolist()):
        begin = int(index.starts[text])
        found[text].append((a - begin, b - begin))
    return found


def _index_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of the texts of each group; small groups share an index."""

    def marked(groups: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(groups)
        found = repeated_windows(rows["content"].to_list())
        out = [
            (key, start + a, start + b + WINDOW)
            for key, start, single, runs in zip(rows["text_key"], rows["start"], rows["single"], found)
            if single
            for a, b in runs
        ]
        return pd.DataFrame(out, columns=["text_key", "start", "stop"])

    waiting, size = [], 0
    for group in complete_groups(batches, ["anchor", "part", "core"]):
        waiting.append(group)
        size += int(group["content"].str.len().sum())
        if size >= INDEX_BYTES:
            yield marked(waiting)
            waiting, size = [], 0
    if waiting:
        yield marked(waiting)


def _bytes(content: str, start: Column, length: Column) -> Column:
    return F.substring(F.col(content), start.cast("int") + 1, length.cast("int"))


def _narrowed(segments: DataFrame, width: int) -> DataFrame:
    """The segments' windows in groups that share all bytes common to ``width`` neighbouring anchor places.

    A segment's windows have the anchor at places low..high; part p holds places
    p * width and the following. Parts that no other segment shares are left out.
    """
    parts = F.explode(F.sequence(F.floor(F.col("low") / width).cast("int"), F.floor(F.col("high") / width).cast("int")))
    cut = segments.drop("part", "core", "n").withColumn("part", parts)
    core = F.xxhash64(_bytes("content", F.col("place") - F.col("part") * width, F.lit(WINDOW + 1 - width)))
    keys = ["anchor", "part", "core"]
    hashed = cut.withColumn("core", core)
    sizes = hashed.groupBy(*keys).agg(F.count("*").alias("n"), F.max("single").alias("any_single")).where("n > 1 and any_single")
    found = hashed.join(materialize(sizes.drop("any_single"), "cores"), keys)
    low, high = F.greatest("low", F.col("part") * width), F.least("high", F.col("part") * width + width - 1)
    return materialize(found.withColumn("low", low).withColumn("high", high), "narrowed")


def _differing_segments(segments: DataFrame) -> DataFrame:
    """(text_key, start, stop) of repeated bytes in segments that share an anchor but differ."""
    found = None
    for width in WIDTHS:
        groups = _narrowed(segments, width)
        if width == 1:  # windows in a group are equal
            done = groups.where("single").select("text_key", (F.col("start") + F.col("place") - F.col("low")).alias("start"))
            done = done.withColumn("stop", F.col("start") + WINDOW)
        else:
            first, windows = F.col("place") - F.col("high"), F.col("high") - F.col("low")
            texts = groups.where(F.col("n") <= GROUP_TEXTS).select(
                "anchor", "part", "core", "text_key", "single", (F.col("start") + first).cast("long").alias("start"),
                _bytes("content", first, windows + WINDOW).alias("content"),
            )
            keys = ["anchor", "part", "core"]
            ordered = texts.repartition(*keys).sortWithinPartitions(*keys)
            done = materialize(ordered.mapInPandas(_index_groups, "text_key binary, start long, stop long"), "index-matches")
        found = done if found is None else found.unionByName(done)
        segments = groups.where(F.col("n") > GROUP_TEXTS)
        if segments.isEmpty():
            break
    return found


def with_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``repeats``: the sorted (start, stop) byte ranges to remove, which may overlap; null if none."""
    ship_package(documents.sparkSession)
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    text_key = F.unhex(F.md5(content.cast("binary")))
    rows = documents.select(text_key.alias("text_key"), content.alias("text")).where(F.octet_length("text") >= WINDOW)
    names = [x.split()[0] for x in SEGMENTS.split(", ")][1:]
    cut = rows.mapInPandas(_segment, SEGMENTS).groupBy("text_key").agg(F.count("*").alias("copies"), *[F.first(x).alias(x) for x in names])
    cut = materialize(cut, "segments")
    copied = F.col("copies") > 1

    segments = cut.select("text_key", "copies", F.inline(F.arrays_zip(*names))).toDF(
        "text_key", "copies", "anchor", "digest", "start", "place", "windows"
    )
    shared = segments.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    segments = materialize(segments.join(materialize(shared, "anchors"), "anchor"), "shared-segments")
    where = F.struct("text_key", "start", "place", "windows")
    kinds = segments.groupBy("anchor", "digest").agg(F.sum("copies").alias("n"), F.min(where).alias("at"))
    kinds = materialize(kinds, "segment-kinds")

    repeated = kinds.where("n > 1").select("anchor", "digest")
    whole = segments.where(~copied).join(repeated, ["anchor", "digest"]).select(
        "text_key", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("windows") + WINDOW - 1).cast("long").alias("stop")
    )
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = kinds.join(materialize(differing.select("anchor"), "differing"), "anchor").groupBy("at.text_key").agg(
        F.collect_list(F.struct("anchor", (F.col("n") == 1).alias("single"), "at.start", "at.place", "at.windows")).alias("wanted")
    )
    wanted = rows.join(materialize(wanted, "wanted"), "text_key")
    wanted = wanted.withColumn("bytes", F.col("text").cast("binary"))
    taken = F.transform("wanted", lambda x: x.withField("content", _bytes("bytes", x["start"], x["windows"] + WINDOW - 1)))
    texts = wanted.select("text_key", F.inline(taken)).dropDuplicates(["text_key", "start"])
    texts = texts.withColumn("low", F.col("place") - F.col("windows") + 1).withColumn("high", F.col("place"))
    partly = _differing_segments(materialize(texts, "differing-segments"))

    copies = cut.where(copied).select("text_key", F.lit(0).cast("long").alias("start"), F.lit(1 << 62).alias("stop"))
    ranges = whole.unionByName(partly).unionByName(copies).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("repeats")
    )
    ranges = materialize(ranges.withColumnRenamed("text_key", "__text_key"), "repeats")
    joined = documents.withColumn("__text_key", text_key).join(ranges, "__text_key", "left")
    return joined.select(*[F.col(f"`{name}`") for name in documents.columns], "repeats")


def cut_repeats(content: bytes, repeats: list | np.ndarray | None) -> tuple[bytes, int]:
    """The bytes outside the sorted ranges, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for x in repeats if repeats is not None else ():
        start, stop = x["start"], min(x["stop"], len(content))
        if start > at or not runs:
            kept.append(content[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join([*kept, content[at:]]), runs


REMOVAL = T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")


@F.pandas_udf(REMOVAL)
def _removal(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    out = []
    for text, ranges in zip(texts, repeats):
        content = (text or "").encode("utf-8")
        kept, runs = cut_repeats(content, ranges)
        out.append((len(content), len(content) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(out, columns=REMOVAL.names)


@F.pandas_udf(T.StringType())
def _kept_text(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    # A range may begin or end inside a character; what is left of it goes too.
    return pd.Series(
        [a if b is None else cut_repeats((a or "").encode("utf-8"), b)[0].decode("utf-8", "ignore") for a, b in zip(texts, repeats)], dtype=object
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, and the digest of what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_repeats(documents).select("doc_id", _removal("text", "repeats").alias("r")).select("doc_id", "r.*")


def without_repeats(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated passages cut out of their texts; ``n_chars``, if any, is the new length."""
    found = with_repeats(documents).withColumn("text", _kept_text("text", "repeats"))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.col("repeats").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return found.select(*[F.col(f"`{name}`") for name in documents.columns])

"""Byte-level BPE encoding and decoding of whole texts.

Each match of the split pattern is merged on its own. A segment tree over the
match's byte positions holds the rank of the pair that starts at each live
token; its root is the leftmost pair of the lowest rank, and a merge updates
only the merged token and its two live neighbours, so a match of n bytes takes
O(n log n) steps even where a text is one endless "word". The trees of short
matches lie in one array and are merged together, a step at a time.

Nothing is shuffled: every text is encoded where it is read. A null or empty
text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ship_package
from eventide.llm.merging import LONGEST_PIECE, NO_RANK, PairRanks, in_groups, merge_pieces

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Encoded matches kept per Python worker; the table is emptied when it is full.
CACHED_MATCHES = 800_000


@lru_cache(maxsize=2)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = NO_RANK * size
    rank_of = ranks.get
    # A leaf is rank * size + position, so that the least one is the leftmost of the
    # lowest rank; node i has the children 2 * i and 2 * i + 1, and node 1 is the root.
    tree = [none] * size
    tree += [rank_of(piece[i : i + 2], NO_RANK) * size + i for i in range(n - 1)]
    tree += [none] * (2 * size - len(tree))
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    end = list(range(1, n + 1))  # of the token that starts at a position
    before = list(range(-1, n - 1))  # start of the token to the left
    while tree[1] < none:
        at = tree[1] % size
        gone = end[at]
        end[at] = stop = end[gone]
        changed = [(gone, none), (at, none)]
        if stop < n:
            before[stop] = at
            changed[1] = (at, rank_of(piece[at : end[stop]], NO_RANK) * size + at)
        if (left := before[at]) >= 0:
            changed.append((left, rank_of(piece[left:stop], NO_RANK) * size + left))
        for position, least in changed:
            node = size + position
            tree[node] = least
            while node > 1:
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = least
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Encoder:
    """Encodes texts and decodes ids by one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # little-endian ids by match
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs, dtype=np.int64).T
        self.pairs = PairRanks(left, right, merged, merged)
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null has none."""
        for together in in_groups(texts):
            split = [self.split(text) for text in together]
            new = set().union(*split).difference(self.known)
            if len(self.known) + len(new) > CACHED_MATCHES:
                self.known.clear()
                new = set().union(*split)
            self._learn(list(new))
            for matches in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, matches)), dtype="<i4")

    def _learn(self, matches: list[str]) -> None:
        """Merge new matches: tokens as they are, short ones together, long ones one at a time."""
        short, pieces = [], []
        for match in matches:
            piece = match.encode()
            if (rank := self.ranks.get(piece)) is not None:
                self.known[match] = rank.to_bytes(4, "little")
            elif len(piece) <= LONGEST_PIECE:
                short.append(match)
                pieces.append(piece)
            else:
                ids = merge_bytes(piece, self.ranks)
                self.known[match] = np.array(ids, dtype="<i4").tobytes()
        if pieces:
            symbols = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
            lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            tokens, counts = merge_pieces(symbols, lengths, self.pairs)
            ids, bounds = tokens.astype("<i4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
            self.known.update(zip(short, [ids[a:b] for a, b in pairwise(bounds)]))

    def decode(self, ids) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()]) if ids is not None else b""


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


def _shared_ranks(spark: SparkSession, path: str):
    """The rank file's bytes (under 1 MB) for every executor, which may lack the file."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(texts: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``texts`` with a column of the token ids of each whole text."""
    shared = _shared_ranks(texts.sparkSession, ranks_path)

    @F.pandas_udf("array<int>")
    def run(column: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        return pd.Series(list(encoder.encode(column)), dtype=object)

    return texts.withColumn(ids, run(texts[text]))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column of the bytes that each row's ids stand for."""
    shared = _shared_ranks(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def run(column: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        return pd.Series([encoder.decode(x) for x in column], dtype=object)

    return encoded.withColumn(out, run(encoded[ids]))


def _digests(spark: SparkSession, ranks_path: str):
    """A column function of ids: their number, and digests of them and of the bytes they stand for.

    One function for all three, so that a worker that has just encoded a text
    digests it at once and encodes it only once.
    """
    shared = _shared_ranks(spark, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(column: pd.Series) -> pd.DataFrame:
        encoder = _encoder(shared.value)
        rows = [
            (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest())
            for ids in column
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    The ids of a text are little-endian unsigned 32-bit integers in its digest.
    ``tokenizers`` is the folder of the rank file; by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), path)
    return encoded.select("doc_id", _digests(spark, path)("ids").alias("digests")).select("doc_id", "digests.*")

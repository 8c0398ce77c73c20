"""Byte-pair merges of many short pieces at once.

Every piece has a segment tree over its byte positions. A leaf holds the rank of
the pair that starts at a live token, the root the leftmost pair of the lowest
rank. A step merges that pair in every piece that still has one and updates the
paths of the merged token and its neighbours. The trees of pieces of similar
length lie in one array, so a step costs a few array operations for all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Longer pieces are rare; callers merge them one at a time.
LONGEST_PIECE = 64
# Stands for a pair that never merges; every real rank is lower.
NO_RANK = 1 << 24
# Pieces in one array: few enough for the processor's cache.
TOGETHER = 8192
_NO_TOKEN = (1 << 31) - 1
# Texts are taken together up to so many characters, so that many new pieces are merged at once.
TOGETHER_CHARS = 3_000_000


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of about TOGETHER_CHARS, a longer text being in a list's last place."""
    held: list[str] = []
    chars = 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= TOGETHER_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


class PairRanks:
    """Ranks of the pairs (left, right) that may merge, and the tokens they merge to."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, tokens: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], ranks[order].astype(np.int32)
        self.tokens = np.zeros(int(ranks.max(initial=0)) + 1, dtype=np.int32)
        self.tokens[ranks] = tokens

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(NO_RANK))


def merge_pieces(symbols: np.ndarray, lengths: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Merged tokens of pieces of 1 to LONGEST_PIECE symbols, one after another, and their number by piece."""
    starts = np.cumsum(lengths) - lengths
    tokens = np.zeros(len(symbols), dtype=np.int64)
    counts = np.ones(len(lengths), dtype=np.int64)
    single = lengths == 1
    tokens[starts[single]] = symbols[starts[single]]
    size = 2
    while size <= LONGEST_PIECE:
        of_size = np.flatnonzero((lengths > size // 2) & (lengths <= size))
        for first in range(0, len(of_size), TOGETHER):
            chosen = of_size[first : first + TOGETHER]
            merged, live = _merge_class(symbols, starts[chosen], lengths[chosen], size, pairs)
            counts[chosen] = live.sum(axis=1)
            rank_in_piece = np.cumsum(live, axis=1) - 1
            tokens[(starts[chosen][:, None] + rank_in_piece)[live]] = merged[live]
        size *= 2
    within = np.arange(len(symbols)) - np.repeat(starts, lengths)
    return tokens[within < np.repeat(counts, lengths)], counts


def _merge_class(symbols, starts, lengths, size, pairs):
    """(tokens, live) by position of the pieces with size / 2 to size symbols."""
    rows = len(starts)
    position = np.arange(size)
    inside = position < lengths[:, None]
    # Column 0 and the columns behind a piece stand for its borders; position p is column p + 1.
    width = size + 2
    ids = np.full((rows, width), _NO_TOKEN, dtype=np.int32)
    ids[:, 1:-1][inside] = symbols[(starts[:, None] + position)[inside]]
    after = np.tile(np.arange(1, width + 1, dtype=np.int32), (rows, 1))
    before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (rows, 1))
    tree = np.empty((rows, 2 * size), dtype=np.int32)
    ranks = pairs.of(ids[:, 1:-1].ravel(), ids[:, 2:].ravel()).reshape(rows, size)
    tree[:, size:] = ranks * size + position
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    live = inside.copy()
    flat_ids, flat_after, flat_before, flat_tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
    active = np.flatnonzero(tree[:, 1] < NO_RANK * size)
    while len(active):
        root = flat_tree[active * 2 * size + 1]
        at = root % size
        row = active * width
        here = row + at + 1
        gone = flat_after[here]
        stop = flat_after[row + gone]
        flat_ids[here] = token = pairs.tokens[root // size]
        flat_after[here] = stop
        flat_before[row + stop] = at + 1
        live[active, gone - 1] = False
        left = flat_before[here]
        found = pairs.of(
            np.concatenate([flat_ids[row + left], token]), np.concatenate([token, flat_ids[row + stop]])
        )
        base = active * 2 * size
        # At the left border the second place is the third, whose leaf is written last.
        places = (gone - 1, np.maximum(left - 1, 0), at)
        for place, rank in zip(places, (NO_RANK, found[: len(active)], found[len(active) :])):
            flat_tree[base + size + place] = rank * size + place
        for place in places:
            node = size + place
            for _ in range(size.bit_length() - 1):
                node >>= 1
                children = base + 2 * node
                flat_tree[base + node] = np.minimum(flat_tree[children], flat_tree[children + 1])
        active = active[flat_tree[base + 1] < NO_RANK * size]
    return ids[:, 1:-1], live

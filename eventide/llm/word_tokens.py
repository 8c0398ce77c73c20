"""Token ids of whole texts by a word vocabulary.

The vocabulary drops white space before it merges, so the ids of a text are
those of its words in a row. Each word is merged once per Python worker and then
remembered. New words of plain Latin letters, which are nearly all, are merged
together (see ``merging``); the others go through the tokenizer library, whose
rules for letters of all scripts then apply.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from eventide.llm.merging import LONGEST_PIECE, PairRanks, in_groups, merge_pieces

VOCABULARY_FILE = "word_bpe_49k.json"
# Token ids of words kept per Python worker; the table is emptied when it is full.
CACHED_WORDS = 1_000_000
# Characters up to here are merged together, if their lower case is one character up to here too.
PLAIN_CHARS = 0x250
LETTER, NUMBER, MARK, OTHER = 1, 2, 3, 9


class WordTokenizer:
    """Encodes texts by the vocabulary that a tokenizer file holds."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}  # little-endian ids by word
        rules = json.loads(vocabulary)
        model = rules["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        left, right, merged = np.array(merges, dtype=np.int64).T
        self.pairs = PairRanks(left, right, np.arange(len(merges)), merged)
        letters = [_letter(byte) for byte in range(256)]
        self.inner = np.array([ids[letter] for letter in letters], dtype=np.int64)
        self.last = np.array([ids[letter + end] for letter in letters], dtype=np.int64)
        lower = [chr(i).lower() for i in range(PLAIN_CHARS)]
        self.lower = np.array([ord(char[0]) for char in lower], dtype="<u4")
        self.kind = np.array([_kind(char) for char in lower] + [OTHER], dtype=np.uint8)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null has none."""
        for together in in_groups(texts):
            yield from self._encode_together(together)

    def _encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        # The vocabulary lower-cases anyway; fewer words are then new.
        lines = pc.replace_substring(pc.ascii_lower(pa.array(texts, pa.large_string())), "\n", " ")
        split = pc.split_pattern(lines, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        found = [self.known[word] for word in words]
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts = np.cumsum(counts) - counts
        place = coded.indices.to_numpy()
        lengths = counts[place]
        stops = np.cumsum(lengths)
        ids = ids[np.repeat(starts[place] - stops + lengths, lengths) + np.arange(stops[-1])]
        bounds = np.concatenate([[0], stops])[split.offsets.to_numpy()].tolist()
        for start, stop in pairwise(bounds):
            yield ids[start:stop]

    def _learn(self, words: list[str]) -> None:
        """Merge the parts of all plain words at once: runs of letters or marks and single numbers."""
        if not words:
            return
        chars = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), dtype="<u4")
        kinds = self.kind[np.minimum(chars, PLAIN_CHARS)]
        breaks = chars == ord("\n")  # one behind each word, none inside
        kinds[breaks] = 0
        word_of = np.cumsum(breaks) - breaks
        first = ~breaks & ((kinds == NUMBER) | (kinds != np.append(0, kinds[:-1])))
        starts = np.flatnonzero(first | breaks)
        too_long = np.diff(starts, append=len(chars)) > LONGEST_PIECE // 2  # a character has two bytes at most
        late = np.zeros(len(words), dtype=bool)
        late[word_of[kinds == OTHER]] = True
        late[word_of[starts[too_long]]] = True
        taken = ~breaks & ~late[word_of]
        content = np.frombuffer(
            self.lower[chars[taken]].tobytes().decode("utf-32-le").encode(), dtype=np.uint8
        )
        char_starts = np.flatnonzero((content & 0xC0) != 0x80)
        part_starts = char_starts[first[taken]]
        lengths = np.diff(part_starts, append=len(content))
        symbols = self.inner[content]
        ends = part_starts + lengths - 1
        symbols[ends] = self.last[content[ends]]
        tokens, counts = merge_pieces(symbols, lengths, self.pairs)
        by_word = np.bincount(word_of[taken & first], weights=counts, minlength=len(words))
        bounds = [0, *(4 * np.cumsum(by_word).astype(np.int64)).tolist()]
        ids = tokens.astype("<u4").tobytes()
        self.known.update(zip(words, [ids[a:b] for a, b in pairwise(bounds)]))
        if late.any():
            self._learn_others([words[i] for i in np.flatnonzero(late).tolist()])

    def _learn_others(self, words: list[str]) -> None:
        """Encode the words as one text and deal its ids out by their places."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = np.fromiter((start for start, _ in found.offsets), dtype=np.int64)
        bounds = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
        ids = np.array(found.ids, dtype="<u4").tobytes()
        self.known.update((word, ids[bounds[i] : bounds[i + 1]]) for i, word in enumerate(words))


def _kind(lower: str) -> int:
    """The class by which the vocabulary parts words, OTHER if it depends on more than the character."""
    if len(lower) > 1 or ord(lower) >= PLAIN_CHARS or lower.isspace() or lower == "'" or ord(lower) < 32:
        return OTHER
    if regex.match(r"\p{L}", lower):
        return LETTER
    return NUMBER if regex.match(r"\p{N}", lower) else MARK


def _letter(byte: int) -> str:
    """The character by which a vocabulary file writes a byte: itself if it prints, else one from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    if byte in printing:
        return chr(byte)
    return chr(256 + byte - sum(b < byte for b in printing))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokenizer(vocabulary)

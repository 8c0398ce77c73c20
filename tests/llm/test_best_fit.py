"""Best-fit packing against the tokenizer library and an exhaustive search."""

import os
import zlib
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import best_fit
from eventide.llm.word_tokens import VOCABULARY_FILE, word_tokenizer

# Made up: scripts, letters that change in lower case, contractions, marks, control characters, long words.
ODD_TEXTS = [
    None, "", " \n\t", "one", "one", "Don't WON'T it's 'S x'll", "żółć ÉÀÜ ß ǅ İstanbul ΣΑΣ Ǆ ŉ", "日本語 \U0001f600 é ﬁ",
    "a.b,c!? ...\"quoted\" 12,345.67 x² ½", "tab\tand\rreturn\x0bpage\x0c no\xa0break line\x1f\x85", "a" * 5000,
    "é" * 40 + " " + "x" * 33, "<|endoftext|> <|startoftext|>", "w1 w2 W3 " * 3000, "<b>bold</b> a_b-c #tag @me",
]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def library_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(vocabulary())
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


def test_word_tokens_equal_the_library():
    with open(vocabulary(), encoding="utf-8") as file:
        found = list(word_tokenizer(file.read()).encode(ODD_TEXTS))
    for text, ids in zip(ODD_TEXTS, found, strict=True):
        assert np.array_equal(ids, library_ids(text)), text


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_word_tokens_equal_the_library_on_any_text(text):
    with open(vocabulary(), encoding="utf-8") as file:
        tokenizer = word_tokenizer(file.read())
    (ids,) = tokenizer.encode([text])
    assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_document_lies_whole_in_some_sequence(spark, scratch):
    rows = [(i, text, "extra") for i, text in enumerate(ODD_TEXTS)] + [(3, "one", None), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    placed = best_fit.pack(documents, vocabulary()).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = np.append(library_ids(text), 0).astype("<u4")
        pieces = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        if i == 3:  # the document that occurs twice
            assert [(r.piece, r.length) for r in pieces] == [(0, 2)] * 2
            continue
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 2048)))
        for r in pieces:
            part = ids[2048 * r.piece : 2048 * (r.piece + 1)]
            assert (r.start, r.length, r.ids_crc32) == (2048 * r.piece, len(part), zlib.crc32(part))
    assert sum(r.doc_id is None for r in placed) == 1
    for sequence in {r.sequence_id for r in placed}:
        places = sorted((r.offset, r.length) for r in placed if r.sequence_id == sequence)
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack(empty, vocabulary()).count() == 0


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """Sequences of the best packing, by trying all."""

    @lru_cache(maxsize=None)
    def search(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        length, *rest = left
        options = [search(tuple(rest), tuple(sorted((*rooms, capacity - length))))]
        for k, room in enumerate(rooms):
            if room >= length:
                options.append(search(tuple(rest), tuple(sorted((*rooms[:k], room - length, *rooms[k + 1 :])))))
        return min(options)

    return search(lengths, ())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_packing_is_near_the_best(lengths):
    lengths = sorted(lengths, reverse=True)
    sequences, offsets = best_fit.place(lengths, 20)
    filled = {}
    for length, sequence, offset in zip(lengths, sequences, offsets):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert max(filled.values()) <= 20
    best = fewest(tuple(lengths), 20)
    assert len(filled) <= best + 1
    if 3 * lengths[-1] > 20:  # all must be matched: the greedy way is exact
        assert len(filled) == best

"""Packing into sequences: ids against the tokenizer's library, bounds against exhaustive search, places without gaps."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm.packing import best_fit, byte_level_ids, pack_documents, pack_pieces, sequences_needed


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """The best packing of a few pieces, by trying all ways."""
    best = len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= lengths[k]:
                place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_best_packing():
    draw = random.Random(5)
    tight = 0
    for _ in range(300):
        capacity = draw.choice([7, 12, 20])
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 8))]
        best = fewest_sequences(lengths, capacity)
        bound = sequences_needed(np.bincount(np.array(lengths, int), minlength=capacity + 1))
        assert bound <= best <= len(best_fit(np.array(lengths, int), capacity)[2])
        tight += bound == best
    assert tight > 270


def check_places(rows, capacity: int) -> int:
    """Sequences hold at most ``capacity`` ids, without gaps; their number."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        ends = [0, *itertools.accumulate(length for _, length in places)]
        assert [offset for offset, _ in places] == ends[:-1] and ends[-1] <= capacity
    return len(sequences)


def test_groups_exchange_until_the_bound_is_met(spark):
    """Made-up lengths in many small groups, which each leave a sequence half empty."""
    pieces = spark.range(6000).selectExpr("id row", "1 + pmod(xxhash64(id), 60) length")
    rows = pack_pieces(pieces, capacity=100, group_pieces=64).collect()
    number = np.bincount([r.length for r in rows], minlength=101)
    assert len({r.row for r in rows}) == len(rows) == 6000
    assert check_places(rows, 100) <= sequences_needed(number) * 1.002 + 1


def test_sequences_hold_the_librarys_ids(spark, odd_docs, no_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = pack_documents(odd_docs, tokenizer_file, with_ids=True).collect()
    check_places(rows, 2048)
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.piece):
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        found[row.doc_id].append(row)
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id is null or doc_id <> 8").collect()}
    assert set(found) == {*texts, 8}
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in found[doc_id]), "<u4")
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    long = [r for r in found[8] if r.length == 2048 or r.piece]
    assert [r.start for r in sorted(found[8], key=lambda r: r.start) if r.start] == sorted(r.start for r in long if r.start)
    assert pack_documents(no_docs, tokenizer_file).count() == 0


@pytest.mark.parametrize("text", ["a" * 50_000, " \n" * 200_000 + "x", "it's  <|endoftext|> 12½ don't  é日本\r\n ", "\x00�"])
def test_unusual_texts_get_the_librarys_ids(tokenizer_file, text):
    with open(tokenizer_file, encoding="utf-8") as file:
        ids = byte_level_ids(file.read())(text)
    assert ids == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids

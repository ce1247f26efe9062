"""Duplicate removal and passage search against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tests.llm.conftest import SENTENCE
from tidepool.llm.common import id_and_text
from tidepool.llm.decontaminate import Passages, banded_alignment, find_passages, matches, without_passages
from tidepool.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates
from tidepool.llm.lines import drop_repeated_lines, within_one_edit
from tidepool.llm.passages import drop_repeated_passages
from tidepool.llm.simhash import fingerprint, simhash_groups, similar_fingerprints


def random_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Made-up texts of few words, so that passages and lines recur, with copies of whole texts."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and draw.random() < 0.3:
            words = draw.choice(texts).split(" ")
            words[draw.randrange(len(words))] = draw.choice("abcdef")
        else:
            words = [draw.choice(["a", "b", "c", "d\n", "e", "f"]) for _ in range(draw.randrange(1, 60))]
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_exact_copies_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(rows_of_spark(document_copies(spark, folder)), rows_of_duck(duck_for(folder), DOCUMENT_COPIES_SQL), ordered=False)


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    found = exact_duplicates(odd_docs).collect()
    rows = {(r.doc_id, r.group_size): r for r in found}
    assert len(found) == 10
    assert (rows[2, 2].keep_id, rows[2, 2].kept) == (1, False)
    assert rows[4, 2].keep_id == 3 and rows[5, 1].text_sha256 == hashlib.sha256(b" ").hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_one_text_in_many_partitions_is_one_group(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, repeat('same text ', 9), concat('t', id)) text")
    assert exact_duplicates(docs).where("group_size = 1000 and keep_id = 0").count() == 1000


def test_repeated_passages_match_a_scan(spark, odd_docs, no_docs):
    docs = random_texts(1, 300)
    seen, expected = set(), {}
    for doc_id, text in docs:
        words = text.split()
        gone = set()
        for k in range(len(words) - 9):
            window = tuple(words[k : k + 10])
            gone |= set(range(k, k + 10)) if window in seen else set()
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = drop_repeated_passages(frame, window=10, phrase=4, shard_docs=32)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    rows = drop_repeated_passages(odd_docs).collect()
    odd = {r.doc_id: r for r in rows}
    assert odd[2].n_removed == odd[2].n_words and odd[10].text == "and more" and odd[3].text == ""
    assert sorted(r.n_removed for r in rows if r.doc_id == 8) == [0, 29_999 + len(SENTENCE.split())]
    long = spark.createDataFrame([(1, "word " * 30_000), (2, "x")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(long).collect()} == {1: 29_999, 2: 0}
    assert drop_repeated_passages(no_docs).count() == 0


def test_lines_of_rows_that_share_an_id(spark):
    """Made-up rows as after a load that ran twice, and two texts with one id that have a line in common."""
    old, own, both = ("the first line of document one", "a line that only this text has", "words that two texts with one id share")
    rows = [(1, old), (2, f"{own}\n{old}"), (2, f"{both}\n\nsomething else is said right here"), (2, both), (3, own), (4, "x y\n"), (4, "x y\n")]
    found = sorted((r.doc_id, r.text) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    rest = "something else is said right here"
    assert found[0] == (1, old) and found[4:] == [(3, ""), (4, ""), (4, "x y\n")]
    assert {text for _, text in found[1:4]} in ({own, f"\n{rest}", both}, {own, f"{both}\n\n{rest}", ""})


def test_passages_of_rows_that_share_an_id(spark):
    """Made-up rows as after a load that ran twice."""

    def removed(*rows):
        found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        return sorted((r.doc_id, r.n_removed) for r in found)

    size, other = len(SENTENCE.split()), " ".join(f"w{k}" for k in range(30))
    assert removed((8, SENTENCE), (8, SENTENCE), (9, SENTENCE), (10, SENTENCE)) == [(8, 0), (8, size), (9, size), (10, size)]
    assert removed((1, SENTENCE), (1, SENTENCE)) == [(1, 0), (1, size)]
    assert removed((-5, f"{SENTENCE} x"), (-5, f"y {SENTENCE}"), (2**62, other), (2**62, SENTENCE)) == [(-5, 0), (-5, size), (2**62, 0), (2**62, size)]
    assert removed((1, "short"), (1, "short"), (1, None), (1, None)) == [(1, 0)] * 4


def test_repeated_lines_match_a_scan(spark, odd_docs, no_docs):
    docs = random_texts(2, 150)
    earlier, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.encode().split(b"\n"):
            words = line.split()
            near = any(words == w or (min(len(w), len(words)) >= 5 and within_one_edit(words, w)) for w in earlier)
            if words and words not in earlier:
                earlier.append(words)
            if not words or not near:
                kept.append(line)
        expected[doc_id] = b"\n".join(kept).decode()
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.text for r in drop_repeated_lines(odd_docs).where("doc_id = 3").collect()} == {""}
    assert drop_repeated_lines(no_docs).count() == 0


def test_one_edit():
    a = b"a b c d".split()
    assert all(within_one_edit(a, x.split()) for x in (b"a b c d", b"a x c d", b"b c d", b"a b c d e", b"a b c"))
    assert not any(within_one_edit(a, x.split()) for x in (b"a c b d", b"x b c x", b"a b", b"a b c d e f"))


def test_near_copies_match_all_pairs(spark, odd_docs, no_docs):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (40, 12), dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(np.bitwise_xor.accumulate(np.column_stack([base, flips]), axis=1).T)]))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")

    def groups(links):
        name = {int(v): int(v) for v in values}
        for _ in values:
            for a, b in links:
                name[a] = name[b] = min(name[a], name[b])
        return name

    near = [(int(a), int(b)) for k, a in enumerate(values) for b in values[k + 1 :] if int(a ^ b).bit_count() <= 2]
    for bound in (4096, 3):
        links = [(r.a % 2**64, r.b % 2**64) for r in similar_fingerprints(rows, bucket_bound=bound).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        assert groups(links) == groups(near)
    found = {r.doc_id: r for r in simhash_groups(odd_docs).collect()}
    assert found[2].component_id == 1 and found[3].fingerprint == "0" * 16 and found[5].component_id == 3
    assert fingerprint(b"One TWO three") == fingerprint(b"one  two\tthree")
    assert simhash_groups(no_docs).count() == 0


def test_benchmark_passages_with_edits(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, SENTENCE.upper()), (2, None), (None, SENTENCE), (3, "tiny"), (4, "x" * 60)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in find_passages(id_and_text(odd_docs, "doc_id", "text"), items).collect()}
    assert found == {(1, 1, 0), (2, 1, 0), (8, 1, 0), (10, 1, 0)}
    left = without_passages(odd_docs, items)
    assert left.columns == odd_docs.columns and left.count() == 7
    assert without_passages(no_docs, items).count() == 0
    assert without_passages(odd_docs, items.limit(0)).count() == 11
    draw = random.Random(5)
    for _ in range(60):
        known = Passages.of([(1, SENTENCE)], 10, 0.08)
        letters = list(SENTENCE)
        for _ in range(draw.randrange(int(known.budgets[0]) + 1)):
            letters[draw.randrange(len(letters))] = draw.choice(["", "q", "zz"])
        text = "so " * draw.randrange(40) + "".join(letters) + " end" * draw.randrange(9)
        edits = sum(a != b for a, b in zip(letters, SENTENCE, strict=True)) + letters.count("zz")
        matches = [m for i, a, b in known.regions(text) if (m := banded_alignment(SENTENCE, text, a, b, int(known.budgets[0])))]
        assert edits > known.budgets[0] or min(matches)[0] <= edits


def test_long_repetitive_text_against_repetitive_items():
    """Every q-gram of such a text occurs in an item many times."""
    dashes = "- " * 60 + "-"
    items = [(1, dashes), (2, "- " * 8 + SENTENCE.lower()), (3, "- " * 40 + "x" + " -" * 40)]
    found = matches("- " * 100_000, Passages.of(items, 10, 0.08))
    assert found == {1: (0, 0, len(dashes)), 3: (1, 0, 161)}

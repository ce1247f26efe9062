"""Benchmark passages in documents, found by shared character q-grams and confirmed by banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import id_and_text, ngram_ids, small_batches
from tidepool.session import read_table

#: Benchmark text sent to the tasks at once; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 4 << 20
#: Places where a text shares a q-gram with an item that are looked at together; repetitive texts have very many.
HITS_AT_ONCE = 1 << 20
PROBE_BITS = 20


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


@dataclass
class Passages:
    """Where each q-gram of a block of benchmark items occurs, with every item's edit budget and least number of shared q-grams."""

    item_ids: list[int]
    texts: list[str]
    budgets: np.ndarray
    shared: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    probe: np.ndarray
    q: int

    @classmethod
    def of(cls, rows: list[tuple[int, str]], q: int, edit_rate: float) -> Passages:
        """An item of n characters may have ``edit_rate * n`` edits, or fewer if it would then share no q-gram for certain."""
        rows = [(i, text) for i, text in rows if len(text) >= q]
        sizes = np.array([len(text) for _, text in rows], np.int64)
        budgets = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - q) // q)
        grams = [ngram_ids(text, (q,), 32) for _, text in rows]
        keys = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(keys, kind="stable")
        probe = np.zeros(1 << PROBE_BITS, bool)
        probe[keys >> (32 - PROBE_BITS)] = True
        items = np.repeat(np.arange(len(rows), dtype=np.int32), [len(g) for g in grams])
        offsets = np.concatenate([np.arange(len(g), dtype=np.int32) for g in grams]) if grams else np.empty(0, np.int32)
        return cls(
            [i for i, _ in rows], [t for _, t in rows], budgets, sizes - q + 1 - q * budgets, keys[order], items[order], offsets[order], probe, q
        )

    def regions(self, text: str) -> list[tuple[int, int, int]]:
        """``(item, first, last)`` diagonal bands in which a text shares enough q-grams with an item.

        An alignment within the budget drifts over at most that many diagonals,
        so it lies wholly in one of the overlapping bands of twice that width.
        Each of an item's q-grams counts once a band, however often the text repeats it.
        """
        grams = ngram_ids(text, (self.q,), 32)
        at = np.flatnonzero(self.probe[grams >> np.uint32(32 - PROBE_BITS)])
        low = np.searchsorted(self.keys, grams[at])
        same = self.keys[np.minimum(low, len(self.keys) - 1)] == grams[at] if len(at) else np.empty(0, bool)
        at, low = at[same], low[same]
        if not len(at):
            return []
        count = np.searchsorted(self.keys, grams[at], "right") - low
        group = np.cumsum(count) // HITS_AT_ONCE
        parts = np.split(np.arange(len(at)), np.flatnonzero(np.diff(group)) + 1)
        codes, shared = zip(*(self.band_counts(at[p], low[p], count[p]) for p in parts), strict=True)
        found, where = np.unique(np.concatenate(codes), return_inverse=True)
        shared = np.bincount(where, np.concatenate(shared))
        item = found >> 33
        good = shared >= self.shared[item]
        item, band = item[good], (found[good] & ((1 << 33) - 1)) - (1 << 31)
        width = self.budgets[item] + 1
        return list(zip(item.tolist(), (band * width).tolist(), ((band + 2) * width - 1).tolist(), strict=True))

    def band_counts(self, at: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of item and band, and how many of the item's q-grams the text has there, for places ``at`` with ``count`` keys from ``low`` on."""
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hit = np.repeat(low, count) + steps
        band = (np.repeat(at, count) - self.offsets[hit]) // (self.budgets[self.items[hit]] + 1)
        seen = np.unique(np.concatenate([band, band - 1]) + (1 << 31) + (np.concatenate([hit, hit]) << 33))
        item = self.items[seen >> 33].astype(np.int64)
        return np.unique((seen & ((1 << 33) - 1)) + (item << 33), return_counts=True)


def banded_alignment(item: str, text: str, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Least edits that turn ``item`` into a stretch of ``text`` on diagonals ``first`` to ``last``, with its start and end.

    Returns nothing when more than ``budget`` edits are needed.
    """
    exact = text.find(item, max(0, first), max(0, last + len(item)))
    if exact >= 0:
        return 0, exact, exact + len(item)
    far = len(item) + budget + 1
    codes = np.frombuffer(text[max(0, first) : max(0, last + len(item) + 1)].encode("utf-32-le", "replace"), np.uint32)
    width = last - first + 1
    padded = np.zeros(width + len(item) + 1, np.uint32)
    skip = max(0, -first)
    padded[skip : skip + len(codes)] = codes[: len(padded) - skip]
    inside = np.zeros(len(padded), bool)
    inside[skip : skip + len(codes)] = True
    steps = np.arange(width)
    cost, begin = np.zeros(width, np.int64), steps + first
    for row, code in enumerate(np.frombuffer(item.encode("utf-32-le", "replace"), np.uint32)):
        change = np.where((padded[row : row + width] == code) & inside[row : row + width], 0, 1)
        change[~inside[row : row + width]] = far
        down = np.append(cost[1:], far) + 1
        straight = cost + change
        new = np.minimum(straight, down)
        origin = np.where(straight <= down, begin, np.append(begin[1:], 0))
        slide = new - steps
        best = np.minimum.accumulate(slide)
        source = np.maximum.accumulate(np.where(slide == best, steps, 0))
        cost, begin = best + steps, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), max(0, int(begin[end])), first + end + len(item)


def passage_blocks(benchmark: DataFrame, q: int, edit_rate: float) -> Iterator[Broadcast]:
    """The items of ``benchmark(item_id, text)`` in blocks of bounded size, each sent to all tasks once."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages.of(sorted({(r.item_id, plain(r.text)) for r in rows}), q, edit_rate)
        yield benchmark.sparkSession.sparkContext.broadcast(passages)


def matches(raw: str | None, passages: Passages) -> dict[int, tuple[int, int, int]]:
    """Per item found in a text, the edits, start and end of its closest match, the first one of several.

    Where a text repeats itself, an item is aligned with equal stretches only once, as later ones can't give a closer match.
    """
    text, best, tried = plain(raw), {}, set()
    for item, first, last in passages.regions(text):
        stretch = (item, min(first, 0), text[max(0, first) : last + len(passages.texts[item]) + 1])
        if stretch in tried:
            continue
        tried.add(stretch)
        match = banded_alignment(passages.texts[item], text, first, last, int(passages.budgets[item]))
        name = passages.item_ids[item]
        if match and (name not in best or match < best[name]):
            best[name] = match
    return best


def find_passages(docs: DataFrame, benchmark: DataFrame, q: int = 10, edit_rate: float = 0.08) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: the closest match of each benchmark item in each document that holds it.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` are compared in lower
    case with single spaces, and ``start`` and ``end`` are places in that form.
    An item matches with edits of up to ``edit_rate`` of its length, and with
    fewer if it is so short that it might then share no ``q`` characters in a row.
    Items shorter than ``q`` characters say too little and are skipped, as are nulls.
    """
    found = []
    for passages in passage_blocks(benchmark, q, edit_rate):

        def search(batches: Iterator[pa.RecordBatch], passages: Broadcast = passages) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                out = [(doc_id, item, *match) for doc_id, text in pairs for item, match in matches(text, passages.value).items()]
                columns = zip(*out, strict=True) if out else [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "edits", "start", "end"]
                )

        found.append(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits int, start long, end long"))
    return reduce(DataFrame.unionByName, found)


def without_passages(docs: DataFrame, benchmark: DataFrame, q: int = 10, edit_rate: float = 0.08) -> DataFrame:
    """``docs``, all columns kept, without the rows whose ``text`` holds a benchmark item by the rule of ``find_passages``."""
    for passages in passage_blocks(benchmark, q, edit_rate):

        def clean(batches: Iterator[pa.RecordBatch], passages: Broadcast = passages) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                yield batch.filter(pa.array([not matches(text, passages.value) for text in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    docs = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return find_passages(docs, read_table(spark, tables_dir, "benchmark"))

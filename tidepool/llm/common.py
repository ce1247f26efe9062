"""Steps that several text operators share: word splitting and hashing, bounded batches, n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns every operator needs, as ``doc_id`` and ``text``; rows without an id are left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        F.col("doc_id").isNotNull()
    )


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``limit`` bytes of ``column``, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column; a null is an empty text."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def packed_texts(docs: DataFrame, *numbers: str) -> DataFrame:
    """``doc_id``, the compressed bytes ``z`` of each text and the long columns ``numbers``, for steps that move whole texts between tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in small_batches(batches, "text"):
            packed = pa.array([compress(text) for text in raw_texts(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, *map(batch.column, numbers)], ["doc_id", "z", *numbers])

    return docs.select("doc_id", "text", *numbers).mapInArrow(pack, ", ".join(["doc_id long, z binary", *(f"{c} long" for c in numbers)]))


def unpacked(packed: bytes) -> bytes:
    """The text that ``packed_texts`` compressed."""
    return zstandard.ZstdDecompressor().decompress(packed)


def place(number: str):
    """A document id and a place in it as one number, which sorts by both and is quick to aggregate."""
    return F.col("doc_id").cast("decimal(38,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col(number)


def placed(column: str, number: str) -> list:
    """The document id and the place that ``place`` put together."""
    whole = F.col(column).cast("decimal(38,0)")
    rest = F.pmod(whole, F.lit(1 << 31).cast("decimal(11,0)"))
    return [((whole - rest) / F.lit(1 << 31).cast("decimal(11,0)")).cast("long").alias("doc_id"), rest.cast("int").alias(number)]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= MIX
        total += hashes[k : k + count]
        total ^= total >> np.uint64(29)
    return total * MIX


def ngram_ids(text: str, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """Hashed ids, below ``2 ** bits``, of all character n-grams of the given orders."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    parts = []
    for order in orders:
        count = len(codes) - order + 1
        if count <= 0:
            continue
        total = np.full(count, order, np.uint32)
        for k in range(order):
            total *= np.uint32(0x9E3779B1)
            total ^= codes[k : k + count]
        total ^= total >> np.uint32(15)
        total *= np.uint32(0x85EBCA6B)
        parts.append(total >> np.uint32(32 - bits))
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def learning_rows(docs: DataFrame) -> DataFrame:
    """Documents a classifier may learn from: three in four, chosen by their id's checksum."""
    return docs.where(~is_held_out())


def is_held_out():
    """Whether a document is kept back for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, picked by a hash of the id, with ``weight`` the rows each one stands for."""
    share = F.least(F.lit(1.0), F.lit(float(per_class)) / F.count("*"))
    shares = rows.groupBy(label).agg(share.alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(shares), label).where(draw < F.col("share")).withColumn("weight", 1 / F.col("share"))

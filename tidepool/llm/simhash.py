"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import id_and_text, raw_texts, small_batches
from tidepool.operators.graphs import connected_components
from tidepool.session import read_table, written

BITS = 64
#: Buckets with more fingerprints than this are cut finer, so that no task compares an unbounded group.
BUCKET_BOUND = 4096


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Bit i is set when more than half of the shingles' XXH64 values have it set; no word gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` as a signed 64-bit integer, from each whole text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values = np.array([fingerprint(t, shingle, seed) for t in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.mapInArrow(of_batches, "doc_id long, fp long")


def segment_bounds(segments: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of consecutive segments that cover the 64 bits."""
    cuts = [BITS * k // segments for k in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def ring_masks(segments: int, distance: int) -> list[list[tuple[int, int]]]:
    """Per start on the ring: the growing chains of segments as bit masks, each with the differences it may hold."""
    masks = [((1 << width) - 1) << shift for shift, width in segment_bounds(segments)]
    rings = []
    for start in range(segments):
        total, chain = 0, []
        for length in range(1, segments + 1):
            total |= masks[(start + length - 1) % segments]
            chain.append((total, length * distance // segments))
        rings.append(chain)
    return rings


def spanning_links(values: np.ndarray, chain: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one bucket that ``chain`` lets through, at most one per fingerprint."""
    rest, links = values, []
    queue: list[np.uint64] = []
    while len(rest) or queue:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        here = queue.pop()
        near = np.ones(len(rest), bool)
        difference = rest ^ here
        for mask, budget in chain:
            near &= np.bitwise_count(difference & np.uint64(mask)) <= budget
        if near.any():
            found = rest[near]
            links += [(int(here), int(x)) for x in found]
            queue += list(found)
            rest = rest[~near]
    return links


def near_links(keyed: DataFrame, chains: list[list[tuple[int, int]]]) -> DataFrame:
    """Links inside buckets of equal ``(ring, key)``; ``chains[ring]`` holds the tests a pair must pass."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_ring, kept_key, kept_fp = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

        def emit(ring: np.ndarray, key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            change = np.flatnonzero((np.diff(key) != 0) | (np.diff(ring) != 0)) + 1
            starts = np.concatenate([[0], change])
            ends = np.concatenate([change, [len(key)]])
            pairs = []
            for k in np.flatnonzero(ends - starts > 1):
                pairs += spanning_links(fp[starts[k] : ends[k]].view(np.uint64), chains[ring[starts[k]]])
            table = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

        for batch in batches:
            ring = np.concatenate([kept_ring, batch.column("ring").to_numpy()])
            key = np.concatenate([kept_key, batch.column("key").to_numpy()])
            fp = np.concatenate([kept_fp, batch.column("fp").to_numpy()])
            if not len(key):
                continue
            last = int(np.flatnonzero((key != key[-1]) | (ring != ring[-1]))[-1]) + 1 if (key[0], ring[0]) != (key[-1], ring[-1]) else 0
            if last:
                yield emit(ring[:last], key[:last], fp[:last])
            kept_ring, kept_key, kept_fp = ring[last:], key[last:], fp[last:]
        if len(kept_key) > 1:
            yield emit(kept_ring, kept_key, kept_fp)

    return keyed.repartition("ring", "key").sortWithinPartitions("ring", "key", "fp").mapInArrow(link, "a long, b long")


def similar_fingerprints(prints: DataFrame, distance: int = 2, segments: int = 5, bucket_bound: int = BUCKET_BOUND) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most ``distance`` bits apart.

    The segments of a fingerprint form a ring. When two fingerprints differ in
    few bits, some start on the ring has chains of every length whose summed
    differences stay within their share of the distance. The chains whose share
    is below one bit must be equal, so they serve as the join key; the longer
    chains prune candidates before all bits are compared.

    Buckets over ``bucket_bound`` are keyed again on everything but ``distance``
    of 16 four-bit segments. Such a bucket can't hold more than
    ``16 ** distance`` fingerprints, and no link is lost.
    """
    equal = max(length for length in range(segments + 1) if length * distance < segments)
    if equal < 1 or segments > BITS:
        raise ValueError("more segments than differing bits are needed")
    bounds = segment_bounds(segments)

    def part(shift: int, width: int):
        return F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))

    rings = []
    for start in range(segments):
        key = F.lit(0).cast("long")
        for k in range(equal):
            shift, width = bounds[(start + k) % segments]
            key = F.shiftleft(key, width).bitwiseOR(part(shift, width))
        rings.append(F.struct(F.lit(start).alias("ring"), key.alias("key")))
    keyed = written(prints.select("fp", F.explode(F.array(*rings)).alias("at")).select("at.ring", "at.key", "fp"), "ring-keys")
    large = keyed.groupBy("ring", "key").count().where(F.col("count") > bucket_bound).select("ring", "key")
    plain = near_links(keyed.join(large, ["ring", "key"], "left_anti"), ring_masks(segments, distance))

    nibbles = [15 << (4 * k) for k in range(16)]
    masks = [~sum(out) & ((1 << BITS) - 1) for out in combinations(nibbles, min(distance, 16))]
    signed = [m - (1 << BITS) if m >> 63 else m for m in masks]
    finer = F.explode(F.array(*(F.struct(F.lit(n).alias("ring"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(signed))))
    dense = keyed.join(large, ["ring", "key"], "left_semi").select("fp").distinct()
    everywhere = [[((1 << BITS) - 1, distance)]] * len(masks)
    return plain.unionByName(near_links(dense.select("fp", finer.alias("at")).select("at.ring", "at.key", "fp"), everywhere))


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2, seed: int = 42
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    A-Z are lower-cased, words are split at ASCII white space, and shingles of
    ``shingle`` words (the whole sequence if shorter) set the fingerprint. Texts
    without a word, nulls included, have fingerprint zero. ``component_id`` is
    the smallest id reachable over fingerprints at most ``distance`` bits apart.

    Copies share a fingerprint, so only distinct fingerprints are compared.
    """
    rows = written(fingerprints(id_and_text(docs, id_col, text_col), shingle, seed), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(similar_fingerprints(nodes.select("fp"), distance)).withColumnRenamed("node", "fp")
    named = groups.join(nodes, "fp")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(lowest, "component").select("fp", "component_id")
    ids = written(nodes.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return rows.join(ids, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents, on three-word shingles and at most two differing bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))

"""Line duplicates with at most one changed word, found by joining lines on what is left when a word is deleted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import MIX, id_and_text, packed_texts, raw_texts, small_batches, unpacked, word_hashes
from tidepool.session import read_table, written

#: Shorter lines must be equal: one edit in five words leaves them 0.8 alike.
LEAST_WORDS = 5


def powers(count: int) -> np.ndarray:
    """Powers of an odd number, one per position in a line."""
    steps = np.full(count, MIX, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def finished(values: np.ndarray) -> np.ndarray:
    """Sums with their bits mixed, as signed numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


INVERSE = np.uint64(pow(int(MIX), -1, 1 << 64))


def line_keys(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of many lines at once, whose word hashes lie in a row: of whole lines, and of their halves with their line's index.

    Lines one edit apart share a half: the edit leaves at least half of the
    other words in front of it or behind it. The half is measured for the longer
    line, so a line has keys for its own length and for one word more.
    """
    starts = np.cumsum(sizes) - sizes
    power = powers(int(sizes.max(initial=0)) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[np.arange(len(hashes)) - np.repeat(starts, sizes)], out=sums[1:])
    ends = starts + sizes
    back = np.full(len(power), INVERSE, np.uint64)
    back[:1] = 1
    back = np.cumprod(back)
    halves, owners = [], []
    for longer in (0, 1):
        half = (sizes + longer) // 2
        long_enough = np.flatnonzero((sizes >= LEAST_WORDS) & (half > sizes // 2 if longer else sizes > 0))
        at, size = starts[long_enough], half[long_enough]
        tail = ends[long_enough] - size
        head_key = finished(sums[at + size] - sums[at])
        tail_key = finished((sums[ends[long_enough]] - sums[tail]) * back[tail - at])
        halves += [head_key ^ (size << 1), tail_key ^ (size << 1 | 1)]
        owners += [long_enough, long_enough]
    return finished(sums[ends] - sums[starts]), np.concatenate(halves), np.concatenate(owners)


def deletion_keys(hashes: np.ndarray) -> np.ndarray:
    """The hash of a line without its i-th word, for each i."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes)), out=sums[1:])
    return finished(sums[:-1] + (sums[-1] - sums[1:]) * INVERSE)


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word changed, added or removed turns one line into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def line_place():
    """A line's place in the corpus as one number: document id, then the text's tag for rows that share an id, then the line."""
    step = F.lit(1 << 31).cast("decimal(11,0)")
    return (F.col("doc_id").cast("decimal(38,0)") * step + F.col("tag")) * step + F.col("line")


def line_placed(column: str) -> list:
    """``doc_id``, ``tag`` and ``line`` from the number that ``line_place`` made."""
    step, whole = F.lit(1 << 31).cast("decimal(11,0)"), F.col(column).cast("decimal(38,0)")
    text = ((whole - F.pmod(whole, step)) / step).cast("decimal(38,0)")
    tag = F.pmod(text, step)
    return [((text - tag) / step).cast("long").alias("doc_id"), tag.cast("long").alias("tag"), F.pmod(whole, step).cast("int").alias("line")]


def line_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, line, key, halves`` of every line that has a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, sizes, numbers, owners = [], [], [], []
            for row, text in enumerate(raw_texts(batch)):
                for number, content in enumerate(text.split(b"\n")):
                    if found := content.split():
                        words += found
                        sizes.append(len(found))
                        numbers.append(number)
                        owners.append(row)
            keys, halves, lines = line_keys(word_hashes(words), np.array(sizes, np.int64))
            order = np.argsort(lines, kind="stable")
            borders = np.searchsorted(lines[order], np.arange(len(keys) + 1)).astype(np.int32)
            row = pa.array(owners, pa.int64())
            columns = [
                batch.column("doc_id").take(row), batch.column("tag").take(row), pa.array(numbers, pa.int32()), pa.array(keys),
                pa.ListArray.from_arrays(pa.array(borders), pa.array(halves[order])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "line", "key", "halves"])

    return docs.mapInArrow(split, "doc_id long, tag long, line int, key long, halves array<long>")


def line_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, at, content`` of the lines ``wanted(doc_id, tag, line, key, at)``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "z", 1 << 20):
            rows = []
            for packed, picks in zip(batch.column("z").to_pylist(), batch.column("picks").to_pylist(), strict=True):
                lines = unpacked(packed).split(b"\n")
                rows += [(p["key"], p["at"], lines[p["line"]]) for p in picks if p["line"] < len(lines)]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            types = (pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["key", "at", "content"])

    picks = wanted.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("line", "key", F.col("at").cast("string").alias("at"))).alias("picks"))
    found = texts.join(picks, ["doc_id", "tag"]).select("z", "picks").mapInArrow(pick, "key long, at string, content binary")
    return found.select("key", F.col("at").cast("decimal(38,0)").alias("at"), "content")


def deletion_variants(lines: DataFrame) -> DataFrame:
    """``rest, gap, key, at``: each line without its word ``gap``."""

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "content", 1 << 20):
            rests = [deletion_keys(word_hashes(content.split())) for content in batch.column("content").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(rests)), [len(r) for r in rests]))
            gaps = np.concatenate([np.arange(len(r), dtype=np.int32) for r in rests])
            columns = [pa.array(np.concatenate(rests)), pa.array(gaps), batch.column("key").take(row), batch.column("at").take(row)]
            yield pa.RecordBatch.from_arrays(columns, ["rest", "gap", "key", "at"])

    return lines.mapInArrow(delete, "rest long, gap int, key long, at decimal(38,0)")


def near_lines(lines: DataFrame) -> DataFrame:
    """Keys of ``lines(key, at, content)`` that lie within one edit of an earlier line.

    Lines without the same word at the same place differ in that word alone.
    A line that equals another without one of its words is that line shortened.
    Each line is held against the earliest of its partners of either kind, so a
    group of like lines costs a row per member and not one per pair.
    """
    variants = written(deletion_variants(lines), "deletions")
    first = variants.groupBy("rest", "gap").agg(F.min("at").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    changed = variants.join(first, ["rest", "gap"]).where("other < at").select("key", "other")
    whole = lines.select(F.col("key").alias("rest"), F.col("at").alias("short_at"))
    pairs = variants.join(whole, "rest").select("key", "at", "rest", "short_at")
    longer = pairs.where("short_at < at").select("key", F.col("short_at").alias("other"))
    shorter = pairs.where("at < short_at").select(F.col("rest").alias("key"), F.col("at").alias("other"))
    claims = changed.unionByName(longer).unionByName(shorter).groupBy("key").agg(F.min("other").alias("other"))
    others = lines.select(F.col("at").alias("other"), F.col("content").alias("earlier"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("content").to_pylist(), batch.column("earlier").to_pylist(), strict=True)
            yield batch.select(["key"]).filter(pa.array([within_one_edit(a.split(), b.split()) for a, b in pairs], pa.bool_()))

    both = claims.join(lines.select("key", "content"), "key").join(others, "other")
    return both.select("key", "content", "earlier").mapInArrow(verify, "key long")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_removed, text`` without the lines that came before.

    A line goes when an equal line, or one with a single word changed, added or
    removed, stands earlier: in a document with a smaller id, or further up.
    Lines are judged on the input, split at white space, and lines of fewer than
    five words must be equal. Lines without a word stay. Rows that share an id
    count as one after the other, in a fixed order of their texts. A null text
    counts as empty. Rows without an id are left out.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), 33))
    firsts = written(
        line_rows(rows).withColumn("at", line_place()).groupBy("key").agg(F.min("at").alias("at"), F.first("halves").alias("halves")), "first-lines"
    )
    halves = firsts.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    suspects = firsts.join(halves.join(shared, "half").select("key").distinct(), "key", "left_semi")
    texts = packed_texts(rows, "tag")
    wanted = suspects.select("key", "at", *line_placed("at"))
    near = near_lines(written(line_texts(wanted, texts), "suspect-lines"))
    stay = firsts.join(near, "key", "left_anti").select(*line_placed("at"))
    stay = stay.groupBy("doc_id", "tag").agg(F.collect_list("line").alias("stay"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "z", 1 << 20):
            counts, removed, kept = [], [], []
            for packed, copy, stay in zip(*(batch.column(c).to_pylist() for c in ("z", "copy", "stay")), strict=True):
                content, chosen = unpacked(packed).split(b"\n"), set(stay or ()) if copy == 1 else set()
                left = [line for k, line in enumerate(content) if k in chosen or not line.strip()]
                counts.append(len(content))
                removed.append(len(content) - len(left))
                kept.append(b"\n".join(left).decode("utf-8", "replace"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_removed", "text"])

    same = Window.partitionBy("doc_id", "tag").orderBy("doc_id", "tag")
    joined = texts.withColumn("copy", F.row_number().over(same)).join(stay, ["doc_id", "tag"], "left").select("doc_id", "z", "copy", "stay")
    return joined.mapInArrow(cut, "doc_id long, n_lines long, n_removed long, text string")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))

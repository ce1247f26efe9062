"""What each of five quality filters removes in every order of them, and which of its removals others would have made."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import raw_texts, small_batches
from tidepool.session import read_table, written

#: Few words, few different words, many capitals, signs of markup or code, a text that an earlier document has.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that go on with a character begun before.
CONTINUED = bytes(range(0x80, 0xC0))
#: Counters in the sketch of repeated texts: so many for each document, between these bounds.
COUNTERS, FEWEST_COUNTERS, MOST_COUNTERS = 16, 1 << 16, 1 << 29


def failed_alone(text: bytes) -> str:
    """Letters of the filters that a UTF-8 text fails by itself."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * characters,
        SIGNS.search(text) is not None,
    )
    return "".join(letter for letter, failed in zip(FILTERS, fails, strict=False) if failed)


def text_hashes(texts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each whole text, as signed integers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)).view(np.int64)


class RepeatSketch:
    """A counting Bloom filter over text hashes, reduced to one bit per counter: whether it was met twice."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """False where a text certainly occurs once."""
        counters, found = self.bits.size * 8, np.ones(len(hashes), bool)
        for shift in (0, 32):
            at = (hashes.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & (counters - 1)
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


def repeat_sketch(hashes: DataFrame) -> RepeatSketch:
    """The sketch of ``hashes(hash)``. Every task counts its own rows, and the counts are summed.

    Two counters stand for each text. The sketch grows with the table up to 64
    MB; beyond that more single texts look like repeats, which costs time only.
    """
    rows = hashes.count()
    counters = min(max(FEWEST_COUNTERS, 1 << (COUNTERS * rows - 1).bit_length()), MOST_COUNTERS) if rows else FEWEST_COUNTERS
    places = [F.shiftrightunsigned("hash", shift).bitwiseAND(counters - 1) + 1 for shift in (0, 32)]
    twice = hashes.select(F.explode(F.array(*places)).alias("counter")).groupBy("counter").count().where("count > 1")
    blocks = twice.groupBy(F.bitmap_bucket_number("counter").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits")
    )
    bits = np.zeros(counters // 8, np.uint8)
    for block in blocks.toLocalIterator():
        start = (block["block"] - 1) * len(block["bits"])
        bits[start : start + len(block["bits"])] = np.frombuffer(block["bits"], np.uint8)[: len(bits) - start]
    return RepeatSketch(bits)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, part, failed``, the letters of all filters it fails.

    A document fails the last filter if one with a smaller id has the same whole
    text. A sketch of all texts clears those that occur once, so only the others
    move between tasks, where each distinct text finds its smallest id. A null
    text counts as empty, a null part as an empty string. Rows without an id
    neither repeat others nor are repeated; of rows that share an id none
    repeats the other.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = raw_texts(batch)
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(text_hashes(texts)), pa.array([failed_alone(t) for t in texts])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "hash", "alone"])

    judged = written(rows.mapInArrow(judge, "doc_id long, part string, hash long, alone string"), "judged-texts")
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(judged.where("doc_id is not null").select("hash")))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = raw_texts(batch)
            hashes = text_hashes(texts)
            at = np.flatnonzero(sketch.value.may_repeat(hashes))
            columns = [batch.column("doc_id").take(pa.array(at)), pa.array(hashes[at]), pa.array([texts[k] for k in at], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "text"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("suspect", pa.array(sketch.value.may_repeat(batch.column("hash").to_numpy())))

    texts = rows.where("doc_id is not null").select("doc_id", "text").mapInArrow(suspects, "doc_id long, hash long, text binary")
    firsts = written(texts.groupBy("text", "hash").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "hash"), "first-texts")
    flagged = judged.mapInArrow(marked, "doc_id long, part string, hash long, alone string, suspect boolean")
    joined = flagged.join(firsts.distinct().withColumn("first", F.lit(True)), ["doc_id", "hash"], "left")
    repeats = F.col("suspect") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return joined.select("doc_id", "part", F.concat("alone", F.when(repeats, FILTERS[-1]).otherwise("")).alias("failed"))


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Each filter's effect at each step of all orders, from ``failures(doc_id, part, failed)`` and ``labels(doc_id, quality, toxic)``.

    Documents are first counted by part and set of failed filters; every figure
    is a sum of those counts. A document with several labels counts as good or
    toxic if any says so.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = (
        counts.withColumn("filter_order", F.explode(F.split(F.lit(" ".join(ORDERS)), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') <> failed"))
        .withColumn("fails", F.contains("failed", "own"))
    )
    removed = F.col("fails") & ~F.col("gone")

    def total(column, condition):
        return F.sum(F.when(condition, column).otherwise(F.lit(0))).cast("long")

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = (F.col("n") * len(ORDERS) / F.length("failed")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(F.col("n"), removed).alias("removed"),
        total(F.col("n"), F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("n"), F.col("failed") == F.col("own")).alias("unique_fails"),
        total(F.col("good"), removed).alias("good_lost"),
        total(F.col("toxic"), removed).alias("toxic_lost"),
        total(share, F.col("fails")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_orders(failed_filters(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))


DOCUMENT_FILTER_AUDIT_SQL = """
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (
    SELECT *, regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts
),
failures AS (
    SELECT doc_id, part,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > first_id THEN 'E' ELSE '' END AS failed
    FROM words
),
counts AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (WHERE quality = 1) AS good, count(*) FILTER (WHERE toxic = 1) AS toxic
    FROM failures LEFT JOIN labels USING (doc_id) GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a JOIN letters b ON b.l <> a.l JOIN letters c ON c.l NOT IN (a.l, b.l)
    JOIN letters d ON d.l NOT IN (a.l, b.l, c.l) JOIN letters e ON e.l NOT IN (a.l, b.l, c.l, d.l)
),
steps AS (
    SELECT part, failed, n, good, toxic, filter_order, step, substring(filter_order, step, 1) AS own,
           translate(failed, substring(filter_order, 1, step - 1), '') <> failed AS gone
    FROM counts, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
),
judged AS (SELECT *, contains(failed, own) AS fails FROM steps),
each_step AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (WHERE NOT fails AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (WHERE fails AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (WHERE failed = own), 0) AS unique_fails,
           coalesce(sum(good) FILTER (WHERE fails AND NOT gone), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (WHERE fails AND NOT gone), 0) AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM each_step
"""

"""From raw documents to training text: each stage works on all that the one before it kept.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/pieces")
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontaminate import without_passages
from tidepool.llm.exact_dedup import exact_duplicates
from tidepool.llm.language import with_known_language
from tidepool.llm.pieces import encode_pieces
from tidepool.llm.simhash import simhash_groups
from tidepool.session import read_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or without a likely language."""
    return with_known_language(docs)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, since ids may repeat, and the name of that column.

    The number is a row's place in its file, counted from a start that the
    file's path gives, so every read finds the same one. Two files' numbers can
    only meet by a chance of about one in a thousand among 100,000 large files.
    Rows that don't come straight from files are stored first.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    try:
        file = docs.metadataColumn("_metadata")
        start = F.shiftrightunsigned(F.xxhash64(file["file_path"]), 2)
        return docs.withColumn(name, start + file["row_index"]), name
    except AnalysisException:
        return numbered(written(docs, "documents"))


def first_of_groups(rows: DataFrame, row: str, groups: DataFrame) -> DataFrame:
    """Of the rows in each of ``groups(row, group)`` keep the one with the smallest id, and of equal ids the first; rows without an id stay.

    Whole documents move once, whatever the number of rows that stay: their
    numbers alone are held in memory, and nothing is sorted.
    """
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("id"))
    firsts = groups.join(ids, "row").groupBy("group").agg(F.min(F.struct("id", "row")).alias("first"))
    kept = written(firsts.select("first.row").unionByName(ids.where("id is null").select("row")), "kept-rows")
    return rows.join(kept.withColumnRenamed("row", row).hint("shuffle_hash"), row, "left_semi").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal text keep the one with the smallest id; documents without an id stay."""
    rows, row = numbered(docs)
    groups = exact_duplicates(rows.where(F.col("doc_id").cast("long").isNotNull()), row)
    return first_of_groups(rows, row, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group linked by SimHash keep the document with the smallest id; documents without an id stay."""
    rows, row = numbered(docs)
    groups = simhash_groups(rows.where(F.col("doc_id").cast("long").isNotNull()), row)
    return first_of_groups(rows, row, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of the documents that are left."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to shared storage and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

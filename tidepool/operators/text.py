"""Text operators over a table of documents or names: word counts, wrapping, chunking.

Each document is processed by built-in array and regex expressions inside one
row, and word statistics are aggregations that combine map-side, so frequent
words do not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import capitalize_words, chunk_distinct, words, wrap_lines


def term_first_seen_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct word: occurrences and the first (document, 1-based position) seen.

    Words are exact: case, Unicode form and punctuation all distinguish them.
    The number of rows is the number of distinct words.

    Document and position are put together in one 38-digit number, whose minimum
    is the first place. Each task sums up its own words first, so one shuffle
    carries a row per distinct word and task.
    """
    span = F.lit(1 << 31).cast("decimal(11,0)")
    exploded = docs.select(F.col(id_col).cast("bigint").alias("__id"), F.posexplode(words(text_col)).alias("pos", "word"))
    place = (F.col("__id").cast("decimal(20,0)") * span + F.col("pos")).cast("decimal(38,0)")
    agg = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.min(place).alias("__place"))
    position = F.pmod("__place", span)
    return agg.select("word", "count", ((F.col("__place") - position) / span).cast(docs.schema[id_col].dataType).alias("first_doc_id"),
                      (position + 1).cast("int").alias("first_position"))


def wrap_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 80) -> DataFrame:
    """Greedy word wrap of each document; one row per line, numbered from 1."""
    return docs.select(id_col, F.posexplode(wrap_lines(text_col, width)).alias("pos", "line")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def chunk_distinct_rows(df: DataFrame, keys: Sequence[str], text_col: str, k: int = 3) -> DataFrame:
    """Cut text into chunks of k code points, each with its first occurrences only; one row per chunk."""
    return df.select(*keys, F.posexplode(chunk_distinct(text_col, k)).alias("pos", "chunk")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("chunk_no"), "chunk"
    )


def capitalize_column(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a capitalized copy of a name column (see :func:`capitalize_words`)."""
    return df.withColumn(name, capitalize_words(column))

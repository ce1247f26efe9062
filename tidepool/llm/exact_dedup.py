"""Exact duplicates by sorting: equal texts end up next to each other and neighbours are compared in full."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import id_and_text
from tidepool.session import read_table, written

RUN_SCHEMA = "doc_id long, keep_id long, group_size long, text_sha256 string, edge_text binary"
ARROW_RUNS = pa.schema(
    [("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string()),
     ("edge_text", pa.binary())]
)


def _run_rows(runs: list[tuple[np.ndarray, bytes, bool]]) -> pa.RecordBatch:
    """Rows of closed runs of equal texts; a run at a partition's edge carries its text once, for stitching."""
    sizes = np.array([len(ids) for ids, _, _ in runs])
    of_row = np.repeat(np.arange(len(runs)), sizes)
    edge_text = pa.array([text if edge else None for _, text, edge in runs], pa.binary())
    heads = np.diff(of_row, prepend=-1) > 0
    columns = [
        pa.array(np.concatenate([ids for ids, _, _ in runs])),
        pa.array(np.array([ids[0] for ids, _, _ in runs])[of_row]),
        pa.array(sizes[of_row]),
        pa.array([hashlib.sha256(text).hexdigest() for _, text, _ in runs]).take(pa.array(of_row)),
        edge_text.take(pa.array(of_row, mask=~heads)),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=ARROW_RUNS)


def neighbour_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk a sorted partition and emit each run of equal texts; of the open run only the ids and one text are held."""
    ids_of_run: list[np.ndarray] = []
    text_of_run: bytes | None = None
    edge = True
    for batch in batches:
        texts, ids = batch.column("norm").cast(pa.binary()), batch.column("doc_id").to_numpy()
        if not len(ids):
            continue
        same = pc.equal(texts.slice(1), texts.slice(0, len(ids) - 1)).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(~same) + 1).tolist()]
        closed = []
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            text = texts[start].as_py()
            if start or text != text_of_run:
                if text_of_run is not None:
                    closed.append((np.concatenate(ids_of_run), text_of_run, edge))
                    edge = False
                ids_of_run, text_of_run = [], text
            ids_of_run.append(ids[start:end])
        if closed:
            yield _run_rows(closed)
    if text_of_run is not None:
        yield _run_rows([(np.concatenate(ids_of_run), text_of_run, True)])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of ASCII white space became
    one space; a null text counts as empty. The smallest id of a group stays.

    Sampled splitters over (first bytes, content hash, id) deal the texts to
    sorted partitions, so a group of any size spreads over as many tasks as it
    needs. Runs cut by a partition's border, two at most per partition, are
    put together again by their full text.
    """
    norm = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keys = ["head", "content", "doc_id"]
    rows = (
        id_and_text(docs, id_col, text_col)
        .select("doc_id", norm.alias("norm"))
        .select("doc_id", "norm", F.substring("norm", 1, 16).alias("head"), F.xxhash64("norm").alias("content"))
        .repartitionByRange(*keys)
        .sortWithinPartitions("head", "content", "norm", "doc_id")
        .select("doc_id", "norm")
    )
    runs = written(rows.mapInArrow(neighbour_runs, RUN_SCHEMA), "equal-runs")
    cut = (
        runs.where("edge_text is not null")
        .groupBy("edge_text")
        .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("total"), F.first("text_sha256").alias("text_sha256"))
        .select("text_sha256", "first_id", "total")
    )
    keep_id = F.coalesce("first_id", "keep_id")
    return runs.join(F.broadcast(cut), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_COPIES_SQL = """
WITH n AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(norm) AS text_sha256
FROM n WINDOW g AS (PARTITION BY norm)
"""

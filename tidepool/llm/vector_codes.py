"""Product quantisation of vectors: each part is replaced by its nearest codebook entry, found with fixed pivots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, written

#: Components are compared as whole numbers of this fraction.
SCALE = 1024
#: Vectors with a component beyond this are left out, since their squared distances don't fit into 64 bits.
LARGEST = 32768.0
PARTS, ENTRIES, ROUNDS, PIVOTS = 4, 256, 4, 8
#: Vectors compared at a time, and the places in an entry order at which vectors that can't improve are dropped.
ROWS, PRUNED_AT = 1024, (0, 4, 16, 48, 112)


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as integers, cut into equal parts: part, vector, place in the part."""
    whole = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two small tables."""
    return np.sqrt(((left[:, None, :] - right[None, :, :]) ** 2).sum(axis=2).astype(np.float64))


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of ``entries``, each the one farthest from those chosen before."""
    chosen, gap = [0], np.full(len(entries), np.inf)
    while len(chosen) < min(count, len(entries)):
        gap = np.minimum(gap, distances(entries, entries[chosen[-1:]])[:, 0])
        chosen.append(int(gap.argmax()))
    return entries[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each vector's nearest entry; the lower index wins ties.

    By the triangle inequality, a vector and an entry are at least as far apart
    as their distances to any pivot differ. Entries are looked at in the order
    of that bound, until it exceeds the best exact distance found.
    """
    of_entries = distances(entries, pivots).astype(np.float32)
    bound = np.zeros((len(vectors), len(entries)), np.float32)
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - of_entries[None, :, k]), out=bound)
    bound -= 1e-6 * (1 + max(to_pivots.max(initial=0), of_entries.max(initial=0)))  # what rounding may add
    order = np.argsort(bound, axis=1, kind="stable")
    found, best = np.full(len(vectors), len(entries)), np.full(len(vectors), np.iinfo(np.int64).max)
    open_rows = np.arange(len(vectors))
    for start, stop in pairwise([*(k for k in PRUNED_AT if k < len(entries)), len(entries)]):
        lowest = bound[open_rows, order[open_rows, start]].astype(np.float64)
        open_rows = open_rows[(lowest <= 0) | (lowest**2 <= best[open_rows])]
        tried = order[open_rows, start:stop]
        exact = ((entries[tried] - vectors[open_rows, None, :]) ** 2).sum(axis=2)
        least = exact.min(axis=1)
        index = np.where(exact == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[open_rows]) | ((least == best[open_rows]) & (index < found[open_rows]))
        found[open_rows[better]], best[open_rows[better]] = index[better], least[better]
    return found, best


def nearest_of_batches(
    batches: Iterator[pa.RecordBatch], codebook: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of stored rows with their parts, and for each part the nearest entry and its squared distance."""
    parts, count, width = codebook.shape[0], pivots.shape[1], codebook.shape[2]
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            rows = batch.slice(first, ROWS)
            whole = np.frombuffer(b"".join(rows.column("whole").to_pylist()), "<i4").astype(np.int64)
            vectors = whole.reshape(rows.num_rows, parts, width).transpose(1, 0, 2)
            known = np.frombuffer(b"".join(rows.column("to_pivots").to_pylist()), "<f4").reshape(rows.num_rows, parts, count)
            found = [nearest(vectors[k], known[:, k], codebook[k], pivots[k]) for k in range(parts)]
            yield rows, vectors, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def moved_codebook(rows: DataFrame, codebook: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without parts stay."""
    parts, entries, width = codebook.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, vectors, found, _ in nearest_of_batches(batches, codebook, pivots):
            at = (found + np.arange(parts)[:, None] * entries).ravel()
            np.add.at(totals, at, vectors.reshape(-1, width))
            counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        slots = (used[:, None] * width + np.arange(width)).ravel()
        columns = [slots, totals[used].ravel(), np.repeat(counts[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "total", "n"])

    sums = rows.select("whole", "to_pivots").mapInArrow(add_up, "slot long, total long, n long").groupBy("slot")
    found = sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    moved = codebook.copy().ravel()
    moved[found["slot"]] = found["total"] // found["n"]
    return moved.reshape(codebook.shape)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """One row per vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` holds two hexadecimal digits for each of ``parts`` equal parts, the
    index of the nearest codebook entry. A codebook begins as the parts of the
    vectors with the smallest ids (at most 256) and is improved in ``rounds``
    rounds over all vectors. ``error`` is the squared distance in units of
    1/1024, ``label_error`` its sum over all vectors with the same label, nulls
    together. The checksum is that of the entries written as decimal numbers.

    Left out are null vectors, those with a null, non-finite or huge component
    (beyond 32,768), and those of another length than the vector with the
    smallest id, which must be a multiple of ``parts``. Rows that share an id
    are coded one by one; rows without an id come last where ids decide.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    ).where(F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = rows.orderBy(*order).select(F.size("vector").alias("size")).first()
    if first is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    if first["size"] % parts or not first["size"]:
        raise ValueError(f"vectors of {first['size']} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == first["size"])
    starts = rows.orderBy(*order).limit(entries).collect()
    codebook = whole_parts(np.array([r.vector for r in starts]), parts)
    pivots = np.array([far_apart(part, PIVOTS) for part in codebook])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = whole_parts(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1), parts)
                known = np.stack([distances(whole[k], pivots[k]) for k in range(parts)], axis=1).astype("<f4")
                packed = whole.transpose(1, 0, 2).reshape(batch.num_rows, -1).astype("<i4")
                stored = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (packed, known)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *stored], ["vec_id", "label", "whole", "to_pivots"])

    label = rows.schema["label"].dataType.simpleString()
    measured = written(rows.select("vec_id", "label", "vector").mapInArrow(
        measure, f"vec_id long, label {label}, whole binary, to_pivots binary"), "vector-parts")
    for _ in range(rounds):
        codebook = moved_codebook(measured, codebook, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, _, found, errors in nearest_of_batches(batches, codebook, pivots):
            codes = [row.tobytes().hex() for row in found.T.astype(np.uint8)]
            columns = [kept.column("vec_id"), kept.column("label"), pa.array(codes), pa.array(errors.sum(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    coded = written(measured.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebook.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, and how much each label loses by them."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))

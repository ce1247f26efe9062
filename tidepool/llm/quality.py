"""Text quality: a linear support vector machine on n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import (
    id_and_text, is_held_out, learning_rows, ngram_ids, packed_texts, sample_per_class, small_batches, unpacked,
)
from tidepool.session import read_table, written

#: A word that repeats the one before it is written as this mark, so that repetition shows in short n-grams.
REPEAT = "\x01"
REPEATED = re.compile(r"(?<!\S)(\S+)(?:\s+\1(?!\S))+")


@dataclass
class QualityModel:
    """Weight per n-gram, with the line that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    orders: tuple[int, ...]
    bits: int

    def score(self, text: str | None) -> float:
        """Probability that a text is of good quality."""
        margin = self.weights[indicators(text, self.orders, self.bits)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def indicators(text: str | None, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """Ids of the n-grams that occur in a whole text."""
    marked = REPEATED.sub(lambda m: f"{m[1]} {REPEAT}", text or "")
    present = np.zeros(1 << bits, bool)
    present[ngram_ids(marked, orders, bits)] = True
    return np.flatnonzero(present)


def unpacked_texts(batch: pa.RecordBatch) -> list[str]:
    """The texts of a batch's compressed column ``z``."""
    return [unpacked(z).decode("utf-8", "replace") for z in batch.column("z").to_pylist()]


def class_counts(rows: DataFrame, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """``counts[label, id]``: texts of each class that contain the n-gram, over all labelled rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << bits), np.int64)
        for batch in small_batches(batches, "z", 1 << 20):
            for text, label in zip(unpacked_texts(batch), batch.column("label").to_pylist(), strict=True):
                seen[label, indicators(text, orders, bits)] += 1
        label, ids = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(ids), pa.array(seen[label, ids])], ["label", "id", "n"])

    sums = rows.select("z", "label").mapInArrow(count, "label long, id long, n long").groupBy("label", "id").agg(F.sum("n").alias("n"))
    table = np.zeros((2, 1 << bits))
    found = sums.toPandas()
    table[found.label, found.id] = found.n
    return table


def dual_descent(
    examples: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: np.ndarray, features: int, epochs: int = 20
) -> np.ndarray:
    """Fit a linear hinge-loss model by coordinate descent on its dual; the last weight belongs to a constant feature."""
    weights, dual = np.zeros(features + 1), np.zeros(len(examples))
    sizes = np.array([values @ values + 1 for _, values in examples])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for k in order.permutation(len(examples)):
            ids, values = examples[k]
            slope = signs[k] * (values @ weights[ids] + weights[-1]) - 1
            new = min(max(dual[k] - slope / sizes[k], 0), cost[k])
            step = (new - dual[k]) * signs[k]
            if step:
                weights[ids] += step * values
                weights[-1] += step
                moved = max(moved, abs(step) * sizes[k])
                dual[k] = new
        if moved < 1e-3:
            break
    return weights


def probability_line(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back margins, by damped Newton steps."""
    at, inputs = np.array([1.0, 0.0]), np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -50, 50)))
        gradient = inputs.T @ (weight * (chance - target)) + 1e-3 * at
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        at = at - step / max(1.0, np.abs(step).max())
    return float(max(at[0], 1e-3)), float(at[1])


def train_quality_model(rows: DataFrame, per_class: int = 1500, orders: tuple[int, ...] = (1, 2, 3), bits: int = 16) -> QualityModel:
    """Train on ``rows(doc_id, z, label)``, ``z`` being the text from ``packed_texts``, with labels 0 and 1.

    The log-count ratios cover every labelled row. The linear model is fitted on
    the driver, on a sample of about ``per_class`` texts of each class, which
    reach it as sets of n-gram ids of bounded size.
    """
    counts = class_counts(rows, orders, bits) + 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "z", 1 << 20):
            ids = [indicators(text, orders, bits).astype(np.int32).tobytes() for text in unpacked_texts(batch)]
            kept = [batch.column(name) for name in ("doc_id", "label", "weight")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary())], ["doc_id", "label", "weight", "ids"])

    sample = sample_per_class(rows, "label", per_class).select("doc_id", "label", "weight", "z")
    found = sample.mapInArrow(present, "doc_id long, label int, weight double, ids binary").toPandas().sort_values("doc_id")
    good = found.label.to_numpy() == 1
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << bits, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))), orders, bits)
    examples = []
    for packed in found.ids:
        ids = np.frombuffer(packed, np.int32)
        examples.append((ids, ratio[ids]))
    tuned = np.arange(len(examples)) % 4 == 3
    fit, signs = np.flatnonzero(~tuned), np.where(good, 1.0, -1.0)
    weights = dual_descent([examples[k] for k in fit], signs[fit], np.full(len(fit), 1.0), 1 << bits)
    margins = np.array([examples[k][1] @ weights[examples[k][0]] + weights[-1] for k in np.flatnonzero(tuned)])
    slope, offset = probability_line(margins, good[tuned], found.weight.to_numpy()[tuned])
    return QualityModel((weights[:-1] * ratio).astype(np.float32), float(weights[-1]), slope, offset, orders, bits)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", cut: float = 0.7
) -> DataFrame:
    """One row per document: ``doc_id, held_out, score`` (0 to 1, higher is better) and ``predicted`` (1 from ``cut`` up).

    ``labels`` names good (1) and bad (0) documents by id; those that are held
    out or have another label are not learned from. A null text counts as
    empty and gets a score as well. Rows without an id are left out.
    """
    rows = id_and_text(docs, id_col, text_col)
    marks = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    # Labels grow with the documents, so both sides are shuffled: once, with the texts compressed.
    labelled = packed_texts(learning_rows(rows)).join(marks.hint("merge"), "doc_id")
    model = train_quality_model(written(labelled, "labelled-texts"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = [model.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

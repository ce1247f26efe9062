"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import id_and_text, is_held_out, learning_rows, ngram_ids, sample_per_class, small_batches
from tidepool.session import read_table

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Weights per (n-gram, language), with what turns a text into TF-IDF values and a score into a probability."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    orders: tuple[int, ...]
    bits: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language with its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        ids, values = tf_idf(text, self.idf, self.orders, self.bits)
        chance = softmax(values @ self.weights[ids] / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def tf_idf(text: str, idf: np.ndarray, orders: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit-length TF-IDF values of the n-grams of a whole text."""
    counts = np.bincount(ngram_ids(text.lower(), orders, bits), minlength=1 << bits)
    ids = np.flatnonzero(counts)
    values = (1 + np.log(counts[ids])) * idf[ids]
    return ids, (values / max(np.linalg.norm(values), 1e-12)).astype(np.float32)


def document_frequencies(docs: DataFrame, orders: tuple[int, ...], bits: int) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, over all of ``docs``, and the number of texts.

    Each task adds up its own texts, so at most ``2 ** bits`` sums per task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(1 << bits, np.int64), 0
        for batch in small_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                texts += 1
                present = np.zeros(1 << bits, bool)
                present[ngram_ids((text or "").lower(), orders, bits)] = True
                seen += present
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, -1)), pa.array(np.append(seen[ids], texts))], ["id", "n"])

    rows = docs.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << bits, np.int64)
    grams = rows[rows.id >= 0]
    table[grams.id.to_numpy()] = grams.n.to_numpy()
    return table, int(rows.n[rows.id < 0].sum())


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, features: int,
    epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
) -> np.ndarray:
    """Fit multinomial logistic regression by FTRL-Proximal steps with L1 and L2 penalties; most weights stay zero."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(ids: np.ndarray | slice) -> np.ndarray:
        lead = z[ids]
        step = (beta + np.sqrt(n[ids])) / alpha + l2
        return np.where(np.abs(lead) <= l1, 0.0, (np.sign(lead) * l1 - lead) / step)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            ids, values = examples[k]
            now = weights(ids)
            error = softmax(values @ now)
            error[labels[k]] -= 1
            slope = values[:, None] * error[None, :]
            squares = slope * slope
            z[ids] += slope - (np.sqrt(n[ids] + squares) - np.sqrt(n[ids])) / alpha * now
            n[ids] += squares
    return weights(slice(None)).astype(np.float32)


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back examples are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-9).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_language_model(
    docs: DataFrame, lang_col: str = "lang", per_language: int = 600, orders: tuple[int, ...] = (1, 2, 3), bits: int = 15
) -> LanguageModel:
    """Train on ``docs(doc_id, text, <lang_col>)``.

    Document frequencies cover every labelled text. The classifier itself is
    fitted on the driver, on a sample of about ``per_language`` texts of each
    language, which reach it as n-gram counts of bounded size.
    """
    labelled = docs.select("doc_id", "text", F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    seen, texts = document_frequencies(labelled, orders, bits)
    idf = np.log((1 + texts) / (1 + seen)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            pairs = [tf_idf(text, idf, orders, bits) for text in batch.column("text").to_pylist()]
            ids = pa.array([p[0].astype(np.int32).tobytes() for p in pairs], pa.binary())
            values = pa.array([p[1].tobytes() for p in pairs], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), ids, values], ["doc_id", "lang", "ids", "vals"])

    sample = sample_per_class(labelled, "lang", per_language).select("doc_id", "lang", "text")
    rows = sample.mapInArrow(vectors, "doc_id long, lang string, ids binary, vals binary").toPandas().sort_values("doc_id")
    languages = sorted(rows.lang.unique())
    labels = np.array([languages.index(x) for x in rows.lang], np.int64)
    examples = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(rows.ids, rows.vals, strict=True)]
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << bits, 0), np.float32), 1.0, orders, bits)
    tuned = np.arange(len(examples)) % 5 == 4
    fit = np.flatnonzero(~tuned)
    weights = follow_the_leader([examples[k] for k in fit], labels[fit], len(languages), 1 << bits)
    scores = np.array([examples[k][1] @ weights[examples[k][0]] for k in np.flatnonzero(tuned)]).reshape(-1, len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights, calibrated_temperature(scores, labels[tuned]), orders, bits)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each whole text; the score is the probability of the predicted language."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def learned_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the labelled documents that are not held out."""
    labelled = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")
    )
    return train_language_model(learning_rows(labelled.where("doc_id is not null")))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    The model learns from labelled documents that are not held out. A null
    text, or one without a letter, is ``und`` with score 0, and so is every
    text when no document is labelled. Rows without an id are left out.
    """
    predicted = predict_languages(id_and_text(docs, id_col, text_col), learned_model(docs, id_col, text_col, lang_col))
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs``, all columns kept, without the rows whose language can't be told.

    Those are texts that are ``und`` and texts whose best language is less likely than ``least``.
    """
    model = learned_model(docs)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= least for lang, score in found], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))

"""Repeated passages: phrases that recur are searched for in all documents, and only a passage's first occurrence stays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import (
    id_and_text, packed_texts, place, placed, raw_texts, small_batches, unpacked, window_hashes, word_hashes,
)
from tidepool.session import read_table, written

#: Words of the phrases that stand for a passage, and neighbouring ids whose documents share an automaton.
PHRASE = 8
SHARD_DOCS = 512
#: Bits of a text's digest that examples carry, to tell texts with one id apart.
TAG = 0x7FFF


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` neighbouring values."""
    reach = 1
    while reach * 2 <= size:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def chosen_phrases(hashes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the phrases that stand for a text's windows.

    Each window of ``window`` words is represented by its phrases with the
    smallest hash. The choice depends on the window's words alone, so equal
    windows choose alike wherever they stand.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = window_hashes(hashes, phrase)
    span = window - phrase + 1
    least = sliding(grams, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    starts = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), span, np.maximum) == grams)
    return starts, grams[starts]


def recurring_phrases(docs: DataFrame, window: int, phrase: int, shard_docs: int) -> DataFrame:
    """``shard, doc_id, tag, at``: in each shard one example of every phrase that occurs at two places or more, anywhere."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 16 << 20):
            ids, starts, grams = batch.column("doc_id").to_numpy(), [], []
            for text in raw_texts(batch):
                found = chosen_phrases(word_hashes(text.split()), window, phrase)
                starts.append(found[0])
                grams.append(found[1])
            counts = [len(s) for s in starts]
            doc, tag = np.repeat(ids, counts), np.repeat((batch.column("digest").to_numpy() & TAG).astype(np.int16), counts)
            gram, at = np.concatenate(grams).view(np.int64), np.concatenate(starts).astype(np.int32)
            order = np.lexsort((doc // shard_docs, gram))
            near = np.diff(gram[order], prepend=gram[order][:1] + 1) == 0
            near &= np.diff(doc[order] // shard_docs, prepend=-1) == 0
            # Two examples from a shard are enough to show that a phrase recurs.
            keep = order[~(near & np.concatenate([[False], near[:-1]]))]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (gram, doc, tag, at)], ["gram", "doc_id", "tag", "at"])

    rows = docs.mapInArrow(choose, "gram long, doc_id long, tag short, at int")
    places = F.count("*").over(Window.partitionBy("gram"))
    shard = F.floor(F.col("doc_id") / shard_docs).alias("shard")
    return rows.withColumn("n", places).where("n > 1").select(shard, "doc_id", "tag", "at")


def phrase_automaton(phrases: set[bytes]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that finds whole ``phrases`` of words joined by single spaces."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words in phrases:
        automaton.add_word(f" {words.decode('latin-1')} ")
    automaton.make_automaton()
    return automaton


def covered_windows(words: list[bytes], automaton: ahocorasick.Automaton, window: int, phrase: int) -> np.ndarray:
    """Starts of the windows of a text that hold one of the automaton's phrases."""
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.int64)
    borders = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends = np.fromiter((end for end, _ in automaton.iter(f" {b' '.join(words).decode('latin-1')} ")), np.int64)
    last = np.searchsorted(borders, ends)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, np.maximum(last - window + 1, 0), 1)
    np.add.at(steps, last - phrase + 2, -1)
    return np.flatnonzero(np.cumsum(steps)[:count])


def repeated_windows(texts: DataFrame, phrases: DataFrame, window: int, phrase: int, shard_docs: int) -> DataFrame:
    """Windows that may recur: ``words, doc_id, at`` for each, and one row per text with its ``digest``, ``base`` and all starts as ``runs``.

    Every shard of documents gets an automaton of the recurring phrases known to
    occur in it, so each document is read once however many phrases there are.
    Different texts with one id are numbered through in the order of their
    digests: ``at`` goes on where the text before ended, and ``base`` is a text's first word.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, packed, examples = None, {}, []

        def search() -> Iterator[pa.RecordBatch]:
            if not examples:
                return
            keys = sorted(packed)
            wanted, ends = defaultdict(list), defaultdict(int)
            for doc_id, tag, at in examples:
                wanted[doc_id, tag].append(at)
            # Texts are unpacked one at a time, since their words take many times the space.
            phrases = set()
            for doc_id, digest in keys:
                if places := wanted.get((doc_id, digest & TAG)):
                    words = unpacked(packed[doc_id, digest]).split()
                    phrases.update(b" ".join(words[at : at + phrase]) for at in places if at + phrase <= len(words))
            if not phrases:
                return
            automaton = phrase_automaton(phrases)
            for doc_id, digest in keys:
                words = unpacked(packed[doc_id, digest]).split()
                starts = covered_windows(words, automaton, window, phrase)
                base = ends[doc_id]
                ends[doc_id] += len(words)
                if len(starts):
                    hashes = window_hashes(word_hashes(words), window)[starts].view(np.int64)
                    edges = np.flatnonzero(np.diff(starts, prepend=-2, append=starts[-1] + 2) != 1)
                    runs = np.column_stack([starts[edges[:-1]], starts[edges[1:] - 1] + 1]).astype("<i4").tobytes()
                    rest = [None] * (len(starts) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), pa.array(np.full(len(starts), doc_id)), pa.array(starts + base, pa.int32()),
                         pa.array([digest, *rest], pa.int64()), pa.array([base, *rest], pa.int32()), pa.array([runs, *rest], pa.binary())],
                        ["words", "doc_id", "at", "digest", "base", "runs"],
                    )

        def merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for part in parts:
                held.append(part)
                rows += part.num_rows
                if rows >= 1 << 17:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, rows = [], 0
            if held:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("shard", "doc_id", "tag", "at", "digest", "z"))
            for here, doc_id, tag, at, digest, z in zip(*columns, strict=True):
                if here != shard:
                    yield from merged(search())
                    shard, packed, examples = here, {}, []
                if z is None:
                    examples.append((doc_id, tag, at))
                else:
                    packed[doc_id, digest] = z
        yield from merged(search())

    shard = F.floor(F.col("doc_id") / shard_docs).alias("shard")
    none = F.lit(None)
    rows = texts.select(shard, "doc_id", none.cast("short").alias("tag"), none.cast("int").alias("at"), "digest", "z").unionByName(
        phrases.select("shard", "doc_id", "tag", "at", none.cast("long").alias("digest"), none.cast("binary").alias("z"))
    )
    grouped = rows.repartition("shard").sortWithinPartitions("shard")
    return grouped.mapInArrow(locate, "words long, doc_id long, at int, digest long, base int, runs binary")


def covered_words(count: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of ``starts``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:count]) > 0


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, phrase: int = PHRASE, shard_docs: int = SHARD_DOCS
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, the remaining words joined by one space.

    Words are split at ASCII white space. A word goes when it lies in a run of
    ``window`` words that also starts earlier, in a document with a smaller id
    or further up in its own. Rows that share an id count as one after the
    other, in a fixed order of their texts. Runs are judged on the input. Texts
    shorter than the window stay whole; a null text has no words. Rows without
    an id are left out.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    texts = packed_texts(rows, "digest")
    phrases = written(recurring_phrases(rows, window, phrase, shard_docs), "phrases")
    windows = written(repeated_windows(texts, phrases, window, phrase, shard_docs), "windows")
    firsts = windows.select("words", place("at").alias("place")).groupBy("words").agg(F.min("place").alias("place"))
    stay = firsts.select(*placed("place", "at")).groupBy("doc_id").agg(F.collect_list("at").alias("firsts"))
    runs = windows.where("runs is not null").select("doc_id", "digest", "base", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "z", 1 << 20):
            counts, removed, kept = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("z", "copy", "base", "runs", "firsts"))
            for z, copy, base, runs, firsts in zip(*columns, strict=True):
                words = unpacked(z).split()
                repeated = np.zeros(len(words) + 1, bool)
                for start, end in np.frombuffer(runs or b"", "<i4").reshape(-1, 2):
                    repeated[start:end] = True
                own = np.array(firsts or [], np.int64) - (base or 0)
                repeated[own[(own >= 0) & (own < len(words))]] = False
                gone = covered_words(len(words), np.flatnonzero(repeated), window)
                if copy > 1 and len(words) >= window:
                    gone[:] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                left = words if not removed[-1] else [words[k] for k in np.flatnonzero(~gone)]
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    same = Window.partitionBy("doc_id", "digest").orderBy("doc_id", "digest")
    found = runs.join(stay, "doc_id", "left")
    joined = texts.withColumn("copy", F.row_number().over(same)).join(found, ["doc_id", "digest"], "left").select(
        "doc_id", "z", "copy", "base", "runs", "firsts"
    )
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat earlier passages, and the checksum of what is left."""
    left = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

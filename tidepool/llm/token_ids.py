"""Token ids on disk: frequent ids get short codes, and lengths lie in control bytes apart from the data bytes."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.common import id_and_text, raw_texts, small_batches
from tidepool.session import read_table, work_dir, written

#: Bytes of each of the four numbers that a control byte describes, two bits a number, lowest bits first.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)
PLACES = np.arange(4)
CACHED_WORDS = 400_000
#: Text of printable ASCII, ASCII white space and Latin-1 letters, and the parts into which the tokenizer's own pattern cuts it.
PLAIN = re.compile("[\x09-\x0d\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
PART = re.compile("[a-z\xdf-\xf6\xf8-\xff]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff\x09-\x0d\x20]+")
WORD = re.compile("[^\x09-\x0d\x20]+")
#: What special tokens begin with; words that hold it are left to the tokenizer.
SPECIAL = "<|"
WORD_END = "</w>"


class WordTokens:
    """A tokenizer that remembers the ids of words, as bytes of unsigned integers of numpy type ``width``.

    White space and the tokenizer's own pattern part a text before ids are
    looked for, so a text's ids are those of its parts in a row, and most parts
    have been seen before.
    """

    def __init__(self, definition: str, width: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = width
        rules = json.loads(definition)
        split = {"type": "WhitespaceSplit"}
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        rules |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, to_bytes]}}
        self.of_parts = Tokenizer.from_str(json.dumps(rules))
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(k) or "").endswith(WORD_END) for k in range(size)])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        """A text's parts: lower-case words and signs, or whole words where other characters than Latin letters occur."""
        if PLAIN.fullmatch(text) and SPECIAL not in text:
            return PART.findall(text.lower())
        parts = []
        for word in WORD.findall(text):
            parts += PART.findall(word.lower()) if PLAIN.fullmatch(word) and SPECIAL not in word else [word]
        return parts

    def _learn(self, parts: set[str]) -> None:
        """Encode parts not met before; plain ones go in groups, as each ends in an id that closes a word."""
        again = parts & self.older.keys()
        self.known.update((part, self.older[part]) for part in again)
        parts = parts - again
        plain = [p for p in parts if PLAIN.fullmatch(p) and SPECIAL not in p]
        groups = [plain[first : first + 200] for first in range(0, len(plain), 200)]
        for group, found in zip(groups, self.of_parts.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.width)
            borders = [0, *((np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize).tolist()]
            if len(borders) != len(group) + 1:
                raise ValueError("the tokenizer doesn't close each word with an id of its own")
            packed = ids.tobytes()
            self.known.update((part, packed[a:b]) for part, a, b in zip(group, borders, borders[1:], strict=False))
        for word in parts.difference(plain):
            found = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0]
            self.known[word] = np.array(found.ids, self.width).tobytes()

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each whole text."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        split = [self._parts(text.decode("utf-8", "replace")) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=1)
def word_tokens(definition: str, width: str) -> WordTokens:
    return WordTokens(definition, width)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers; each takes one to four data bytes."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    slots = np.zeros((len(numbers) + 3) // 4 * 4, np.uint8)
    slots[: len(numbers)] = extra
    control = slots.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[PLACES <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` coded."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    whole = np.zeros((count, 4), np.uint8)
    whole[PLACES < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return whole.view("<u4").ravel()


def tokenised(docs: DataFrame, definition: str, end_id: int, width: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text with the end id, as integers of numpy type ``width``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(definition, width), np.array([end_id], width).tobytes()
        for batch in small_batches(batches, "text"):
            rows = [ids + end for ids in tokens.ids(raw_texts(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.mapInArrow(encode, "doc_id long, ids binary")


def id_counts(rows: DataFrame, width: str) -> np.ndarray:
    """How often each id occurs in all documents; every task sums its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in small_batches(batches, "ids"):
            part = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), width), minlength=len(seen))
            part[: len(seen)] += seen
            seen = part
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(seen[ids])], ["id", "n"])

    sums = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(sums.id.max()) + 1 if len(sums) else 0, np.int64)
    table[sums.id] = sums.n
    return table


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` below ``path``, in ascending order of ``doc_id``.

    ``path/documents`` holds one row per document: its number of ids and their
    control and data bytes. Part files follow each other in id order. What is
    coded is an id's rank by frequency; ``path/ranks`` maps ranks back to ids.
    The tokenizer's definition travels with the tasks, so only the caller needs the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    rows = written(tokenised(docs, definition, end_id, width), "plain-ids")
    counts = id_counts(rows, width)
    id_of_rank = np.argsort(-counts, kind="stable")
    rank_of_id = np.empty(len(counts), np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(counts))
    ranks = pd.DataFrame({"rank": np.arange(len(counts)), "id": id_of_rank.astype(np.int64)})
    docs.sparkSession.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in small_batches(batches, "ids"):
            ranks = [rank_of_id[np.frombuffer(ids, width)] for ids in batch.column("ids").to_pylist()]
            sizes = np.array([len(r) for r in ranks], np.int64)
            controls, datas = zip(*map(pack, ranks), strict=True)
            starts = before + np.cumsum(sizes) - sizes
            coded = [pa.array(sizes), pa.array(controls, pa.binary()), pa.array(datas, pa.binary()), pa.array(starts)]
            kept = [batch.column("doc_id"), batch.column("part")]
            yield pa.RecordBatch.from_arrays([*kept, *coded], ["doc_id", "part", "n_tokens", "control", "data", "before"])
            before += int(sizes.sum())

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(recode, "doc_id long, part int, n_tokens long, control binary, data binary, before long").write.parquet(f"{path}/documents")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from written files; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before. Part files know their own
    running counts, so only one sum per part file is put in order.
    """
    id_of_rank = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank").id.to_numpy(np.uint32)
    rows = spark.read.parquet(f"{path}/documents")
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "data"):
            coded = (batch.column(name).to_pylist() for name in ("control", "data", "n_tokens"))
            ids = [id_of_rank[ranks].astype("<u4").tobytes() for ranks in map(unpack, *coded)]
            kept = [batch.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("offset"))
    columns = placed.select("doc_id", "start", "n_tokens", "control", "data")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token ids, read them back and return each one's place, length and checksum.

    A null text counts as empty and holds the end id alone; rows without an id are left out.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-ids")
    docs = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    write_token_ids(docs, path, os.path.join(folder, "word_bpe_49k.json"), end_id)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

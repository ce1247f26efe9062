"""Packing documents into training sequences: best-fit decreasing in groups, each certified by a lower bound."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.common import small_batches
from tidepool.session import read_table, written

CAPACITY = 2048
#: Pieces that one task packs at a time.
GROUP_PIECES = 4096
#: Rounds of exchange between groups; each is kept only if it saves sequences.
ROUNDS = 8
#: A sequence with this part of its room free is worth packing again, even in a group that can't do better alone.
LOOSE = 64
#: How byte-level tokenizers part a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_COLUMNS = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


class ByteLevelIds:
    """A byte-level BPE tokenizer that gives the same ids as the tokenizers library, ten times as fast.

    In such vocabularies ids are the order of merging, and each byte is written
    as a printable character: itself, or one of those from 256 on.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        if rules["model"]["type"] != "BPE" or (rules["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("packing needs a byte-level BPE tokenizer")
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in rules["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(definition)

    def __call__(self, text: str) -> list[int]:
        try:
            return self.quick.encode(text, allowed_special="all")
        except ValueError:  # white space too long for its pattern matcher
            return self.library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def byte_level_ids(definition: str) -> ByteLevelIds:
    return ByteLevelIds(definition)


def tokenised_pieces(
    docs: DataFrame, definition: str, end_id: int, capacity: int, with_ids: bool, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of ``capacity`` ids at most; only a first piece may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(definition)
        for batch in small_batches(batches, "text", 1 << 20):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                borders = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(borders.tolist()):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), *[part] * with_ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
            )

    names = [*PIECE_COLUMNS, *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
    schema = ", ".join([*(f"{name} {kind}" for name, kind in PIECE_COLUMNS.items()), *["ids binary"] * with_ids])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, schema)


def sequences_needed(number: np.ndarray) -> int:
    """A number of sequences that no packing can undercut; ``number[n]`` is how many pieces have ``n`` ids, up to a full sequence.

    A dual feasible function changes lengths so that whatever fits into a
    sequence still does; the changed lengths' sum then bounds the number of
    sequences. Two families are tried: one for each limit below which pieces
    count as nothing while those that leave less than it free count as whole
    sequences, and one that rounds lengths to parts of a sequence.
    """
    capacity = len(number) - 1
    mass = np.concatenate([[0], np.cumsum(number * np.arange(capacity + 1))])
    above = number.sum() - np.cumsum(number)
    limits = np.arange(capacity // 2 + 1)
    best = int((above[capacity - limits] - (-(mass[capacity - limits + 1] - mass[limits]) // capacity)).max())
    for parts in range(1, 33):
        scaled = (parts + 1) * np.arange(capacity + 1)
        changed = np.where(scaled % capacity, scaled // capacity * capacity, parts * np.arange(capacity + 1))
        best = max(best, -int(-(number @ changed) // (parts * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and what each sequence has left; the longest go first, each where least room is left."""
    free_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = free_at[room].pop()
            if not free_at[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[k], offset[k] = chosen, capacity - room
        free[chosen] = room - length
        if room > length:
            free_at[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(free, np.int64)


def group_packer(turn: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """A function that adds each piece's sequence and offset, and whether that sequence should be tried again with those of other groups."""

    def pack(pieces: pa.Table) -> pa.Table:
        lengths = pieces.column("length").to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        optimal = len(free) == sequences_needed(np.bincount(lengths, minlength=capacity + 1))
        loose = free >= max(1, capacity // LOOSE) if optimal else free > 0
        first = (turn << 58) + (pieces.column("group")[0].as_py() << 20)
        for name, values in (("sequence_id", first + sequence), ("offset", offset), ("loose", loose[sequence])):
            pieces = pieces.append_column(name, pa.array(values))
        return pieces.drop_columns(["group"])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is 1 to ``capacity`` and their ``row`` a number of their own.

    Pieces are dealt to groups of about ``group_pieces``, which are packed by
    best-fit decreasing. A group whose number of sequences meets its lower bound
    can't do better alone, so it hands over only sequences with much room left;
    any other hands over all that aren't full. Their pieces are dealt anew and
    packed again, until the whole table meets its bound or nothing is saved.
    """
    counts = pieces.groupBy("length").count().toPandas()
    bound = sequences_needed(np.bincount(counts["length"], counts["count"], capacity + 1).astype(np.int64))
    columns, places = pieces.columns, {"sequence_id": "long", "offset": "long", "loose": "boolean"}
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in pieces.dtypes), *(f"{name} {kind}" for name, kind in places.items())])
    settled, rows, left, used, kept = [], pieces, int(counts["count"].sum()), None, 0
    for turn in range(rounds):
        group = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(max(1, -(-left // group_pieces))))
        groups = rows.select(*columns, group.alias("group")).groupBy("group")
        packed = written(groups.applyInArrow(group_packer(turn, capacity), schema), "packed")
        opens = F.col("offset") == 0
        seen = packed.agg(
            F.count_if(opens).alias("sequences"), F.count_if(opens & F.col("loose")).alias("loose"), F.count_if("loose").alias("pieces")
        ).first()
        if used is not None and seen.sequences >= used:
            break
        settled.append(packed.where("not loose"))
        rows, left, used, kept = packed.where("loose"), seen.pieces, seen.loose, kept + seen.sequences - seen.loose
        if not used or kept + used <= bound:
            break
    for part in settled:
        rows = rows.unionByName(part)
    return rows.drop("loose")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` ids as possible.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and with ``with_ids`` the ``ids`` themselves as
    little-endian unsigned 32-bit integers. Only documents longer than a
    sequence are cut. A null or empty text is a piece that holds the end id
    alone; rows without an id and rows that share one are packed like others.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = tokenised_pieces(docs, definition, end_id, capacity, with_ids, id_col, text_col)
    return pack_pieces(written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"), capacity).drop("row")


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

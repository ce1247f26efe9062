"""SentencePiece encoding and decoding in numpy: words of equal length are cut into pieces together."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from tidepool.llm.common import MIX, id_and_text, small_batches
from tidepool.session import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNKNOWN_PENALTY = 10.0
#: Merging rescans a word's pairs at each step; beyond this many characters a heap is faster.
LONG_WORD = 128
CACHED_WORDS = 400_000


class PieceModel:
    """The pieces of a SentencePiece model, found by hashes of substrings.

    Models of the unigram kind are decoded by Viterbi search. In models of the
    BPE kind a score is the order of merging and the best sum of scores isn't
    the right segmentation, so the best neighbouring pair is merged until none is left.
    """

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be used")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models with leading white space can be used")
        self.merges = proto.trainer_spec.model_type == BPE
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.unknown_id = proto.trainer_spec.unk_id
        self.byte_ids = np.array([k for k, p in enumerate(proto.pieces) if p.type == BYTE], np.uint32)
        self.surface = [p.piece.encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in proto.pieces]
        for value, k in enumerate(self.byte_ids):
            self.surface[k] = bytes([value])
        self.surface[self.unknown_id] = proto.trainer_spec.unk_surface.encode()
        usable = [k for k, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)]
        texts = [proto.pieces[k].piece for k in usable]
        if any(SPACE in t.lstrip(SPACE) for t in texts):
            raise ValueError("pieces that span words can't be used")
        self.longest = max(map(len, texts))
        self.powers = self._powers(self.longest + 1)
        keys = np.array([self._prefixes(self._codes([t]))[0, -1] for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, np.uint32)[order]
        if (np.diff(self.keys) == 0).any():
            raise ValueError("two pieces have the same hash")
        self.scores = np.array([proto.pieces[k].score for k in usable], np.float64)[order]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _powers(count: int) -> np.ndarray:
        return np.array([pow(int(MIX), k, 1 << 64) for k in range(count)], np.uint64)

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        """Scattered code points of words of one length, a row per word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
        codes *= np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(31)
        return (codes * np.uint64(0x94D049BB133111EB)).reshape(len(words), -1)

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes; that of a substring follows from two of them."""
        sums = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            sums[:, k + 1] = sums[:, k] * MIX + codes[:, k]
        return sums

    def _probe(self, sums: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and score of the piece that equals each substring; the score is minus infinity where there is none."""
        size = end - start
        fits = (size <= self.longest) & (size > 0)
        key = sums[rows, end] - sums[rows, start] * self.powers[np.where(fits, size, 0)]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, np.where(fits & (self.keys[at] == key), self.scores[at], -np.inf)

    def _viterbi(self, sums: np.ndarray) -> np.ndarray:
        """Ends of the best path's pieces, as marks at character borders; ties go to the longer last piece."""
        count, length = sums.shape[0], sums.shape[1] - 1
        best, back = np.zeros((count, length + 1)), np.zeros((count, length + 1), np.int64)
        every, unknown = np.arange(count), self.scores.min() - UNKNOWN_PENALTY
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            rows, from_ = np.repeat(every, len(starts)), np.tile(starts, count)
            score = self._probe(sums, rows, from_, np.full(len(rows), end))[1].reshape(count, -1)
            score[:, -1] = np.where(np.isinf(score[:, -1]), unknown, score[:, -1])
            score += best[:, starts]
            choice = score.argmax(axis=1)
            best[:, end], back[:, end] = score[every, choice], starts[choice]
        cuts, at = np.zeros((count, length + 1), bool), np.full(count, length)
        while at.any():
            cuts[every, at] = True
            at = back[every, at]
        return cuts

    def _merge(self, sums: np.ndarray) -> np.ndarray:
        """Merge the best pair of each word, leftmost first among equals, until no pair forms a piece."""
        count, length = sums.shape[0], sums.shape[1] - 1
        cuts = np.ones((count, length + 1), bool)
        cuts[:, 0] = False
        after = np.tile(np.minimum(np.arange(1, length + 2), length), (count, 1))
        before = np.tile(np.arange(-1, length), (count, 1))
        pair = np.full((count, length + 1), -np.inf)
        if length > 1:
            rows, start = np.repeat(np.arange(count), length - 1), np.tile(np.arange(length - 1), count)
            pair[:, : length - 1] = self._probe(sums, rows, start, start + 2)[1].reshape(count, -1)
        live = np.arange(count)
        while len(live):
            left = pair[live].argmax(axis=1)
            going = pair[live, left] > -np.inf
            live, left = live[going], left[going]
            middle = after[live, left]
            right = after[live, middle]
            cuts[live, middle] = False
            pair[live, middle] = -np.inf
            after[live, left], before[live, right] = right, left
            further = after[live, right]
            score = self._probe(sums, live, left, further)[1]
            pair[live, left] = np.where(right < length, score, -np.inf)
            earlier = before[live, left]
            has = earlier >= 0
            pair[live[has], earlier[has]] = self._probe(sums, live[has], earlier[has], right[has])[1]
        return cuts

    def _merge_long(self, sums: np.ndarray) -> np.ndarray:
        """``_merge`` for one long word, with the pairs on a heap."""
        length = sums.shape[1] - 1
        after, before = list(range(1, length + 2)), list(range(-1, length))
        starts = np.arange(length - 1)
        scores = self._probe(sums, np.zeros(length - 1, np.int64), starts, starts + 2)[1]
        heap = [(-scores[k], k, k + 1, k + 2) for k in np.flatnonzero(scores > -np.inf).tolist()]
        heapq.heapify(heap)
        cuts = np.ones((1, length + 1), bool)
        cuts[0, 0] = False
        while heap:
            _, left, middle, right = heapq.heappop(heap)
            if not (left == 0 or cuts[0, left]) or after[left] != middle or middle >= length or after[middle] != right:
                continue
            cuts[0, middle] = False
            after[left], before[right] = right, left
            after[middle] = -1
            for start, centre, end in ((left, right, after[right] if right < length else 0), (before[left], left, right)):
                if start >= 0 and end > centre:
                    score = self._probe(sums, np.array([0]), np.array([start]), np.array([end]))[1][0]
                    if score > -np.inf:
                        heapq.heappush(heap, (-score, start, centre, end))
        return cuts

    def _learn(self, words: list[str]) -> None:
        """Cut new words into pieces, all words of one length at once, and remember their ids."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            step = max(1, (1 << 20) // length)
            for first in range(0, len(group), step if length <= LONG_WORD or not self.merges else 1):
                part = group[first : first + step] if length <= LONG_WORD or not self.merges else group[first : first + 1]
                sums = self._prefixes(self._codes(part))
                if self.merges:
                    cuts = self._merge(sums) if length <= LONG_WORD else self._merge_long(sums)
                else:
                    cuts = self._viterbi(sums)
                rows, ends = np.nonzero(cuts)
                starts = np.concatenate([[0], ends[:-1]])
                starts[np.flatnonzero(np.diff(rows, prepend=-1))] = 0
                at, score = self._probe(sums, rows, starts, ends)
                ids = self.ids[at]
                borders = np.searchsorted(rows, np.arange(len(part) + 1))
                missing = np.isinf(score)
                odd = set(rows[missing].tolist())
                for k, word in enumerate(part):
                    a, b = borders[k], borders[k + 1]
                    self.known[word] = self._with_bytes(word, starts[a:b], ends[a:b], ids[a:b], missing[a:b]) if k in odd else ids[a:b].tobytes()

    def _with_bytes(self, word: str, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> bytes:
        """Ids of a word in which characters without a piece are spelled in bytes, or are the unknown id."""
        out = []
        for start, end, id_, gone in zip(starts.tolist(), ends.tolist(), ids, missing.tolist(), strict=True):
            if not gone:
                out.append([id_])
            elif len(self.byte_ids) == 256:
                out.append(self.byte_ids[np.frombuffer(word[start:end].encode("utf-8", "replace"), np.uint8)])
            else:
                out.append([self.unknown_id])
        return np.concatenate(out).astype(np.uint32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each whole text; words that none of them has met before are cut together."""
        split = [WORD.findall(self.prefix + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known, new = {}, words
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, piece_ids, n_pieces`` and ``decoded``, the text that the ids give back.

    A null or empty text has no pieces. Rows without an id are left out. The
    model travels with the tasks, so only the caller needs the file.
    """
    with open(model_file, "rb") as file:
        serialized = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(serialized)
        for batch in small_batches(batches, "text"):
            rows = model.encode(batch.column("text").to_pylist())
            sizes = np.array([len(r) for r in rows])
            flat = np.concatenate(rows).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))
            texts = pa.array([model.decode(r) for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(sizes), texts], ["doc_id", "piece_ids", "n_pieces", "decoded"]
            )

    schema = "doc_id long, piece_ids array<int>, n_pieces long, decoded string"
    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))

"""Token sequences packed from documents under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each document is a vector of these three needs; a sequence takes,
again and again, the waiting piece whose needs have the largest dot product
with the room left, so it fills in all dimensions together. Where nothing fits
whole, a piece is cut to fill the rest.

Every task packs the documents of its own partition and keeps at most
``WAITING`` pieces, none longer than a sequence, so memory does not grow with
the table and no shuffle is needed. At most one sequence per partition ends
short. If an executor is lost, the partition is packed again as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from struct import pack
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

WAITING = 2048
END_OF_DOCUMENT = 0
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of one sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"


class Encoder(dict):
    """Token ids as little-endian 32-bit bytes, remembering the ids of pieces.

    Byte-level BPE never merges across the pieces of its split pattern. For
    texts of Latin letters the pattern is applied here and each new piece is
    encoded once; any other text goes through the tokenizer whole.

    Pieces are remembered in two generations: when the younger is full it becomes the
    older one, and what is still in use moves over, so frequent pieces are never forgotten.
    """

    _MOST = 600_000  # in each generation; about 120 MB in each Python worker
    _OTHER = re.compile("[^\t\n\r -~¡-©«-±´¶-¸»¿-ɏ‐-‧ªµº]")
    _PIECES = re.compile(
        rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+"
    )

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = load_tokenizer(path)
        self._older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self._older.get(piece) or self._ids(piece)
        return ids

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen before in one call."""
        new = [p for p in pieces if p not in self and p not in self._older]
        for piece, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[piece] = pack(f"<{len(found.ids)}I", *found.ids)

    def encode_all(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for first in range(0, len(texts), 256):
            some = texts[first : first + 256]
            pieces = [None if not t.isascii() and self._OTHER.search(t) else self._PIECES.findall(t) for t in some]
            if len(self) > self._MOST:
                self._older = dict(self)
                self.clear()
            self._learn(set().union(*(p for p in pieces if p)))
            for text, own in zip(some, pieces, strict=True):
                yield self._ids(text) if own is None else b"".join(map(self.__getitem__, own))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


class _Packer:
    """Waiting pieces and the rows of finished sequences of one task."""

    def __init__(self, limits: Limits, first_id: int) -> None:
        self.limits, self.next_id = limits, first_id
        self.pieces: list[tuple] = []  # (doc_id, start, ids, doc_tokens, prompt tokens)
        self.rows: list[tuple] = []

    @staticmethod
    def _loss(piece: tuple) -> int:
        _, start, ids, _, prompt = piece
        return max(0, start + len(ids) // 4 - max(start, prompt))

    def add(self, doc_id: int, ids: bytes, prompt: int) -> None:
        most, total = 4 * self.limits.tokens, len(ids) // 4
        for at in range(0, len(ids), most):
            piece = (doc_id, at // 4, ids[at : at + most], total, prompt)
            if len(piece[2]) == most and self._loss(piece) <= self.limits.loss_tokens:  # a sequence by itself
                self.rows.append((*piece[:2], self.limits.tokens, *piece[2:4], self._loss(piece), self.next_id, 0))
                self.next_id += 1
            else:
                self.pieces.append(piece)

    def _cut(self, piece: tuple, room: tuple[int, int]) -> int:
        """How many leading tokens of a piece fit."""
        _, start, ids, _, prompt = piece
        return min(len(ids) // 4, room[0], max(0, prompt - start) + room[1])

    def pack(self, keep: int) -> None:
        """Fill sequences until ``keep`` pieces wait."""
        if len(self.pieces) <= keep:
            return
        limits = self.limits
        full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        needs = np.array([(len(p[2]) // 4, 1, self._loss(p)) for p in self.pieces], float) / full
        waits = np.ones(len(needs), bool)
        left = len(needs)
        while left > keep:
            room, offset = np.ones(3), 0
            while left and room[0] > 1e-9 and room[1] > 1e-9:
                fits = waits & (needs <= room + 1e-9).all(axis=1)
                if fits.any():
                    k = int(np.argmax(np.where(fits, needs @ room, -1.0)))
                    piece, waits[k] = self.pieces[k], False
                    left -= 1
                else:
                    k = int(np.argmax(np.where(waits, needs[:, 0], -1.0)))
                    doc_id, start, ids, total, prompt = self.pieces[k]
                    n = self._cut(self.pieces[k], (round(room[0] * full[0]), round(room[2] * full[2])))
                    if n <= 0:
                        break
                    piece = (doc_id, start, ids[: 4 * n], total, prompt)
                    self.pieces[k] = (doc_id, start + n, ids[4 * n :], total, prompt)
                    needs[k] = np.array([len(ids) // 4 - n, 1, self._loss(self.pieces[k])]) / full
                length, loss = len(piece[2]) // 4, self._loss(piece)
                self.rows.append((piece[0], piece[1], length, piece[2], piece[3], loss, self.next_id, offset))
                offset += length
                room = room - np.array([length, 1, loss]) / full
            self.next_id += 1
        self.pieces = [p for p, w in zip(self.pieces, waits, strict=True) if w]

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits | None = None,
    prompt: str | None = None,
    remember: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids,
    its ids (little-endian 32-bit), its sequence and the offset there.

    A document is the ids of its ``text`` (NULL: empty) and one end id, so an
    empty text still has one token. ``prompt`` names a column of text that
    comes first and bears no loss. Every id lies in exactly one piece. Repeated
    rows are packed each on their own, other columns are ignored, and an empty
    table gives no rows. Sequence ids are unique, not dense. The tokenizer file
    must be readable at ``tokenizer_path`` on every executor. Python workers outlive a task: with
    ``remember`` they keep encoded pieces for the next one, else that memory is free for other stages.
    """
    bounds = limits or Limits()
    if min(bounds.tokens, bounds.segments, bounds.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (encoder if remember else Encoder)(tokenizer_path).encode_all
        packer = _Packer(bounds, TaskContext.get().partitionId() << 36)
        for batch in batches:
            heads = encode([t or "" for t in batch.column("prompt").to_pylist()])
            bodies = encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, head, body in zip(batch.column("doc_id").to_pylist(), heads, bodies, strict=True):
                packer.add(doc_id, head + body + end, len(head) // 4)
                if len(packer.pieces) >= 2 * WAITING or len(packer.rows) >= 2 * WAITING:
                    packer.pack(WAITING)
                    yield packer.take()
        packer.pack(0)
        yield packer.take()

    first = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select("doc_id", "text", first.alias("prompt")).mapInArrow(pack_partition, SCHEMA)

"""Packing token sequences of fixed length under several limits at once.

Every piece needs tokens, one segment and some loss-bearing tokens; a sequence
has a limit on each. The next piece for a sequence is the one that fits and
whose needs, as shares of the limits, have the largest dot product with what
the sequence has left, so that no limit is used up long before the others.

Rows are packed where they lie: each task keeps a window of waiting pieces and
no row is shuffled. A task leaves at most a dozen short sequences.

A null text is an empty document, which still has its end token. Extra columns
are ignored; repeated rows are packed like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.tokens import json_encoder
from quarry.llm.words import slices

#: Pieces that wait in a task for a sequence.
WINDOW = 1024


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


#: Documents may fill a sequence however short they are.
PLAIN = Limits(segments=2048)


@dataclass
class Piece:
    """Tokens ``start`` up to ``start + length`` of an example, of which ``loss`` bear loss."""

    example: object
    start: int
    length: int
    loss: int


class Packer:
    """Fills sequences from a window of waiting pieces.

    With ``cut``, pieces may be cut anywhere and all their tokens bear loss;
    otherwise examples stay whole, and one that exceeds a limit is refused.
    """

    def __init__(self, limits: Limits, cut: bool, window: int = WINDOW):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss], dtype=float)
        self.cut, self.window = cut, window
        self.pieces: list[Piece | None] = []
        self.needs = np.zeros((0, 3))
        self.free: list[int] = []
        self.tokens = 0  # that wait

    def add(self, example: object, length: int, loss: int) -> Iterator[list[Piece]]:
        """Take in an example; yields the sequences that this completes."""
        most = int(min(self.limits[0], self.limits[2]))
        start = 0
        if self.cut:
            while length - start >= most:
                yield [Piece(example, start, most, most)]
                start += most
        elif length > self.limits[0] or loss > self.limits[2]:
            raise ValueError(f"an example of {length} tokens, {loss} with loss, exceeds the limits")
        if length > start:
            self._wait(Piece(example, start, length - start, length - start if self.cut else loss))
        while len(self.pieces) - len(self.free) >= self.window and (self.tokens >= self.limits[0] or not self.cut):
            yield self._fill(self.limits[0])

    def finish(self) -> Iterator[list[Piece]]:
        """Pack what still waits; cut pieces end in sequences whose lengths are powers of two."""
        while len(self.free) < len(self.pieces):
            room = self.limits[0]
            if self.cut and self.tokens < room:
                room = 1 << (self.tokens.bit_length() - 1)
            yield self._fill(room)

    def _wait(self, piece: Piece) -> None:
        if not self.free:
            grown = max(64, len(self.pieces))
            self.free = list(range(len(self.pieces), len(self.pieces) + grown))
            self.pieces += [None] * grown
            self.needs = np.vstack([self.needs, np.full((grown, 3), np.inf)])
        slot = self.free.pop()
        self.pieces[slot] = piece
        self.needs[slot] = piece.length, 1, piece.loss
        self.tokens += piece.length

    def _take(self, slot: int) -> Piece:
        piece, self.pieces[slot] = self.pieces[slot], None
        self.needs[slot] = np.inf
        self.free.append(slot)
        self.tokens -= piece.length
        return piece

    def _fill(self, room: float) -> list[Piece]:
        left = np.array([room, *self.limits[1:]])
        chosen = []
        while left.min() >= 1 or (left[:2].min() >= 1 and not self.cut):
            fits = np.flatnonzero((self.needs <= left).all(axis=1))
            if not len(fits):
                break
            gains = self.needs[fits] @ (left / self.limits**2)
            chosen.append(self._take(int(fits[np.argmax(gains)])))
            left -= chosen[-1].length, 1, chosen[-1].loss
        if self.cut and left.min() >= 1 and len(self.free) < len(self.pieces):
            size = int(min(left[0], left[2]))
            piece = self._take(int(np.argmin(np.where(np.isinf(self.needs[:, 0]), np.inf, -self.needs[:, 0]))))
            chosen.append(Piece(piece.example, piece.start, size, size))
            self._wait(Piece(piece.example, piece.start + size, piece.length - size, piece.length - size))
        return chosen


PACKED = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = PLAIN) -> DataFrame:
    """Encode whole documents, end each with ``end_id`` and pack them, cut where that fills a sequence.

    One row per piece: its place in the document and in the sequence, and its
    ids as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = json_encoder(tokenizer), Packer(limits, cut=True)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                doc_id, ids = piece.example
                rows.append((doc_id, piece.start, piece.length, len(ids) // 4, sequence, offset,
                             ids[4 * piece.start:4 * (piece.start + piece.length)]))
                offset += piece.length
            sequence += 1

        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for pieces in packer.add((doc_id, ids), len(ids) // 4, len(ids) // 4):
                    place(pieces)
            yield _batch(rows)
            rows.clear()
        for pieces in packer.finish():
            place(pieces)
        yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole examples, such as tokenised conversations: (example_id, tokens, loss_tokens).

    Returns each example with its sequence and its offset there; examples over a limit raise.
    A null count is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut=False)
        sequence = TaskContext.get().partitionId() << 33

        def place(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for piece in pieces:
                    yield piece.example, sequence, offset
                    offset += piece.length
                sequence += 1

        for batch in batches:
            rows = [row for example, tokens, loss in zip(*(column.to_pylist() for column in batch.columns))
                    for row in place(packer.add(example, max(tokens or 0, 1), loss or 0))]
            yield _assigned(rows)
        yield _assigned(list(place(packer.finish())))

    wanted = examples.selectExpr("cast(example_id as long)", "cast(tokens as long)", "cast(loss_tokens as long)")
    return wanted.mapInArrow(run, "example_id long, sequence_id long, offset long")


def _assigned(rows: list[tuple]) -> pa.RecordBatch:
    names = ["example_id", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], names)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows)) if rows else [[]] * 7
    return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], names)

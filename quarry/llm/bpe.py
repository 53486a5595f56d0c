"""Byte-level BPE by longest matches instead of repeated merging.

An automaton over all tokens finds the longest token at each position of a
piece. A sequence of tokens is the one that merging gives exactly if every two
neighbours would also come out of merging their own bytes, so the encoder takes
the longest token, tests it against its left neighbour (a remembered answer for
most pairs), tries shorter ones and steps back where none fits. Positions from
which no encoding exists are never tried twice, which keeps the time linear.

Bytes are mapped to the Latin-1 characters of the same number, since the
automaton works on strings. Nulls encode as empty texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarry.llm.tokens import SPLIT, as_bytes
from quarry.llm.words import slices

#: Pieces, and pairs of neighbours, that one process remembers; about 250 bytes each.
REMEMBERED = 500_000
#: Longer pieces, in characters, hardly ever come again and aren't remembered.
LONGEST = 100


def read_tokens(path: str) -> dict[int, bytes]:
    """The bytes of every token in a file of ranks (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def merge(piece: str, ranks: dict[str, int]) -> list[str]:
    """Merge the neighbours of lowest rank until none can be merged; for short pieces."""
    parts = list(piece)
    while len(parts) > 1:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = min(range(len(pairs)), key=pairs.__getitem__)
        if pairs[at] == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairs(dict):
    """Encoder for one file of ranks; as a dictionary, the ids of the pieces met so far."""

    def __init__(self, path: str, split: str = SPLIT):
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for rank, token in read_tokens(path).items()}
        self.split = regex.compile(split)
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.automaton.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        ids = as_bytes(self.encode_piece(piece.encode("utf-8").decode("latin-1")))
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def neighbours(self, left: str, right: str) -> bool:
        """Would merging the bytes of both tokens give these two tokens?"""
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            self.fits[pair] = merge(left + right, self.ranks) == [left, right]
        return self.fits[pair]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 characters."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [piece[last + 1 - length:last + 1] for last, length in self.automaton.iter_long(piece)]
        if all(map(self.neighbours, longest, longest[1:])):
            return [self.ranks[token] for token in longest]
        open_at: list[list[int]] = [[] for _ in piece]  # ends of the tokens that start there, the longest last
        for last, length in self.automaton.iter(piece):
            open_at[last + 1 - length].append(last + 1)
        path, at = [0], 0
        while at < len(piece):
            left = piece[path[-2]:at] if at else None
            while open_at[at]:
                end = open_at[at][-1]
                if (end == len(piece) or open_at[end]) and (left is None or self.neighbours(left, piece[at:end])):
                    break
                open_at[at].pop()
            if open_at[at]:
                at = end
                path.append(at)
            else:
                path.pop()
                at = path[-1]
                open_at[at].pop()
        return [self.ranks[piece[a:b]] for a, b in zip(path, path[1:])]

    def encode_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))


_LOADED: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """This process's encoder for a file of ranks."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids): ids of every whole text as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)
        for batch in slices(batches, "text"):
            ids = [pairs.encode_text(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded): adds the bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = read_tokens(ranks).__getitem__
        for batch in slices(batches, "ids"):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")

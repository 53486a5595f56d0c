"""Words and word shingles of whole Arrow text columns as NumPy arrays.

A word is a maximal run of bytes other than the ASCII white space 0x20 and
0x09-0x0D, so texts never have to be decoded or split one by one. Hashes are
64-bit; operators that need certainty compare the words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Bytes hashed at once; bounds the temporary arrays, which take 24 bytes for each byte of text.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Every byte, with A-Z as a-z.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)
_LOWER_CODES = _CODES[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans that lie in order, computed block by block."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = ends[upto - 1]
        n = high - low
        by, back = (_POWERS, _INVERSES) if n <= BLOCK_BYTES else (
            powers(_BASE, n + 1), powers(pow(_BASE, -1, 2**64), n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * by[:n], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[e] - sums[s]) * back[s]
        done = upto
    return out


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text."""
    data, offsets = text_bytes(texts)
    return mix(_hash_spans(data, offsets[:-1], offsets[1:], _CODES))


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; with ``lower``, A-Z count as a-z in the hashes."""
    data, offsets = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    finishes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = mix(_hash_spans(data, starts, ends, _LOWER_CODES if lower else _CODES))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of one text, and the first word of each run."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j, power in enumerate(powers(_BASE, k)):
        total += words.hashes[j:j + n] * power
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(n) + k <= last[:n])
    return mix(total[at]), at


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``most_bytes`` (or a single row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.diff(text_bytes(batch.column(text))[1]))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end

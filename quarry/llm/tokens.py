"""Token ids of whole texts, with every distinct word encoded once.

Byte-level tokenizers split a text before they merge, and never join a word to
the white space after it. So a text can be cut at those places, and the ids of
each piece remembered. Ids are kept as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable

import tiktoken

#: How byte-level tokenizers split texts before merging: contractions, words, numbers, symbols and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space followed by a word; white space alone only at the end of a text.
PIECES = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space outside ASCII's six characters; next to those, cutting could change the split.
OTHER_SPACES = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Pieces that one process remembers; about 150 bytes each.
REMEMBERED = 500_000


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class PieceEncoder:
    """Encodes texts through a function that encodes a list of strings.

    ``whole`` finds strings that the tokenizer treats as a unit wherever they
    stand; texts that hold one are encoded uncut.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], whole: Iterable[str] = ()):
        self.encode_all = encode
        self.known: dict[str, bytes] = {}
        self.uncut = re.compile("|".join([OTHER_SPACES.pattern, *map(re.escape, whole)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        cut = [[text] if self.uncut.search(text) else PIECES.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut) - self.known.keys())
        self.known.update(zip(new, map(as_bytes, self.encode_all(new))))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


_ENCODERS: dict[str, PieceEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def json_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a byte-level BPE file of the ``tokenizers`` library.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``. The
    file's merges must be in the order of their ids, since new pieces are merged
    by id, which takes a third of the time.
    """
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        model, letters = Tokenizer.from_file(path), byte_letters()
        units = {token.content for token in model.get_added_tokens_decoder().values()}
        vocabulary = model.get_vocab(with_added_tokens=False)
        merges = [pair.split(" ") if isinstance(pair, str) else pair
                  for pair in json.loads(model.to_str())["model"]["merges"]]
        order = [vocabulary["".join(pair)] for pair in merges]
        if order != sorted(order):
            raise ValueError(f"the merges of {path} are not in the order of their ids")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in units}
        merger = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

        def encode(texts: list[str]) -> Iterable[list[int]]:
            for text in texts:
                if any(unit in text for unit in units):
                    yield model.encode(text, add_special_tokens=False).ids
                else:
                    yield merger.encode_ordinary(text)

        _ENCODERS[path] = PieceEncoder(encode, units)
    return _ENCODERS[path]

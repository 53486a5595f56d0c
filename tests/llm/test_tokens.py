import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import bpe, packing
from quarry.llm.tokens import json_encoder, tokenizer_file

ODD = ["", " ", "\n\n", "a  b", "it's  we'll 12 1234 $$$ \t\n x ", "naïve  café  x", "a\x1c b", "日本語 テスト  ",
       "x<|endoftext|>y", "don't\r\n\r\nstop", "😀😀 a😀", "a" * 3000, " " * 500 + "b", "\x85 \x85"]


def noise(n):
    pick = random.Random(n)
    return ["".join(pick.choices("ab '\n\t.,1é  　😀st", k=pick.randint(0, 60))) for _ in range(n)]


def test_pieces_give_the_ids_of_whole_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD + noise(800)
    plain = Tokenizer.from_file(path)
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in json_encoder(path).encode(texts)] == want


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_longest_matches_equal_merging(name):
    path = tokenizer_file(name)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pairs = bpe.byte_pairs(path)
    for text in ODD + noise(800):
        ids = pairs.encode_text(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text), text


def test_round_trip_in_spark(documents):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = documents([*ODD, None])
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == dict(enumerate([*ODD, ""]))


def check_packed(rows, want, limits):
    """Every id lies in one piece, and sequences have no gaps and keep the limits; returns the padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id])
    assert {d: np.frombuffer(b"".join(p for _, p in sorted(ps)), "<u4").tolist() for d, ps in by_doc.items()} == want
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= limits.tokens and len(pieces) <= limits.segments
        padding += 0 if at & (at - 1) == 0 else limits.tokens - at
    return padding


def test_packs_every_token_without_padding(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    pick = random.Random(3)
    texts = [*ODD, None, *(" ".join(pick.choices(["word", "other", "third,"], k=int(pick.paretovariate(1) * 5) % 9000))
                           for _ in range(3000))]
    plain = Tokenizer.from_file(path)
    want = {i: [*e.ids, 1] for i, e in enumerate(plain.encode_batch([t or "" for t in texts], add_special_tokens=False))}
    rows = packing.pack_documents(documents(texts), path, 1).collect()
    assert check_packed(rows, want, packing.PLAIN) == 0


@pytest.mark.parametrize("text", ["", "one two"])
def test_many_tiny_documents_fill_sequences(documents, text):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
    rows = packing.pack_documents(documents([text] * 5000, partitions=1), path, 1).collect()
    assert check_packed(rows, {i: ids for i in range(5000)}, packing.PLAIN) == 0
    full = 5000 * len(ids) // 2048
    assert len({r.sequence_id for r in rows}) <= full + 11


def test_whole_examples_keep_three_limits(spark):
    pick = random.Random(5)
    rows = [(i, pick.randint(1, 100), pick.randint(0, 40)) for i in range(2000)] + [(2000, None, None)]
    need = {i: (max(t or 0, 1), loss or 0) for i, t, loss in rows}
    limits = packing.Limits(tokens=256, segments=6, loss=90)
    df = spark.createDataFrame(rows, "example_id long, tokens int, loss_tokens int").coalesce(1)
    used = defaultdict(lambda: [0, 0, 0])
    for r in packing.pack_examples(df, limits).collect():
        tokens, loss = need.pop(r.example_id)
        for k, v in enumerate((tokens, 1, loss)):
            used[r.sequence_id][k] += v
    assert not need
    assert all(t <= 256 and s <= 6 and loss <= 90 for t, s, loss in used.values())
    least = max(sum(t for t, _, _ in used.values()) / 256, sum(x for _, _, x in used.values()) / 90)
    assert len(used) < 1.15 * least


def test_ids_digest_is_of_little_endian_integers(documents):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    row = bpe.encode(documents(["hello world"]), path).first()
    ids = np.frombuffer(bytes(row.ids), "<u4")
    assert hashlib.sha256(bytes(row.ids)).hexdigest() == hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()

"""The queries over whole tables, against plain computations on the smallest folder."""

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import bpe, queries
from quarry.llm.tokens import tokenizer_file
from quarry.sources.tables import read_table
from tests.llm.test_near import brute_force


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}


def test_round_trip_gives_the_library_ids_and_the_text(spark, small, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb"))}
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = queries.token_round_trip(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.array(plain.encode_ordinary(texts[r.doc_id]), dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_packed_pieces_hold_each_document_once(spark, small, texts):
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, small).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, rows in pieces.items():
        ids, at = np.array([*plain.encode(texts[doc_id], add_special_tokens=False).ids, queries.END_ID], dtype="<u4"), 0
        for r in sorted(rows, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = np.cumsum([length for _, length in sorted(rows)])
        assert [offset for offset, _ in sorted(rows)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_near_copies_equal_brute_force(spark, small, texts):
    ids = sorted(texts)
    want = {ids[i]: (n, ids[root]) for i, (n, root) in brute_force([texts[i] for i in ids]).items()}
    rows = queries.near_copies(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_likelihoods_hold_out_a_seventh(spark, small, texts):
    rows = queries.text_likelihoods(spark, small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_toxicity_scores_rank_labelled_documents(spark, small, texts):
    rows = {r.doc_id: r for r in queries.toxicity_scores(spark, small).collect()}
    assert set(rows) == set(texts)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    labels = [(rows[r.doc_id].score, r.toxic) for r in read_table(spark, small, "labels").collect()
              if r.doc_id in rows and not rows[r.doc_id].held_out and r.toxic is not None]
    toxic, clean = ([score for score, label in labels if label == kind] for kind in (1, 0))
    assert np.mean(toxic) > np.mean(clean)


def test_pages_follow_the_longest_rule(spark, small):
    rows = queries.judged_pages(spark, small).collect()
    assert len(rows) == read_table(spark, small, "pages").count()
    for r in rows:
        fits = [rule for rule in queries.PAGE_RULES
                if f".{r.host}".endswith("." + rule.pattern.split("/", 1)[0]) and r.path.startswith("/" + rule.pattern.split("/", 1)[1])]
        best = max(fits, key=lambda rule: len(rule.pattern), default=None)
        assert r.rule == (best and best.pattern) and r.verdict in ("allow", "block")
        assert best is None or r.verdict == best.verdict

import hashlib
import random
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import passages, queries
from quarry.llm.words import find_words, shingle_hashes


def brute_force(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    first, out = {}, {}
    for i, words in enumerate(split):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for i, words in enumerate(split):
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def made_up(seed, n):
    """Documents of a small vocabulary that borrow stretches from each other."""
    pick, texts = random.Random(seed), []
    for _ in range(n):
        words = pick.choices(["of", "the", "and", "é", *(f"w{i}" for i in range(40))], k=pick.randint(0, 60))
        for _ in range(pick.randint(0, 3) if texts else 0):
            source = pick.choice(texts).split()
            start, length = pick.randint(0, len(source)), pick.randint(8, 40)
            at = pick.randint(0, len(words))
            words[at:at] = source[start:start + length]
        texts.append(pick.choice([" ", "\n ", "\t"]).join(words))
    return texts


@pytest.mark.parametrize("shard", [1 << 20, 900])
def test_equals_brute_force(documents, monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard)
    copy = " ".join(f"x{i}" for i in range(13))
    texts = [None, "", copy, copy + " y", "y " + copy, copy[:-1], *made_up(shard, 250), copy, *made_up(shard, 5)]
    docs = documents(texts)
    left = passages.remove_repeats(docs)
    assert left.columns == [*docs.columns, "n_words", "n_removed"]
    want = {i: (n, gone, kept if gone else texts[i]) for i, (n, gone, kept) in brute_force(texts).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in left.collect()} == want


def test_windows_with_half_a_hash_in_common_differ(documents, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 1)
    hashes = lambda texts, k: shingle_hashes(find_words(pa.array(texts)), k)[0]
    runs = [f"a{i} b c d e" for i in range(100_000)]
    shared = runs[np.argmin(hashes(runs, passages.ANCHOR))]  # so small a hash that it is the anchor of all windows below
    texts = [f"{shared} {i} f g h i j k l" for i in range(200_000)]
    half = hashes(texts, passages.WINDOW).astype(np.uint32)
    order = np.argsort(half)
    alike = np.flatnonzero(half[order][1:] == half[order][:-1])
    assert len(alike)
    docs = documents([texts[i] for at in alike for i in order[at:at + 2]])
    assert {r.n_removed for r in passages.remove_repeats(docs).collect()} == {0}


def test_automata_stay_small(monkeypatch):
    made, automaton = [], ahocorasick.Automaton
    monkeypatch.setattr(ahocorasick, "Automaton", lambda *args: made.append(automaton(*args)) or made[-1])
    n = 2000
    text = " ".join(f"w{i}" for i in range(n))
    docs = pa.table({"doc_id": [1, 2], "text": [text, f"new {text}"], "__shard": [0, 0]})
    known = pa.table({"at": pa.array([], pa.int64()), "which": pa.array([], pa.int32())})
    assert passages.remove_known(docs, known)["n_removed"].to_pylist() == [0, n]
    assert 0 < sum(a.get_stats()["nodes_count"] for a in made) < 6 * n  # nodes for each repeated word, not each window


def test_windows_around_a_shared_anchor_are_told_apart():
    runs = [f"a{i} b c d e" for i in range(100_000)]
    shared = runs[np.argmin(shingle_hashes(find_words(pa.array(runs)), passages.ANCHOR)[0])]  # anchors all windows below
    passage = f"{shared} f g h i j k l m"
    docs = pa.table({"doc_id": [1, 2, 3], "text": [passage, f"{shared} f g h i j k l n", f"x {passage}"], "__shard": [0, 0, 0]})
    known = pa.table({"at": pa.array([], pa.int64()), "which": pa.array([], pa.int32())})
    assert passages.remove_known(docs, known)["text"].to_pylist() == [passage, docs["text"][1].as_py(), "x"]


def test_same_and_missing_ids(documents):
    text = " ".join(map(str, range(20)))
    docs = documents([(3, text), (3, text), (None, text), (None, text), (5, text)])
    got = sorted((r.doc_id or 99, r.n_removed) for r in passages.remove_repeats(docs).collect())
    assert got == [(3, 0), (3, 0), (5, 20), (99, 20), (99, 20)]
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_query_joins_words_by_single_spaces(spark, documents, tmp_path):
    texts = ["a  b\n", None, " é ", *made_up(5, 40)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_passages(spark, str(tmp_path)).collect()
    want = {i: hashlib.sha256(kept.encode()).hexdigest() for i, (_, _, kept) in brute_force(texts).items()}
    assert {r.doc_id: r.kept_sha256 for r in rows} == want

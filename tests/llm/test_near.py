import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import near
from quarry.llm.graphs import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def copies(pick, groups, most):
    texts = []
    for _ in range(groups):
        base = [f"w{pick.randrange(5000)}" for _ in range(pick.randint(1, 120))]
        for _ in range(pick.randint(1, most)):
            rate = pick.choice([0, 0.01, 0.03, 0.08])
            texts.append(" ".join(w if pick.random() > rate else "new" + w for w in base))
            if pick.random() < 0.2:
                texts.append(texts[-1].upper())
    return texts


@pytest.mark.parametrize("block", [1000, 7])
def test_components_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = ["", None, " \n", "a", "A", "a b c d", "a b c d e", "É x", "é x", *copies(random.Random(block), 60, 12)]
    rows = near.link_documents(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_empty_table_and_repeated_rows(documents):
    assert near.link_documents(documents(["x"]).limit(0)).count() == 0
    rows = near.link_documents(documents([(4, "a b"), (4, "a b"), (2, "A b"), (None, "a b")])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, None), (2, 2), (4, 2), (4, 2)]


def test_sketches_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 2**63, 150, dtype=np.uint64)
    agree = []
    for _ in range(40):
        draw.shuffle(pool)
        rows = near.sketch(np.concatenate([pool[:120], pool[30:]]), np.array([0, 120, 240]))
        assert (rows != near._EMPTY).all()
        agree.append((rows[0] == rows[1]).mean())
    assert np.mean(agree) == pytest.approx(0.6, abs=0.03)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 70), (70, 100), (80, 70), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 70, 80: 70}


def test_links_skip_nothing_between_small_components():
    texts = copies(random.Random(9), 12, 20)
    links = near.similar_links(list(range(len(texts))), pa.array(texts))
    root = list(range(len(texts)))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert {i: r for i, r in enumerate(root)} == {i: r for i, (_, r) in brute_force(texts).items()}

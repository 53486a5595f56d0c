import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import latent

TONGUES = ["ba be bi bo bu".split(), "ka ke ki ko ku".split()]


def random_model(seed):
    draw = np.random.default_rng(seed)
    one = lambda *shape: draw.dirichlet(np.ones(shape[-1]), shape[:-1])
    return latent.Model(one(latent.STATES), one(latent.STATES, latent.STATES), one(latent.STATES, latent.SYMBOLS).T, np.zeros(0, np.uint64))


def test_forward_sums_over_all_paths():
    model, sequences = random_model(1), [[5], [7, 7], [1, 9, latent.END]]
    want = [math.log(sum(model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
                         * math.prod(model.emits[s, k] for s, k in zip(sequence, path))
                         for path in itertools.product(range(latent.STATES), repeat=len(sequence)))) for sequence in sequences]
    tokens, first = np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    assert latent.forward(model, tokens, first) == pytest.approx(want)


def test_each_pass_raises_the_likelihood():
    draw = np.random.default_rng(2)
    tokens, first = draw.zipf(1.5, 4000) % 50, np.arange(0, 4001, 40)
    model, scores = random_model(3), []
    for _ in range(5):
        scores.append(latent.forward(model, tokens, first).sum())
        counts = latent.expected_counts(model, tokens, first)
        assert counts[:latent.STATES].sum() == pytest.approx(100) and counts[-latent.SYMBOLS * latent.STATES:].sum() == pytest.approx(4000)
        model = latent._next_model(counts, model.frequent)
    assert scores == sorted(scores)


def test_long_documents_are_counted_as_a_whole(monkeypatch):
    draw, model = np.random.default_rng(6), random_model(7)
    first = np.cumsum([0, 1, 70, 64, 3, 200, 65, 128])
    tokens = draw.integers(0, 40, first[-1])
    whole = latent.expected_counts(model, tokens, first)
    monkeypatch.setattr(latent, "STRETCH", 64)
    assert latent.expected_counts(model, tokens, first) == pytest.approx(whole)
    monkeypatch.setattr(latent, "STRETCH", 1)
    assert latent.expected_counts(model, tokens, first) == pytest.approx(whole)
    assert whole[:latent.STATES].sum() == pytest.approx(7)
    assert whole[latent.STATES:latent.STATES + latent.STATES**2].sum() == pytest.approx(first[-1] - 7)


@pytest.mark.parametrize("shard", [8 << 20, 500])
def test_scores_of_a_table(documents, monkeypatch, shard):
    monkeypatch.setattr(latent, "SHARD_BYTES", shard)
    pick = random.Random(4)
    texts = ["", None, " \n", "Ba BA", "É é"] + [" ".join(pick.choices(pick.choice(TONGUES), k=pick.randint(1, 40))) + f" x{i // 2}" for i in range(400)]
    held_out = F.col("doc_id") % 5 == 2
    rows = {r.doc_id: r for r in latent.score(documents(texts), held_out).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 != 2 for w in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 2, len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    unseen = [rows[i] for i in range(2, len(texts), 5)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_spellings_of_a_word_are_counted_together(documents):
    texts = ["It", "it", "IT A", "a", "oF", "Of of"]
    rows = latent.count_words(documents(texts, partitions=1).repartition(len(texts), "doc_id")).collect()
    assert sorted(r.n for r in rows) == [2, 3, 3] and len({r.word for r in rows}) == 3


def test_empty_table(documents):
    assert latent.score(documents(["x"]).limit(0), F.lit(False)).count() == 0

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import prefixes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 90 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def variants(pick, groups, most):
    """Texts with words exchanged, ends cut off or added, and a footer that many share."""
    footer, texts = " ".join(f"f{i}" for i in range(25)), []
    for _ in range(groups):
        base = [f"w{pick.randrange(40)}" for _ in range(pick.randint(5, 150))]
        for _ in range(pick.randint(1, most)):
            words = [w if pick.random() > pick.choice([0, 0, 0.01, 0.02]) else f"n{pick.randrange(30)}" for w in base]
            words = words[pick.randint(0, 3):] + base[:pick.randint(0, 4)]
            texts.append(" ".join(words) + (" " + footer if pick.random() < 0.3 else ""))
            if pick.random() < 0.2:
                texts.append(texts[-1].upper())
    return texts


@pytest.mark.parametrize("frequent, block, sent", [(100_000, 1000, 500_000), (30, 2, 0)])
def test_components_equal_brute_force(documents, monkeypatch, frequent, block, sent):
    monkeypatch.setattr(prefixes, "FREQUENT", frequent)
    monkeypatch.setattr(prefixes, "BLOCK", block)
    monkeypatch.setattr(prefixes, "SENT", sent)
    edge = " ".join(f"e{i}" for i in range(11))  # nine shingles; one more word makes ten, just similar enough
    texts = ["", None, " \n", "a", "A", "a b", "A  b", "É x", "é x", edge, edge + " more", "x " + edge + " more",
             *variants(random.Random(frequent), 30, 14)]
    rows = prefixes.join_similar(documents(texts)).collect()
    want = brute_force(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len({root for _, root in want.values()}) < len(texts) - 40


def test_links_inside_a_group_that_meets_no_other(documents):
    # Both made-up texts begin with the same rare runs; they differ in runs that many short texts make frequent.
    one = [f"a{i}" for i in range(60)]
    other = [*one[:30], "z", *one[31:]]
    short = [" ".join(words[28:33]) for words in (one, other)]
    texts = [" ".join(one), " ".join(other), *(f"{text} {i}" for text in short for i in range(40))]
    rows = prefixes.join_similar(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)
    assert brute_force(texts)[1] == (58, 0)


def test_large_groups_and_chains_are_not_paired_throughout(documents, monkeypatch):
    # Made-up texts: copies of one with two words exchanged each, and a chain in which each text differs a little from the last.
    base, compared = [f"b{i}" for i in range(150)], []
    copies = [[f"c{k}_{i}" if i in (k % 150, (k * 7 + 50) % 150) else w for i, w in enumerate(base)] for k in range(300)]
    chain = [[f"d{i}" for i in range(k, k + 100)] for k in range(0, 300, 3)]
    texts = [" ".join(words) for words in [base, *copies, *chain]]
    verified = prefixes.verified
    monkeypatch.setattr(prefixes, "verified", lambda pairs, docs: compared.append(pairs.count()) or verified(pairs, docs))
    rows = prefixes.join_similar(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)
    assert sum(compared) < 5 * len(texts)


def test_shingles_shared_with_sets_of_other_sizes_do_not_travel_on(documents, monkeypatch):
    # Made-up texts: beginnings of one long text, of which only the last two are similar.
    monkeypatch.setattr(prefixes, "FREQUENT", 1)
    monkeypatch.setattr(prefixes, "frequency_classes", lambda docs: np.zeros(1 << prefixes.COUNTER_BITS, dtype=np.uint8))
    words = [f"w{i}" for i in range(1000)]
    sets = prefixes.with_prefixes(documents([" ".join(words[:n]) for n in (60, 120, 240, 480, 960, 970)]))
    places = prefixes.grouped(sets.withColumnRenamed("doc_id", "id").withColumn("row", F.monotonically_increasing_id()))
    assert {r.id for r in places.select("id").distinct().collect()} == {4, 5}


def test_texts_of_long_sets_that_are_not_similar_are_not_compared(documents, monkeypatch):
    # Made-up texts of thousands of words that share a third, and two similar ones whose sketches differ in length.
    shared, compared = [f"s{i}" for i in range(1000)], []
    texts = [" ".join(shared + [f"t{k}_{i}" for i in range(2000 + k)]) for k in range(8)]
    pair = [f"p{i}" for i in range(4200)]
    texts += [" ".join(pair), " ".join(pair[:4000])]
    monkeypatch.setattr(prefixes, "frequency_classes", lambda docs: np.zeros(1 << prefixes.COUNTER_BITS, dtype=np.uint8))
    verified = prefixes.verified
    monkeypatch.setattr(prefixes, "verified", lambda pairs, docs: compared.extend(pairs.collect()) or verified(pairs, docs))
    rows = prefixes.join_similar(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**{i: i for i in range(9)}, 9: 8}
    assert {(r.one, r.id) for r in compared} <= {(8, 9), (9, 8)}


def test_empty_table_and_repeated_rows(documents):
    assert prefixes.join_similar(documents(["x"]).limit(0)).count() == 0
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = prefixes.join_similar(documents([(4, long), (4, long), (2, long + " z"), (None, long), (4, "other")])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (2, 2), (4, 2), (4, 2), (4, 2)]

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import phrases, queries


def test_parse_cuts_the_shortest_new_phrases():
    assert phrases.parse("aababcabcd") == {"a", "ab", "abc", "abcd"}
    assert phrases.parse("") == set()


def test_likeness_is_the_share_of_common_phrases():
    pick = random.Random(1)
    texts = ["".join(pick.choices("abcdé", k=n)) for n in (0, 1, 5, 60, 3000, 3000)] + ["abcd" * 900]
    prints = phrases.fingerprints(texts)
    for a, x in zip(texts, prints):
        for b, y in zip(texts, prints):
            p, q = phrases.parse(a), phrases.parse(b)
            exact = len(p & q) / len(p | q) if p | q else 1.0
            assert phrases.likeness(x, y) == pytest.approx(exact, abs=1e-9 if len(p | q) <= 64 else 0.25)
    assert phrases.likeness(prints[4], prints[4]) == 1


@pytest.mark.parametrize("ranges", [1, 7])
@pytest.mark.parametrize("ids", [[5], [3, 1, 2], [*range(-40, 300, 7)], [4, 4, 9, None, None, 2]])
def test_next_document_follows_in_falling_order(documents, ranges, ids):
    docs = documents([(i, f"t{n}") for n, i in enumerate(ids)])
    order = sorted(((i if i is not None else float("-inf"), f"t{n}") for n, i in enumerate(ids)), key=lambda r: (-r[0], r[1]))
    want = {a[1]: b[1] for a, b in zip(order, order[1:] + order[:1])}
    rows = phrases.with_next(docs.select("doc_id", "text"), ["text"], ranges).collect()
    assert {r.text: r.next_text for r in rows} == want and len(rows) == len(ids)


def test_query_edits_the_second_half(spark, documents, tmp_path):
    texts = ["abcdé", None, "", "xyz" * 50, "xyz" * 50]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.phrase_fingerprints(spark, str(tmp_path)).collect()}
    full = [t or "" for t in texts]
    edited = {i: t[:len(t) - len(t) // 2] + full[i - 1][:len(t) // 2] for i, t in enumerate(full)}
    digests = documents([(i, t) for i, t in edited.items()]).select("doc_id", F.sha2("text", 256).alias("d")).collect()
    assert {i: r.edited_sha256 for i, r in rows.items()} == {r.doc_id: r.d for r in digests}
    assert rows[4].near_next == rows[4].near_edited == 1 and rows[3].fingerprint == rows[4].fingerprint
    assert [rows[i].n_chars for i in range(5)] == [5, 0, 0, 150, 150]


def test_empty_table(documents):
    assert phrases.with_next(documents(["x"]).limit(0), ["text"], 4).count() == 0

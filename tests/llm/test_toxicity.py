import random

import numpy as np

from quarry.llm import toxicity

# Invented words stand in for insults and for ordinary text.
BAD = ["grubbel", "snotwort", "flarnik"]
PLAIN = ["stone", "river", "walks", "table", "green", "often", "under", "light", "paper", "seven"]


def made_up(pick, toxic, misspelt=False):
    words = pick.choices(PLAIN, k=pick.randint(5, 60))
    for _ in range(1 + len(words) // 15 if toxic else 0):
        word = pick.choice(BAD)
        words.insert(pick.randrange(len(words)), word[:-1] + "x" if misspelt else word)
    return " ".join(words)


def test_learns_insults_and_their_misspellings(spark, documents):
    pick = random.Random(2)
    truth = [i % 5 == 0 for i in range(600)]
    docs = documents([made_up(pick, toxic, i >= 500) for i, toxic in enumerate(truth)])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth[:500])] + [(500, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, toxicity.Settings(steps=200))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held_out = [(scores[i] >= toxicity.THRESHOLD) == truth[i] for i in range(500, 600)]
    assert len(scores) == 600 and np.mean(held_out) > 0.95


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents(["", None, " ", "a", "é" * 100_000, "w " * 600_000])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, none)).collect()
    assert [r.score for r in rows] == [0.5] * 6


def test_parts_do_not_depend_on_blocks():
    text = "Some words, naïve and Long ones " * 20
    whole = toxicity.word_parts(text.encode(), 1 << 17)
    assert np.array_equal(whole, toxicity.word_parts(text.encode(), 1 << 17, block=13))
    assert np.array_equal(whole, toxicity.word_parts(text.upper().replace("Ï", "ï").encode(), 1 << 17))

"""Forum comment queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from quarry.plans import forum
from tests.compare import assert_same_rows

CASES = [
    (forum.average_scores, forum.AVERAGE_SCORES_SQL),
    (forum.positive_communities, forum.POSITIVE_COMMUNITIES_SQL),
    (forum.relative_scores, forum.RELATIVE_SCORES_SQL),
    (forum.best_relative_author, forum.BEST_RELATIVE_AUTHOR_SQL),
    (forum.daily_comment_counts, forum.DAILY_COMMENT_COUNTS_SQL),
    (forum.weekly_comment_means, forum.WEEKLY_COMMENT_MEANS_SQL),
    (forum.score_histogram, forum.SCORE_HISTOGRAM_SQL),
    (forum.word_count, forum.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_best_relative_keeps_ties_and_drops_non_positive(spark):
    rows = [Row(subreddit="a", author="x", score=4), Row(subreddit="a", author="y", score=4),
            Row(subreddit="a", author="z", score=1), Row(subreddit="b", author="w", score=-3),
            Row(subreddit="b", author="v", score=2), Row(subreddit="A", author=None, score=None),
            Row(subreddit="A", author="u", score=5)]
    df = spark.createDataFrame(rows, "subreddit string, author string, score bigint")
    got = sorted((r.subreddit, r.author, r.rel_score) for r in forum.best_relative_author_of(df).collect())
    assert got == [("A", "u", 1.0), ("a", "x", 4 / 3), ("a", "y", 4 / 3)]


def test_word_split_rules(spark):
    # Made-up bodies for the test.
    df = spark.createDataFrame([("Don't stop—café ok_Word word",), (None,)], "body string")
    got = {r.word: r["count"] for r in forum.word_counts_of(df, "body").collect()}
    assert got == {"Don": 1, "t": 1, "stop—café ok": 1, "Word": 1, "word": 1}


def test_histogram_constant_and_empty(spark):
    from quarry.operators.groups import histogram
    df = spark.createDataFrame([(3,), (3,)], "score bigint")
    rows = sorted(tuple(r) for r in histogram(df, "score").collect())
    assert rows[0] == (0, 3.0, 3.0, 2) and all(r[3] == 0 and r[1] == r[2] == 3.0 for r in rows[1:])
    empty = spark.createDataFrame([], "score bigint")
    assert histogram(empty, "score").count() == 0


def test_sample_is_exact_and_partition_independent(spark, sf):
    a = forum.sample_comments(spark, sf, n=100, seed=7)
    b_src = forum.comments(spark, sf).repartition(5)
    from quarry.operators.sampling import sample_exact
    b = sample_exact(b_src.select(*forum.SAMPLE_COLUMNS), 100, forum.SAMPLE_COLUMNS, 7)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert len(ra) == 100 and ra == rb

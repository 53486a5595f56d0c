"""Edge cases: empty inputs, single rows, samples larger than the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import groups, sampling, stats
from quarry.plans import climate, experiments, gilded, sensors, weekend


def test_sample_larger_than_table_returns_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, v string")
    got = sorted(tuple(r) for r in sampling.sample_exact(df, 10, ["id", "v"], 3).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]
    assert sampling.sample_exact(df, 0, ["id", "v"], 3).count() == 0


def test_balance_with_no_positives_is_empty(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id int, y int")
    assert sampling.balance_classes(df, "y", ["id"], 1).count() == 0


def test_host_split_always_has_both_sides(spark):
    for hosts in (["h1", "h2"], [f"h{i}" for i in range(7)]):
        df = spark.createDataFrame([(h,) for h in hosts], "host string")
        splits = {r.split for r in sensors.split_hosts(df, 0.5, 42).collect()}
        assert splits == {"train", "valid"}


def test_empty_and_single_row_statistics(spark):
    empty = spark.createDataFrame([], "g string, v double")
    assert groups.histogram(empty, "v").count() == 0
    r = stats.anova(empty, "g", "v").first()
    assert r.k == 0 and r.f is None
    one = spark.createDataFrame([("a", 1.0)], "g string, v double")
    t = stats.two_sample_t(one, F.col("g") == "a", "v").first()
    assert t.t is None and t.p_value is None
    assert stats.pearson(one, "v", "v").first().r is None


def test_copies_of_a_row_are_drawn_independently(spark):
    df = spark.createDataFrame([(1,)] * 500 + [(2,)] * 500, "id int")
    drawn = [r.id for r in sampling.sample_exact(df, 200, ["id"], 5).collect()]
    assert len(drawn) == 200 and 60 < drawn.count(1) < 140


def test_study_answers_every_question_without_instructors(spark):
    users = spark.createDataFrame([(i, False, 1, i % 3) for i in range(20)],
                                  "uid long, is_instructor boolean, login_count long, search_count long")
    answers = {r.question: r.p_value for r in experiments.ab_study_of(users).collect()}
    assert len(answers) == 4 and answers["more_instructor_searches"] is None and answers["more_searches"] is not None


def test_community_without_days_gives_nulls(spark, sf):
    assert weekend.weekend_mann_whitney(spark, sf, "nowhere").first().p_value is None
    study = weekend.weekend_study(spark, sf, "nowhere").collect()
    assert len(study) == 15 and all(r.p_value is None for r in study)
    assert [r.n for r in weekend.weekend_normality(spark, sf, "nowhere").collect()] == [0, 0]
    assert weekend.transform_screen(spark, sf, "nowhere").count() == 4


def test_indicators_for_many_categories(spark, tmp_path):
    comments = spark.range(10_001).selectExpr("cast(id as string) AS id", "concat('c', id) AS distinguished")
    comments.write.parquet(f"{tmp_path}/forum_comments.parquet")
    row = gilded.one_hot_distinguished(spark, str(tmp_path)).first()
    assert len(row.categories) == 10_001 and sum(row.indicators) == 1
    assert row.categories[list(row.indicators).index(1)] == f"c{row.id}"


def test_features_without_any_value_are_zero(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [tuple(r) for r in climate.fill_means(df, df, ["a", "b"]).collect()] == [(1.0, 0.0), (1.0, 0.0)]

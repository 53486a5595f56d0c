"""Sessions, rising pages, channel tests, weekly assumptions and the GPS document round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.compare import assert_same_rows

from quarry.operators import stats
from quarry.plans import forum, hosts, logs, pages, weekend


def test_rising_pages_match_sql(spark, duck, sf):
    assert_same_rows(pages.rising_pages(spark, sf), duck, pages.RISING_PAGES_SQL)


def test_sessions_end_after_half_an_hour_of_silence(spark, tmp_path):
    # Made-up log lines.
    times = ["01/Mar/2023:23:50:00 +0000", "02/Mar/2023:00:20:00 +0000", "02/Mar/2023:01:50:01 +0100",
             "02/Mar/2023:00:20:00 +0000", "31/Feb/2023:00:20:00 +0000", "02/Mär/2023:00:20:00 +0000"]
    lines = [("f", f'h - - [{t}] "GET /x HTTP/1.0" 200 7') for t in times]
    spark.createDataFrame(lines, "file string, line string").write.parquet(f"{tmp_path}/access_lines.parquet")
    rows = logs.host_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r.requests, r.bytes) for r in rows] == [(3, 21), (1, 7)]
    assert rows[0].session_end - rows[0].session_start == dt.timedelta(minutes=30)


def test_sessions_keep_every_line(spark, sf):
    total = sum(r.requests for r in logs.host_sessions(spark, sf).collect())
    assert total == logs.parse_access_log(spark, sf).count()


def test_channels_are_tested_like_single_columns(spark, sf):
    rows = {r.channel: r for r in hosts.sensor_channel_tests(spark, sf).collect()}
    alone = hosts.host_anova(spark, sf).first()
    assert set(rows) == set(hosts.CHANNELS)
    assert (rows["cpu_percent"].hosts, rows["cpu_percent"].n) == (alone.k, alone.n)
    assert rows["cpu_percent"].f == pytest.approx(alone.f)


def test_weekly_assumptions(spark, sf):
    rows = {r.test: r for r in weekend.weekly_assumptions(spark, sf).collect()}
    assert rows["levene"].n == rows["normal_weekday"].n + rows["normal_weekend"].n
    weeks = weekend.weekly_means_of(weekend._daily(spark, sf, "canada"))
    want = stats.brown_forsythe(weeks, "weekend", "mean_count").first()
    assert rows["levene"].p_value == pytest.approx(want.p_value)
    none = weekend.weekly_assumptions(spark, sf, "nowhere").collect()
    assert len(none) == 3 and all(r.n == 0 and r.p_value is None for r in none)


def test_reply_trees_follow_chains_of_any_length(spark, tmp_path):
    chain = [("a", "t3_x", 1), *((f"c{i}", f"t1_{f'c{i - 1}' if i else 'a'}", 1) for i in range(70))]
    others = [("b", "t3_x", 1), ("d", "t1_a", 2), ("d", "t1_b", None), ("e", "t1_e", 1), ("f", "t1_g", 1), ("g", "t1_f", 1),
              ("h", "t1_gone", 1), ("i", "t1_h", 1), ("k", "t1_f", 1)]
    spark.createDataFrame(chain + others, "id string, parent_id string, retrieved_on long").write.parquet(
        f"{tmp_path}/forum_comments.parquet")
    rows = {r.id: (r.replies, r.depth) for r in forum.reply_trees(spark, str(tmp_path)).collect()}
    assert rows == {"a": (71, 70), "b": (0, 0)}

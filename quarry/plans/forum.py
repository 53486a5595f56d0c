"""Forum comment analytics: community score summaries, relative scores,
comment activity by day and week, score distribution and word counts.

Queries take ``(spark, folder)`` and read the ``forum_comments`` table from
that folder. The ``*_job`` functions are the file-to-file versions: they read
comment dumps as JSON lines with a declared schema and write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import epoch_text_to_day, is_weekend, iso_week, iso_year
from quarry.functions.text import tokens
from quarry.operators.groups import best_relative_rows, histogram, relative_to_group
from quarry.operators.sampling import sample_exact
from quarry.session import reliable_checkpoint
from quarry.sources.files import COMMENT_SCHEMA, read_json_lines, read_text, write_csv, write_json
from quarry.sources.tables import read_table


def comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_comments")


# ---------------------------------------------------------------- community means

def average_scores_of(df: DataFrame) -> DataFrame:
    """Mean non-NULL score per community (exact text); every row counts."""
    return df.groupBy("subreddit").agg(F.avg("score").alias("average_score"))


def average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean comment score per community."""
    return average_scores_of(comments(spark, folder))


AVERAGE_SCORES_SQL = """
SELECT subreddit, avg(score) AS average_score
FROM forum_comments GROUP BY subreddit
"""


def average_scores_job(spark: SparkSession, comments_path: str, out_dir: str) -> DataFrame:
    """Read comment JSON lines, write the means twice as CSV: by name and by mean.

    Strings sort by their bytes, so capitalised names come first.
    """
    df = read_json_lines(spark, comments_path, COMMENT_SCHEMA).select("subreddit", "score")
    # One row per community, written once and sorted twice.
    result = reliable_checkpoint(average_scores_of(df))
    write_csv(result.orderBy(F.col("subreddit").asc()), f"{out_dir}/by_subreddit")
    write_csv(result.orderBy(F.col("average_score").asc(), F.col("subreddit").asc()),
              f"{out_dir}/by_score")
    return result


def positive_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities whose mean score is above zero, with their sizes."""
    df = comments(spark, folder)
    return (df.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("n"), F.count("score").alias("n_scored"),
                 F.avg("score").alias("mean_score"))
            .filter(F.col("mean_score") > 0))


POSITIVE_COMMUNITIES_SQL = """
SELECT subreddit, count(*) AS n, count(score) AS n_scored, avg(score) AS mean_score
FROM forum_comments GROUP BY subreddit HAVING avg(score) > 0
"""


def relative_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored comment's score divided by its community's (positive) mean."""
    df = comments(spark, folder).select("id", "subreddit", "author", "score")
    out = relative_to_group(df, "subreddit", "score")
    return out.select("id", "subreddit", "author", "score", "mean_score", "rel_score")


RELATIVE_SCORES_SQL = """
WITH m AS (SELECT subreddit, avg(score) AS mean_score FROM forum_comments
           GROUP BY subreddit HAVING avg(score) > 0)
SELECT c.id, c.subreddit, c.author, c.score, m.mean_score, c.score / m.mean_score AS rel_score
FROM forum_comments c JOIN m USING (subreddit) WHERE c.score IS NOT NULL
"""


def best_relative_author_of(df: DataFrame) -> DataFrame:
    """Authors of each community's best comment relative to its mean score."""
    rows = df.select("subreddit", "author", "score").filter(F.col("score").isNotNull())
    best = best_relative_rows(rows, "subreddit", "score")
    return best.select("subreddit", "author", "rel_score")


def best_relative_author(spark: SparkSession, folder: str) -> DataFrame:
    return best_relative_author_of(comments(spark, folder))


BEST_RELATIVE_AUTHOR_SQL = """
WITH s AS (SELECT subreddit, avg(score) AS mean_score, max(score) AS top
           FROM forum_comments GROUP BY subreddit HAVING avg(score) > 0)
SELECT c.subreddit, c.author, c.score / s.mean_score AS rel_score
FROM forum_comments c JOIN s USING (subreddit) WHERE c.score = s.top
"""


def best_relative_author_job(spark: SparkSession, comments_path: str, out_dir: str) -> DataFrame:
    """Read comment JSON lines and write the best relative authors as JSON lines."""
    df = read_json_lines(spark, comments_path, COMMENT_SCHEMA)
    result = best_relative_author_of(df)
    return write_json(result, out_dir)


# ---------------------------------------------------------------- activity over time

def daily_counts_of(df: DataFrame) -> DataFrame:
    """Comments per community per UTC day; days without comments are absent."""
    return (df.select("subreddit", epoch_text_to_day("created_utc").alias("day"))
            .groupBy("day", "subreddit").agg(F.count(F.lit(1)).alias("comment_count")))


def daily_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of comments per community per day."""
    return daily_counts_of(comments(spark, folder)).select("day", "subreddit", "comment_count")


DAILY_COMMENT_COUNTS_SQL = """
SELECT date '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS day,
       subreddit, count(*) AS comment_count
FROM forum_comments GROUP BY 1, 2
"""


def daily_comment_counts_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Compute the daily counts and write them as JSON lines."""
    result = daily_comment_counts(spark, folder)
    return write_json(result, out_dir)


def community_daily_counts(df: DataFrame, community: str = "canada",
                           years: tuple[int, int] = (2012, 2013)) -> DataFrame:
    """Daily comment counts of one community over a span of calendar years.

    Columns: day, count (double, for the statistics), weekend flag.
    The community filter is pushed into the scan.
    """
    days = (df.filter(F.col("subreddit") == community)
            .select(epoch_text_to_day("created_utc").alias("day"))
            .filter(F.year("day").between(years[0], years[1]))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    return days.select("day", F.col("n").cast("double").alias("count"), is_weekend(F.col("day")).alias("weekend"))


def weekly_means_of(daily: DataFrame) -> DataFrame:
    """Mean daily count per weekend flag and ISO year and week."""
    return (daily.select("weekend", iso_year(F.col("day")).alias("iso_year"),
                         iso_week(F.col("day")).alias("iso_week"), "count")
            .groupBy("weekend", "iso_year", "iso_week")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("count").alias("mean_count")))


def weekly_comment_means(spark: SparkSession, folder: str, community: str = "canada") -> DataFrame:
    """Mean daily comment count per ISO week, weekdays and weekends apart."""
    daily = community_daily_counts(comments(spark, folder), community)
    return weekly_means_of(daily)


WEEKLY_COMMENT_MEANS_SQL = """
WITH d AS (
  SELECT date '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS day,
         count(*) AS n
  FROM forum_comments WHERE subreddit = 'canada' GROUP BY 1)
SELECT isodow(day) >= 6 AS weekend, CAST(isoyear(day) AS INTEGER) AS iso_year,
       CAST(week(day) AS INTEGER) AS iso_week, count(*) AS days, avg(n) AS mean_count
FROM d WHERE year(day) BETWEEN 2012 AND 2013 GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- distribution

def score_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of comment scores from the smallest to the largest."""
    return histogram(comments(spark, folder).select("score"), "score", bins)


SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(score AS DOUBLE) AS v FROM forum_comments WHERE score IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 0 ELSE least(9, floor((v.v - s.lo) / s.w)) END AS INTEGER) AS bin,
             count(*) AS n FROM v, s GROUP BY 1),
e AS (SELECT CAST(i AS INTEGER) AS bin, s.lo, s.hi, s.w FROM s, range(10) t(i))
SELECT e.bin,
       CASE WHEN e.w = 0 THEN e.lo ELSE e.lo + e.bin * e.w END AS lower,
       CASE WHEN e.w = 0 THEN (CASE WHEN e.bin = 0 THEN e.hi ELSE e.lo END)
            ELSE e.lo + (e.bin + 1) * e.w END AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM e LEFT JOIN b USING (bin)
"""


# ---------------------------------------------------------------- words

def word_counts_of(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each word; split on ASCII punctuation and white space, case kept."""
    words = lines.select(F.explode(tokens(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all comment bodies."""
    return word_counts_of(comments(spark, folder).select("body"), "body")


WORD_COUNT_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(body, '[!-/:-@\[-`{-~ \t\n\x0B\f\r]+')) AS word
           FROM forum_comments WHERE body IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""


def word_count_job(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Read text one line per row and write word counts as CSV, most frequent first."""
    result = word_counts_of(read_text(spark, text_path), "value")
    return write_csv(result.orderBy(F.col("count").desc(), F.col("word").asc()), out_dir)


# ---------------------------------------------------------------- sampling

SAMPLE_COLUMNS = ["id", "subreddit", "author", "score", "created_utc", "body"]


def sample_comments(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` comment rows drawn without replacement, repeatable by seed."""
    df = comments(spark, folder).select(*SAMPLE_COLUMNS)
    return sample_exact(df, n, SAMPLE_COLUMNS, seed)


# ---------------------------------------------------------------- replies

def reply_trees(spark: SparkSession, folder: str) -> DataFrame:
    """For each comment that opens a discussion: replies at any depth, and the longest chain of them.

    Every comment points to its parent, and in each round to where that one points, so chains are
    followed in as many rounds as their length has binary digits. Rounds end when none gets further;
    what is left then runs in circles.
    """
    latest = comments(spark, folder).groupBy("id").agg(F.max_by("parent_id", F.struct(
        F.col("retrieved_on").isNotNull(), "retrieved_on", "parent_id")).alias("parent_id"))
    opens = F.col("parent_id").startswith("t3_")
    links = reliable_checkpoint(latest.filter(opens | F.col("parent_id").startswith("t1_")).select(
        "id", F.when(opens, F.col("id")).otherwise(F.substring("parent_id", 4, 1 << 30)).alias("at"),
        F.when(opens, 0).otherwise(1).cast("long").alias("steps"), opens.alias("arrived")))
    waiting = None
    while (left := links.filter("NOT arrived").count()) != waiting:
        waiting = left
        further = links.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                               F.col("arrived").alias("there"))
        moved = links.filter("NOT arrived").join(further, "at").select(
            "id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("there").alias("arrived"))
        links = reliable_checkpoint(links.filter("arrived").unionByName(moved))
    return (links.filter("arrived").groupBy(F.col("at").alias("id"))
            .agg((F.count(F.lit(1)) - 1).alias("replies"), F.max("steps").cast("int").alias("depth")))

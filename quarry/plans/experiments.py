"""A/B study of a new search box: did it change whether users search, and how
much, for all users and for instructors?

Users with an odd ``uid`` saw the new box (cohort ``new``), even ones the old
(cohort ``old``); the remainder is taken non-negative. Rows sharing a uid are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import assign_cohort
from quarry.operators.reshape import with_every
from quarry.operators.stats import chi_square_2x2, mann_whitney
from quarry.sources.files import SEARCH_USER_SCHEMA, read_json_lines
from quarry.sources.tables import read_table

SEGMENTS = ("all", "instructors")


def users_of(df: DataFrame) -> DataFrame:
    """One row per uid with cohort, instructor flag and search count."""
    return (df.select("uid", "is_instructor", "search_count").dropDuplicates(["uid"])
            .withColumn("new", assign_cohort(F.col("uid")) == 1)
            .withColumn("instructor", F.coalesce(F.col("is_instructor"), F.lit(False))))


def _segmented(users: DataFrame) -> DataFrame:
    """Each user once in segment ``all`` and again in ``instructors`` if one."""
    segs = F.when(F.col("instructor"), F.array(F.lit("all"), F.lit("instructors"))).otherwise(F.array(F.lit("all")))
    return users.withColumn("segment", F.explode(segs))


def _cells(users: DataFrame) -> DataFrame:
    """The 2x2 counts of both segments from one aggregate pass (always two rows)."""
    searched = F.col("search_count") > 0
    aggs = []
    for seg, cond in (("all", F.lit(True)), ("instructors", F.col("instructor"))):
        for cohort, cc in (("new", F.col("new")), ("old", ~F.col("new"))):
            aggs.append(F.count(F.when(cond & cc & ~searched, 1)).alias(f"{seg}_{cohort}_none"))
            aggs.append(F.count(F.when(cond & cc & searched, 1)).alias(f"{seg}_{cohort}_searched"))
    wide = users.agg(*aggs)
    stack = ", ".join(f"'{s}', {s}_new_none, {s}_new_searched, {s}_old_none, {s}_old_searched" for s in SEGMENTS)
    return wide.selectExpr(f"stack(2, {stack}) AS (segment, new_none, new_searched, old_none, old_searched)")


def contingency_of(users: DataFrame) -> DataFrame:
    cells = _cells(users)
    stack = ("stack(2, 'new', new_none, new_searched, 'old', old_none, old_searched) "
             "AS (cohort, no_search, searched)")
    return cells.selectExpr("segment", stack).select(
        "segment", "cohort", F.col("no_search").cast("bigint"), F.col("searched").cast("bigint"))


def search_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Two by two counts of cohort against any search, per segment."""
    return contingency_of(users_of(read_table(spark, folder, "search_users")))


SEARCH_USERS_SQL = """
WITH u AS (SELECT DISTINCT ON (uid) uid, coalesce(is_instructor, false) AS instructor, search_count,
                  CASE WHEN uid % 2 <> 0 THEN 'new' ELSE 'old' END AS cohort FROM search_users),
s AS (SELECT 'all' AS segment, * FROM u UNION ALL SELECT 'instructors', * FROM u WHERE instructor),
g AS (SELECT * FROM (VALUES ('all'), ('instructors')) a(segment), (VALUES ('new'), ('old')) b(cohort))
"""

SEARCH_CONTINGENCY_SQL = SEARCH_USERS_SQL + """
SELECT g.segment, g.cohort,
       CAST(count(s.uid) FILTER (WHERE s.search_count = 0) AS BIGINT) AS no_search,
       CAST(count(s.uid) FILTER (WHERE s.search_count > 0) AS BIGINT) AS searched
FROM g LEFT JOIN s ON s.segment = g.segment AND s.cohort = g.cohort GROUP BY 1, 2
"""


def chi_square_of(users: DataFrame) -> DataFrame:
    out = chi_square_2x2(_cells(users), ["segment"], "new_none", "new_searched", "old_none", "old_searched")
    return out.select("segment", "chi2", F.col("dof").cast("int"), "p_value",
                      F.col("e_a").alias("e_new_none"), F.col("e_b").alias("e_new_searched"),
                      F.col("e_c").alias("e_old_none"), F.col("e_d").alias("e_old_searched"))


def search_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Yates-corrected chi-square test of cohort against any search, per segment."""
    return chi_square_of(users_of(read_table(spark, folder, "search_users")))


def mann_whitney_of(users: DataFrame) -> DataFrame:
    out = mann_whitney(_segmented(users), F.col("new"), "search_count", by=["segment"])
    return with_every(out, "segment", list(SEGMENTS)).select(
        "segment", F.coalesce("n1", F.lit(0)).alias("n_new"), F.coalesce("n2", F.lit(0)).alias("n_old"), "u", "p_value")


def search_mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-sum test of search counts, new cohort against old, per segment."""
    return mann_whitney_of(users_of(read_table(spark, folder, "search_users")))


def ab_study_of(df: DataFrame) -> DataFrame:
    """All four p-values of the study together."""
    users = users_of(df)
    chi = chi_square_of(users).select(
        F.when(F.col("segment") == "all", "more_users").otherwise("more_instructors").alias("question"), "p_value")
    mw = mann_whitney_of(users).select(
        F.when(F.col("segment") == "all", "more_searches").otherwise("more_instructor_searches").alias("question"),
        "p_value")
    return chi.unionByName(mw)


def ab_study(spark: SparkSession, folder: str) -> DataFrame:
    return ab_study_of(read_table(spark, folder, "search_users"))


def ab_study_job(spark: SparkSession, users_path: str) -> DataFrame:
    """Read the experiment's users as JSON lines and report the four p-values."""
    return ab_study_of(read_json_lines(spark, users_path, SEARCH_USER_SCHEMA))

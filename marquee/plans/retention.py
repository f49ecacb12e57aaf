"""Retention: how many users of a starting month still rate in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.activity import utc_date
from marquee.sources import tables


def retention(ratings: DataFrame) -> DataFrame:
    """Active users per cohort and month: cohort_month, months_after, n_active, n_cohort.

    A user's cohort is the UTC month of their first rating.  Rows without
    rated_at are ignored.  A user's months form a short list, bounded by the
    calendar and not by how much they rate, so one shuffle by user is enough.
    """
    dated = ratings.where(F.col("rated_at").isNotNull()).select(
        "user_id", F.trunc(utc_date("rated_at"), "month").alias("month"))
    users = dated.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = users.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("n_active"))
    after = F.months_between("month", "cohort_month").cast("bigint").alias("months_after")
    # Every user of a cohort is active in its first month.
    cohort = F.max("n_active").over(Window.partitionBy("cohort_month")).alias("n_cohort")
    return active.select("cohort_month", after, "n_active", cohort)


def user_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month."""
    return retention(tables.ratings(spark, data_dir))


USER_RETENTION_BY_COHORT_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month
           FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS n_cohort FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after,
       count(*) AS n_active, any_value(n_cohort) AS n_cohort
FROM a JOIN c USING (user_id) JOIN n USING (cohort_month)
GROUP BY cohort_month, month
"""

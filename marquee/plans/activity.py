"""Analyses of the ratings table alone: activity counts, means and row hygiene.

Every count here is a partial-then-final aggregate, so a heavy rater costs
one partial row per task.  Nothing joins; the only shuffles are the
aggregations' own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import format_decimal, text_key
from marquee.operators.aggregates import (collect_by_key, count_by_key, group_ties, latest_by_key,
                                          sum_count_mean)
from marquee.operators.filters import having_count_above, having_mean_between
from marquee.operators.ranking import number_rows, top_k
from marquee.operators.sets import distinct_rows
from marquee.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


# Users who gave more than n ratings (n_ratings counts every row).
def active_users(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return having_count_above(tables.ratings(spark, data_dir), ["user_id"], n, "n_ratings")


ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id HAVING count(*) > 50
"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating rows per user."""
    return count_by_key(tables.ratings(spark, data_dir), ["user_id"], "n_ratings")


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id
"""


def active_users_by_month(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per UTC calendar month of rated_at, users with more than n ratings that month."""
    r = tables.ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    monthly = r.select("user_id", F.trunc(utc_date("rated_at"), "month").alias("month"))
    return having_count_above(monthly, ["month", "user_id"], n, "n_ratings")


ACTIVE_USERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, user_id,
       count(*) AS n_ratings
FROM ratings WHERE rated_at IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 20
"""


def movies_rated_more_than(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Movies with more than n rating rows (unknown movies included)."""
    return having_count_above(tables.ratings(spark, data_dir), ["movie_id"], n, "n_ratings")


MOVIES_RATED_MORE_THAN_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id HAVING count(*) > 50
"""


def top_movies_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the most rating rows, ties by movie_id ascending."""
    counts = count_by_key(tables.ratings(spark, data_dir), ["movie_id"], "n_ratings")
    return top_k(counts, [F.col("n_ratings").desc(), F.col("movie_id").asc()], k, "position")


TOP_MOVIES_BY_COUNT_SQL = """
SELECT movie_id, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS position
FROM (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
ORDER BY n_ratings DESC, movie_id LIMIT 10
"""


def user_counts_in_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts per user numbered in report order: ids compared as text."""
    counts = count_by_key(tables.ratings(spark, data_dir), ["user_id"], "n_ratings")
    return number_rows(counts, [text_key("user_id")], "position")


USER_COUNTS_IN_TEXT_ORDER_SQL = """
SELECT user_id, n_ratings, row_number() OVER (ORDER BY CAST(user_id AS VARCHAR)) AS position
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id)
"""


def users_by_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating count, the users who have exactly that count."""
    counts = count_by_key(tables.ratings(spark, data_dir), ["user_id"], "n_ratings")
    return group_ties(counts, "n_ratings", "user_id", "user_ids", "n_users")


USERS_BY_RATING_COUNT_SQL = """
SELECT n_ratings, list(user_id ORDER BY user_id) AS user_ids, count(*) AS n_users
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id)
GROUP BY n_ratings
"""


def movies_rated_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated movie ids, ascending, one entry per rating row."""
    return collect_by_key(tables.ratings(spark, data_dir), ["user_id"], "movie_id",
                          "movie_ids", "n")


MOVIES_RATED_BY_USER_SQL = """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n
FROM ratings GROUP BY user_id
"""


def rating_counts_by_user_and_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user rated each movie, a row per pair.

    Holds what ``movies_rated_by_user`` does without a list that grows with
    the heaviest account.
    """
    return count_by_key(tables.ratings(spark, data_dir), ["user_id", "movie_id"], "n_ratings")


RATING_COUNTS_BY_USER_AND_MOVIE_SQL = """
SELECT user_id, movie_id, count(*) AS n_ratings FROM ratings GROUP BY user_id, movie_id
"""


def user_mean_ratings(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Mean rating of users with more than n non-null ratings."""
    stats = sum_count_mean(tables.ratings(spark, data_dir), ["user_id"], "rating")
    return stats.where(F.col("n") > F.lit(n)).select("user_id", "n", "avg_rating")


USER_MEAN_RATINGS_SQL = """
SELECT user_id, count(rating) AS n, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING count(rating) > 50
"""


def rating_histogram_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (movie, rating value); a null rating is its own group."""
    return count_by_key(tables.ratings(spark, data_dir), ["movie_id", "rating"], "n")


RATING_HISTOGRAM_BY_MOVIE_SQL = """
SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY movie_id, rating
"""


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Sum, count and mean of non-null ratings per movie, with the mean as text."""
    stats = sum_count_mean(ratings, ["movie_id"], "rating")
    return stats.withColumn("avg_text", format_decimal("avg_rating"))


def rating_stats_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count, mean and two-decimal mean of ratings per movie."""
    return rating_stats(tables.ratings(spark, data_dir))


RATING_STATS_BY_MOVIE_SQL = """
SELECT movie_id, sum(rating) AS rating_sum, count(rating) AS n,
       sum(rating) / count(rating) AS avg_rating,
       printf('%.2f', sum(rating) / count(rating)) AS avg_text
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def movies_mean_in_band(spark: SparkSession, data_dir: str, lo: float = 4.4,
                        hi: float = 4.7) -> DataFrame:
    """Movies whose mean rating over all raters lies in [lo, hi]."""
    kept = having_mean_between(tables.ratings(spark, data_dir), ["movie_id"], "rating", lo, hi)
    return kept.select("movie_id", "avg_rating", "n")


MOVIES_MEAN_IN_BAND_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
HAVING avg(rating) BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE
"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with exact repeated rows removed (nulls equal)."""
    return distinct_rows(tables.ratings(spark, data_dir))


DISTINCT_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, movie).

    Latest rated_at wins (null counts as earliest), then latest ingested_at,
    then the greater rating (null lowest).
    """
    order = [F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("ingested_at"),
             F.col("rating").isNotNull(), F.col("rating")]
    return latest_by_key(ratings.select(*RATING_COLUMNS), ["user_id", "movie_id"], order)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(tables.ratings(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, ingested_at DESC,
                                    rating DESC NULLS LAST) = 1
"""


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs with two or more rows: rows, distinct values, exact repeats.

    Exact repeats are collapsed first (a partial aggregate over all five
    columns), then pairs are summarised from the distinct rows.
    """
    r = tables.ratings(spark, data_dir)
    rows = r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count_distinct("rating").alias("n_values"),
        F.count(F.lit(1)).alias("_distinct_rows"))
    return (pairs.where(F.col("n_rows") >= 2)
            .select("user_id", "movie_id", "n_rows", "n_values",
                    (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_repeats")))


REPEATED_RATING_PAIRS_SQL = """
WITH copies AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS c
  FROM ratings GROUP BY user_id, movie_id, rating, rated_at, ingested_at)
SELECT user_id, movie_id, CAST(sum(c) AS BIGINT) AS n_rows, count(DISTINCT rating) AS n_values,
       CAST(sum(c) - count(*) AS BIGINT) AS n_exact_repeats
FROM copies GROUP BY user_id, movie_id HAVING sum(c) >= 2
"""

"""Monthly rating figures that are published once and restated when ratings arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.plans.activity import utc_date
from marquee.session import fresh_path
from marquee.sources import tables
from marquee.sources.changes import read_keyed, replace_keys

GROUP = ["month", "movie_id"]


def _known_since(day: dt.date) -> Column:
    """Ratings given or ingested on this UTC day or later; a filter that the Parquet scan can use."""
    begin = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return (F.col("rated_at") >= begin) | (F.col("ingested_at") >= begin)


def publish_months(spark: SparkSession, table: str, ratings: DataFrame, through: dt.date | None = None) -> None:
    """Add the versions published since the last call to the table of figures stored at ``table``.

    A rating first counts on the first day of the month after it was given or
    ingested, whichever is later.  Each such day publishes new figures for the
    movies and months that gained ratings; ``through`` is the last day to
    publish, by default the last that the ratings call for.  Days that the table
    already has are left as they are, so a call that is repeated adds nothing.

    Only ratings that counted after the last stored day are read.  They are
    added to the totals of the newest stored versions, so the work of a month
    does not grow with the history.
    """
    stored = read_keyed(spark, table, ["published_on"])
    last = None if stored is None else stored.agg(F.max("published_on")).first()[0]
    if last is not None:
        ratings = ratings.where(_known_since(last))
    if through is not None:
        ratings = ratings.where(~F.coalesce(_known_since(through.replace(day=1)), F.lit(False)))
    known = F.greatest(utc_date("rated_at"), utc_date("ingested_at"))
    rows = ratings.where("rated_at IS NOT NULL").select(
        "movie_id", "rating", F.trunc(utc_date("rated_at"), "month").alias("month"),
        F.add_months(F.trunc(known, "month"), 1).alias("published_on"))
    new = rows.groupBy(*GROUP, "published_on").agg(F.count(F.lit(1)).alias("n_ratings"), F.count("rating").alias("n_rated"),
                                                   F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total"))
    if last is not None:
        touched = join_lookup(stored, new.select(*GROUP).distinct(), GROUP, "left_semi")
        newest = touched.groupBy(*GROUP).agg(F.max(F.struct("published_on", "n_ratings", "n_rated", "total")).alias("v")).select(*GROUP, "v.*")
        new = new.unionByName(newest)
    # A movie's month has at most one row for each day of publication.
    so_far = Window.partitionBy(*GROUP).orderBy("published_on").rowsBetween(Window.unboundedPreceding, 0)
    versions = new.select(*GROUP, "published_on", *(F.sum(c).over(so_far).alias(c) for c in ("n_ratings", "n_rated", "total")))
    if last is not None:
        versions = versions.where(F.col("published_on") > F.lit(last))
    replace_keys(spark, table, versions, ["published_on"])


def published_figures(spark: SparkSession, table: str) -> DataFrame:
    """Every version in a stored table of figures: ``month, movie_id, published_on, n_ratings, avg_rating``."""
    mean = F.when(F.col("n_rated") > 0, F.col("total") / F.col("n_rated"))
    return read_keyed(spark, table, ["published_on"]).select(*GROUP, "published_on", "n_ratings", mean.alias("avg_rating"))


def restated_monthly_figures(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish each movie's monthly figures from a folder's ratings (by default to a new table); return every version."""
    table = table or fresh_path(spark, "monthly-figures")
    publish_months(spark, table, tables.ratings(spark, data_dir))
    return published_figures(spark, table)


RESTATED_MONTHLY_FIGURES_SQL = """
WITH r AS (SELECT movie_id, rating, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
           CAST(date_trunc('month', greatest(rated_at, ingested_at) AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS published_on
           FROM ratings WHERE rated_at IS NOT NULL),
v AS (SELECT DISTINCT month, movie_id, published_on FROM r)
SELECT v.month, v.movie_id, v.published_on, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM v JOIN r ON r.month = v.month AND r.movie_id = v.movie_id AND r.published_on <= v.published_on
GROUP BY ALL
"""

"""The moment at which each movie's mean rating shifted most.

A popular movie can hold a large share of all ratings, so its timeline is not
gathered in one task: running totals are carried across range partitions, and
each moment is judged on its own from the totals before it and of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.sequences import with_totals_before
from marquee.sources import tables

# Gains that differ by no more than this count as equal, and no more than this as none.
LEAST_GAIN = 1e-9


def rating_shifts(ratings: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """For each movie, the split of its ratings by time that explains most of their spread.

    A split at a time puts ratings before it on one side and all others on the
    other.  Its gain is the share of the movie's sum of squared deviations that
    goes when each side is measured from its own mean.  Of equal gains the
    earliest time wins.  Ratings that are null or not finite, or have no time,
    take no part; movies without any gain have no row.

    Ratings are first taken relative to their movie's mean and range, so that
    the gain of ratings far from zero is as exact as that of small ones.
    """
    rated = ratings.select("movie_id", "rating", "rated_at").where(
        F.col("rated_at").isNotNull() & ~F.isnan("rating") & (F.abs("rating") < float("inf")))
    scales = (rated.groupBy("movie_id")
              .agg(F.avg("rating").alias("centre"), F.min("rating").alias("low"), F.max("rating").alias("high")).where("low < high")
              .select("movie_id", "centre", (F.col("high") - F.col("low")).alias("width")).checkpoint())
    points = (join_lookup(rated, scales, "movie_id")
              .withColumn("off", (F.col("rating") - F.col("centre")) / F.col("width")).groupBy("movie_id", "rated_at")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("off").alias("off"), F.sum(F.col("off") * F.col("off")).alias("squares")))
    running = with_totals_before(points, "movie_id", "rated_at", {"n": "n_before", "off": "off_before"})
    whole = running.groupBy("movie_id").agg(F.sum("n").alias("n_all"), F.sum("off").alias("off_all"), F.sum("squares").alias("squares_all"))
    whole = join_lookup(whole, scales, "movie_id").checkpoint()

    splits = (join_lookup(running.where("n_before > 0").select("movie_id", "rated_at", "n_before", "off_before"), whole, "movie_id")
              .withColumn("n_after", F.col("n_all") - F.col("n_before"))
              .withColumn("gain", F.expr("power(off_before - n_before * off_all / n_all, 2) * n_all / (double(n_before) * n_after)"
                                         " / (squares_all - off_all * off_all / n_all)")))
    best = splits.groupBy("movie_id").agg(F.max("gain").alias("best")).where(F.col("best") > least_gain)
    first = (join_lookup(splits, best, "movie_id").where(F.col("gain") >= F.col("best") - least_gain)
             .groupBy("movie_id").agg(F.min_by(F.struct(
                 "rated_at", "gain", "n_before", "n_after",
                 F.expr("centre + width * off_before / n_before").alias("mean_before"),
                 F.expr("centre + width * (off_all - off_before) / n_after").alias("mean_after")), "rated_at").alias("s")))
    return first.select("movie_id", F.col("s.rated_at").alias("shift_at"), F.least("s.gain", F.lit(1.0)).alias("gain"),
                        "s.n_before", "s.n_after", "s.mean_before", "s.mean_after")


def movie_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, when its mean rating shifted most, with the means before and after."""
    return rating_shifts(tables.ratings(spark, data_dir))


MOVIE_RATING_SHIFTS_SQL = """
WITH r AS (SELECT movie_id, rating, rated_at FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL),
m AS (SELECT movie_id, avg(rating) AS mean, count(*) AS n, var_pop(rating) * count(*) AS spread
      FROM r GROUP BY movie_id HAVING min(rating) < max(rating)),
p AS (SELECT movie_id, rated_at, count(*) AS n, sum(rating) AS total FROM r GROUP BY movie_id, rated_at),
b AS (SELECT movie_id, rated_at, sum(n) OVER w AS n_before, sum(total) OVER w AS total_before
      FROM p WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT movie_id, rated_at, n_before::BIGINT AS n_before, (n - n_before)::BIGINT AS n_after,
             total_before / n_before AS mean_before, (mean * n - total_before) / (n - n_before) AS mean_after, spread, mean
      FROM b JOIN m USING (movie_id) WHERE n_before > 0),
g AS (SELECT *, (n_before * (mean_before - mean) ** 2 + n_after * (mean_after - mean) ** 2) / spread AS gain FROM s)
SELECT movie_id, rated_at AS shift_at, gain, n_before, n_after, mean_before, mean_after
FROM (SELECT *, max(gain) OVER (PARTITION BY movie_id) AS best FROM g)
WHERE best > 1e-9 AND gain >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rated_at) = 1
"""

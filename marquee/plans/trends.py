"""Rating trends over time: release years, monthly genre popularity, late arrivals.

Each is an aggregate of ratings first (per movie, or per movie and month),
joined to the current catalogue only after the fact table has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.plans.activity import utc_date
from marquee.plans.common import current_movies, movie_tags, tags_sql
from marquee.sources import tables

# The release year written at the end of a title: "Title (1995)", trailing
# spaces allowed.
YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def release_year(title: str = "title") -> F.Column:
    """The four-digit year in parentheses at the end of a title, or null."""
    text = F.regexp_extract(F.col(title), YEAR_PATTERN, 1)
    return F.when(text != "", text.cast("bigint"))


def release_year_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year of the current titles: rated movies, rating rows and mean rating.

    Ratings count when non-null and their movie has a current catalogue row
    whose title ends in a year; years come from the latest row per movie.
    """
    ratings = tables.ratings(spark, data_dir).where(F.col("rating").isNotNull())
    per_movie = ratings.groupBy("movie_id").agg(F.sum("rating").alias("s"),
                                                F.count(F.lit(1)).alias("c"))
    years = (current_movies(tables.movies(spark, data_dir), ["title"])
             .select("movie_id", release_year().alias("year")).where(F.col("year").isNotNull()))
    dated = join_lookup(per_movie, years, "movie_id", "inner")
    return (dated.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("c").alias("n_ratings"),
                 F.sum("s").alias("_s"))
            .select("year", "n_movies", "n_ratings",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


RELEASE_YEAR_RATING_MEANS_SQL = """
WITH cur AS (SELECT * FROM movies
             QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
years AS (SELECT movie_id, CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1), '') AS BIGINT)
                 AS year FROM cur)
SELECT year, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN years USING (movie_id)
WHERE rating IS NOT NULL AND year IS NOT NULL
GROUP BY year
"""


def genre_popularity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per genre tag of the current catalogue and UTC month of rated_at."""
    ratings = tables.ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    monthly = (ratings.select("movie_id", F.trunc(utc_date("rated_at"), "month").alias("month"))
               .groupBy("movie_id", "month").agg(F.count(F.lit(1)).alias("c")))
    tags = movie_tags(current_movies(tables.movies(spark, data_dir), ["genres"]), distinct=True)
    tagged = join_lookup(monthly, tags.select("movie_id", "genre"), "movie_id", "inner")
    return tagged.groupBy("genre", "month").agg(F.sum("c").alias("n_ratings"))


GENRE_POPULARITY_BY_MONTH_SQL = f"""
WITH cur AS (SELECT * FROM movies
             QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
tags AS (SELECT DISTINCT movie_id, unnest({tags_sql()}) AS genre FROM cur WHERE genres IS NOT NULL)
SELECT genre, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings
FROM ratings JOIN tags USING (movie_id)
WHERE rated_at IS NOT NULL
GROUP BY 1, 2
"""


def late_arrivals_by_day(spark: SparkSession, data_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Per UTC day of ingestion: rows, rows over the lateness limit, rows without rated_at."""
    ratings = tables.ratings(spark, data_dir)
    gap = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    late = gap > F.lit(lateness_hours * 3_600_000_000)
    return (ratings.groupBy(utc_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.count(F.when(F.col("rated_at").isNull(), 1)).alias("n_undated")))


LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000) AS n_late,
       count(*) FILTER (WHERE rated_at IS NULL) AS n_undated
FROM ratings GROUP BY 1
"""

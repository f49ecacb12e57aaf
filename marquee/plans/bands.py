"""Movies whose mean rating from one audience lies in a band.

Ratings are first reduced to the audience (a semi join on qualifying user
ids, measured and broadcast when small) and then aggregated per movie, so the
movie catalogue joins already-aggregated rows.  The band test uses the
unrounded mean; the two-decimal text is rendered afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import format_decimal, text_key
from marquee.operators.aggregates import sum_count_mean
from marquee.operators.joins import join_lookup, join_semi
from marquee.operators.ranking import number_rows
from marquee.plans.common import (ACTION_OR_DRAMA, current_movies, qualifying_movies,
                                  users_with_gender)
from marquee.sources import tables
from marquee.sources.tsv import tsv_line


def audience_means(ratings: DataFrame, audience_ids: DataFrame) -> DataFrame:
    """Sum, count and mean of non-null ratings per movie from the audience only."""
    kept = join_semi(ratings.select("user_id", "movie_id", "rating"), audience_ids, "user_id")
    return sum_count_mean(kept, ["movie_id"], "rating")


def rating_band(ratings: DataFrame, audience_ids: DataFrame, movies: DataFrame,
                lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """Qualifying movies (unique per movie_id) whose audience mean is in [lo, hi].

    Columns: movie_id, title, genres, avg_rating (text), mean (double), position
    (order of movie_id as text followed by 'M').
    """
    means = audience_means(ratings, audience_ids)
    kept = join_lookup(means, movies.select("movie_id", "title", "genres"), "movie_id", "inner")
    kept = kept.where(F.col("avg_rating").between(F.lit(float(lo)), F.lit(float(hi))))
    shown = kept.select("movie_id", "title", "genres",
                        format_decimal("avg_rating").alias("avg_rating"),
                        F.col("avg_rating").alias("mean"))
    return number_rows(shown, [text_key("movie_id", "M")], "position")


def movies_in_rating_band(spark: SparkSession, data_dir: str, gender: str = "M",
                          needles=ACTION_OR_DRAMA, lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """Action or Drama movies whose mean rating from male users is in [4.4, 4.7]."""
    band = rating_band(tables.ratings(spark, data_dir),
                       users_with_gender(tables.users(spark, data_dir), gender),
                       qualifying_movies(tables.movies(spark, data_dir), needles), lo, hi)
    return band.select("movie_id", "title", "genres", "avg_rating", "position")


MOVIES_IN_RATING_BAND_SQL = """
WITH q AS (SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
band AS (
  SELECT movie_id, title, genres, printf('%.2f', avg(rating)) AS avg_rating
  FROM ratings JOIN q USING (movie_id)
  WHERE rating IS NOT NULL
    AND user_id IN (SELECT user_id FROM users WHERE gender = 'M')
  GROUP BY movie_id, title, genres
  HAVING avg(rating) BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE)
SELECT *, row_number() OVER (ORDER BY CAST(movie_id AS VARCHAR) || 'M') AS position FROM band
"""


def rating_band_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating-band rows as tab-separated report lines with their position."""
    band = movies_in_rating_band(spark, data_dir)
    return band.select(tsv_line(["movie_id", "title", "genres", "avg_rating"]).alias("line"),
                       "position")


RATING_BAND_REPORT_LINES_SQL = f"""
WITH b AS ({MOVIES_IN_RATING_BAND_SQL})
SELECT CAST(movie_id AS VARCHAR) || chr(9) || coalesce(title, '') || chr(9)
       || coalesce(genres, '') || chr(9) || avg_rating AS line, position FROM b
"""


def rating_band_by_genre(spark: SparkSession, data_dir: str, gender: str = "M",
                         lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """For every genre tag, the movies whose mean from male users is in [lo, hi]."""
    from marquee.functions.tags import distinct_genre_tags
    means = audience_means(tables.ratings(spark, data_dir),
                           users_with_gender(tables.users(spark, data_dir), gender))
    kept = means.where(F.col("avg_rating").between(F.lit(float(lo)), F.lit(float(hi))))
    movies = current_movies(tables.movies(spark, data_dir), ["title", "genres"]).select(
        "movie_id", "title", "genres")
    joined = join_lookup(kept.select("movie_id", "avg_rating"), movies, "movie_id", "inner")
    return joined.select(F.explode(distinct_genre_tags("genres")).alias("genre"),
                         "movie_id", "title", "avg_rating")


RATING_BAND_BY_GENRE_SQL = """
WITH cur AS (SELECT * FROM movies
             QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
means AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
          WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'M')
          GROUP BY movie_id HAVING avg(rating) BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE),
tagged AS (SELECT DISTINCT unnest(CASE WHEN regexp_replace(genres, '\\|+$', '') = ''
                                       THEN []::VARCHAR[]
                                       ELSE string_split(regexp_replace(genres, '\\|+$', ''), '|')
                                  END) AS genre, movie_id, title
           FROM cur WHERE genres IS NOT NULL)
SELECT genre, movie_id, title, avg_rating FROM tagged JOIN means USING (movie_id)
"""

"""Rating statistics per genre tag.

A rating counts once under each distinct tag of its movie.  Ratings are
first aggregated per movie (and per audience attribute), and only those
aggregates are multiplied out over the movie's tags, so the fact table is
never exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.aggregates import count_by_key
from marquee.operators.ranking import top_k_with_ties
from marquee.plans.common import current_movies, current_profiles, movie_tags, tags_sql
from marquee.sources import tables


def current_tags(movies: DataFrame) -> DataFrame:
    """movie_id and each distinct tag of its current row."""
    return movie_tags(current_movies(movies, ["genres"]), distinct=True).select("movie_id", "genre")


def genre_mean_rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per (genre tag, rater gender)."""
    ratings = tables.ratings(spark, data_dir).where(F.col("rating").isNotNull())
    gender = current_profiles(tables.users(spark, data_dir), ["gender"]).select("user_id", "gender")
    rated = join_lookup(ratings.select("user_id", "movie_id", "rating"), gender, "user_id", "left")
    per_movie = rated.groupBy("movie_id", "gender").agg(F.sum("rating").alias("s"),
                                                         F.count(F.lit(1)).alias("c"))
    tagged = join_lookup(per_movie, current_tags(tables.movies(spark, data_dir)), "movie_id", "inner")
    return (tagged.groupBy("genre", "gender")
            .agg(F.sum("c").alias("n"), F.sum("s").alias("_s"))
            .select("genre", "gender", "n", (F.col("_s") / F.col("n")).alias("avg_rating")))


GENRE_MEAN_RATING_BY_GENDER_SQL = f"""
WITH cu AS (SELECT * FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
cm AS (SELECT * FROM movies
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
tags AS (SELECT DISTINCT movie_id, unnest({tags_sql()}) AS genre FROM cm WHERE genres IS NOT NULL)
SELECT t.genre, u.gender, count(*) AS n, avg(r.rating) AS avg_rating
FROM ratings r JOIN tags t USING (movie_id) LEFT JOIN cu u USING (user_id)
WHERE r.rating IS NOT NULL
GROUP BY t.genre, u.gender
"""


def age_genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (rater age, genre tag); unknown raters have a null age."""
    ratings = tables.ratings(spark, data_dir).select("user_id", "movie_id")
    age = current_profiles(tables.users(spark, data_dir), ["age"]).select("user_id", "age")
    aged = join_lookup(ratings, age, "user_id", "left")
    per_movie = count_by_key(aged, ["movie_id", "age"], "c")
    tagged = join_lookup(per_movie, current_tags(tables.movies(spark, data_dir)), "movie_id", "inner")
    return tagged.groupBy("age", "genre").agg(F.sum("c").alias("n_ratings"))


AGE_GENRE_RATING_COUNTS_SQL = f"""
WITH cu AS (SELECT * FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
cm AS (SELECT * FROM movies
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
tags AS (SELECT DISTINCT movie_id, unnest({tags_sql()}) AS genre FROM cm WHERE genres IS NOT NULL)
SELECT u.age, t.genre, count(*) AS n_ratings
FROM ratings r JOIN tags t USING (movie_id) LEFT JOIN cu u USING (user_id)
GROUP BY u.age, t.genre
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Within each tag, the movies ranked k or better by rating rows (ties kept)."""
    counts = count_by_key(tables.ratings(spark, data_dir), ["movie_id"], "n_ratings")
    tagged = join_lookup(counts, current_tags(tables.movies(spark, data_dir)), "movie_id", "inner")
    return top_k_with_ties(tagged.select("genre", "movie_id", "n_ratings"), "n_ratings", k, "rank",
                           partition_by=["genre"])


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH cm AS (SELECT * FROM movies
            QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
tags AS (SELECT DISTINCT movie_id, unnest({tags_sql()}) AS genre FROM cm WHERE genres IS NOT NULL),
counts AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
SELECT * FROM (SELECT genre, movie_id, n_ratings,
                      rank() OVER (PARTITION BY genre ORDER BY n_ratings DESC) AS rank
               FROM counts JOIN tags USING (movie_id)) WHERE rank <= 5
"""

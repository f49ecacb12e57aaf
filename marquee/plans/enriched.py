"""Analyses that join ratings to user profiles and the movie catalogue.

Ratings are the fact table and can be heavily skewed (one scripted account
holds a large share of all rows).  The rules used throughout:

* Aggregate before joining whenever the answer allows it: counts per user
  are joined to profiles, not rating rows.
* A dimension (current profiles, qualifying movies) is broadcast only after
  its size is measured; larger ones go through a shuffle join whose skewed
  partitions adaptive execution splits.
* A top-k is cut before the join, so the join sees k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.aggregates import count_by_key
from marquee.operators.joins import join_broadcast_lookup, join_lookup, join_semi
from marquee.operators.ranking import top_k_with_ties
from marquee.operators.sets import union_tagged
from marquee.plans.common import (ACTION_OR_DRAMA, current_profiles, qualifying_movies,
                                  users_with_gender)
from marquee.session import fresh_path
from marquee.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def with_user_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating row with the rater's current age and gender (null if unknown)."""
    profile = current_profiles(users, ["age", "gender"]).select("user_id", "age", "gender")
    return join_broadcast_lookup(ratings.select(*RATING_COLUMNS), profile, "user_id")


def ratings_with_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_user_profile(tables.ratings(spark, data_dir),
                             tables.users(spark, data_dir)).select(*RATING_COLUMNS, "age", "gender")


RATINGS_WITH_USER_PROFILE_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at, c.age, c.gender
FROM ratings r LEFT JOIN cur c USING (user_id)
"""


def counts_with_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating count per user with the current profile's gender, age and zip code."""
    counts = count_by_key(ratings, ["user_id"], "n_ratings")
    profile = current_profiles(users, ["gender", "age", "zipcode"]).select(
        "user_id", "gender", "age", "zipcode")
    return counts.join(profile, "user_id", "left")


def rating_counts_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_with_profile(tables.ratings(spark, data_dir), tables.users(spark, data_dir)).select(
        "user_id", "n_ratings", "gender", "age", "zipcode")


RATING_COUNTS_WITH_DEMOGRAPHICS_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)
SELECT user_id, n_ratings, gender, age, zipcode
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id)
LEFT JOIN cur USING (user_id)
"""


def top_raters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active raters with their current age and gender."""
    from marquee import analyses
    return analyses.top_raters(tables.ratings(spark, data_dir), tables.users(spark, data_dir), k)


TOP_RATERS_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
counts AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id),
top AS (SELECT user_id, n_ratings,
               row_number() OVER (ORDER BY n_ratings DESC, CAST(user_id AS VARCHAR)) AS position
        FROM counts ORDER BY position LIMIT 10)
SELECT user_id, age, gender, n_ratings, position FROM top LEFT JOIN cur USING (user_id)
"""


def top_raters_with_ties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most active raters, keeping a tie group that crosses the cut whole."""
    from marquee import analyses
    return analyses.top_raters(tables.ratings(spark, data_dir), tables.users(spark, data_dir), k,
                               ties="include")


TOP_RATERS_WITH_TIES_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
counts AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id),
ranked AS (SELECT user_id, n_ratings, rank() OVER (ORDER BY n_ratings DESC) AS rank FROM counts)
SELECT user_id, age, gender, n_ratings, rank FROM ranked LEFT JOIN cur USING (user_id)
WHERE rank <= 10
"""


def top_raters_per_zipcode(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each zip code of current profiles, the users ranked k or better by count."""
    counts = counts_with_profile(tables.ratings(spark, data_dir), tables.users(spark, data_dir))
    placed = counts.where(F.col("zipcode").isNotNull()).select("zipcode", "user_id", "n_ratings")
    return top_k_with_ties(placed, "n_ratings", k, "rank", partition_by=["zipcode"])


TOP_RATERS_PER_ZIPCODE_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
counts AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id),
placed AS (SELECT zipcode, user_id, n_ratings FROM counts JOIN cur USING (user_id)
           WHERE zipcode IS NOT NULL)
SELECT * FROM (SELECT zipcode, user_id, n_ratings,
                      rank() OVER (PARTITION BY zipcode ORDER BY n_ratings DESC) AS rank
               FROM placed) WHERE rank <= 3
"""


def zipcode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip code of current profiles: users, rating rows and distinct raters."""
    ratings, users = tables.ratings(spark, data_dir), tables.users(spark, data_dir)
    counts = count_by_key(ratings, ["user_id"], "n")
    profile = (current_profiles(users, ["zipcode"]).where(F.col("zipcode").isNotNull())
               .select("user_id", "zipcode"))
    placed = profile.join(counts, "user_id", "left")
    return placed.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.count("n").alias("n_raters"))


ZIPCODE_ACTIVITY_SQL = """
WITH cur AS (SELECT * FROM users
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
counts AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT zipcode, count(*) AS n_users, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       count(n) AS n_raters
FROM cur LEFT JOIN counts USING (user_id) WHERE zipcode IS NOT NULL GROUP BY zipcode
"""


def orphans(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows naming a user or movie that has no row; ``missing`` says which."""
    user_ids = users.select("user_id").distinct().withColumn("_has_user", F.lit(True))
    movie_ids = movies.select("movie_id").distinct().withColumn("_has_movie", F.lit(True))
    flagged = join_lookup(ratings.select(*RATING_COLUMNS), user_ids, "user_id", "left")
    flagged = join_lookup(flagged, movie_ids, "movie_id", "left")
    no_user, no_movie = F.col("_has_user").isNull(), F.col("_has_movie").isNull()
    missing = (F.when(no_user & no_movie, "both").when(no_user, "user").when(no_movie, "movie"))
    return (flagged.where(no_user | no_movie)
            .select(*RATING_COLUMNS, missing.alias("missing")))


def orphan_ratings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rating rows with an unknown user or movie, written as a quality table.

    ``out`` (a new folder under the shared folder by default) must not exist;
    the table is returned as read back.
    """
    path = out or fresh_path(spark, "orphan-ratings")
    orphans(tables.ratings(spark, data_dir), tables.users(spark, data_dir),
            tables.movies(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ORPHAN_RATINGS_SQL = """
SELECT r.*, CASE WHEN u.user_id IS NULL AND m.movie_id IS NULL THEN 'both'
                 WHEN u.user_id IS NULL THEN 'user' ELSE 'movie' END AS missing
FROM ratings r
LEFT JOIN (SELECT DISTINCT user_id FROM users) u USING (user_id)
LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m USING (movie_id)
WHERE u.user_id IS NULL OR m.movie_id IS NULL
"""


def ratings_by_male_users(spark: SparkSession, data_dir: str, gender: str = "M") -> DataFrame:
    """Rating rows whose author has any profile row of the given gender."""
    return join_semi(tables.ratings(spark, data_dir).select(*RATING_COLUMNS),
                     users_with_gender(tables.users(spark, data_dir), gender), "user_id")


RATINGS_BY_MALE_USERS_SQL = """
SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM users WHERE gender = 'M')
"""


def ratings_of_action_drama_movies(spark: SparkSession, data_dir: str,
                                   needles=ACTION_OR_DRAMA) -> DataFrame:
    """Rating rows of qualifying movies with the movie's title and genres."""
    movies = qualifying_movies(tables.movies(spark, data_dir), needles).select(
        "movie_id", "title", "genres")
    r = tables.ratings(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at")
    return join_lookup(r, movies, "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres")


RATINGS_OF_ACTION_DRAMA_MOVIES_SQL = """
WITH q AS (SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, q.title, q.genres
FROM ratings r JOIN q USING (movie_id)
"""


def male_ratings_of_action_drama_movies(spark: SparkSession, data_dir: str, gender: str = "M",
                                        needles=ACTION_OR_DRAMA) -> DataFrame:
    """Star join: ratings by qualifying users on qualifying movies, with title and genres."""
    from marquee.operators.joins import join_star
    movies = qualifying_movies(tables.movies(spark, data_dir), needles).select(
        "movie_id", "title", "genres")
    males = users_with_gender(tables.users(spark, data_dir), gender)
    r = tables.ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    return join_star(r, (males, "user_id"), (movies, "movie_id")).select(
        "user_id", "movie_id", "rating", "title", "genres")


MALE_RATINGS_OF_ACTION_DRAMA_MOVIES_SQL = """
WITH q AS (SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1)
SELECT r.user_id, r.movie_id, r.rating, q.title, q.genres
FROM ratings r JOIN q USING (movie_id)
WHERE r.user_id IN (SELECT user_id FROM users WHERE gender = 'M')
"""

UNION_COLUMNS = ["source", "user_id", "movie_id", "gender", "age", "occupation", "zipcode",
                 "title", "genres", "rating", "rated_at", "ingested_at", "seq"]


def tagged_union_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of users, movies and ratings in one table, labelled by source."""
    return union_tagged({"users": tables.users(spark, data_dir),
                         "movies": tables.movies(spark, data_dir),
                         "ratings": tables.ratings(spark, data_dir)}, "source", UNION_COLUMNS)


TAGGED_UNION_OF_SOURCES_SQL = """
SELECT 'users' AS source, user_id, NULL::BIGINT AS movie_id, gender, age, occupation, zipcode,
       NULL::VARCHAR AS title, NULL::VARCHAR AS genres, NULL::DOUBLE AS rating,
       NULL::TIMESTAMPTZ AS rated_at, NULL::TIMESTAMPTZ AS ingested_at, seq FROM users
UNION ALL
SELECT 'movies', NULL, movie_id, NULL, NULL, NULL, NULL, title, genres, NULL, NULL, NULL, seq
FROM movies
UNION ALL
SELECT 'ratings', user_id, movie_id, NULL, NULL, NULL, NULL, NULL, NULL, rating, rated_at,
       ingested_at, NULL FROM ratings
"""

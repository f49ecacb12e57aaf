"""Genres for movies that the catalogue lists without any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.labels import suggest_labels
from marquee.plans.common import current_movies
from marquee.sources import tables

NO_GENRES = "(no genres listed)"


def suggest_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """A genre for every rated movie that has none, as its audience's other movies suggest.

    Genres are those of the current catalogue row; empty tags and
    ``(no genres listed)`` are none.
    """
    rated = tables.ratings(spark, data_dir).select(F.col("movie_id").alias("item"), F.col("user_id").alias("member"))
    tags = F.filter(F.split("genres", r"\|"), lambda tag: ~tag.isin("", NO_GENRES))
    movies = current_movies(tables.movies(spark, data_dir), ["genres"]).select(
        F.col("movie_id").alias("item"), F.coalesce(tags, F.array().cast("array<string>")).alias("tags"))
    # The catalogue is the small side here: one row for each rated movie.
    missing = join_lookup(rated.select("item").distinct(), movies.where(F.size("tags") == 0).select("item"), "item", "left_semi")
    known = movies.select("item", F.explode("tags").alias("label"))
    return suggest_labels(rated, known, missing).toDF("movie_id", "genre")

"""Movies listed under several ids with the same title, and their joint ratings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.operators.joins import join_lookup
from marquee.plans.common import current_movies
from marquee.sources import tables


def plain_title(title: str | None) -> str | None:
    """A title without differences of case, white space or accent encoding; null if nothing is left.

    Folding can undo a decomposition, so the text is decomposed before and after.
    """
    if title is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", title).casefold())
    return " ".join(folded.split()) or None


@F.pandas_udf(StringType())
def _plain_titles(titles: pd.Series) -> pd.Series:
    return titles.map(plain_title)


def duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movie that shares its current title with another id, with the ratings of all of them.

    Columns: movie_id, main_movie_id (the smallest id of the group), title,
    n_ratings and avg_rating (over non-null ratings) of the whole group.
    """
    titled = current_movies(movies, ["title"]).select("movie_id", "title", _plain_titles("title").alias("plain"))
    titled = titled.where(F.col("plain").isNotNull())
    shared = titled.groupBy("plain").agg(F.min("movie_id").alias("main_movie_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = join_lookup(titled, shared.drop("n"), "plain").select("movie_id", "main_movie_id", "title")
    # Ratings are reduced to a row per movie before they meet the catalogue.
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    groups = join_lookup(per_movie, members.select("movie_id", "main_movie_id"), "movie_id").groupBy("main_movie_id").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"))
    return join_lookup(members, groups, "main_movie_id", "left").select(
        "movie_id", "main_movie_id", "title", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "avg_rating")


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies listed under several ids with the same title, one main id and joint ratings per group."""
    return duplicate_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))

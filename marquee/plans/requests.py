"""Answers to movie titles as people type them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.tags import genre_tags
from marquee.operators.joins import join_lookup
from marquee.operators.misspellings import closest_texts
from marquee.sources import tables


def comparable_title(title: str | None) -> str | None:
    """A title in one case, with composed accents and single spaces; null if nothing is left."""
    if title is None:
        return None
    return " ".join(unicodedata.normalize("NFC", title.casefold()).split()) or None


@F.pandas_udf(StringType())
def _comparable_titles(titles: pd.Series) -> pd.Series:
    return titles.map(comparable_title)


def title_answers(requests: DataFrame, movies: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each request, the movies whose title is closest to the typed one, and their genres.

    Every catalogue row counts, so a movie is also found by an earlier title.
    A request without a title within ``most_edits`` has no movies, and null
    distance and genres.  Columns: ``request_id``, ``movie_ids`` ascending,
    ``distance``, and ``genres``, the distinct tags of all answering rows.
    """
    asked = requests.select("request_id", "typed_title").distinct().select("request_id", _comparable_titles("typed_title").alias("typed")).checkpoint()
    titles = (movies.select(_comparable_titles("title").alias("known"), "movie_id", genre_tags("genres").alias("tags"))
              .where(F.col("known").isNotNull()).groupBy("known")
              .agg(F.collect_set("movie_id").alias("ids"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags")).checkpoint())
    closest = closest_texts(asked.select("typed"), titles.select("known"), most_edits)
    answers = join_lookup(closest, titles, "known").groupBy("typed").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("movie_ids"), F.min("distance").alias("distance"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))), ",").alias("genres")).checkpoint()
    return join_lookup(asked, answers, "typed", "left").select(
        "request_id", F.coalesce("movie_ids", F.array().cast("array<bigint>")).alias("movie_ids"), "distance", "genres")


def answer_title_requests(spark: SparkSession, data_dir: str, most_edits: int = 2) -> DataFrame:
    """Answer every typed title with the movies it most likely means, in spite of typing errors."""
    return title_answers(tables.title_requests(spark, data_dir), tables.movies(spark, data_dir), most_edits)

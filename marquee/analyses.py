"""The five classic rating analyses as functions of DataFrames.

These take the users, movies and ratings tables (typed as in
:mod:`marquee.schemas`, or as loaded from delivered lines) and return the
result rows; the ``(spark, data_dir)`` versions in :mod:`marquee.plans` read
the tables from a folder and call these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import text_key
from marquee.operators.aggregates import count_by_key, latest_by_key
from marquee.operators.filters import having_count_above
from marquee.operators.joins import join_lookup
from marquee.operators.ranking import top_k, top_k_with_ties
from marquee.plans.bands import rating_band
from marquee.plans.catalog import genres_of_matching
from marquee.plans.common import ACTION_OR_DRAMA, qualifying_movies, users_with_gender
from marquee.plans.profiles import youngest, zipcode_means


def active_users(ratings: DataFrame, n: int = 50) -> DataFrame:
    """Users with strictly more than ``n`` rating rows: user_id, n_ratings."""
    return having_count_above(ratings, ["user_id"], n, "n_ratings")


def genres_of_titles(movies: DataFrame, request, match: str = "substring") -> DataFrame:
    """Sorted distinct genres of the movie rows named in ``request`` (one row, or none)."""
    return genres_of_matching(movies, request, match)


def youngest_zipcodes(users: DataFrame, k: int = 105) -> DataFrame:
    """The ``k`` lowest mean ages by zip code, listed highest first, with position."""
    return youngest(zipcode_means(users), k)


def profile_of(ids: DataFrame, users: DataFrame, order: list[Column] | None = None,
               bounded: bool = True) -> DataFrame:
    """Latest profile rows of a set of user ids, such as a top-k.

    The id set is broadcast into the users scan, so only the chosen users'
    rows are deduplicated.  ``bounded`` says the set is at most k rows; a set
    that is not (ties kept whole) is measured before it is broadcast.
    """
    picked = ids.select("user_id")
    if bounded:
        chosen = users.join(F.broadcast(picked), "user_id", "left_semi")
    else:
        chosen = join_lookup(users, picked, "user_id", "left_semi")
    return latest_by_key(chosen, ["user_id"], order or [F.col("seq")])


def top_raters(ratings: DataFrame, users: DataFrame, k: int = 10, ties: str = "cut",
               profile_order: list[Column] | None = None) -> DataFrame:
    """The most active raters with the age and gender of their latest profile.

    ``ties="cut"``: exactly the first ``k`` by count descending, then id as
    text, numbered by ``position``.  ``ties="include"``: every user ranked
    ``k`` or better, so a tie group crossing the cut stays whole, with
    ``rank``.  Counts are cut to the top before the profile join, so the join
    sees at most a few rows per task.  Users without a profile keep nulls.
    """
    counts = count_by_key(ratings, ["user_id"], "n_ratings")
    if ties == "cut":
        top = top_k(counts, [F.col("n_ratings").desc(), text_key("user_id").asc()], k, "position")
        order_col = "position"
    elif ties == "include":
        top = top_k_with_ties(counts, "n_ratings", k, "rank")
        order_col = "rank"
    else:
        raise ValueError(f"unknown ties mode {ties!r}")
    bounded = ties == "cut"
    profile = profile_of(top, users.select("user_id", "age", "gender", *(
        ["seq"] if profile_order is None else ["path", "line_no"])), profile_order, bounded)
    attrs = profile.select("user_id", "age", "gender")
    joined = (top.join(F.broadcast(attrs), "user_id", "left") if bounded
              else join_lookup(top, attrs, "user_id", "left"))
    return joined.select("user_id", "age", "gender", "n_ratings", order_col)


def movies_in_rating_band(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          gender: str = "M", genres=ACTION_OR_DRAMA, lo: float = 4.4,
                          hi: float = 4.7) -> DataFrame:
    """Movies tagged with any of ``genres`` whose mean rating from ``gender`` is in [lo, hi]."""
    band = rating_band(ratings, users_with_gender(users, gender),
                       qualifying_movies(movies, genres), lo, hi)
    return band.select("movie_id", "title", "genres", "avg_rating", "position")

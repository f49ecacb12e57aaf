"""Building blocks shared by the analyses: current rows and genre tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tags import has_any_needle
from marquee.operators.aggregates import latest_by_key
from marquee.operators.arrays import explode_tags

ACTION_OR_DRAMA = ("Action", "Drama")


def current_profiles(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per user_id: its users row with the greatest seq.

    ``columns`` limits the carried columns, so the scan reads only those.
    """
    if columns:
        users = users.select("user_id", "seq", *[c for c in columns if c not in ("user_id", "seq")])
    return latest_by_key(users, ["user_id"], [F.col("seq")])


def current_movies(movies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per movie_id: its movies row with the greatest seq."""
    if columns:
        movies = movies.select("movie_id", "seq",
                               *[c for c in columns if c not in ("movie_id", "seq")])
    return latest_by_key(movies, ["movie_id"], [F.col("seq")])


def qualifying_movies(movies: DataFrame, needles=ACTION_OR_DRAMA) -> DataFrame:
    """Per movie_id, the latest of its rows whose genres contain a needle."""
    return current_movies(movies.where(has_any_needle("genres", needles)), ["title", "genres"])


def users_with_gender(users: DataFrame, gender: str = "M") -> DataFrame:
    """Distinct ids of users with any row of exactly this gender."""
    return users.where(F.col("gender") == F.lit(gender)).select("user_id").distinct()


def movie_tags(movies: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per (movie row, tag): movie_id, seq, genre."""
    return explode_tags(movies.select("movie_id", "seq", "genres"), "genres", "genre",
                        distinct).drop("genres")


# SQL fragments for the equivalent statements: the latest row per key and the
# tag split (trailing empty tags dropped, inner ones kept).
CURRENT_USERS_CTE = """cur_users AS (
  SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)"""
CURRENT_MOVIES_CTE = """cur_movies AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1)"""


def tags_sql(col: str = "genres") -> str:
    trimmed = f"regexp_replace({col}, '\\|+$', '')"
    return (f"CASE WHEN {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({trimmed}, '|') END")

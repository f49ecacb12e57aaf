"""Movies that attract the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.communities import shared_member_groups
from marquee.operators.overlaps import top_overlaps
from marquee.sources import tables


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie, the ``k`` movies whose audience overlaps most with its own.

    A movie's audience is everyone with a rating row for it.  Similarity is the
    number of users in both audiences divided by the number in either.
    """
    found = top_overlaps(tables.ratings(spark, data_dir), "movie_id", "user_id", k)
    return found.toDF("movie_id", "similar_movie_id", "n_common", "similarity", "position")


def movie_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rated movies, divided into groups that share an audience; the ratings decide how many."""
    return shared_member_groups(tables.ratings(spark, data_dir), "movie_id", "user_id").toDF("movie_id", "group_id", "n_movies")


SIMILAR_MOVIES_SQL = """
WITH a AS (SELECT DISTINCT movie_id, user_id FROM ratings),
n AS (SELECT movie_id, count(*) AS n FROM a GROUP BY movie_id),
c AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, count(*) AS n_common
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
s AS (SELECT c.*, n_common / (n.n + m.n - n_common) AS similarity
      FROM c JOIN n USING (movie_id) JOIN n m ON m.movie_id = similar_movie_id)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS position
FROM s QUALIFY position <= 10
"""

"""Rating sessions: bursts of one user's ratings separated by idle time.

A session is a maximal run of a user's ratings (ordered by rated_at) in
which consecutive ratings are at most 30 minutes apart; a longer gap starts
a new one.  The heavy scripted account would make a per-user window a
single-task job, so the runs are found with ``gap_sessions``, which splits
every user's timeline into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.sequences import gap_sessions
from marquee.sources import tables

SESSION_GAP_SECONDS = 30 * 60


def rating_sessions(spark: SparkSession, data_dir: str,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, sessions of ratings split by gaps of more than ``gap_seconds``.

    Rows without rated_at are left out; every other row counts, repeats
    included.  Columns: user_id, session_start, session_end, n_ratings.
    """
    ratings = tables.ratings(spark, data_dir).select("user_id", "rated_at")
    return gap_sessions(ratings, "user_id", "rated_at", gap_seconds, "n_ratings")


RATING_SESSIONS_SQL = """
WITH p AS (SELECT user_id, rated_at, count(*) AS n FROM ratings
           WHERE rated_at IS NOT NULL GROUP BY user_id, rated_at),
f AS (SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL
                       OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY rated_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM f)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       sum(n)::BIGINT AS n_ratings
FROM g GROUP BY user_id, sno
"""

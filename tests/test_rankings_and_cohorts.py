"""Ranks with ties, retention, duplicate titles and current-profile reports on rows worked out by hand."""

import datetime as dt

from marquee.operators.joins import join_lookup
from marquee.operators.ranking import top_k_with_ties
from marquee.plans.duplicates import duplicate_movies
from marquee.plans.enriched import orphans
from marquee.plans.retention import retention


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_large_k_and_large_tie_group(spark):
    scores = spark.range(5000).selectExpr("id", "CASE WHEN id < 1999 THEN 10000 - id ELSE 7 END AS n")
    got = {r.id: r["rank"] for r in top_k_with_ties(scores, "n", 2000).collect()}
    assert got == {i: min(i, 1999) + 1 for i in range(5000)}
    assert top_k_with_ties(scores, "n", 1999).count() == 1999


def test_ranks_per_group_with_missing_values(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 4, None), (None, 5, 2), (None, 6, 1), (None, 7, 3)],
                               "g string, id long, n long")
    assert rows(top_k_with_ties(df, "n", 2, "place", ["g"])) == sorted(
        [("a", 1, 5, 1), ("a", 2, 5, 1), ("b", 4, None, 1), (None, 7, 3, 1), (None, 5, 2, 2)], key=repr)


def test_retention_counts_users_once_a_month(spark):
    utc = dt.timezone.utc
    seen = [(1, 2020, 1), (1, 2020, 1), (1, 2020, 3), (2, 2020, 1), (2, 2021, 1), (3, 2020, 3)]
    df = spark.createDataFrame([(u, dt.datetime(y, m, 31, 23, tzinfo=utc)) for u, y, m in seen] + [(4, None)], "user_id long, rated_at timestamp")
    jan, mar = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert rows(retention(df)) == sorted([(jan, 0, 2, 2), (jan, 2, 1, 2), (jan, 12, 1, 2), (mar, 0, 1, 1)], key=repr)


def test_duplicate_titles_share_their_ratings(spark):
    movies = spark.createDataFrame(
        [(1, "Old name", 1), (1, "Caf\u00e9  (1999)", 2), (2, " CAFE\u0301\t(1999) ", 3), (3, "Cafe (1999)", 4),
         (4, " ", 5), (5, "", 6), (6, None, 7), (7, "Unseen", 8), (8, "unseen", 9)], "movie_id long, title string, seq long")
    ratings = spark.createDataFrame([(1, 4.0), (1, None), (2, 1.0), (2, 1.0), (3, 5.0)], "movie_id long, rating double")
    assert rows(duplicate_movies(movies, ratings)) == sorted(
        [(1, 1, "Caf\u00e9  (1999)", 4, 2.0), (2, 1, " CAFE\u0301\t(1999) ", 4, 2.0), (7, 7, "Unseen", 0, None), (8, 7, "unseen", 0, None)], key=repr)


def test_orphans_say_what_is_missing(spark):
    at = dt.datetime(2020, 1, 1)
    ratings = spark.createDataFrame([(u, m, 3.0, at, at) for u, m in [(1, 1), (1, 9), (8, 1), (8, 9)]],
                                    "user_id long, movie_id long, rating double, rated_at timestamp, ingested_at timestamp")
    users, movies = spark.createDataFrame([(1,), (1,)], "user_id long"), spark.createDataFrame([(1,)], "movie_id long")
    assert rows(orphans(ratings, users, movies).select("user_id", "movie_id", "missing")) == [(1, 9, "movie"), (8, 1, "user"), (8, 9, "both")]


def test_inner_lookup_without_broadcast(spark):
    spark.conf.set("marquee.broadcast.maxBytes", "1")
    try:
        facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
        joined = join_lookup(facts, spark.createDataFrame([(1, "x"), (3, "y")], "k long, w string"), "k")
        assert rows(joined) == [(1, "a", "x"), (1, "b", "x")]
    finally:
        spark.conf.unset("marquee.broadcast.maxBytes")

"""Edge cases of the parsing, tag, rounding, ranking and join rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import T0, movies_rows, users_rows, write_tables
from marquee.functions.tags import genre_tags, has_any_needle
from marquee.functions.text import format_decimal
from marquee.operators.aggregates import latest_by_key
from marquee.operators.filters import having_count_above, having_mean_between
from marquee.operators.ranking import bottom_k_descending, top_k, top_k_with_ties
from marquee.plans import activity, catalog, enriched


def one_col(spark, values, expr, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(expr).collect()]


def test_tag_split_drops_trailing_empty_tags_only(spark):
    got = one_col(spark, ["A||B|", "|||", "", "|Drama", "Drama", None], genre_tags("v"))
    assert got == [["A", "", "B"], [], [], ["", "Drama"], ["Drama"], None]


def test_needles_are_case_sensitive_substrings(spark):
    got = one_col(spark, ["Action-Comedy", "Docudrama", "drama", None, "Drama"],
                  has_any_needle("v", ["Action", "Drama"]))
    assert got == [True, False, False, False, True]


def test_two_decimals_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(4.625,), (4.405,), (4.475,), (1234.5,)], "x double")
    assert [r[0] for r in df.select(format_decimal("x")).collect()] == [
        "4.62", "4.41", "4.47", "1234.50"]


def test_band_is_closed_and_unrounded(spark):
    rows = [("a", float(v)) for v in (4, 4, 4, 5, 5)]              # 22/5 = 4.4
    rows += [("b", float(v)) for v in (5,) * 7 + (4,) * 3]          # 47/10 = 4.7
    rows += [("c", 4.704)]
    df = spark.createDataFrame(rows, "k string, rating double")
    kept = having_mean_between(df, ["k"], "rating", 4.4, 4.7)
    assert sorted(r.k for r in kept.collect()) == ["a", "b"]


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_counts_do_not_depend_on_partitioning(spark, parts):
    rows = [(1,)] * 8 + [(2,)] * 5 + [(3,)] * 6
    df = spark.createDataFrame(rows, "user_id long").repartition(parts)
    got = sorted(tuple(r) for r in having_count_above(df, ["user_id"], 5).collect())
    assert got == [(1, 8), (3, 6)]


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_means_are_true_means_under_any_partitioning(spark, parts):
    df = spark.createDataFrame([("z", 10.0), ("z", 20.0), ("z", 60.0)], "k string, rating double")
    got = having_mean_between(df.repartition(parts), ["k"], "rating", 0, 100).collect()
    assert got[0].avg_rating == 30.0


def test_bottom_k_drops_the_last_zip_of_a_full_tie(spark):
    df = spark.createDataFrame([(f"{i:05d}", 30.0) for i in range(106)], "zipcode string, avg_age double")
    got = bottom_k_descending(df, "avg_age", 105, "zipcode", "position").collect()
    assert len(got) == 105 and "00105" not in {r.zipcode for r in got}


def test_cut_and_tie_aware_top_k(spark):
    counts = [(i, c) for i, c in enumerate([20, 19, 18, 17, 16, 15, 14, 13, 9, 9, 9, 1], 1)]
    df = spark.createDataFrame(counts, "user_id long, n long")
    assert top_k(df, [F.col("n").desc(), F.col("user_id")], 10).count() == 10
    assert top_k_with_ties(df, "n", 10).count() == 11


def test_latest_by_key_prefers_greatest_order_and_is_deterministic(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "c", 2), (2, "x", 5)],
                               "k long, v string, seq long")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], [F.col("seq")]).collect())
    assert got == [(1, "b", 3), (2, "x", 5)]


def test_unknown_top_rater_keeps_row_with_nulls(spark, tmp_path):
    ratings = [(99, 1, 5.0, T0, T0)] * 3 + [(1, 1, 4.0, T0, T0)]
    folder = write_tables(spark, tmp_path, ratings=ratings)
    got = enriched.top_raters(spark, folder, k=2).orderBy("position").collect()
    assert (got[0].user_id, got[0].age, got[0].gender, got[0].n_ratings) == (99, None, None, 3)


def test_later_profile_line_is_used_and_counts_unchanged(spark, tmp_path):
    users = users_rows() + [(1, "M", 50.0, "4", "99999", 100)]
    folder = write_tables(spark, tmp_path, users=users)
    got = enriched.top_raters(spark, folder, k=1).collect()[0]
    assert (got.user_id, got.age, got.n_ratings) == (1, 50.0, 4)


def test_title_substring_matching_includes_empty_titles(spark, tmp_path):
    movies = movies_rows() + [(20, "", "Western", 50), (21, None, "War", 51)]
    folder = write_tables(spark, tmp_path, movies=movies)
    got = catalog.genres_of_titles(spark, folder, request="Harbor (1995)").collect()
    assert got[0].genres == "Horror,Western"


def test_repeated_pairs_count_exact_repeats(spark, tmp_path):
    later = T0 + dt.timedelta(days=1)
    ratings = [(1, 1, 4.0, T0, T0), (1, 1, 4.0, T0, T0), (1, 1, 5.0, later, later),
               (1, 1, None, None, later), (2, 2, 3.0, T0, T0)]
    folder = write_tables(spark, tmp_path, ratings=ratings)
    got = [tuple(r) for r in activity.repeated_rating_pairs(spark, folder).collect()]
    assert got == [(1, 1, 4, 2, 1)]
    latest = activity.latest_rating_per_pair(spark, folder).where("user_id = 1").collect()[0]
    assert latest.rating == 5.0

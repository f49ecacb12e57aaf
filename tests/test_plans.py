"""Physical plan shape: broadcasts, bounded top-k, pushdown, no Python evaluation."""

import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from marquee.operators.filters import keep_where
from marquee.plans import activity, bands, enriched, genre_stats, profiles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.01")


def test_profile_lookup_is_broadcast(spark, sf):
    plan = plan_text(enriched.ratings_with_user_profile(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_dimension_falls_back_to_shuffle_join(spark, sf):
    spark.conf.set("marquee.broadcast.maxBytes", "1")
    try:
        df = enriched.ratings_with_user_profile(spark, sf)
        assert "SortMergeJoin" in plan_text(df)
        assert df.count() == spark.read.parquet(f"{sf}/ratings.parquet").count()
    finally:
        spark.conf.unset("marquee.broadcast.maxBytes")


@pytest.mark.parametrize("fn", [activity.top_movies_by_count, profiles.youngest_zipcodes,
                                enriched.top_raters])
def test_bounded_top_k_uses_take_ordered(spark, sf, fn):
    assert "TakeOrderedAndProject" in plan_text(fn(spark, sf))


def test_tie_aware_rank_trims_before_shuffle(spark, sf):
    plan = plan_text(genre_stats.top_movies_per_genre(spark, sf))
    assert "WindowGroupLimit" in plan


def test_gender_filter_reaches_the_scan(spark, sf):
    plan = plan_text(profiles.male_users(spark, sf))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,M)]" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_text(activity.active_users(spark, sf))
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_counts_aggregate_before_the_profile_join(spark, sf):
    plan = plan_text(enriched.rating_counts_with_demographics(spark, sf))
    assert "partial_count" in plan


@pytest.mark.parametrize("fn", [enriched.ratings_with_user_profile, bands.movies_in_rating_band,
                                genre_stats.genre_mean_rating_by_gender,
                                activity.latest_rating_per_pair])
def test_no_python_evaluation(spark, sf, fn):
    plan = final_plan(fn(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_keep_where_selects_like_a_filter(spark):
    rows = [(1, "a", 5), (2, None, 0), (3, "c", None), (4, "d", 7), (4, "d", 7)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    cond = (F.col("n") > 1) & F.col("v").isNotNull()
    got = keep_where(df, cond, ["k", F.upper("v").alias("v"), "n"])
    want = df.where(cond).select("k", F.upper("v").alias("v"), "n")
    assert got.columns == ["k", "v", "n"]
    assert sorted(got.collect()) == sorted(want.collect())
    assert len(got.collect()) == 3

"""Approximate aggregates checked against exact answers on the whole tables."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.plans import approx
from marquee.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_raters_estimate_within_bounds(spark, folder):
    est = approx.approx_distinct_raters_per_movie(spark, folder)
    exact = tables.ratings(spark, folder).groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("exact"))
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r.est_raters is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 10:
            assert abs(r.est_raters - r.exact) <= 1
        else:
            assert abs(r.est_raters - r.exact) <= 0.15 * r.exact


def test_median_rank_within_tolerance(spark, folder):
    got = {r.movie_id: (r.median_rating, r.n)
           for r in approx.approx_median_rating_by_movie(spark, folder).collect()}
    values = {}
    for r in tables.ratings(spark, folder).where("rating IS NOT NULL").select(
            "movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(got) == set(values)
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        median, count = got[movie]
        assert count == n
        middle = math.ceil(n / 2)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert ranks and any(abs(rank - middle) <= tol for rank in ranks)


def test_heavy_raters_within_bounds(spark, folder):
    got = approx.approx_top_raters(spark, folder, k=10).collect()
    exact = {r.user_id: r["count"] for r in
             tables.ratings(spark, folder).groupBy("user_id").count().collect()}
    total = sum(exact.values())
    assert len(got) == min(10, len(exact))
    for r in got:
        assert exact[r.user_id] <= r.est_count <= exact[r.user_id] + 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    chosen = {r.user_id for r in got}
    assert all(u in chosen for u, c in exact.items() if c > kth + 0.001 * total)

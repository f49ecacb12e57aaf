"""Shifts of a movie's mean rating, against every split tried one by one."""

import datetime as dt
import random

import pytest

from conftest import assert_same_rows, data_dir, duck
from marquee import schemas
from marquee.operators.sequences import with_totals_before
from marquee.plans.shifts import MOVIE_RATING_SHIFTS_SQL, movie_rating_shifts, rating_shifts

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def ratings(spark, rows):
    at = [(1, movie, rating, None if hour is None else T0 + dt.timedelta(hours=hour), T0) for movie, rating, hour in rows]
    return spark.createDataFrame(at, schemas.RATINGS)


def test_planted_shift_and_odd_rows(spark):
    rows = [(1, 2.0 + i % 2, i) for i in range(50)] + [(1, 4.0 + i % 2, i) for i in range(50, 80)]
    rows += [(1, None, 3), (1, float("nan"), 3), (1, float("inf"), 3), (1, 5.0, None)]
    rows += [(2, 3.0, i) for i in range(5)] + [(3, 1.0, 7), (3, 5.0, 7)]  # all equal, and one time only
    rows += [(4, 1.0, 0), (4, 2.0, 1), (4, 1.0, 2)]  # both splits gain the same: the earlier one counts
    found = {r.movie_id: r for r in rating_shifts(ratings(spark, rows)).collect()}
    assert set(found) == {1, 4}
    assert (found[1].shift_at.timestamp() - T0.timestamp()) / 3600 == 50
    assert (found[1].n_before, found[1].n_after) == (50, 30)
    assert (found[1].mean_before, found[1].mean_after) == pytest.approx((2.5, 4.5))
    assert (found[4].shift_at.timestamp() - T0.timestamp()) / 3600 == 1 and found[4].gain == pytest.approx(0.25)


def test_a_constant_changes_only_the_means(spark):
    rng = random.Random(3)
    rows = [(m, float(rng.randint(1, 5)), rng.randrange(60)) for m in range(8) for _ in range(50)]
    plain, moved = ({r.movie_id: r for r in rating_shifts(ratings(spark, [(m, x + more, h) for m, x, h in rows])).collect()} for more in (0.0, 1e7))
    assert len(plain) == 8
    for movie, row in plain.items():
        other = moved[movie]
        assert (row.shift_at, row.n_before, row.n_after) == (other.shift_at, other.n_before, other.n_after)
        assert (row.gain, row.mean_before + 1e7) == pytest.approx((other.gain, other.mean_before))


def test_totals_cross_partitions(spark):
    rows = [(0 if i % 3 else i, i, i % 7) for i in range(1000)]
    got = with_totals_before(spark.createDataFrame(rows, "k long, t long, x long"), "k", "t", {"x": "before"})
    assert {r.t: r.before for r in got.collect()} == {t: sum(x for k2, t2, x in rows if k2 == k and t2 < t) for k, t, _ in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert_same_rows(movie_rating_shifts(spark, data_dir(folder)), duck(data_dir(folder)), MOVIE_RATING_SHIFTS_SQL)

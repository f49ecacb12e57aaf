"""The most overlapping sets, against fractions counted one by one."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from conftest import assert_same_rows, data_dir, duck
from marquee.operators import overlaps
from marquee.operators.overlaps import closeness, top_overlaps
from marquee.plans.similar import SIMILAR_MOVIES_SQL, similar_movies


def expected(sets, k):
    out = set()
    for item, own in sets.items():
        close = sorted((-Fraction(len(own & other), len(own | other)), name) for name, other in sets.items() if name != item and own & other)
        out |= {(item, name, len(own & sets[name]), float(-f), place) for place, (f, name) in enumerate(close[:k], 1)}
    return out


@pytest.mark.parametrize("block, k", [(4, 3), (1024, 5)])
def test_matches_counting_every_pair(spark, block, k):
    rng = random.Random(block)
    sets = {i: {rng.randrange(30) for _ in range(rng.choice([1, 2, 3, 8, 25]))} for i in range(1, 40)}
    for own in sets.values():
        if rng.random() < 0.8:
            own.add(99)
    sets[50], sets[51] = {1000}, {1001, 1002}
    rows = [(i, m, "x") for i, own in sets.items() for m in own for _ in range(rng.choice([1, 1, 2]))] + [(None, 3, "x"), (3, None, "x")]
    rng.shuffle(rows)
    got = top_overlaps(spark.createDataFrame(rows, "movie_id int, member long, item string"), "movie_id", "member", k, block)
    assert {tuple(r) for r in got.collect()} == expected(sets, k)


def test_blocks_that_cannot_reach_the_best_are_left_out(spark, monkeypatch):
    read = []
    compare = overlaps.join_lookup
    monkeypatch.setattr(overlaps, "join_lookup", lambda fact, dim, on, how="inner": (
        read.extend(tuple(r) for r in dim.collect()) if how == "left_semi" else None, compare(fact, dim, on, how))[1])
    # Four small sets alike, four of middling size and four large ones alike.
    sets = {i: set(range(size)) for i, size in enumerate([2] * 4 + [5] * 4 + [100] * 4)}
    rows = [(i, m) for i, own in sets.items() for m in own]
    got = top_overlaps(spark.createDataFrame(rows, "item long, member long"), "item", "member", 3, block_sets=4)
    assert {tuple(r) for r in got.collect()} == expected(sets, 3)
    assert read == []


def test_closeness_orders_like_fractions():
    pairs = [(1, 3), (333333333, 10 ** 9), (333333334, 10 ** 9), (2, 6), (10 ** 9 - 1, 10 ** 9), (10 ** 9 - 2, 10 ** 9 - 1), (1, 1)]
    keys = closeness(np.array([c for c, _ in pairs]), np.array([e for _, e in pairs])).tolist()
    fractions = [Fraction(*p) for p in pairs]
    assert all((a < b) == (x < y) and (a == b) == (x == y) for a, x in zip(keys, fractions) for b, y in zip(keys, fractions))


def test_pairs_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(overlaps, "COUNT_PAIRS", 4)
    left, right = [[0, 2], [1], [3, 0, 1], [2]], [[1], [0, 3], [2, 1], [0]]
    parts = list(overlaps._pair_codes(pa.array(left), pa.array(right), 10))
    assert len(parts) == 3
    assert sorted(np.concatenate(parts).tolist()) == sorted(10 * a + b for own, others in zip(left, right) for a in own for b in others)


def test_no_rows(spark):
    assert top_overlaps(spark.createDataFrame([], "item long, member long"), "item", "member", 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_movies_matches_sql(spark, folder):
    assert_same_rows(similar_movies(spark, data_dir(folder)), duck(data_dir(folder)), SIMILAR_MOVIES_SQL)

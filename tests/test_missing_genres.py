"""Suggested genres, for planted audiences and for odd rows.  All rows are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from fixtures import T0, write_tables
from marquee.operators.labels import suggest_labels
from marquee.plans.missing_genres import suggest_missing_genres
from marquee.sources import tables


@pytest.mark.parametrize("kinds,movies,fans,tagged", [(2, 20, 25, (0.5, 1)), (10, 24, 60, (0.5, 0.75)), (4, 40, 50, (0.5, 0.5))])
def test_audiences_are_told_apart(spark, tmp_path, kinds, movies, fans, tagged):
    rng = random.Random(kinds)
    kind = {m: m % kinds for m in range(kinds * movies)}
    known = {m for m in kind if m // kinds < movies * tagged[kind[m] % 2]}
    own = [[m for m in kind if kind[m] == k] for k in range(kinds)]
    pairs = {(-1, m) for m in kind}
    for fan in range(kinds * fans):
        mine = rng.sample(own[fan % kinds], 16)
        others = rng.sample([m for m in kind if kind[m] != fan % kinds], 4)
        pairs |= {(fan, m) for m in mine + others}
    catalogue = [(m, "", f"kind {kind[m]}" if m in known else rng.choice(["", None, "(no genres listed)", "||"]), m) for m in kind]
    folder = write_tables(spark, tmp_path, movies=catalogue, ratings=[(u, m, rng.choice([1.0, None]), T0, T0) for u, m in sorted(pairs)])
    got = suggest_missing_genres(spark, folder).collect()
    assert {r.movie_id for r in got} == set(kind) - known and len(got) == len(kind) - len(known)
    assert sum(r.genre == f"kind {kind[r.movie_id]}" for r in got) >= 0.9 * len(got)


def test_matches_scoring_every_label(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(40), rng.randrange(15)) for _ in range(300)] + [(50, 99), (None, 1), (1, None)]
    labels = [(i, rng.choice("abc")) for i in range(20) for _ in range(2)]
    found = suggest_labels(spark.createDataFrame(pairs, "item long, member long"), spark.createDataFrame(labels, "item long, label string"),
                           spark.createDataFrame([(i,) for i in [*range(20, 40), 50, 50]], "item long"))
    members, own = defaultdict(set), Counter()
    for item, member in pairs:
        if item is not None and member is not None:
            members[item].add(member)
    for item, label in set(labels):
        own.update((member, label) for member in members[item])
    total = sum(own.values())
    share = {label: sum(n for (_, x), n in own.items() if x == label) / total for label in "abc"}

    def best(item):
        return min((round(-math.log(share[x]) - sum(math.log1p(own[m, x] / share[x]) for m in members[item]), 9), x) for x in "abc")[1]
    assert sorted(map(tuple, found.collect())) == [(i, best(i)) for i in [*range(20, 40), 50]]


def test_no_genre_anywhere_gives_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, movies=[(1, "", None, 1), (2, "", "Drama", 2)], ratings=[(1, 1, 1.0, T0, T0)])
    assert suggest_missing_genres(spark, folder).count() == 0


def test_every_rated_movie_without_genre_gets_one(spark):
    folder = data_dir("odd")
    current = {}
    for m in tables.movies(spark, folder).collect():
        if m.movie_id not in current or m.seq > current[m.movie_id].seq:
            current[m.movie_id] = m
    tags = {i: {t for t in (m.genres or "").split("|") if t not in ("", "(no genres listed)")} for i, m in current.items()}
    rated = {r.movie_id for r in tables.ratings(spark, folder).select("movie_id").collect()}
    got = {r.movie_id: r.genre for r in suggest_missing_genres(spark, folder).collect()}
    assert got.keys() == {i for i in rated if i in tags and not tags[i]}
    assert set(got.values()) <= set().union(*(tags[i] for i in rated if i in tags))

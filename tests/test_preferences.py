"""Scores and predictions from ratings, against dense solutions and planted tastes (made up for the tests)."""

import datetime as dt
import random

import numpy as np

from fixtures import T0, write_tables
from marquee.plans.preferences import predict_later_ratings, rater_adjusted_movie_scores, recommend_movies


def solved(rows):
    """Scores by a dense solver, from ``(user, movie, rating)``."""
    users, movies = sorted({u for u, *_ in rows}), sorted({m for _, m, _ in rows})
    size = len(movies) + len(users)
    left, right = np.zeros((size, size)), np.zeros(size)
    for user, movie, rating in rows:
        ends = [movies.index(movie), len(movies) + users.index(user)]
        left[np.ix_(ends, ends)] += 1
        right[ends] += rating
    left[range(len(movies), size), range(len(movies), size)] += 10
    answer = np.linalg.solve(left, right)
    assert abs(answer[len(movies):].sum()) < 1e-9
    return dict(zip(movies, answer))


def test_scores_match_a_dense_solver(spark, tmp_path):
    rng = random.Random(2)
    current = {(u, m): float(rng.choice([1, 2, 3, 4, 5, 10, -1])) for u in range(25) for m in range(12) if rng.random() < (0.9 if u < 2 else 0.25)}
    current[90, 90] = 3.0  # apart from all others
    rows = [(u, m, r, T0, T0) for (u, m), r in current.items()]
    rows += [(u, m, 2.0, None, T0) for u, m in list(current)[::3]]  # earlier ratings of the same movies
    rows += [(1, 77, float("nan"), T0, T0), (2, 78, None, T0, T0), (3, 79, float("inf"), T0, T0), *rows[:9]]
    got = rater_adjusted_movie_scores(spark, write_tables(spark, tmp_path, ratings=rows)).collect()
    want = solved([(u, m, r) for (u, m), r in current.items()])
    assert {r.movie_id for r in got} == set(want)
    assert max(abs(r.score - want[r.movie_id]) for r in got) < 1e-8
    assert sum(r.n_raters for r in got) == len(current)


def test_scores_of_no_ratings(spark, tmp_path):
    assert rater_adjusted_movie_scores(spark, write_tables(spark, tmp_path, ratings=[])).count() == 0


def two_tastes(rng, later=None):
    """Half of the users love half of the movies and dislike the others; the other users do the reverse."""
    rows = []
    for user in range(80):
        for n, movie in enumerate(rng.sample(range(100), 45)):
            at = later if later and n >= 30 else T0
            rows.append((user, movie, 5.0 if (user < 40) == (movie < 50) else 1.0, at, at))
    return rows


def test_recommendations_follow_tastes(spark, tmp_path):
    rows = two_tastes(random.Random(1))
    rows += [(3, 200, 5.0, T0, T0), (500, 1, None, T0, T0), (501, 60, 4.0, T0, T0)]  # no catalogue row; no finite rating; one rating
    movies = [(m, f"Movie {m}", "Drama", m) for m in range(100)] + [(300, "Never rated", "Drama", 300), (5, "Again", "Drama", 400)]
    got = recommend_movies(spark, write_tables(spark, tmp_path, movies=movies, ratings=rows)).collect()
    rated = {(u, m) for u, m, *_ in rows}
    assert not rated & {(r.user_id, r.movie_id) for r in got}
    assert {r.user_id for r in got} == {*range(80), 501} and {r.movie_id for r in got} <= set(range(100))
    assert len(got) == len({(r.user_id, r.movie_id) for r in got}) == 81 * 10
    for user in range(80):
        own = sorted((r.position, r.predicted_rating) for r in got if r.user_id == user)
        assert [p for p, _ in own] == list(range(1, 11)) and [v for _, v in own] == sorted((v for _, v in own), reverse=True)
    liked = [(r.user_id < 40) == (r.movie_id < 50) for r in got if r.user_id < 80]
    assert sum(liked) >= 0.9 * len(liked)


def test_later_ratings_are_predicted_from_tastes(spark, tmp_path):
    later = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)
    rows = two_tastes(random.Random(2), later) + [(900, 901, 2.0, later, later), (1, 999, float("nan"), later, later), (2, 998, 3.0, None, T0)]
    folder, report = write_tables(spark, tmp_path / "tables", ratings=rows), str(tmp_path / "report")
    got = predict_later_ratings(spark, folder, report=report).collect()
    assert {(r.user_id, r.movie_id, r.rating) for r in got} == {r[:3] for r in rows if r[3] == later and r[2] == r[2]}
    assert all(abs(r.predicted_rating) < 100 for r in got)
    errors = spark.read.parquet(report).first()
    assert errors.n_ratings == len(got) and errors.error <= 0.5 * errors.error_of_mean
    assert abs(errors.error - np.sqrt(np.mean([(r.predicted_rating - r.rating) ** 2 for r in got]))) < 1e-9


def test_nothing_to_learn_from(spark, tmp_path):
    folder = write_tables(spark, tmp_path, ratings=[])
    assert recommend_movies(spark, folder).count() == predict_later_ratings(spark, folder).count() == 0

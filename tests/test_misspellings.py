"""Mistyped titles, against edit distances counted for every pair."""

import random

import pytest

from conftest import data_dir
from marquee import schemas
from marquee.operators.misspellings import closest_texts
from marquee.plans.requests import answer_title_requests, comparable_title, title_answers
from marquee.sources import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(text, known, most):
    near = {}
    for other in known:
        if abs(len(text) - len(other)) <= most:
            near.setdefault(edits(text, other), set()).add(other)
    best = min(near, default=most + 1)
    return (best, near[best]) if best <= most else (None, set())


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_finds_every_closest_text(spark, most):
    rng = random.Random(most)
    known = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 9))) for _ in range(60)}
    typed = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 11))) for _ in range(300)} | {"x" * 3000}
    got = closest_texts(spark.createDataFrame([(t,) for t in [*typed, "", None, "a", "a"]], "t string"),
                        spark.createDataFrame([(t,) for t in [*known, "", None, "x" * 3001]], "t string"), most).collect()
    want = {(t, k, best) for t in typed | {"a"} for best, texts in [closest(t, known, most)] for k in texts}
    want |= {("x" * 3000, "x" * 3001, 1)} if most else set()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_answers_on_hand_written_rows(spark):
    movies = [(7, "Café Noir (1990)", "Drama||Crime|", 1), (5, "CAFÉ  noir (1990)", None, 2), (9, "Cafe Noir (1990)", "Horror", 3), (8, None, "Drama", 4), (6, "  ", "Drama", 5)]
    asked = [(1, " café noir (1990) "), (1, " café noir (1990) "), (2, "cafè noir (1990)"), (3, None), (4, " \t"), (5, "Something else")]
    got = title_answers(spark.createDataFrame(asked, schemas.TITLE_REQUESTS), spark.createDataFrame(movies, schemas.MOVIES)).collect()
    assert sorted(tuple(r) for r in got) == [(1, [5, 7], 0, ",Crime,Drama"), (2, [5, 7, 9], 1, ",Crime,Drama,Horror"), (3, [], None, None), (4, [], None, None), (5, [], None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_match_comparing_all_pairs(spark, folder):
    titles = {}
    for movie in tables.movies(spark, data_dir(folder)).collect():
        if comparable_title(movie.title):
            titles.setdefault(comparable_title(movie.title), []).append(movie)
    want = []
    for request_id, typed in {tuple(r) for r in tables.title_requests(spark, data_dir(folder)).collect()}:
        best, texts = closest(comparable_title(typed) or "", titles, 2) if comparable_title(typed) else (None, set())
        rows = [m for t in texts for m in titles[t]]
        tags = {t for m in rows for t in ((m.genres or "").rstrip("|").split("|") if (m.genres or "").rstrip("|") else [])}
        want.append((request_id, sorted({m.movie_id for m in rows}), best, ",".join(sorted(tags)) if rows else None))
    got = answer_title_requests(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)

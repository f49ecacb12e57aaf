"""Groups of movies with planted audiences are found again."""

import random
from collections import Counter

import pytest

from marquee.operators.communities import shared_member_groups


@pytest.mark.parametrize("kinds, partitions", [(2, 3), (10, 8)])
def test_planted_audiences(spark, kinds, partitions):
    rng = random.Random(kinds)
    movies = [list(range(k, 20 * kinds, kinds)) for k in range(kinds)]
    rows = [(m, 0) for own in movies for m in own]  # one user rates everything
    for user in range(1, 100 * kinds + 1):
        own = rng.sample(movies[user % kinds], rng.randint(10, 20))
        others = rng.sample([m for m in range(20 * kinds) if m % kinds != user % kinds], len(own) // 10)
        rows += [(m, user) for m in own + others]
    rows += rows[:50] + [(None, 1)]
    rng.shuffle(rows)
    got = shared_member_groups(spark.createDataFrame(rows, "m long, u long").repartition(partitions), "m", "u").collect()
    assert sorted(r.item for r in got) == list(range(20 * kinds))
    group = {r.item: r.group_id for r in got}
    sizes = Counter(group.values())
    assert all(r.n_items == sizes[r.group_id] and group[r.group_id] == r.group_id for r in got)
    together = sum(n * (n - 1) for n in sizes.values())
    right = sum(n * (n - 1) for n in Counter((g, m % kinds) for m, g in group.items()).values())
    assert right >= 0.95 * together and right >= 0.95 * kinds * 20 * 19


def test_no_rows_and_separate_items(spark):
    assert shared_member_groups(spark.createDataFrame([], "m long, u long"), "m", "u").count() == 0
    got = shared_member_groups(spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "m long, u long"), "m", "u").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (2, 2, 2), (3, 2, 2)]

"""Published groups, against releasing users one by one."""

from collections import defaultdict

import pytest

from conftest import data_dir
from marquee.plans.publication import publish_area_statistics
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_releasing_users_in_turn(spark, folder):
    current = {}
    for u in tables.users(spark, data_dir(folder)).collect():
        if u.user_id not in current or u.seq > current[u.user_id].seq:
            current[u.user_id] = u
    given = defaultdict(list)
    for r in tables.ratings(spark, data_dir(folder)).select("user_id", "rating").collect():
        if r.rating is not None and r.user_id in current:
            given[r.user_id].append(r.rating)
    left, want = set(given), defaultdict(list)
    for characters in range(5, -1, -1):
        groups = defaultdict(list)
        for user in left:
            u = current[user]
            groups[u.gender, u.age, (u.zipcode or "").strip()[:characters]].append(user)
        for key, members in groups.items():
            if len(members) >= 5:
                want[key] += members
                left -= set(members)
    got = {(r.gender, r.age, r.area): (r.n_users, r.n_ratings, r.avg_rating) for r in publish_area_statistics(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys() and want
    for key, members in want.items():
        values = [x for m in members for x in given[m]]
        assert got[key] == (len(members), len(values), pytest.approx(sum(values) / len(values), nan_ok=True))

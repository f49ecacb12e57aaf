"""Profile histories and the table that keeps them.  The profiles are made up for the tests."""

import random

import pytest

from conftest import assert_same_rows, data_dir, duck
from marquee import schemas
from marquee.plans.histories import USER_PROFILE_HISTORY_SQL, merge_profile_history, profile_history, user_profile_history
from marquee.sources import changes
from marquee.sources.changes import read_keyed, replace_keys


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, folder):
    assert_same_rows(user_profile_history(spark, data_dir(folder)), duck(data_dir(folder)), USER_PROFILE_HISTORY_SQL)


def test_late_rows_split_and_join_versions(spark, tmp_path):
    def row(seq, gender, zipcode=None):
        return (1, gender, 25.0, "4", zipcode, seq)

    table = str(tmp_path / "history")
    steps = [([row(10, "M"), row(30, "M"), row(50, "F")], [(10, 50), (50, None)]),
             ([row(20, "F")], [(10, 20), (20, 30), (30, 50), (50, None)]),
             ([row(25, "F"), row(20, "F")], [(10, 20), (20, 30), (30, 50), (50, None)]),
             ([row(5, "M"), row(40, "M", "")], [(5, 20), (20, 30), (30, 40), (40, 50), (50, None)])]
    for rows, spans in steps:
        merge_profile_history(spark, table, spark.createDataFrame(rows, schemas.USERS))
        assert sorted((r.valid_from, r.valid_to) for r in profile_history(spark, table).collect()) == sorted(spans)


def test_any_batches_in_any_order_give_one_history(spark, tmp_path):
    rng = random.Random(6)
    rows = [(rng.randrange(6), rng.choice(["M", "F", None]), rng.choice([25.0, None]), "1", rng.choice(["", None]), seq) for seq in range(60)]
    got = []
    for run in range(2):
        rng.shuffle(rows)
        table = str(tmp_path / f"run{run}")
        for begin in range(0, 60, 30 // (run + 1)):
            merge_profile_history(spark, table, spark.createDataFrame(rows[begin:begin + 35], schemas.USERS))
        got.append({tuple(r) for r in profile_history(spark, table).collect()})
    assert got[0] == got[1] and len(got[0]) > 20


def test_folding_changes_keeps_the_table(spark, tmp_path):
    table = str(tmp_path / "keyed")
    assert read_keyed(spark, table, ["k"]) is None
    want = {}
    for n in range(7):
        rows = [(k, n, v) for k in (n, n % 2, 100) for v in range(2)]
        want.update({k: {(k, n, v) for v in range(2)} for k, *_ in rows})
        for _ in range(2 if n == 3 else 1):  # one batch is replayed
            replace_keys(spark, table, spark.createDataFrame(sorted(set(rows)), "k int, n int, v int"), ["k"], fold_after=3)
        assert {tuple(r) for r in read_keyed(spark, table, ["k"]).collect()} == set().union(*want.values())
    full, later = changes._parts(spark, table)
    assert full is not None and len(later) <= 3


def test_incomplete_writes_are_passed_over(spark, tmp_path):
    table = tmp_path / "keyed"
    replace_keys(spark, str(table), spark.createDataFrame([(1, 2)], "k int, n int"), ["k"])
    (table / "change=000002").mkdir()
    replace_keys(spark, str(table), spark.createDataFrame([(3, 4)], "k int, n int"), ["k"])
    assert sorted(map(tuple, read_keyed(spark, str(table), ["k"]).collect())) == [(1, 2), (3, 4)]

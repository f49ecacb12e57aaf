"""Merging rows into stored keyed tables: later seq wins in any batches and order.

All rows are made up for the tests.
"""

import itertools

from marquee import schemas
from marquee.plans.catalog import merge_catalog_rows
from marquee.plans.profiles import merge_profile_rows
from marquee.sources.versioned import read_current, versions

ROWS = [(1, "M", 25.0, "4", "01234", 1), (1, "F", 35.0, "4", None, 7), (2, "M", 18.0, "0", "94110", 2),
        (1, "M", 45.0, "4", "11111", 3), (2, "M", 18.0, "0", "94110", 2), (3, None, None, None, " 0123", 4)]
EXPECTED = [(1, "F", 35.0, "4", None, 7), (2, "M", 18.0, "0", "94110", 2),
            (3, None, None, None, " 0123", 4)]


def test_profile_merges_agree_for_any_batches_and_order(spark, tmp_path):
    for n, order in enumerate(itertools.islice(itertools.permutations(range(len(ROWS))), 0, 120, 40)):
        table = str(tmp_path / f"t{n}")
        batches = [[ROWS[i] for i in order[:2]], [ROWS[i] for i in order[2:5]], [ROWS[i] for i in order[5:]]]
        for batch in batches:
            merge_profile_rows(spark, table, spark.createDataFrame(batch, schemas.USERS))
        assert versions(spark, table) == [1, 2, 3]
        got = sorted(tuple(r) for r in read_current(spark, table).collect())
        assert got == EXPECTED


def test_catalog_merge_keeps_later_rows(spark, tmp_path):
    table = str(tmp_path / "catalogue")
    merge_catalog_rows(spark, table, spark.createDataFrame(
        [(1, "Harbor (1995)", "Drama|", 9)], schemas.MOVIES))
    merge_catalog_rows(spark, table, spark.createDataFrame(
        [(1, "Harbor  (1995)", "Horror", 2), (2, "", None, 3)], schemas.MOVIES))
    got = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert got == [(1, "Harbor (1995)", "Drama|", 9), (2, "", None, 3)]

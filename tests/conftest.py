import datetime as dt
import math
import os

import duckdb
import pytest

from marquee.session import build_session

TABLE_NAMES = ("users", "movies", "ratings", "dat_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "marquee-tests", shuffle_partitions=8)
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("row", tuple(_norm(x) for x in v.values()))
    return ("v", v)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql):
    got_cols = df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = normalise(df.collect())
    want = normalise(rel.fetchall())
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: {g} vs {w}"

"""Gap sessions against a plain per-user scan, on rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.operators import sequences
from marquee.operators.sequences import gap_sessions

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
GAP = 1800


def brute_sessions(rows, gap):
    by_user = {}
    for user, t in rows:
        if t is not None:
            by_user.setdefault(user, []).append(t)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((user, start, prev, n))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def run(spark, rows, gap=GAP):
    df = spark.createDataFrame(rows, "user_id bigint, rated_at timestamp")
    got = gap_sessions(df, "user_id", "rated_at", gap, "n_ratings").collect()
    norm = [(r.user_id, r.session_start.replace(tzinfo=dt.timezone.utc),
             r.session_end.replace(tzinfo=dt.timezone.utc), r.n_ratings) for r in got]
    return sorted(norm, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def utc(rows):
    return [(u, t.astimezone(dt.timezone.utc) if t else None) for u, t in rows]


def test_gap_edges_repeats_and_null_times(spark):
    s = dt.timedelta(seconds=1)
    rows = [
        (1, T0), (1, T0 + 1800 * s),            # exactly the gap: same session
        (1, T0 + 3601 * s),                     # 1801 s later: new session
        (1, T0 + 3601 * s),                     # repeated row counts twice
        (1, None),                              # no time: left out
        (2, T0 + 10 * s),                       # another user at close times
        (2, None),
        (3, None),                              # a user with no timed rows
    ]
    want = brute_sessions(rows, GAP)
    assert want == [(1, T0, T0 + 1800 * s, 2), (1, T0 + 3601 * s, T0 + 3601 * s, 2),
                    (2, T0 + 10 * s, T0 + 10 * s, 1)]
    assert run(spark, rows) == want


def test_hot_user_split_across_partitions(spark):
    rnd = random.Random(7)
    rows = []
    # One heavy account with most of the rows and sessions crossing the
    # range-partition cuts, plus light users before and after it.
    t = T0
    for _ in range(6000):
        t += dt.timedelta(seconds=rnd.choice([0, 5, 60, 600, 1799, 1800, 1801, 7200]))
        rows.append((500, t))
    for user in list(range(1, 40)) + list(range(900, 940)):
        t = T0 + dt.timedelta(days=rnd.randint(0, 30))
        for _ in range(rnd.randint(1, 30)):
            t += dt.timedelta(seconds=rnd.choice([1, 900, 1800, 1801, 86400]))
            rows.append((user, t))
    rnd.shuffle(rows)
    df_rows = spark.createDataFrame(rows, "user_id bigint, rated_at timestamp")
    hot_parts = (df_rows.repartitionByRange(8, "user_id", "rated_at")
                 .where(F.col("user_id") == 500)
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    assert hot_parts > 1
    assert run(spark, rows) == brute_sessions(utc(rows), GAP)


def test_zero_gap_splits_every_distinct_time(spark):
    s = dt.timedelta(seconds=1)
    rows = [(7, T0), (7, T0), (7, T0 + s), (7, T0 + 3 * s)]
    assert run(spark, rows, gap=0) == [(7, T0, T0, 2), (7, T0 + s, T0 + s, 1),
                                       (7, T0 + 3 * s, T0 + 3 * s, 1)]


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(sequences, "TASK_ROWS", 100)
    monkeypatch.setattr(sequences, "BLOCK_SLOTS", 64)  # many blocks, some with sessions that run on
    rnd = random.Random(3)
    rows, t = [], dt.datetime(1969, 12, 1, tzinfo=dt.timezone.utc)
    for _ in range(3000):
        t += dt.timedelta(seconds=rnd.choice([0, 5, 600, 1799, 1800, 1801, 7200]))
        rows.append((rnd.choice([None, 4, 5, 5, 5, 5]), t))
    assert run(spark, rows) == brute_sessions(utc(rows), GAP)
    found = gap_sessions(spark.createDataFrame(rows, "user_id bigint, rated_at timestamp"), "user_id", "rated_at", GAP)
    sizes = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(sizes) > 20 and max(r["count"] for r in sizes) <= 200

"""Streaming jobs over files landed in waves, stopped and restarted between waves.

All rows are made up for the tests.
"""

import datetime as dt

from marquee import schemas
from marquee.streaming import jobs
from marquee.streaming.sinks import run_until_caught_up

T0 = dt.datetime(2021, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def run(start):
    q = start()
    run_until_caught_up(q)
    return q


def test_running_counts_survive_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = lambda: jobs.start_user_counts(spark, landing, out, ck)
    land(spark, landing, "w0", [(1, 1, 4.0, ts(0), ts(0))] * 3 + [(2, 1, 3.0, ts(0), ts(0))],
         schemas.RATINGS)
    run(start)
    land(spark, landing, "w1", [(1, 2, 5.0, ts(1), ts(1))] * 2 + [(3, 1, None, None, ts(1))],
         schemas.RATINGS)
    run(start)
    run(start)
    got = sorted(tuple(r) for r in jobs.users_above(spark, out, 0).collect())
    assert got == [(1, 5), (2, 1), (3, 1)]


def test_dedup_passes_each_distinct_row_once(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    start = lambda: jobs.start_dedup_ratings(spark, landing, table, ck)
    row = (1, 1, 4.0, ts(0), ts(0))
    land(spark, landing, "w0", [row, row, (1, 1, None, None, ts(0))], schemas.RATINGS)
    run(start)
    land(spark, landing, "w1", [(1, 1, None, None, ts(0)), (2, 2, 3.0, ts(1), ts(1))],
         schemas.RATINGS)
    run(start)
    assert spark.read.parquet(table).count() == 3


def test_dedup_keeps_new_rows_out_of_order(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    start = lambda: jobs.start_dedup_ratings(spark, landing, table, ck)
    first, old = (1, 1, 4.0, ts(8), ts(8)), (2, 1, 3.0, None, ts(0))
    for name, rows in (("w0", [first]), ("w1", [old]), ("w2", [first, old, (3, 1, 2.0, ts(-30), ts(-30))])):
        land(spark, landing, name, rows, schemas.RATINGS)
        run(start)
    assert sorted(r.user_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_daily_counts_survive_a_future_date(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = lambda: jobs.start_daily_movie_counts(spark, landing, out, ck)
    land(spark, landing, "w0", [(1, 7, 4.0, ts(720), ts(0))], schemas.RATINGS)
    run(start)
    land(spark, landing, "w1", [(2, 7, 4.0, ts(1), ts(1)), (3, 7, 4.0, ts(2), ts(2))], schemas.RATINGS)
    run(start)
    got = sorted((str(r.day), r.n) for r in jobs.daily_movie_counts(spark, out).collect())
    assert got == [("2021-03-01", 2), ("2021-03-31", 1)]


def test_current_profiles_ignore_older_rows_arriving_late(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = lambda: jobs.start_current_profiles(spark, landing, out, ck)
    land(spark, landing, "w0", [(1, "M", 25.0, "1", "01234", 5), (2, "F", 30.0, "2", None, 1)],
         schemas.USERS)
    run(start)
    land(spark, landing, "w1", [(1, "F", 40.0, "1", "99999", 3), (2, "F", 31.0, "2", "11111", 9)],
         schemas.USERS)
    run(start)
    got = sorted(tuple(r) for r in jobs.current_profiles_table(spark, out).collect())
    assert got == [(1, "M", 25.0, "1", "01234", 5), (2, "F", 31.0, "2", "11111", 9)]


def test_daily_counts_drop_rows_over_a_day_late(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = lambda: jobs.start_daily_movie_counts(spark, landing, out, ck)
    land(spark, landing, "w0", [(1, 7, 4.0, ts(0), ts(1)), (2, 7, 4.0, ts(1), ts(2))],
         schemas.RATINGS)
    run(start)
    land(spark, landing, "w1", [(3, 7, 4.0, ts(0), ts(30)), (4, 7, 4.0, ts(26), ts(27)),
                                (5, 7, 4.0, None, ts(28))], schemas.RATINGS)
    run(start)
    got = sorted((r.movie_id, str(r.day), r.n) for r in jobs.daily_movie_counts(spark, out).collect())
    assert got == [(7, "2021-03-01", 2), (7, "2021-03-02", 1)]
    assert jobs.late_rows_seen(spark, out) == 1


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing = str(tmp_path / "in")
    table, bad, ck = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")
    start = lambda: jobs.start_ratings_ingest(spark, landing, table, bad, ck)
    # Made-up delivered lines, some deliberately malformed.
    land(spark, landing, "w0", [("d/ratings.dat", 1, "1::2::4::10"), ("d/ratings.dat", 2, "x"),
                                ("d/users.dat", 1, "1::M::25::1::1")], schemas.DAT_LINES)
    run(start)
    land(spark, landing, "w1", [("e/ratings.dat", 1, "1::2::4::10"), ("e/ratings.dat", 2, "")],
         schemas.DAT_LINES)
    run(start)
    run(start)
    got = sorted((r.path, r.line_no) for r in jobs.ingested_ratings(spark, table).collect())
    assert got == [("d/ratings.dat", 1), ("e/ratings.dat", 1)]
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["field_count"]

"""Round trips through tab-separated text and text files of delivered lines."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee import schemas
from marquee.plans.profiles import zipcode_means
from marquee.sources import tables
from marquee.sources.tsv import scan_tsv, write_tsv


def test_zipcode_means_survive_tsv_exactly(spark, tmp_path):
    users = tables.users(spark, data_dir("odd"))
    means = zipcode_means(users).select("zipcode", "avg_age")
    path = str(tmp_path / "means")
    write_tsv(means, path)
    back = scan_tsv(spark, path, schemas.ZIPCODE_MEANS)
    assert back.count() == means.count()
    assert back.exceptAll(means).count() == 0 and means.exceptAll(back).count() == 0


def test_write_tsv_refuses_an_existing_path(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0)], "zipcode string, avg_age double")
    path = str(tmp_path / "out")
    write_tsv(df, path)
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_odd_doubles_round_trip(spark, tmp_path):
    values = [0.1, 1 / 3, 2e-7, 1e21, 123456789.125, -0.0, 30.0]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)],
                               "zipcode string, avg_age double")
    path = str(tmp_path / "d")
    write_tsv(df, path)
    back = {r.zipcode: r.avg_age for r in scan_tsv(spark, path, schemas.ZIPCODE_MEANS).collect()}
    assert [back[str(i)] for i in range(len(values))] == values


def write_files(root, files):
    for name, text in files.items():
        target = root / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text)
    return [str(root / name) for name in files]


def test_delimited_ingest_modes(spark, tmp_path):
    from pyspark.sql import types as T
    from marquee.sources.delimited import ingest_delimited
    # Made-up users lines, one with a non-numeric age.
    paths = write_files(tmp_path, {"u/users.dat": "1::M::25::4::01234\n\n2::F::x::4::00001\n"})
    schema = T.StructType(schemas.USERS.fields[:5])
    with pytest.raises(ValueError):
        ingest_delimited(spark, paths, schema)
    rows = ingest_delimited(spark, paths, schema, on_error="drop")
    assert [(r.user_id, r.age, r.zipcode) for r in rows.collect()] == [(1, 25.0, "01234")]
    loaded = ingest_delimited(spark, paths, schema, on_error="quarantine")
    assert [(r.line_no, r.reason) for r in loaded.rejects.collect()] == [(3, "bad_value")]


def test_a_time_beyond_timestamps_rejects_its_line_only(spark, tmp_path):
    from pyspark.sql import types as T
    from marquee.sources.delimited import ingest_delimited
    paths = write_files(tmp_path, {"r/ratings.dat": "1::2::3::978300760\n1::2::3::99999999999999\n"})
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                           T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType())])
    with pytest.raises(ValueError):
        ingest_delimited(spark, paths, schema)
    assert ingest_delimited(spark, paths, schema, on_error="drop").count() == 1
    loaded = ingest_delimited(spark, paths, schema, on_error="quarantine")
    assert loaded.rows.count() == 1 and [r.line_no for r in loaded.rejects.collect()] == [2]


def test_tokenized_ingest_shifts_fields_left(spark, tmp_path):
    from pyspark.sql import types as T
    from marquee.sources.delimited import ingest_tokenized
    paths = write_files(tmp_path, {"u/users.dat": "12::::25::4::01234\n"})
    schema = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("age", T.DoubleType()),
                           T.StructField("occupation", T.StringType()),
                           T.StructField("zipcode", T.StringType())])
    got = ingest_tokenized(spark, paths, schema).collect()[0]
    assert (got.user_id, got.age, got.occupation, got.zipcode) == (12, 25.0, "4", "01234")


def test_routed_ingest_ignores_unmatched_files(spark, tmp_path):
    from marquee.sources.delimited import ingest_routed
    paths = write_files(tmp_path, {"d/users.dat": "1::M::25::4::01234\n",
                                   "d/ratings.dat": "1::2::3::4\n1::3::4\n",
                                   "d/notes.txt": "free text\n"})
    routed = ingest_routed(spark, [str(tmp_path / "d")])
    assert routed["users"].count() == 1 and routed["ratings"].count() == 2
    assert routed["movies"].count() == 0
    assert len(paths) == 3

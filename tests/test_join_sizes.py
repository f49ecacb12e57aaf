"""Tables are broadcast by what they hold, not by how many rows they have."""

from pyspark.sql import functions as F

from marquee.operators.joins import BROADCAST_LIMIT_KEY, join_lookup, measured_bytes


def test_nested_values_count_what_they_hold(spark):
    rows = spark.range(10).select("id", F.sequence(F.lit(1), F.lit(1000)).alias("numbers"), F.array(F.repeat(F.lit("x"), 500), F.lit(None)).alias("texts"),
                                  F.create_map(F.lit("k"), F.struct(F.repeat(F.lit("y"), 300).alias("a.b"), F.lit(1))).alias("pairs"),
                                  F.lit(None).cast("array<string>").alias("none.at.all"))
    assert 10 * (8 + 4000 + 500 + 300) <= measured_bytes(rows) <= 10 * 5100
    assert measured_bytes(rows.limit(0)) == 0


def test_a_few_rows_with_long_arrays_are_not_broadcast(spark):
    long = spark.range(5).select("id", F.sequence(F.lit(1), F.lit(20_000)).alias("numbers"))
    spark.conf.set(BROADCAST_LIMIT_KEY, "100k")
    try:
        plans = [join_lookup(spark.range(100), dim, "id")._jdf.queryExecution().executedPlan().toString() for dim in (long, long.select("id"))]
    finally:
        spark.conf.unset(BROADCAST_LIMIT_KEY)
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" in plans[1]

"""Approximate and bounded-memory aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_key(df: DataFrame, key: str, value: str, name: str = "est",
                           rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per key.

    Each task keeps one fixed-size sketch per key and sketches merge across
    tasks, so memory per key is bounded by the sketch size (about 3 KB at
    ``rsd=0.02``), not by the key's row count.  Small cardinalities fall in
    the sketch's linear-counting range and come out exact or within one.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_median_by_key(df: DataFrame, key: str, value: str, name: str = "median",
                         count_name: str = "n", accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna median per key over non-null values, with the exact count.

    The returned value is one of the key's values whose rank is within
    ``n / accuracy`` of the middle rank; the per-key summary stays
    proportional to ``accuracy``, whatever the key's row count.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias(name),
                 F.count(value).alias(count_name)))


def heaviest_keys(df: DataFrame, key: str, k: int, name: str = "est_count",
                  tracked: int = 10_000) -> DataFrame:
    """The ``k`` keys with the most rows and their estimated counts.

    Each task keeps a frequent-items sketch of at most ``tracked`` keys, and
    sketches merge, so memory does not grow with the number of keys.  With N
    rows, a count is never too low and too high by at most about
    3.5 * N / ``tracked``.  Rows without a key are not counted.
    """
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF(key, name)

"""Approximate per-key statistics with bounded memory per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.sketches import approx_distinct_by_key, approx_median_by_key, heaviest_keys
from marquee.sources import tables


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie."""
    return approx_distinct_by_key(tables.ratings(spark, data_dir), "movie_id", "user_id",
                                  "est_raters", rsd)


def approx_median_rating_by_movie(spark: SparkSession, data_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Approximate median of non-null ratings per movie, with the exact count."""
    return approx_median_by_key(tables.ratings(spark, data_dir), "movie_id", "rating",
                                "median_rating", "n", accuracy)


def approx_top_raters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k heaviest raters and their counts."""
    return heaviest_keys(tables.ratings(spark, data_dir), "user_id", k, "est_count")

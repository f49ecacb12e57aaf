"""Analyses of user profiles: gender filters, zip code means and the current profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.aggregates import mean_by_key
from marquee.operators.filters import filter_equals
from marquee.operators.ranking import bottom_k_descending
from marquee.session import fresh_path
from marquee.sources import tables
from marquee.sources.tsv import scan_tsv, write_tsv
from marquee.sources.versioned import merge_latest


def male_users(spark: SparkSession, data_dir: str, gender: str = "M") -> DataFrame:
    """Profile rows whose gender is exactly the given text (no trimming or folding)."""
    return filter_equals(tables.users(spark, data_dir), "gender", gender)


MALE_USERS_SQL = """
SELECT user_id, gender, age, occupation, zipcode, seq FROM users WHERE gender = 'M'
"""


def zipcode_means(users: DataFrame) -> DataFrame:
    """Mean age and row count per exact zip code text, over rows with both set."""
    rows = users.where(F.col("zipcode").isNotNull() & F.col("age").isNotNull())
    return mean_by_key(rows, ["zipcode"], "age", "avg_age", "n_rows")


def mean_age_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_means(tables.users(spark, data_dir))


MEAN_AGE_BY_ZIPCODE_SQL = """
SELECT zipcode, avg(age) AS avg_age, count(*) AS n_rows
FROM users WHERE zipcode IS NOT NULL AND age IS NOT NULL GROUP BY zipcode
"""


def youngest(means: DataFrame, k: int) -> DataFrame:
    """The k lowest mean ages (ties by zip code), listed highest first, numbered."""
    return bottom_k_descending(means.select("zipcode", "avg_age"), "avg_age", k, "zipcode",
                               "position")


def youngest_zipcodes(spark: SparkSession, data_dir: str, k: int = 105) -> DataFrame:
    """The k zip codes with the lowest mean age, highest mean first."""
    return youngest(zipcode_means(tables.users(spark, data_dir)), k)


YOUNGEST_ZIPCODES_SQL = """
SELECT zipcode, avg_age, row_number() OVER (ORDER BY avg_age DESC, zipcode) AS position
FROM (SELECT zipcode, avg(age) AS avg_age FROM users
      WHERE zipcode IS NOT NULL AND age IS NOT NULL
      GROUP BY zipcode ORDER BY avg_age, zipcode LIMIT 105)
"""


def merge_profile_rows(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Merge profile rows into the stored current-profile table at ``table``.

    Per user_id the row with the greatest seq wins; an earlier row never
    overwrites a later one, whatever order the batches come in.
    """
    return merge_latest(spark, table, rows.select(*schemas.USERS.fieldNames()), ["user_id"],
                        [F.col("seq")])


def upsert_user_profiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the users rows into the current-profile table and return it.

    ``table`` is the stored profile table (by default a new one under the
    shared folder, which makes the result the latest row per user_id).
    """
    return merge_profile_rows(spark, table or fresh_path(spark, "profiles"),
                              tables.users(spark, data_dir))


UPSERT_USER_PROFILES_SQL = """
SELECT user_id, gender, age, occupation, zipcode, seq FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
"""


def zipcode_means_roundtrip(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """Write per-zip means as tab-separated text at ``path`` and read them back typed."""
    means = zipcode_means(users).select("zipcode", "avg_age")
    write_tsv(means, path)
    return scan_tsv(spark, path, schemas.ZIPCODE_MEANS)


def zipcode_means_tsv_roundtrip(spark: SparkSession, data_dir: str,
                                out: str | None = None) -> DataFrame:
    """Per-zip mean ages after a round trip through tab-separated text.

    ``out`` must not exist; by default a new folder under the shared folder.
    """
    path = out or fresh_path(spark, "zipcode-means")
    return zipcode_means_roundtrip(spark, tables.users(spark, data_dir), path)


ZIPCODE_MEANS_TSV_ROUNDTRIP_SQL = """
SELECT zipcode, avg(age) AS avg_age
FROM users WHERE zipcode IS NOT NULL AND age IS NOT NULL GROUP BY zipcode
"""

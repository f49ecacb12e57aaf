"""Loading the rating tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (a file or a directory of
part files).  Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, checking that its columns carry the expected types."""
    df = spark.read.parquet(table_path(data_dir, name))
    expected = schemas.TABLES.get(name)
    if expected is not None:
        have = {f.name: f.dataType for f in df.schema.fields}
        for field in expected.fields:
            if field.name not in have:
                raise ValueError(f"table {name} lacks column {field.name}")
            if have[field.name] != field.dataType:
                df = df.withColumn(field.name, df[field.name].cast(field.dataType))
        df = df.select(*[f.name for f in expected.fields])
    return df


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "users")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def dat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dat_lines")


def title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "title_requests")

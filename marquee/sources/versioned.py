"""Keyed tables that are merged into, stored as numbered versions.

A merge never rewrites the folder it reads: it writes the merged table as the
next version, ``<table>/v=<n>``, and readers take the newest complete one.
Earlier versions stay until someone removes them, so a failed merge leaves the
previous version in place and a rerun simply writes the next number again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from marquee.operators.aggregates import latest_by_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions of a table, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                found.append(int(name[2:]))
    return sorted(found)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version, or None if the table has none yet."""
    found = versions(spark, table)
    if not found:
        return None
    return spark.read.parquet(f"{table}/v={found[-1]:06d}")


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
                 order: list[Column]) -> DataFrame:
    """Merge rows into a keyed table; per key the row greatest in ``order`` wins.

    A stored row is replaced only by a row that is greater in ``order``, so
    merging the same rows in any batches and any order gives the same table.
    Returns the new version as read back.
    """
    current = read_current(spark, table)
    merged_input = updates if current is None else current.unionByName(updates.select(*current.columns))
    merged = latest_by_key(merged_input, keys, order)
    found = versions(spark, table)
    path = f"{table}/v={(found[-1] + 1 if found else 1):06d}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

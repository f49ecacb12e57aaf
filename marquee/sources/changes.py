"""Keyed tables stored as a full copy and the changes since.

A change replaces all rows of the keys that it names and writes nothing else,
so a merge costs as much as the rows it touches.  Reading takes each key from
the newest change that has it, else from the full copy.  After a number of
changes they are folded into a new full copy, so reading stays cheap too.

Each is written once, as ``<table>/full=<n>`` or ``<table>/change=<n>``.  A
write that fails leaves no complete folder and is passed over; the next one
takes its own number.  Older copies stay until someone removes them.  One
writer at a time.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup


def _written(spark: SparkSession, table: str) -> tuple[int, list[tuple[int, str]]]:
    """The greatest number in use, and the complete parts in order: number and kind."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return 0, []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    found = sorted((int(m[2]), m[1]) for m in (re.fullmatch(r"(full|change)=(\d+)", name) for name in names) if m)
    return max((n for n, _ in found), default=0), [(n, kind) for n, kind in found if fs.exists(path(f"{table}/{kind}={n:06d}/_SUCCESS"))]


def _parts(spark: SparkSession, table: str) -> tuple[int | None, list[int]]:
    """The newest full copy and the changes after it."""
    _, found = _written(spark, table)
    full = max((n for n, kind in found if kind == "full"), default=None)
    return full, [n for n, kind in found if kind == "change" and (full is None or n > full)]


def read_keyed(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """The current rows of a table, or None if nothing has been stored yet."""
    full, changes = _parts(spark, table)
    whole = None if full is None else spark.read.parquet(f"{table}/full={full:06d}")
    if not changes:
        return whole
    later = reduce(DataFrame.unionByName, (spark.read.parquet(f"{table}/change={n:06d}").withColumn("_change", F.lit(n)) for n in changes))
    newest = later.groupBy(*keys).agg(F.max("_change").alias("_change"))
    current = later if len(changes) == 1 else join_lookup(later, newest, [*keys, "_change"], "left_semi")
    current = current.drop("_change")
    return current if whole is None else join_lookup(whole, newest.select(*keys), keys, "left_anti").unionByName(current)


def replace_keys(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], fold_after: int = 8) -> None:
    """Store ``rows`` as all there is of their keys; fold the changes once there are more than ``fold_after``."""
    last, _ = _written(spark, table)
    rows.write.parquet(f"{table}/change={last + 1:06d}")
    if len(_parts(spark, table)[1]) > fold_after:
        read_keyed(spark, table, keys).write.parquet(f"{table}/full={last + 2:06d}")

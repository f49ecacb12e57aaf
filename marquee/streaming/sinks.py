"""Changelog sink for keyed streaming results.

A stateful aggregate in ``update`` mode emits, per micro-batch, the keys
whose value changed.  :func:`changelog_writer` writes those rows to
``<path>/batch_id=<n>``, replacing that folder if the batch runs again after
a failure, so a replayed batch never doubles anything.  :func:`current_rows`
reads the table as of the last committed batch: per key, the row from the
highest batch id.  The folder only ever grows by one small batch of changed
keys per trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's rows under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    log = spark.read.parquet(path)
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Top-k, bottom-k and report ordering.

A bounded top-k is a ``TakeOrderedAndProject``: every task keeps only its
own best k rows, so at most k rows per task reach the final merge.  Ranks
with ties are found from the number of rows per score.  Numbering a whole, unbounded result in order
is done without a single-task sort: rows are range-partitioned, sorted inside
each partition, and each partition's offset comes from a table with one row
per partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import fits_broadcast
from marquee.session import shared_dir


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in the given order, ties cut by later terms."""
    top = df.orderBy(*order).limit(k)
    if position:
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return top


def top_k_with_ties(df: DataFrame, score: str, k: int, rank: str = "rank",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Rows whose rank by descending ``score`` is at most ``k``.

    rank = 1 + number of rows (in the same partition group) with a strictly
    greater score, so a tie group crossing the cut is kept whole.

    Only distinct scores are ranked, from how many rows have each; the rows
    then look up the rank of their score, so a large tie group stays spread
    over many tasks.  ``df`` is stored once, since it is read for both.
    """
    groups = partition_by or []
    shared_dir(df.sparkSession)
    rows = df.checkpoint()
    sizes = rows.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_size"))
    # Each score has a row at least, so those after the k-th score rank below k.
    if groups:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(score)))
        sizes = sizes.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
    else:
        sizes = sizes.orderBy(F.desc(score)).limit(k)
    above = Window.partitionBy(*groups).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    kept = sizes.select(*(F.col(c).alias(f"_{c}") for c in [*groups, score]),
                        (F.coalesce(F.sum("_size").over(above), F.lit(0)) + 1).cast("bigint").alias(rank)).where(F.col(rank) <= k)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*groups, score]))
    kept = F.broadcast(kept) if fits_broadcast(kept) else kept.hint("merge")
    return rows.join(kept, same).select(*df.columns, rank)


def bottom_k_descending(df: DataFrame, score: str, k: int, tiebreak: str,
                        position: str | None = None) -> DataFrame:
    """The ``k`` lowest scores (ties by ``tiebreak`` ascending), listed highest first."""
    low = df.orderBy(F.col(score).asc(), F.col(tiebreak).asc()).limit(k)
    listed = [F.col(score).desc(), F.col(tiebreak).asc()]
    if position:
        low = low.withColumn(position, F.row_number().over(Window.orderBy(*listed)).cast("bigint"))
    return low.orderBy(*listed)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row from 1 in the given order, fully distributed.

    The order must be total (no ties) for the numbering to be deterministic.
    The range-partitioned, sorted rows are checkpointed to the shared folder
    so that the per-partition counts and the rows they offset come from the
    same materialised layout.
    """
    shared_dir(df.sparkSession)
    mask = (1 << 33) - 1
    tagged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftrightunsigned("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)))
              .checkpoint())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns,
                           (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name))

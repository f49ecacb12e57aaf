"""Events in order of time: sessions, previous rows and running totals, without a window per key.

A window partitioned by a key sends every event of a key to one task, and one
account can hold a large share of all rows.  Sessions are built from short
slots of time instead, first within blocks of slots, then across them, so no
window holds more than a block.  Previous rows and running totals come from
range partitions; the only facts that cross these are one row per partition.

Shuffles get as many partitions as their rows need, so a task takes no more
memory when the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

# Rows a shuffle partition holds on average.
TASK_ROWS = 250_000
# Slots of time, each as long as the gap between sessions, that one window goes through.
BLOCK_SLOTS = 1024


def _partitions_for(df: DataFrame) -> int:
    return df.count() // TASK_ROWS + 1


def gap_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
                 count: str = "n_events") -> DataFrame:
    """Per ``key``, runs of events whose consecutive times differ by at most ``gap_seconds``.

    Events with a null time are left out; events at the same time fall in the
    same session and each counts.  Columns: ``key``, ``session_start``,
    ``session_end`` (first and last event time) and ``count`` (events).
    """
    gap = int(gap_seconds) * 1_000_000
    parts = _partitions_for(events)
    micros = F.unix_micros(F.col(ts))

    def span(width: int) -> Column:
        """Where the span of ``width`` microseconds begins in which an event lies."""
        return micros - F.pmod(micros, F.lit(width).cast("long"))

    def merged(runs: DataFrame, *group: str) -> DataFrame:
        """Runs of one group joined where no gap parts them, numbered from 1 as ``_run``."""
        runs = runs.repartition(parts, *group)
        w = Window.partitionBy(*group).orderBy("_start")
        idle = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(w))
        opened = runs.withColumn("_opens", F.when(idle <= gap, 0).otherwise(1))
        return (opened.withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy(*group, "_run").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n")))

    # Events in one slot are never more than the gap apart.
    slot = max(gap, 1)
    slots = (events.where(F.col(ts).isNotNull())
             .select(key, ts, span(slot * BLOCK_SLOTS).alias("_block"), span(slot).alias("_slot"))
             .repartition(parts, key, "_block", "_slot").groupBy(key, "_block", "_slot")
             .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n")))
    runs = merged(slots, key, "_block")
    # Only the first and last run of a block can go on in another one; each run between is a group of its own.
    last = F.max("_run").over(Window.partitionBy(key, "_block"))
    inner = F.when((F.col("_run") > 1) & (F.col("_run") < last), F.unix_micros("_start"))
    return (merged(runs.select(key, inner.alias("_inner"), "_start", "_end", "_n"), key, "_inner")
            .select(key, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), F.col("_n").alias(count)))


def with_previous(df: DataFrame, order: list[Column], columns: list[str], name: str) -> DataFrame:
    """``df`` with ``columns`` of the row just before each row in ``order``, as the struct ``name``.

    The first row of all gets null.  ``order`` must leave no ties between rows
    that differ.  Rows are range-partitioned, so rows that share a key may be
    spread over many tasks.
    """
    shared_dir(df.sparkSession)
    parts = _partitions_for(df)
    tagged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftrightunsigned("_mid", 33))
              .checkpoint())
    own = F.struct(*columns)
    lasts = tagged.groupBy("_part").agg(F.max_by(own, "_mid").alias("_last"))
    before = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    previous = F.coalesce(F.lag(own).over(Window.partitionBy("_part").orderBy("_mid")), F.col("_before"))
    return tagged.repartition(parts, "_part").join(F.broadcast(before), "_part", "left").select(*df.columns, previous.alias(name))


def with_totals_before(df: DataFrame, key: str, order: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with running totals: for each row, sums over the earlier rows of its ``key``.

    ``columns`` names the total of each summed column.  (``key``, ``order``)
    must be unique.  Rows are range-partitioned; only a partition's first key
    can have rows in earlier partitions, so the totals carried over take at
    most one row for each partition.
    """
    shared_dir(df.sparkSession)
    parts = _partitions_for(df)
    tagged = (df.repartitionByRange(parts, key, order).sortWithinPartitions(key, order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftrightunsigned("_mid", 33))
              .checkpoint())
    earlier_parts = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tagged.groupBy("_part", key).agg(*(F.sum(c).alias(c) for c in columns))
               .select("_part", key, *(F.sum(c).over(earlier_parts).alias(f"_carried_{c}") for c in columns))
               .where(F.col(f"_carried_{next(iter(columns))}").isNotNull()))
    earlier_rows = Window.partitionBy("_part", key).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    totals = [(F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)) + F.coalesce(f"_carried_{c}", F.lit(0))).alias(total)
              for c, total in columns.items()]
    return tagged.repartition(parts, "_part").join(F.broadcast(carried), ["_part", key], "left").select(*df.columns, *totals)

"""Scores of items and offsets of their raters that together explain ratings best.

The least-squares problem is solved on DataFrames.  The offsets follow from the
scores, so only the scores are searched, by conjugate gradients.  Each step
sends a value per item to the ratings, sums it over each rater and sends the
result back; nothing larger than a few sums reaches the driver.

The ratings are dealt by rater once and kept that way, so that a step shuffles
one partial sum per item and task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.session import shared_dir


def rater_adjusted_scores(ratings: DataFrame, item: str, rater: str, value: str, penalty: float = 10.0,
                          tolerance: float = 1e-11, most_steps: int = 500) -> DataFrame:
    """``item, score, n_raters`` that minimise the squared errors of score plus offset.

    Minimises the sum over all rows of ``(value - score - offset)**2`` plus
    ``penalty`` times the sum of the squared offsets.  ``ratings`` has at most
    one row for each item and rater, without nulls.  Stops when a step's
    remaining error, weighted by ratings, is below ``tolerance`` of a unit on
    average; after ``most_steps`` steps without that it raises an error.
    """
    shared_dir(ratings.sparkSession)
    by_rater = Window.partitionBy("rater")
    remaining = F.sum(F.col("error") ** 2 / F.col("n"))
    rows = ratings.select(F.col(item).alias("item"), F.col(rater).alias("rater"), F.col(value).cast("double").alias("value"))
    rows = rows.repartition("rater").withColumn("weight", F.count(F.lit(1)).over(by_rater) + F.lit(penalty)).persist(StorageLevel.MEMORY_AND_DISK)

    def beyond_offsets(given: Column, of: DataFrame) -> DataFrame:
        """Per item, the sum of ``given`` less the share of it that the raters' offsets take up."""
        left = of.select("item", (given - F.sum(given).over(by_rater) / F.col("weight")).alias("left"))
        return left.groupBy("item").agg(F.sum("left").alias("sum"))

    try:
        means = rows.groupBy("item").agg(F.avg("value").alias("score"), F.count(F.lit(1)).alias("n")).checkpoint()
        errors = beyond_offsets(F.col("value") - F.col("score"), join_lookup(rows, means.select("item", "score"), "item"))
        state = means.join(errors.hint("merge"), "item").select("item", "n", "score", F.col("sum").alias("error"), (F.col("sum") / F.col("n")).alias("way")).checkpoint()
        size, total = state.agg(remaining, F.sum("n")).first()
        steps = 0
        while total and size > tolerance ** 2 * total:
            if steps == most_steps:
                raise RuntimeError(f"no solution within {most_steps} steps")
            steps += 1
            pulls = beyond_offsets(F.col("way"), join_lookup(rows, state.select("item", "way"), "item"))
            pulled = state.join(pulls.hint("merge"), "item").checkpoint()
            along = pulled.agg(F.sum(F.col("way") * F.col("sum"))).first()[0]
            if not along > 0:
                break
            length = size / along
            moved = pulled.select("item", "n", (F.col("score") + length * F.col("way")).alias("score"),
                                  (F.col("error") - length * F.col("sum")).alias("error"), "way")
            # Summed anew: worked out from the last step, it would lose its digits within a few steps.
            before, size = size, moved.agg(remaining).first()[0]
            state = moved.withColumn("way", F.col("error") / F.col("n") + size / before * F.col("way"))
        return state.select(F.col("item").alias(item), "score", F.col("n").alias("n_raters")).checkpoint()
    finally:
        rows.unpersist()

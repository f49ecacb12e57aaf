"""A model of what raters like: offsets for raters and items, and factors for their tastes.

What offsets cannot explain is learned by alternating least squares, whose
penalty leaves out whatever is no stronger than chance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.ranking import number_rows
from marquee.session import shared_dir

# Ratings of a rater or an item that its offset weighs the overall mean with.
CAUTION = 10
# Items scored at once, and raters that meet them in one group.
ITEM_BLOCK, RATER_BLOCK = 4096, 20_000


@dataclass
class Tastes:
    """``raters`` and ``items`` hold ``id, offset, factors``; factors are null where nothing was learned."""
    mean: float
    raters: DataFrame
    items: DataFrame


def learn_tastes(ratings: DataFrame, rank: int = 8, penalty: float = 0.4, rounds: int = 8, seed: int = 1) -> Tastes:
    """Learn from finite ratings ``rater, item, value``, at most one for each rater and item."""
    shared_dir(ratings.sparkSession)
    rows = ratings.select("rater", "item", F.col("value").cast("double").alias("value")).checkpoint()
    mean = rows.agg(F.avg("value")).first()[0] or 0.0

    def offsets(of: str, left: DataFrame) -> DataFrame:
        return left.groupBy(of).agg((F.sum("left") / (F.count(F.lit(1)) + CAUTION)).alias("offset"))

    def numbered(found: DataFrame) -> DataFrame:
        # The solver takes whole numbers of 32 bits.
        return number_rows(found.withColumnRenamed(found.columns[0], "id"), [F.col("id")], "number").withColumn("number", F.col("number").cast("int")).checkpoint()

    left = rows.withColumn("left", F.col("value") - mean)
    items = numbered(offsets("item", left))
    left = join_lookup(left, items.toDF("item", "_offset", "_item"), "item").withColumn("left", F.col("left") - F.col("_offset"))
    raters = numbered(offsets("rater", left))
    left = join_lookup(left, raters.toDF("rater", "_own", "_rater"), "rater").select("_rater", "_item", (F.col("left") - F.col("_own")).cast("float").alias("left")).checkpoint()
    if left.isEmpty():
        none = F.lit(None).cast("array<float>").alias("factors")
        return Tastes(mean, raters.select("id", "offset", none), items.select("id", "offset", none))
    model = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=seed, userCol="_rater", itemCol="_item", ratingCol="left").fit(left)

    def with_factors(side: DataFrame, found: DataFrame) -> DataFrame:
        return side.join(found.toDF("number", "factors").hint("merge"), "number", "left").select("id", "offset", "factors").checkpoint()

    return Tastes(mean, with_factors(raters, model.userFactors), with_factors(items, model.itemFactors))


def predicted(tastes: Tastes, pairs: DataFrame, rater: str, item: str, name: str) -> DataFrame:
    """``pairs`` with the predicted value of each; unknown raters and items count as average."""
    for side, key, end in ((tastes.items, item, "i"), (tastes.raters, rater, "r")):
        pairs = join_lookup(pairs, side.toDF(key, f"_offset_{end}", f"_factors_{end}"), key, "left")
    product: Column = F.aggregate(F.zip_with("_factors_i", "_factors_r", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    value = F.lit(tastes.mean) + F.coalesce("_offset_i", F.lit(0.0)) + F.coalesce("_offset_r", F.lit(0.0)) + F.coalesce(product, F.lit(0.0))
    return pairs.withColumn(name, value).drop(*(f"_{part}_{end}" for part in ("offset", "factors") for end in "ir"))


_FOUND = "rater long, item long, value double"


def _best(mean: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best items of one block for the raters of one group, without those they know."""
    def factors(side: pa.Table) -> np.ndarray:
        rows = side["factors"].to_pylist()
        width = max((len(f) for f in rows if f), default=1)
        return np.array([f or [0.0] * width for f in rows], np.float32).reshape(len(rows), width)

    def best(raters: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if raters.num_rows and items.num_rows:
            slots, ids = items["slot"].to_numpy(), items["id"].to_numpy()
            place = np.full(ITEM_BLOCK, -1)
            place[slots] = np.arange(len(slots))
            base, theirs, own = items["offset"].to_numpy() + mean, factors(items), factors(raters)
            offset, names, known = raters["offset"].to_numpy(), raters["id"].to_numpy(), raters["known"].to_pylist()
            for begin in range(0, len(names), 1000):
                part = own[begin:begin + 1000]
                scores = (part @ theirs.T if part.shape[1] == theirs.shape[1] else np.zeros((len(part), len(ids)))) + base
                for row, slots in enumerate(known[begin:begin + 1000]):
                    if slots:
                        scores[row, place[slots]] = -np.inf
                top = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
                values = np.take_along_axis(scores, top, axis=1)
                row, column = np.nonzero(np.isfinite(values))
                found.append((names[begin + row], ids[top[row, column]], values[row, column] + offset[begin + row]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["rater", "item", "value"])
    return best


def recommended(tastes: Tastes, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """For every rater of the model, the ``k`` of ``items`` with the highest predictions: ``rater, item, value, position``.

    ``items`` has one column ``item``; ``known`` lists pairs ``rater, item`` to
    leave out.  Raters and items meet in groups of bounded size, so neither
    side has to fit in a task.
    """
    offered = join_lookup(tastes.items, items.toDF("id").distinct(), "id", "left_semi")
    offered = number_rows(offered, [F.col("id")], "place").withColumn("place", F.col("place") - 1)
    offered = offered.select("id", "offset", "factors", F.floor(F.col("place") / ITEM_BLOCK).cast("int").alias("block"), (F.col("place") % ITEM_BLOCK).cast("int").alias("slot")).checkpoint()
    blocks = (offered.agg(F.max("block")).first()[0] or 0) + 1
    groups = -(-tastes.raters.count() // RATER_BLOCK) or 1
    seen = join_lookup(known.distinct(), offered.select(F.col("id").alias("item"), "block", "slot"), "item").groupBy("rater", "block").agg(F.collect_list("slot").alias("known"))
    meeting = tastes.raters.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
    meeting = meeting.join(seen.withColumnRenamed("rater", "id").hint("merge"), ["id", "block"], "left")
    dealt = offered.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    found = meeting.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(_best(tastes.mean, k), _FOUND)
    place = F.row_number().over(Window.partitionBy("rater").orderBy(F.desc("value"), "item"))
    return found.withColumn("position", place.cast("long")).where(F.col("position") <= k)

"""Groups of items that share their members, found from the data alone.

Items and members are divided together, so that an item and its members fall
into one group more often than their numbers alone would bring about.  Members
go to the group that holds the most of their items beyond what chance gives,
then items to the group of their members, in turn.  That leaves more groups
than there are; groups that share more than chance are then merged, and items
and members choose once more.

Every step works on counts for each (item or member, group), so neither an
item with very many members nor a member of every item needs one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.session import fresh_path, shared_dir


def _written(df: DataFrame) -> DataFrame:
    """``df`` from a table in the shared folder.

    Unlike a checkpoint, a table does not hand on what the planner knows about
    its columns, which would grow with every turn of a loop.
    """
    path = fresh_path(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _choose(pairs: DataFrame, groups: DataFrame, chooser: str, chosen: str, n_pairs: int) -> DataFrame:
    """The best group for each ``chooser``, given the groups of what it is paired with."""
    counts = join_lookup(pairs, groups, chosen).groupBy(chooser, "group").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = counts.groupBy("group").agg(F.sum("n").alias("of_group"))
    own = F.sum("n").over(Window.partitionBy(chooser))
    beyond_chance = F.col("n") - own.cast("double") * F.col("of_group") / n_pairs
    scored = join_lookup(counts, sizes, "group").select(chooser, "group", beyond_chance.alias("score"))
    return scored.groupBy(chooser).agg((-F.max(F.struct("score", -F.col("group")))["col2"]).alias("group")).checkpoint()


def _merges(pairs: DataFrame, items: DataFrame, members: DataFrame, n_pairs: int) -> DataFrame:
    """The merged group of each group: ``group, merged``.

    In every round half of the groups, drawn anew, may join the one among the
    others with which they share most beyond chance.  It ends when no two
    groups share more than chance.
    """
    shared = (join_lookup(join_lookup(pairs, items.withColumnRenamed("group", "a"), "item"), members.withColumnRenamed("group", "b"), "member")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    merged = items.select("group").union(members.select("group")).distinct().withColumn("merged", F.col("group")).checkpoint()
    turn = 0
    while True:
        in_items = shared.groupBy(F.col("a").alias("g")).agg(F.sum("n").cast("double").alias("items"))
        in_members = shared.groupBy(F.col("b").alias("g")).agg(F.sum("n").cast("double").alias("members"))
        sizes = in_items.join(in_members.hint("merge"), "g", "full").na.fill(0.0)
        links = (shared.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n")))
        links = join_lookup(join_lookup(links, sizes.toDF("a", "items_a", "members_a"), "a"), sizes.toDF("b", "items_b", "members_b"), "b")
        gains = (links.withColumn("gain", F.col("n") - F.expr("items_a * members_b + items_b * members_a") / n_pairs)
                 .where("gain > 0").select("a", "b", "gain").checkpoint())
        if gains.isEmpty():
            return merged
        joins = F.xxhash64("a", F.lit(turn)) % 2 == 0
        stays = F.xxhash64("b", F.lit(turn)) % 2 != 0
        moves = (gains.union(gains.select("b", "a", "gain")).where(joins & stays).groupBy("a")
                 .agg((-F.max(F.struct("gain", -F.col("b")))["col2"]).alias("to")).checkpoint())

        def moved(df: DataFrame, column: str) -> DataFrame:
            return join_lookup(df, moves.withColumnRenamed("a", column), column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        shared = _written(moved(moved(shared, "a"), "b").groupBy("a", "b").agg(F.sum("n").alias("n")))
        merged = _written(moved(merged, "merged"))
        turn += 1


def shared_member_groups(sets: DataFrame, item: str, member: str, rounds: int = 3) -> DataFrame:
    """Divide all items into groups that share members: ``item, group_id, n_items``.

    ``sets`` has a row for each ``member`` of an ``item``; repeats count once
    and rows with a null are passed over.  ``group_id`` is the group's smallest
    item.  Items and members choose their groups ``rounds`` times before groups
    are merged, and as often afterwards.
    """
    shared_dir(sets.sparkSession)
    pairs = sets.select(F.col(item).cast("long").alias("item"), F.col(member).alias("member")).dropna().distinct().checkpoint()
    n_pairs = max(pairs.count(), 1)
    items = pairs.select("item").distinct().withColumn("group", F.col("item")).checkpoint()

    def settled(items: DataFrame) -> tuple[DataFrame, DataFrame]:
        for _ in range(rounds):
            members = _choose(pairs, items, "member", "item", n_pairs)
            items = _choose(pairs, members, "item", "member", n_pairs)
        return items, members

    items, members = settled(items)
    merged = _merges(pairs, items, members, n_pairs)
    items, _ = settled(join_lookup(items, merged, "group").select("item", F.col("merged").alias("group")))
    groups = items.groupBy("group").agg(F.min("item").alias("group_id"), F.count(F.lit(1)).alias("n_items"))
    return join_lookup(items, groups, "group").select("item", "group_id", "n_items")

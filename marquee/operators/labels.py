"""Labels for items that have none, learned from the labelled items of their members."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.session import shared_dir


def suggest_labels(sets: DataFrame, labels: DataFrame, unlabelled: DataFrame, weight: float = 1.0) -> DataFrame:
    """The label that the members of each unlabelled item speak for most: ``item, label``.

    ``sets`` has a row for each ``member`` of an ``item``, ``labels`` one for
    each ``label`` of an item, and ``unlabelled`` one for each item to label.
    Repeats count once and rows with a null are passed over.

    Naive Bayes with the members as evidence: a member whose labelled items
    have a label more often than items at large makes that label likelier for
    all their items.  ``weight`` is how many average items each member is taken
    to have besides their own; it keeps members with few items from deciding
    much.  A member of everything favours no label.  Ties go to the label that
    sorts first, and items whose members have no labelled item get the most
    frequent label.  Without any label there are no rows.

    What is joined are counts for each (member, label), so a member of very
    many items has at most one row for each label.
    """
    shared_dir(sets.sparkSession)
    pairs = sets.select("item", "member").dropna().distinct()
    items = unlabelled.select("item").dropna().distinct()
    tastes = join_lookup(pairs, labels.select("item", "label").dropna().distinct(), "item").groupBy("member", "label").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = tastes.groupBy("label").agg(F.sum("n").alias("of_label")).checkpoint()
    total = sizes.agg(F.sum("of_label")).first()[0]
    if not total:
        return items.select("item", F.lit(None).cast("string").alias("label")).where("false")
    shares = sizes.select("label", (F.col("of_label") / total).alias("share"))
    common = shares.orderBy(F.desc("share"), "label").first()

    # The part of a member's evidence that is the same for every label is left out.
    evidence = join_lookup(tastes, shares, "label").select("member", "label", "share", F.log1p(F.col("n") / (weight * F.col("share"))).alias("evidence"))
    asked = join_lookup(pairs, items, "item", "left_semi")
    scored = join_lookup(asked, evidence, "member").groupBy("item", "label", "share").agg(F.sum("evidence").alias("evidence"))
    scored = scored.select("item", "label", (F.log("share") + F.col("evidence")).alias("score"))
    # Of the labels without evidence for an item, only the most frequent can be its best.
    scored = scored.unionByName(items.select("item", F.lit(common.label).alias("label"), F.lit(math.log(common.share)).alias("score")))
    best = F.min(F.struct((-F.round("score", 9)).alias("score"), F.col("label").alias("label")))
    return scored.groupBy("item").agg(best.alias("best")).select("item", "best.label")

"""The known texts that a mistyped text most likely means.

Known texts are indexed by pieces.  A text cut into ``r + 1`` pieces keeps at
least one of them whole through ``r`` edits, so two texts within ``r`` edits
share a piece, at places that differ by no more than the edits on either side
allow.  Texts are therefore joined on pieces, and only those that meet are
compared letter by letter.  No pair within the allowed distance is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.session import shared_dir


def _with_bounds(df: DataFrame, edits: int) -> DataFrame:
    """Each of the ``edits + 1`` parts of a text of ``size`` characters: ``part``, where it begins, its width."""
    return (df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(edits))))
            .withColumn("begin", F.expr(f"int(size * part div {edits + 1})"))
            .withColumn("width", F.expr(f"int(size * (part + 1) div {edits + 1}) - begin")))


def _pieces_of_known(known: DataFrame, edits: int) -> DataFrame:
    cut = _with_bounds(known.withColumn("size", F.length("known")), edits)
    return cut.select("known", "size", "part", F.expr("substring(known, begin + 1, width)").alias("piece"))


def _pieces_of_typed(typed: DataFrame, edits: int) -> DataFrame:
    """Where each piece of a known text could stand in a typed one.

    Some piece is kept whole with at most ``part`` edits to its left and
    ``edits - part`` to its right, which bounds its place from both ends.
    """
    sizes = typed.withColumn("length", F.length("typed")).withColumn(
        "size", F.explode(F.expr(f"sequence(greatest(length - {edits}, 1), length + {edits})")))
    places = (_with_bounds(sizes, edits)
              .withColumn("first", F.expr(f"greatest(0, begin - part, begin + length - size - ({edits} - part))"))
              .withColumn("last", F.expr(f"least(length - width, begin + part, begin + length - size + ({edits} - part))"))
              .where("first <= last").withColumn("place", F.explode(F.sequence("first", "last"))))
    return places.select("typed", "size", "part", F.expr("substring(typed, place + 1, width)").alias("piece"))


def closest_texts(typed: DataFrame, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each typed text, all known texts at its smallest distance: ``typed, known, distance``.

    Both tables have one column of texts; nulls, empty texts and repeats are
    passed over.  The distance is the number of characters to insert, delete or
    replace, ``most_edits`` at most.  Texts are looked up with no edit first,
    and only those without an answer go on to the next distance.
    """
    shared_dir(typed.sparkSession)
    left = typed.toDF("typed").where("typed <> ''").distinct().checkpoint()
    known = known.toDF("known").where("known <> ''").distinct().checkpoint()
    found = []
    for edits in range(most_edits + 1):
        met = join_lookup(_pieces_of_typed(left, edits), _pieces_of_known(known, edits), ["size", "part", "piece"])
        close = met.where(F.levenshtein("typed", "known", edits) >= 0).select("typed", "known").distinct()
        found.append(close.withColumn("distance", F.lit(edits).cast("long")).checkpoint())
        left = join_lookup(left, found[-1].select("typed").distinct(), "typed", "left_anti")
    return reduce(DataFrame.unionByName, found)

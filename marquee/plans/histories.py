"""The history of every user's profile, kept in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.sequences import with_previous
from marquee.session import fresh_path
from marquee.sources import tables
from marquee.sources.changes import read_keyed, replace_keys

VALUES = ["gender", "age", "occupation", "zipcode"]


def _marked(rows: DataFrame) -> DataFrame:
    """Profile rows with ``begins``, whether a version begins, and the ``valid_to`` of those that do."""
    before = with_previous(rows, [F.col("user_id"), F.col("seq")], ["user_id", *VALUES], "before")
    same = F.col("before.user_id").eqNullSafe(F.col("user_id"))
    for value in VALUES:
        same = same & F.col(f"before.{value}").eqNullSafe(F.col(value))
    marked = before.withColumn("begins", ~same).drop("before")
    after = with_previous(marked.where("begins"), [F.desc("user_id"), F.desc("seq")], ["user_id", "seq"], "after")
    ends = F.when(F.col("after.user_id") == F.col("user_id"), F.col("after.seq"))
    return after.withColumn("valid_to", ends).drop("after").unionByName(marked.where("NOT begins").withColumn("valid_to", F.lit(None).cast("long")))


def merge_profile_history(spark: SparkSession, table: str, arrived: DataFrame) -> None:
    """Merge profile rows into the history stored at ``table``, in whatever order they arrive.

    The table keeps rows that began no version too: a late row can come between
    two that agree, and then the second begins a version after all.  Only the
    histories of users in ``arrived`` are worked out and written anew.
    """
    arrived = arrived.select("user_id", "seq", *VALUES)
    stored = read_keyed(spark, table, ["user_id"])
    if stored is not None:
        known = join_lookup(stored, arrived.select("user_id").distinct(), "user_id", "left_semi")
        arrived = arrived.unionByName(known.select(*arrived.columns))
    replace_keys(spark, table, _marked(arrived.dropDuplicates(["user_id", "seq"])), ["user_id"])


def profile_history(spark: SparkSession, table: str) -> DataFrame:
    """The versions of every profile in a stored history: values, ``valid_from`` and ``valid_to``."""
    return read_keyed(spark, table, ["user_id"]).where("begins").select("user_id", *VALUES, F.col("seq").alias("valid_from"), "valid_to")


def user_profile_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge a folder's user rows into a history table (by default a new one) and return every version.

    A version holds from its first row's ``seq`` up to that of the user's next
    version, null for the last.
    """
    table = table or fresh_path(spark, "profile-history")
    merge_profile_history(spark, table, tables.users(spark, data_dir))
    return profile_history(spark, table)


USER_PROFILE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT user_id, gender, age, occupation, zipcode, seq FROM users),
p AS (SELECT *, struct_pack(g := gender, a := age, o := occupation, z := zipcode) AS v FROM r),
b AS (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n FROM p WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
s AS (SELECT * FROM b WHERE n = 1 OR gender IS DISTINCT FROM before.g OR age IS DISTINCT FROM before.a
      OR occupation IS DISTINCT FROM before.o OR zipcode IS DISTINCT FROM before.z)
SELECT user_id, gender, age, occupation, zipcode, seq AS valid_from,
       lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to
FROM s
"""

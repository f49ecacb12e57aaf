"""Rating figures that can be published without showing any small group of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.common import current_profiles
from marquee.session import shared_dir
from marquee.sources import tables

AREA_CHARACTERS = 5


def area_statistics(users: DataFrame, ratings: DataFrame, least_users: int = 5) -> DataFrame:
    """Users and their ratings by gender, age and area, in groups of ``least_users`` at least.

    Areas are the first five characters of the current zip code.  Users in
    groups that are too small are grouped again by one character less, down to
    no area at all; who is still in a small group then is left out.  Users
    without a profile or without any rated row take no part.

    Users who agree in the longest area agree in every shorter one, so they are
    added up once and only sums are regrouped.
    """
    shared_dir(users.sparkSession)
    rated = ratings.where("rating IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
    area = F.coalesce(F.regexp_replace("zipcode", r"(?U)^\s+|\s+\z", ""), F.lit(""))
    profiles = current_profiles(users, ["gender", "age", "zipcode"]).select("user_id", "gender", "age", area.alias("area"))
    left = profiles.join(rated.hint("merge"), "user_id").withColumn("n_users", F.lit(1).cast("long"))

    def grouped(df: DataFrame, characters: int) -> DataFrame:
        return df.groupBy("gender", "age", F.substring("area", 1, characters).alias("area")).agg(
            *(F.sum(c).alias(c) for c in ("n_users", "n_ratings", "total")))

    released = []
    for characters in range(AREA_CHARACTERS, -1, -1):
        groups = grouped(left, characters).checkpoint()
        released.append(groups.where(F.col("n_users") >= least_users))
        left = groups.where(F.col("n_users") < least_users)
    # A short zip code can equal the cut area of a later group.
    return grouped(reduce(DataFrame.unionByName, released), AREA_CHARACTERS).select(
        "gender", "age", "area", "n_users", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))


def publish_area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating figures by gender, age and area, without any group of fewer than five users."""
    return area_statistics(tables.users(spark, data_dir), tables.ratings(spark, data_dir))

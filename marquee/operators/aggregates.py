"""Grouped aggregates.

Each aggregate here is partial-then-final: Spark combines rows inside every
map task before the shuffle, so a key holding a large share of the rows
(one heavy rater) costs one small partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key; repeated rows each count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by_key(df: DataFrame, keys: list[str], value: str,
                name: str = "avg", count_name: str | None = None) -> DataFrame:
    """True mean of the non-null values per key (never a mean of means)."""
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)


def sum_count_mean(df: DataFrame, keys: list[str], value: str,
                   sum_name: str = "rating_sum", count_name: str = "n",
                   mean_name: str = "avg_rating") -> DataFrame:
    """Sum, count and mean of the non-null values per key.

    Keys whose values are all null are absent (their mean would be 0/0).
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.sum(value).alias(sum_name), F.count(value).alias(count_name))
            .withColumn(mean_name, F.col(sum_name) / F.col(count_name)))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of the columns over the whole table."""
    return df.select(*cols).distinct()


def sorted_distinct_list(df: DataFrame, col: str, sep: str = ",",
                         name: str | None = None) -> DataFrame:
    """All distinct values of a column, ascending, joined into one string.

    Duplicates are removed by a distributed ``distinct`` first, so the single
    final row only ever holds the distinct values.  An input with no values
    gives no row rather than an empty string.
    """
    out = name or col
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return (values.agg(F.array_sort(F.collect_list(col)).alias("_values"))
            .where(F.size("_values") > 0)
            .select(F.array_join("_values", sep).alias(out)))


def collect_by_key(df: DataFrame, keys: list[str], value: str,
                   name: str = "values", count_name: str | None = None) -> DataFrame:
    """Each key's values as an ascending list with duplicates kept.

    Values are first counted per (key, value), so the per-key buffer holds one
    (value, count) pair per distinct value rather than one entry per row; the
    repeats are expanded only when the final list is built.
    """
    runs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times"))
    grouped = runs.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"),
                                             F.col("_times").alias("t")))).alias("_runs"),
        F.sum("_times").alias("_total"))
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["t"].cast("int"))))
    cols = [*keys, expanded.alias(name)]
    if count_name:
        cols.append(F.col("_total").alias(count_name))
    return grouped.select(*cols)


def group_ties(df: DataFrame, score: str, member: str, name: str = "members",
               count_name: str | None = None) -> DataFrame:
    """For each score value, the distinct members that share it, ascending."""
    grouped = df.select(score, member).distinct().groupBy(score).agg(
        F.array_sort(F.collect_list(member)).alias(name))
    if count_name:
        grouped = grouped.withColumn(count_name, F.size(name).cast("bigint"))
    return grouped


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | Column) -> DataFrame:
    """Keep one row per key: the row with the greatest ordering value.

    ``order_by`` is one column or a list compared left to right.  The row is
    chosen as the maximum of one struct holding the ordering terms followed by
    the other columns, so rows that tie on the whole ordering are settled by
    their values and the result never depends on arrival order.  The maximum
    is taken per task before the shuffle (partial aggregation).
    """
    terms = [order_by] if isinstance(order_by, Column) else list(order_by)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[t.alias(f"_k{i}") for i, t in enumerate(terms)],
                      *[F.col(c).alias(f"_v{i}") for i, c in enumerate(others)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[f"_v{i}"].alias(c) for i, c in enumerate(others)])

"""Row filters and group filters.

All predicates are built-in column expressions, so Catalyst pushes them as
close to the scan as it can (simple comparisons reach the Parquet reader as
pushed filters) and evaluates them inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tags import has_any_needle
from marquee.operators.aggregates import count_by_key, sum_count_mean


def keep_where(df: DataFrame, cond: Column, columns: list[Column | str]) -> DataFrame:
    """The given columns of the rows where ``cond`` holds, inputs computed once.

    A plain filter is pushed below the projections it reads from, with every
    derived column it names inlined; a check that reads the split fields of
    a line many times would then split the line once per reference.
    Exploding an array that is null for unwanted rows selects the same rows,
    and no filter is pushed through the generator, so each line is split
    once.
    """
    kept = F.explode(F.when(cond, F.array(F.struct(*columns)))).alias("_kept")
    return df.select(kept).select("_kept.*")


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive equality; nulls never match."""
    return df.where(F.col(col) == F.lit(value))


def filter_named_in(df: DataFrame, col: str, request, match: str = "substring") -> DataFrame:
    """Keep rows whose value is named in a request.

    ``match="substring"``: the value occurs anywhere inside the request
    string (so an empty value always matches, and a title that is part of a
    longer title matches too).  ``match="exact"``: the value equals one of the
    request's entries (a list of strings).  Null values never match.
    """
    if match == "substring":
        if not isinstance(request, str):
            raise TypeError("substring matching takes the request as one string")
        return df.where(F.lit(request).contains(F.col(col)))
    if match == "exact":
        names = [request] if isinstance(request, str) else list(request)
        return df.where(F.col(col).isin(names))
    raise ValueError(f"unknown match mode {match!r}")


def filter_any_tag(df: DataFrame, col: str, needles: Iterable[str]) -> DataFrame:
    """Keep each row once if its tag text contains any needle (case-sensitive)."""
    return df.where(has_any_needle(col, list(needles)))


def having_count_above(df: DataFrame, keys: list[str], n: int,
                       name: str = "n_ratings") -> DataFrame:
    """Groups with strictly more than ``n`` rows, with their row count.

    The count is taken over whole groups (partial counts are merged before
    the threshold applies), so the result does not depend on partitioning.
    """
    return count_by_key(df, keys, name).where(F.col(name) > F.lit(n))


def having_mean_between(df: DataFrame, keys: list[str], value: str,
                        lo: float, hi: float) -> DataFrame:
    """Groups whose unrounded mean of non-null values lies in ``[lo, hi]``."""
    stats = sum_count_mean(df, keys, value)
    return stats.where(F.col("avg_rating").between(F.lit(float(lo)), F.lit(float(hi))))

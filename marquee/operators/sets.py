"""Set operations over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(tables: dict[str, DataFrame], tag_col: str = "source",
                 columns: list[str] | None = None) -> DataFrame:
    """``UNION ALL`` of differently shaped tables, each row labelled with its origin.

    Columns one table lacks are null in its rows; shared names keep each
    table's own value.  No shuffle: the union only concatenates partitions.
    """
    out = None
    for tag, df in tables.items():
        labelled = df.select(F.lit(tag).alias(tag_col), *df.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to union")
    if columns:
        out = out.select(*columns)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed; nulls compare equal."""
    return df.distinct()

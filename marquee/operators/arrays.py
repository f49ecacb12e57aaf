"""Row-generating operators over list-valued columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tags import distinct_genre_tags, genre_tags


def explode_tags(df: DataFrame, col: str = "genres", out: str = "genre",
                 distinct: bool = False) -> DataFrame:
    """One row per tag of a pipe-separated tag column; other columns repeat.

    Trailing empty tags are dropped and inner ones kept; a null column or one
    of only pipes gives no row.  ``distinct`` keeps each tag once per row.
    """
    tags = distinct_genre_tags(col) if distinct else genre_tags(col)
    return df.select("*", F.explode(tags).alias(out))

"""Genre tag lists.

A movie's ``genres`` text is a pipe-separated list such as ``Action|Drama``.
It is split the way Java's ``String.split`` splits it: trailing empty tags
vanish (``Drama|`` is one tag, ``|||`` is none, the empty string is none),
while inner and leading empty tags stay as empty strings (``A||B`` is three
tags).  Tags are never trimmed or case-folded, so ``drama`` and `` Drama``
are tags of their own.  A null ``genres`` has no tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tags(genres: str | Column) -> Column:
    """The tag array of a genres value; null for null input."""
    trimmed = F.regexp_replace(_col(genres), r"\|+\z", "")
    return (F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"\|", -1)))


def distinct_genre_tags(genres: str | Column) -> Column:
    """The tag array with repeated tags removed (first occurrence kept)."""
    return F.array_distinct(genre_tags(genres))


def has_any_needle(text: str | Column, needles) -> Column:
    """True when the text contains any needle as a case-sensitive substring.

    Null text never matches.  Testing the whole genres string is the same as
    testing each tag, because a needle never spans the pipe separator.
    """
    c = _col(text)
    cond = F.lit(False)
    for needle in needles:
        if "|" in needle:
            raise ValueError("a needle may not contain the tag separator '|'")
        cond = cond | c.contains(needle)
    return F.coalesce(cond, F.lit(False))

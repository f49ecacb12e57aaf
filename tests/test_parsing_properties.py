"""Column parsers checked against plain-Python models on many random strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from marquee.functions.tags import genre_tags

# Strings made of the characters that matter to the rules, plus a few others.
TEXT = st.lists(st.text(alphabet=":|\r ab7é", max_size=14), min_size=150, max_size=150)


def java_split(text: str, sep: str) -> list[str]:
    """String.split semantics: trailing empty strings removed."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_tags(text):
    if text is None:
        return None
    return java_split(text, "|")


def model_tokens(text):
    return [t for t in re.split(":+", text) if t]


def model_strip(text):
    return text[:-1] if text.endswith("\r") else text


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


@settings(max_examples=3, deadline=None)
@given(values=TEXT)
def test_tag_split_matches_java_split(spark, values):
    values = values + [None]
    got = evaluate(spark, values, genre_tags("v"))
    assert got == [model_tags(v) for v in values]

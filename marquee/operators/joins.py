"""Joins of a large fact table to dimension tables.

A dimension is broadcast only after its real size has been measured: the
bytes of its rows, with all that arrays and texts hold, are summed in one small
aggregate job.  If the measured size is within the limit, the fact side
is joined without any shuffle.  Otherwise the join is a sort-merge join and
adaptive execution splits skewed partitions (a key holding a large share of
the fact rows is spread over several tasks).
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound for a measured broadcast when the session sets none.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_KEY = "marquee.broadcast.maxBytes"

_UNITS = {"": 1, "b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2,
          "g": 1024 ** 3, "gb": 1024 ** 3}


# Bytes per value of fixed-width types (Spark's own default sizes).
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4,
                T.LongType: 8, T.FloatType: 4, T.DoubleType: 8, T.DateType: 4,
                T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16, T.NullType: 1}


def _parse_bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def broadcast_limit(spark) -> int:
    """Bytes a measured dimension may have and still be broadcast.

    Taken from ``marquee.broadcast.maxBytes`` if set, else 64 MB.  Setting
    ``spark.sql.autoBroadcastJoinThreshold`` to -1 turns broadcasting off.
    """
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    if _parse_bytes(auto) < 0:
        return -1
    own = spark.conf.get(BROADCAST_LIMIT_KEY, None)
    return _parse_bytes(own) if own else DEFAULT_BROADCAST_BYTES


def _constant_bytes(kind: T.DataType) -> int | None:
    """Bytes of a value whose type alone decides them, else None."""
    if isinstance(kind, T.StructType):
        parts = [_constant_bytes(f.dataType) for f in kind.fields]
        return None if None in parts else 8 + sum(parts)
    if isinstance(kind, (T.StringType, T.BinaryType, T.ArrayType, T.MapType)):
        return None
    return _FIXED_WIDTH.get(type(kind), 16)


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    constant = _constant_bytes(kind)
    if constant is not None:
        return F.lit(constant).cast("long")
    if isinstance(kind, T.ArrayType):
        each = _constant_bytes(kind.elementType)
        if each is not None:
            own = F.size(value).cast("long") * each
        else:
            own = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _value_bytes(x, kind.elementType))
        own = own + 16
    elif isinstance(kind, T.MapType):
        own = (_value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + _value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    elif isinstance(kind, T.StructType):
        own = reduce(add, (_value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8).cast("long"))
    else:
        own = F.octet_length(value).cast("long") + 8
    return F.coalesce(F.greatest(own, F.lit(0)), F.lit(8)).cast("long")


def measured_bytes(df: DataFrame) -> int:
    """In-memory size of a DataFrame's rows, measured by one aggregate job.

    Texts count their bytes, and arrays, maps and structs what they hold, so a
    few rows with long arrays are as large as they are.  Each row adds 16
    bytes.
    """
    widths = (_value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields)
    return int(df.agg(F.sum(reduce(add, widths, F.lit(16).cast("long")))).first()[0] or 0)


def fits_broadcast(df: DataFrame) -> bool:
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and measured_bytes(df) <= limit


def join_lookup(fact: DataFrame, dim: DataFrame, on: list[str] | str,
                how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension, broadcasting it if measured small.

    ``how`` is one of inner, left, left_semi, left_anti: the kinds where the
    dimension can be the broadcast build side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported lookup join kind {how!r}")
    if fits_broadcast(dim):
        return fact.join(F.broadcast(dim), keys, how)
    # Too large to replicate: a sort-merge join, so neither side must fit in
    # memory.  The hint keeps the planner from broadcasting on its file-size
    # estimate, which is not a bound on the in-memory size.
    return fact.join(dim.hint("merge"), keys, how)


def join_broadcast_lookup(fact: DataFrame, dim: DataFrame, on: list[str] | str) -> DataFrame:
    """Left outer lookup: every fact row stays, unmatched ones get nulls."""
    return join_lookup(fact, dim, on, "left")


def join_semi(fact: DataFrame, dim: DataFrame, on: list[str] | str) -> DataFrame:
    """Keep fact rows whose key occurs in the dimension; adds no columns and
    never duplicates a fact row, however often the key repeats there."""
    keys = [on] if isinstance(on, str) else list(on)
    return join_lookup(fact, dim.select(*keys), keys, "left_semi")


def join_star(fact: DataFrame, semi: tuple[DataFrame, str], inner: tuple[DataFrame, str]) -> DataFrame:
    """Fact rows whose ``semi`` key is in one dimension, joined to another.

    ``semi`` and ``inner`` are ``(dimension, key)`` pairs.  The inner
    dimension must be unique on its key so fact rows are never multiplied.
    """
    semi_dim, semi_key = semi
    inner_dim, inner_key = inner
    kept = join_semi(fact, semi_dim, semi_key)
    return join_lookup(kept, inner_dim, inner_key, "inner")

"""Loading any delimited text files into a typed table with a given schema.

Two ways to split a line, because delivered files are read both ways:

* :func:`ingest_delimited` splits on the whole separator (``::``); inner
  empty fields and single colons survive, trailing empty fields are dropped.
* :func:`ingest_tokenized` splits on any run of delimiter characters; empty
  fields vanish and later fields shift left.

Fields are typed by position with :func:`project_typed`.  A line is valid
when it has between ``min_fields`` and ``len(schema)`` fields and every
present field parses as its column's type.  ``on_error`` decides what
happens to the others: ``"fail"`` raises, ``"drop"`` skips them and
``"quarantine"`` returns them beside the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import DECIMAL, DIGITS, split_fields, strip_one_cr, tokenize
from marquee.operators.filters import keep_where
from marquee.sources.delivered import MAX_EPOCH_SECONDS, Loaded, ROUTES, base_name, scan_lines

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def _parse(raw: Column, dt: T.DataType) -> tuple[Column, Column]:
    """The typed value of one raw field and whether the field parses."""
    if isinstance(dt, T.StringType):
        return raw, F.lit(True)
    if isinstance(dt, _INTEGRAL):
        value = raw.try_cast(dt)
        return value, F.coalesce(raw.rlike(DIGITS), F.lit(False)) & value.isNotNull()
    if isinstance(dt, _FRACTIONAL):
        return raw.try_cast(dt), F.coalesce(raw.rlike(DECIMAL), F.lit(False))
    if isinstance(dt, T.TimestampType):
        seconds = raw.try_cast("bigint")
        ok = F.coalesce(raw.rlike(DIGITS) & (seconds <= MAX_EPOCH_SECONDS), F.lit(False))
        return F.timestamp_seconds(F.when(ok, seconds)), ok
    if isinstance(dt, T.BooleanType):
        value = raw.try_cast(dt)
        return value, value.isNotNull()
    value = raw.try_cast(dt)
    return value, value.isNotNull()


def project_typed(df: DataFrame, fields_col: str, spec: T.StructType | list[tuple[int, str, T.DataType]],
                  valid_col: str | None = None) -> DataFrame:
    """Pick, name and type fields of an array column by position.

    ``spec`` is a schema (fields taken in order from position 0) or a list of
    ``(position, name, type)``.  A missing field gives null.  With
    ``valid_col``, a boolean column says whether every present field parsed.
    """
    if isinstance(spec, T.StructType):
        spec = [(i, f.name, f.dataType) for i, f in enumerate(spec.fields)]
    arr = F.col(fields_col)
    cols, checks = [], []
    for pos, name, dt in spec:
        raw = F.get(arr, pos)
        value, ok = _parse(raw, dt)
        cols.append(value.alias(name))
        checks.append(raw.isNull() | ok)
    out = df.select("*", *cols)
    if valid_col:
        cond = F.lit(True)
        for c in checks:
            cond = cond & c
        out = out.withColumn(valid_col, cond)
    return out


def _load(lines: DataFrame, fields: Column, schema: T.StructType, min_fields: int | None,
          on_error: str) -> DataFrame | Loaded:
    min_fields = len(schema.fields) if min_fields is None else min_fields
    text = strip_one_cr("line")
    split = lines.where(F.length(text) > 0).withColumn("_fields", fields)
    typed = project_typed(split, "_fields", schema, "_parsed")
    n = F.size("_fields")
    reason = (F.when((n < min_fields) | (n > len(schema.fields)), "field_count")
              .when(~F.col("_parsed"), "bad_value"))
    typed = typed.withColumn("reason", reason)
    names = [f.name for f in schema.fields]
    rows = keep_where(typed, F.col("reason").isNull(), [*names, "path", "line_no"])
    rejects = keep_where(typed, F.col("reason").isNotNull(), ["path", "line_no", "line", "reason"])
    if on_error == "drop":
        return rows
    if on_error == "quarantine":
        return Loaded(rows, rejects)
    if on_error == "fail":
        bad = rejects.limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"{r.path}:{r.line_no}: {r.reason}: {r.line!r}")
        return rows
    raise ValueError(f"unknown on_error {on_error!r}")


def ingest_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType,
                     sep: str = "::", on_error: str = "fail", min_fields: int | None = None):
    """Typed rows from text files split on the exact separator."""
    lines = scan_lines(spark, path)
    return _load(lines, split_fields(strip_one_cr("line"), sep), schema, min_fields, on_error)


def ingest_tokenized(spark: SparkSession, path: str | list[str], schema: T.StructType,
                     delims: str = ":", on_error: str = "fail", min_fields: int | None = None):
    """Typed rows from text files split on any run of the delimiter characters."""
    lines = scan_lines(spark, path)
    return _load(lines, tokenize(strip_one_cr("line"), delims), schema, min_fields, on_error)


def ingest_routed(spark: SparkSession, paths: str | list[str],
                  routes: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Lines of several files assigned to tables by a file-name marker.

    ``routes`` maps a table name to the text its files' base names contain
    (by default users, movies and ratings ``.dat`` files).  A file goes to the
    first route it matches; files matching none are ignored.  Each table is
    the raw lines with their exact-separator fields.
    """
    routes = routes or dict(ROUTES)
    lines = scan_lines(spark, paths)
    name = base_name("path")
    source = None
    for table, marker in routes.items():
        source = (F.when(name.contains(marker), F.lit(table)) if source is None
                  else source.when(name.contains(marker), F.lit(table)))
    routed = lines.withColumn("source", source).withColumn("fields", split_fields(strip_one_cr("line")))
    return {table: routed.where(F.col("source") == table).drop("source") for table in routes}

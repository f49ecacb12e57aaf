"""Tab-separated results and ordered text reports.

``write_tsv`` writes in parallel, one part file per task, with no header,
quoting or escaping; values must not contain tabs or newlines.  ``scan_tsv``
reads such a folder back with a fixed schema, splitting on tabs itself so
empty text and leading spaces survive exactly.  ``write_report`` is for
small, bounded results that must be one ordered file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tsv_line(cols: list[str | Column], null_text: str = "") -> Column:
    """Columns rendered as text and joined with tabs; nulls become ``null_text``.

    Doubles render in Java's shortest round-trip form (``25.0``, ``4.4``), so
    reading the text back gives the same double.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(null_text)))
    return F.concat_ws("\t", *parts)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists", null_text: str = "") -> None:
    """Write rows as tab-separated lines; an existing path is an error by default."""
    df.select(tsv_line(df.columns, null_text).alias("value")).write.mode(mode).text(path)


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated lines back as typed columns.

    String fields are kept exactly; other fields are cast, and an empty field
    of a non-string column reads as null.
    """
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.when(raw == "", F.lit(None)).otherwise(raw)
                        .try_cast(f.dataType).alias(f.name))
    return spark.read.option("lineSep", "\n").text(path).select(*cols)


def write_report(df: DataFrame, path: str, line: Column, order_by: list[Column],
                 header: str | None = None, mode: str = "errorifexists") -> None:
    """Write a small result as one ordered text file, with an optional header.

    Only for bounded results (a top-k, a one-line summary): every row goes to
    the single task that writes the file.
    """
    body = df.select(F.lit(1).alias("_part"), *[o.alias(f"_o{i}") for i, o in enumerate(order_by)],
                     line.alias("value"))
    if header is not None:
        spark = df.sparkSession
        head_row = spark.range(1).select(
            F.lit(0).alias("_part"),
            *[F.lit(None).cast(body.schema[f"_o{i}"].dataType).alias(f"_o{i}")
              for i in range(len(order_by))],
            F.lit(header).alias("value"))
        body = head_row.unionByName(body)
    keys = ["_part", *[f"_o{i}" for i in range(len(order_by))]]
    (body.repartition(1).sortWithinPartitions(*keys).select("value")
     .write.mode(mode).text(path))

"""Headerless delimited text, the raw-folder format of relational extracts.

One line per row, fields separated by the byte 0x01, NULL written as ``\\N``,
no quoting or escaping, timestamps as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
This is the default text layout of Hive-style raw folders, so other tools
on the cluster can read the same files.

Both directions are plain column expressions over Spark's text source: a
write is one ``concat_ws`` per row, a read is one ``split`` per line and a
cast per field, so the work runs in whole-stage code on every executor and
large folders split into many read tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

#: Field separator and NULL marker of the raw text layout.
FIELD_SEPARATOR = "\x01"
NULL_MARKER = "\\N"
#: Text form of timestamps in raw folders (read and written in the UTC session zone).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    elif isinstance(field.dataType, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """Each row as one ``value`` line of separated fields."""
    return df.select(F.concat_ws(FIELD_SEPARATOR, *[_as_text(f) for f in df.schema.fields]).alias("value"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with the rows of ``df`` as delimited UTF-8 text."""
    to_delimited_lines(df).write.mode("overwrite").option("lineSep", "\n").text(path)


def field_expressions(schema: T.StructType, text_col: str = "value") -> list[str]:
    """SQL for each field of ``schema`` from a text line, for DataFrames and stored views alike; no trimming or other cleaning."""
    marker = NULL_MARKER.replace("\\", "\\\\")

    def typed(place: int, kind: T.DataType) -> str:
        text = f"nullif(get(split({text_col}, '\\\\x{ord(FIELD_SEPARATOR):02x}', -1), {place}), '{marker}')"
        if isinstance(kind, T.StringType):
            return text
        if isinstance(kind, T.TimestampType):
            return f"to_timestamp({text}, '{TIMESTAMP_FORMAT}')"
        if isinstance(kind, T.DateType):
            return f"to_date({text}, 'yyyy-MM-dd')"
        return f"cast({text} AS {kind.simpleString()})"
    return [f"{typed(i, f.dataType)} AS `{f.name.replace('`', '``')}`" for i, f in enumerate(schema.fields)]


def parse_delimited_lines(lines: DataFrame, schema: T.StructType, text_col: str = "value") -> DataFrame:
    """Split text lines into typed columns of ``schema``."""
    return lines.selectExpr(*field_expressions(schema, text_col))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a delimited text folder back with an explicit schema."""
    return parse_delimited_lines(spark.read.option("lineSep", "\n").text(path), schema)

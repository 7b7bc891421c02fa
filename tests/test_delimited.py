"""Delimited raw text: an exact round trip, NULLs and awkward text included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from shelfline import queries, schemas
from shelfline.sources.delimited import read_delimited, to_delimited_lines, write_delimited
from tests.conftest import data_dir

SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("at", T.TimestampType()),
    T.StructField("n", T.LongType()),
])

# Made-up rows: NULLs in every column, quotes, commas, tabs, unicode and an empty string.
ROWS = [
    (1, "plain", "10.50", dt.datetime(2026, 11, 30, 23, 59, 59, 123456), 7),
    (2, None, None, None, None),
    (None, 'quote " and, comma\tand tab', "-0.01", dt.datetime(2026, 1, 1), -1),
    (4, "", "0.00", dt.datetime(2026, 6, 15, 12, 0, 0), 0),
    (5, "Ünïcødé ✓", "9999999999.99", dt.datetime(2026, 2, 28, 1, 2, 3, 4), 2 ** 40),
]


def _frame(spark):
    import decimal
    data = [(a, b, None if c is None else decimal.Decimal(c), d, e) for a, b, c, d, e in ROWS]
    return spark.createDataFrame(data, SCHEMA)


def test_lines_use_separator_and_null_marker(spark):
    lines = [r.value for r in to_delimited_lines(_frame(spark)).collect()]
    assert lines[1] == "2\x01\\N\x01\\N\x01\\N\x01\\N"
    assert lines[0] == "1\x01plain\x0110.50\x012026-11-30 23:59:59.123456\x017"


def test_round_trip_is_exact(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="delim-"), "t")
    df = _frame(spark)
    write_delimited(df, path)
    back = read_delimited(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_customer_extract_round_trip(spark):
    folder = data_dir("sf0.001")
    back = queries.delimited_roundtrip(spark, folder)
    original = spark.read.schema(schemas.RAW_CUSTOMERS).parquet(f"{folder}/raw_customers.parquet")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0

"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from shelfline.session import build_session

#: The time at which the test tables were taken.
os.environ["SHELFLINE_AS_OF"] = "2026-12-02T00:00:00Z"

INPUT_TABLES = ("app_events_raw", "spool_lines", "raw_customers", "raw_stores", "raw_products", "raw_orders",
                "raw_order_items", "raw_payments", "raw_fulfillment_events", "raw_inventory_snapshots")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfline-test-")
    session = build_session("local[4]", app_name="shelfline-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_views(data_dir())


@pytest.fixture(scope="session")
def duck_odd():
    """The small table set with NULLs, repeated rows and repeated keys."""
    return duck_views(data_dir("odd"))


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("float", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if v is None:
        return ("null", "")
    return ("str", str(v))


def normalize_rows(rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def assert_same_rows(spark_df, duck_rel_rows, duck_columns, ordered=False):
    """Spark rows and DuckDB rows hold the same multiset (or sequence) of values."""
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in duck_columns], (s_cols, duck_columns)
    s_rows = [tuple(_norm(r[i]) for i in range(len(s_cols))) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in duck_rel_rows]
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        if a != b:
            assert _close(a, b), f"first differing row:\n spark {a}\n sql   {b}"


def _close(a, b):
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "float" and y[0] in ("float", "num"):
            if abs(float(x[1]) - float(y[1])) <= 1e-6 * max(1.0, abs(float(x[1]))):
                continue
        return False
    return True

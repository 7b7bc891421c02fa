"""Parquet scans and writes by path, always with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shelfline import schemas

#: Raw input table name -> schema.
RAW_INPUTS = {
    "app_events_raw": schemas.APP_EVENTS_RAW,
    "spool_lines": schemas.SPOOL_LINES,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_stores": schemas.RAW_STORES,
    "raw_products": schemas.RAW_PRODUCTS,
    "raw_orders": schemas.RAW_ORDERS,
    "raw_order_items": schemas.RAW_ORDER_ITEMS,
    "raw_payments": schemas.RAW_PAYMENTS,
    "raw_fulfillment_events": schemas.RAW_FULFILLMENT_EVENTS,
    "raw_inventory_snapshots": schemas.RAW_INVENTORY_SNAPSHOTS,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table (partition folders included) with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table ``<folder>/<name>.parquet``."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", RAW_INPUTS[name])


def cluster_for_write(df: DataFrame, by: str | None, sort_by: Sequence[str] = ()) -> DataFrame:
    """Gather each partition value's rows for a partitioned write, sorted within files.

    Small values share a task and a large one is split over several, by the
    sizes that adaptive execution measures, so a busy day has many writers.
    """
    if by is None:
        return df.sortWithinPartitions(*sort_by) if sort_by else df
    return df.hint("rebalance", by).sortWithinPartitions(by, *sort_by)


def id_filters(ids: Sequence[str]) -> dict[str, str]:
    """Write options for Bloom filters on id columns, by which a lookup of one id skips most row groups."""
    # Sized by the ids that a row group really has; small days would else carry a megabyte each.
    each = {"enabled": "true", "candidates.number": "10"}
    return {"parquet.bloom.filter.adaptive.enabled": "true",
            **{f"parquet.bloom.filter.{setting}#{name}": value for name in ids for setting, value in each.items()}}


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table in full."""
    df.write.mode("overwrite").parquet(path)


def rebuild_partitioned(df: DataFrame, path: str, by: str, sort_by: Sequence[str] = ()) -> None:
    """Replace a partitioned table in full: partitions absent from the new output disappear."""
    (cluster_for_write(df, by, sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").options(**id_filters(sort_by)).partitionBy(by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, by: str, sort_by: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df``; other partitions are kept."""
    (cluster_for_write(df, by, sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**id_filters(sort_by)).partitionBy(by).parquet(path))


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_table``, but a folder that does not exist yet reads as an empty table."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)

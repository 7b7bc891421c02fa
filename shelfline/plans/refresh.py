"""The full refresh: land, clean, build every mart and record quality, in order.

One run clock (``as_of``) holds for the whole run.  Every table is written
to its layer folder under one warehouse root:

* ``bronze/app_events_raw``: landed event-log records (appended by the
  landing stream, whose checkpoint makes a rerun land nothing new);
* ``silver/<table>``: the eight conformed extracts and the clean, rejected
  and duplicate events;
* ``gold/<table>``: the marts and the data-quality summary.

Silver and Gold tables are rebuilt in full from their inputs on every run
(a static overwrite), so a rerun over unchanged inputs rewrites the same
rows and leaves every table as it was; only the quality records of earlier
days stay.  The run's report counts what was
actually written, by reading the folders back.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shelfline import schemas
from shelfline.layers import EVENT_TABLES, Layers
from shelfline.operators import quality
from shelfline.session import run_clock
from shelfline.sources.tables import overwrite_partitions, overwrite_table, read_table, rebuild_partitioned
from shelfline.streaming import landing

#: Written table -> (layer, day column it is partitioned by, or None).
TABLE_LAYOUT = {
    "customers": ("silver", None),
    "stores": ("silver", None),
    "products": ("silver", None),
    "orders": ("silver", "order_date"),
    "order_items": ("silver", "order_date"),
    "payments": ("silver", "payment_date"),
    "fulfillment_events": ("silver", "event_date"),
    "inventory_snapshots": ("silver", "snapshot_date"),
    "app_events": ("silver", "event_date"),
    "app_events_rejects": ("silver", "ingest_date"),
    "app_events_duplicates": ("silver", "ingest_date"),
    "customer_summary": ("gold", None),
    "daily_store_revenue": ("gold", "order_date"),
    "product_performance": ("gold", None),
    "payment_health": ("gold", "payment_date"),
    "fulfillment_sla": ("gold", None),
    "inventory_health": ("gold", None),
    "digital_funnel_daily": ("gold", "event_date"),
    "data_quality_summary": ("gold", "run_date"),
}


#: Keys by which the days of large tables are sorted, so that a lookup reads few row groups.
SORT_KEYS = {"orders": "order_id", "order_items": "order_item_id", "payments": "payment_id", "app_events": "event_id",
             "fulfillment_events": "fulfillment_event_id", "inventory_snapshots": "inventory_snapshot_id"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Layer folders under one root."""
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def bronze_events(self) -> str:
        return self.path("bronze", "app_events_raw")

    @property
    def landing_checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/land_app_events"


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Rebuild one table in full, partitioned by its day column when it has one; quality records keep their earlier days."""
    by, keys = TABLE_LAYOUT[name][1], [SORT_KEYS[name]] if name in SORT_KEYS else []
    if name == "data_quality_summary":
        overwrite_partitions(df, path, by)
    elif by is None:
        overwrite_table(df, path)
    else:
        rebuild_partitioned(df, path, by, keys)


def check_events_balance(raw: DataFrame, stored: dict[str, DataFrame]) -> None:
    """Stop unless each raw event is clean, rejected or a duplicate, exactly once."""
    parts = [stored[n].count() for n in EVENT_TABLES]
    if raw.count() != sum(parts):
        raise ValueError(f"{raw.count()} raw events became {parts} clean, rejected and duplicate ones")


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table back with the schema and column order it was written with."""
    return read_table(spark, path, like.schema).select(*like.columns)


def store_tables(lay: Layers, warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Rebuild the named tables and return them as stored.

    For several event tables, the payloads are parsed once and kept on
    executor disks (a lost block is worked out again).  The rows of all three
    must add up to the raw ones.
    """
    names, stored = list(names), {}
    events = len(set(EVENT_TABLES) & set(names)) > 1
    if events:
        lay.tagged_events.persist(StorageLevel.DISK_ONLY)
    try:
        for name in names:
            path, rows = warehouse.path(TABLE_LAYOUT[name][0], name), lay.table(name)
            write_table(rows, path, name)
            stored[name] = read_written(lay.spark, path, rows)
    finally:
        if events:
            lay.tagged_events.unpersist()
    if set(EVENT_TABLES) <= set(names):
        check_events_balance(lay.raw_events, stored)
    return stored


def over_warehouse(lay: Layers, warehouse: Warehouse) -> Layers:
    """The layers as an earlier run wrote them: every table, and the landed events, are only read."""
    tables = {name: read_written(lay.spark, warehouse.path(layer, name), lay.table(name)) for name, (layer, _) in TABLE_LAYOUT.items()}
    landed = landing.read_bronze(lay.spark, warehouse.bronze_events)
    return Layers(lay.spark, lay.folder, lay.as_of, landed).over_stored(tables)


def log_failing_checks(summary: DataFrame) -> None:
    """Report how many batch checks found bad rows; a run goes on all the same."""
    log.warning("failing batch checks: %d", quality.failing_batch_checks(summary).first()[0])


def tables_of(layer: str) -> list[str]:
    return [name for name, (its_layer, _) in TABLE_LAYOUT.items() if its_layer == layer]


def full_refresh(spark: SparkSession, records: DataFrame, folder: str, warehouse: Warehouse, as_of) -> DataFrame:
    """Run the whole pipeline once; returns one (tbl, row_count) row per table written.

    ``records`` is the event-log stream (see ``landing.kafka_records`` or
    ``landing.exported_records``); ``folder`` holds the raw extracts.
    Silver tables are read back from their folders before the marts are
    built, so each mart is computed from what was stored, and the lineage of
    the later steps starts at the written files rather than the raw inputs.
    """
    as_of = run_clock(as_of)
    landing.land_records(records, warehouse.bronze_events, warehouse.landing_checkpoint, as_of)
    landed = landing.read_bronze(spark, warehouse.bronze_events)
    lay = Layers(spark, folder, as_of, raw_events=landed)

    # Silver first; the Gold layer is then built over the stored Silver tables.
    stored = store_tables(lay, warehouse, tables_of("silver"))
    stored |= store_tables(lay.over_stored(stored), warehouse, tables_of("gold"))

    today = stored["data_quality_summary"].where(F.col("run_date") == F.lit(lay.as_of.astimezone(timezone.utc).strftime("%Y-%m-%d")))
    stored["data_quality_summary"] = today
    log_failing_checks(today)
    counts = quality.table_row_counts(stored)
    landed_count = landed.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("app_events_raw").alias("tbl"), "row_count")
    return counts.unionByName(landed_count)


def refresh_layer_tables(warehouse: Warehouse, folder_schemas: dict[str, T.StructType]):
    """The catalog entries of everything a full refresh writes (see ``plans.catalog``)."""
    from shelfline.plans.catalog import LayerTable
    tables = [LayerTable("bronze", "app_events_raw", warehouse.bronze_events, schemas.APP_EVENTS_RAW, "ingest_date")]
    for name, (layer, by) in TABLE_LAYOUT.items():
        tables.append(LayerTable(layer, name, warehouse.path(layer, name), folder_schemas[name], by))
    return tables


def layer_roots(warehouse: Warehouse) -> dict[str, str]:
    return {layer: f"{warehouse.root.rstrip('/')}/{layer}" for layer in ("bronze", "silver", "gold")}

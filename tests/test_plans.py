"""Incremental cleaning against the batch cleaning, and catalog registration of written folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline import queries, schemas
from shelfline.layers import Layers
from shelfline.plans import catalog, refresh
from shelfline.sources.delimited import write_delimited
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _event(event_id, ts, session="s_1", event_type="product_viewed", seq=1, channel="web"):
    return json.dumps({"event_id": event_id, "event_type": event_type, "event_timestamp": ts.isoformat(),
                       "customer_id": 1, "session_id": session, "order_id": None, "product_id": 2,
                       "store_id": 3, "channel": channel, "sequence": seq})


def _raw_events(spark):
    """Made-up log rows over three ingest days: copies across days, a repeated position, bad payloads."""
    d1, d2, d3 = (dt.datetime(2026, 11, d, 10, tzinfo=UTC) for d in (20, 21, 22))
    rows = []

    def add(payload, offset, ingested, partition=0):
        rows.append(("s_1", payload, "retail.app-events", partition, offset, ingested - dt.timedelta(minutes=5),
                     ingested, ingested.strftime("%Y-%m-%d")))

    add(_event("e1", d1), 0, d1)
    add(_event("e2", d1, event_type="add_to_cart"), 1, d1)
    add(_event("e2", d1, event_type="add_to_cart"), 1, d1)        # the same log position twice
    add("{not json", 2, d1)
    add(_event("e1", d1), 3, d2)                                   # late copy of a day-1 event
    add(_event("e3", d2 - dt.timedelta(days=3), seq=None), 4, d2)  # event days before its ingest day
    add(_event("e4", d2), 5, d2, partition=1)
    add(_event("e4", d2), 6, d2 + dt.timedelta(hours=1), partition=1)
    add(_event("e5", d3, channel="app"), 7, d3)
    add(_event("e3", d3), 8, d3)                                   # copy of e3 on another day
    add(None, 9, d3)
    return spark.createDataFrame(rows, schemas.APP_EVENTS_RAW)


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_catalog_registers_folders_with_partitions_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    silver = os.path.join(root, "silver")
    events = _raw_events(spark)
    events.write.partitionBy("ingest_date").parquet(os.path.join(silver, "events"))
    events.select("kafka_partition", "kafka_offset").write.parquet(os.path.join(silver, "positions"))
    tables = [
        catalog.LayerTable("silver", "events", os.path.join(silver, "events"), schemas.APP_EVENTS_RAW, "ingest_date"),
        catalog.LayerTable("silver", "positions", os.path.join(silver, "positions"),
                           events.select("kafka_partition", "kafka_offset").schema),
    ]
    roots = {"bronze": os.path.join(root, "bronze"), "silver": silver, "gold": os.path.join(root, "gold")}
    first = _rows(catalog.register_layer_catalog(spark, "cattest", roots, tables))
    assert [(r.database, r.table_name, r.partition_column, r.row_count) for r in first] == [
        ("cattest_silver", "events", "ingest_date", 11), ("cattest_silver", "positions", None, 11)]
    assert _rows(catalog.register_layer_catalog(spark, "cattest", roots, tables)) == first
    parts = spark.sql("SHOW PARTITIONS cattest_silver.events").count()
    assert parts == 3
    dbs = {r.namespace for r in spark.sql("SHOW DATABASES").collect()}
    assert {"cattest_bronze", "cattest_silver", "cattest_gold"} <= dbs
    assert spark.table("cattest_silver.events").where(F.col("ingest_date") == "2026-11-22").count() == 3


def test_delimited_text_reads_alike_through_the_catalog(spark):
    """Empty text, NULL, a carriage return and each kind of field; registering twice changes nothing."""
    root = tempfile.mkdtemp(prefix="catalog-text-")
    at = dt.datetime(2026, 11, 20, 10, 0, 0, 250)
    schema = "id long, name string, price decimal(8,2), seen timestamp, day date, open boolean"
    rows = spark.createDataFrame([(1, "", None, at, at.date(), True), (2, None, None, None, None, None), (3, "a\rb \\ N", Decimal("1.50"), at, None, False)], schema)
    write_delimited(rows, f"{root}/bronze/things")
    table = catalog.LayerTable("bronze", "things", f"{root}/bronze/things", rows.schema, delimited=True)
    for _ in range(2):
        counts = catalog.register_layer_catalog(spark, "texttest", {layer: f"{root}/{layer}" for layer in catalog.LAYER_COMMENTS}, [table])
        assert [tuple(r) for r in counts.collect()] == [("texttest_bronze", "things", None, 3)]
    stored = spark.table("texttest_bronze.things")
    assert stored.dtypes == rows.dtypes and _rows(stored) == _rows(rows)


def test_audits_only_read_a_given_warehouse(spark, tmp_path):
    folder, warehouse = data_dir("sf0.001"), refresh.Warehouse(str(tmp_path))
    lay = Layers(spark, folder)
    lay.raw_events.write.partitionBy("ingest_date").parquet(warehouse.bronze_events)
    stored = refresh.store_tables(lay, warehouse, refresh.tables_of("silver"))
    refresh.store_tables(lay.over_stored(stored), warehouse, refresh.tables_of("gold"))
    for audit in (queries.event_volume_checks, queries.layer_reconciliation, queries.late_event_audit, queries.table_row_counts):
        found = audit(spark, folder, str(tmp_path))
        assert all(f"{tmp_path}/" in file for file in found.inputFiles())
        assert _rows(found) == _rows(audit(spark, folder)), audit.__name__

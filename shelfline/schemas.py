"""Explicit schemas for every stored table.

Tables are always read with a schema: day partitions stay strings, and an
empty partitioned folder still reads as an empty table of the right shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BooleanType()
D = T.DoubleType()


def money(precision: int = 12) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- Bronze -----------------------------------------------------------------

APP_EVENTS_RAW = struct(
    ("kafka_key", S), ("raw_payload", S), ("kafka_topic", S), ("kafka_partition", I),
    ("kafka_offset", L), ("kafka_timestamp", TS), ("ingested_at", TS), ("ingest_date", S))

#: The record shape of the event log (the fields the landing job reads).
EVENT_LOG_RECORD = struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", TS))

SPOOL_LINES = struct(("file_name", S), ("line_number", L), ("line", S))

#: Keyed spool line records as published to a Parquet-folder topic.
SPOOL_RECORDS = struct(("source_file", S), ("line_number", L), ("record_key", S), ("record_value", S))

#: Spool lines landed straight into the raw event layer.
SPOOL_BRONZE = struct(("source_file", S), ("line_number", L), ("kafka_key", S), ("raw_payload", S),
                      ("ingested_at", TS), ("ingest_date", S))

RAW_CUSTOMERS = struct(
    ("customer_id", L), ("full_name", S), ("email", S), ("phone", S), ("country_code", S),
    ("signup_at", TS), ("updated_at", TS))
RAW_STORES = struct(("store_id", I), ("store_name", S), ("city", S), ("country_code", S), ("opened_at", S))
RAW_PRODUCTS = struct(
    ("product_id", L), ("sku", S), ("product_name", S), ("category", S), ("unit_cost", money()),
    ("list_price", money()), ("updated_at", TS))
RAW_ORDERS = struct(
    ("order_id", L), ("customer_id", L), ("store_id", I), ("order_status", S), ("order_timestamp", TS),
    ("order_total", money()), ("discount_amount", money()), ("updated_at", TS))
RAW_ORDER_ITEMS = struct(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", money()),
    ("line_discount", money()), ("updated_at", TS))
RAW_PAYMENTS = struct(
    ("payment_id", L), ("order_id", L), ("payment_method", S), ("payment_status", S), ("amount", money()),
    ("paid_at", TS), ("updated_at", TS))
RAW_FULFILLMENT_EVENTS = struct(
    ("fulfillment_event_id", L), ("order_id", L), ("event_type", S), ("event_timestamp", TS),
    ("warehouse_code", S), ("updated_at", TS))
RAW_INVENTORY_SNAPSHOTS = struct(
    ("inventory_snapshot_id", L), ("product_id", L), ("store_id", I), ("stock_on_hand", I),
    ("snapshot_at", TS), ("updated_at", TS))

#: Extract name (as the operational database calls it) -> raw schema.
RAW_TABLES = {
    "customers": RAW_CUSTOMERS,
    "stores": RAW_STORES,
    "products": RAW_PRODUCTS,
    "orders": RAW_ORDERS,
    "order_items": RAW_ORDER_ITEMS,
    "payments": RAW_PAYMENTS,
    "fulfillment_events": RAW_FULFILLMENT_EVENTS,
    "inventory_snapshots": RAW_INVENTORY_SNAPSHOTS,
}

# --- Silver -----------------------------------------------------------------

EVENT_FIELDS = struct(
    ("event_id", S), ("event_type", S), ("event_ts", TS), ("customer_id", L), ("session_id", S),
    ("order_id", L), ("product_id", L), ("store_id", I), ("channel", S), ("sequence", L))

APP_EVENTS = struct(*[(f.name, f.dataType) for f in EVENT_FIELDS.fields],
                    ("kafka_partition", I), ("kafka_offset", L), ("ingested_at", TS), ("event_date", S))
APP_EVENTS_REJECTS = struct(
    ("raw_payload", S), ("reject_reason", S), ("kafka_partition", I), ("kafka_offset", L),
    ("kafka_timestamp", TS), ("ingested_at", TS), ("ingest_date", S))
APP_EVENTS_DUPLICATES = struct(
    ("event_id", S), ("event_type", S), ("event_ts", TS), ("sequence", L), ("kafka_partition", I),
    ("kafka_offset", L), ("ingested_at", TS), ("ingest_date", S))

CUSTOMERS = RAW_CUSTOMERS
STORES = RAW_STORES
PRODUCTS = struct(
    ("product_id", L), ("sku", S), ("product_name", S), ("category", S), ("unit_cost", money()),
    ("list_price", money()), ("margin", money(13)), ("updated_at", TS))
ORDERS = struct(*[(f.name, f.dataType) for f in RAW_ORDERS.fields], ("order_date", S))
ORDER_ITEMS = struct(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", money()),
    ("line_discount", money()), ("net_line_amount", money()), ("updated_at", TS), ("order_date", S))
PAYMENTS = struct(*[(f.name, f.dataType) for f in RAW_PAYMENTS.fields], ("payment_date", S))
FULFILLMENT_EVENTS = struct(*[(f.name, f.dataType) for f in RAW_FULFILLMENT_EVENTS.fields], ("event_date", S))
INVENTORY_SNAPSHOTS = struct(*[(f.name, f.dataType) for f in RAW_INVENTORY_SNAPSHOTS.fields],
                             ("snapshot_date", S))

# --- Gold -------------------------------------------------------------------

DATA_QUALITY_SUMMARY = struct(
    ("layer", S), ("source_table", S), ("check_name", S), ("check_type", S), ("bad_rows", L),
    ("total_rows", L), ("checked_at", TS), ("run_date", S))
DAILY_STORE_REVENUE = struct(
    ("store_id", I), ("store_name", S), ("country_code", S), ("order_count", L), ("cancelled_count", L),
    ("gross_revenue", money(14)), ("total_discount", money(14)), ("net_revenue", money(14)), ("avg_order_value", money()),
    ("order_date", S))
PAYMENT_HEALTH = struct(("payment_method", S), ("payment_status", S), ("payment_count", L), ("total_amount", money(14)), ("payment_date", S))
DIGITAL_FUNNEL_DAILY = struct(
    ("channel", S), ("sessions_viewed", L), ("sessions_cart", L), ("sessions_checkout", L),
    ("sessions_confirmed", L), ("view_to_cart_rate", T.DecimalType(5, 4)),
    ("cart_to_checkout_rate", T.DecimalType(5, 4)), ("checkout_to_order_rate", T.DecimalType(5, 4)),
    ("view_to_order_rate", T.DecimalType(5, 4)), ("event_date", S))

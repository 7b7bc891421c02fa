"""Conforming the operational extracts into Silver tables.

Each job drops rows without a primary key, keeps the current version of
each key where the table is versioned, cleans text, and derives the UTC day
that the table is partitioned by.  ``orders`` is deliberately not
deduplicated (``latest_orders`` offers that to callers who need it), and
``stores`` only drops exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.functions import (
    normalize_country, normalize_payment_status, title_case, trim_spaces, utc_day,
)
from shelfline.operators.dedup import latest_by_key



def zero_money():
    return F.lit(0).cast("decimal(12,2)")


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose primary key is NULL (no quarantine)."""
    return df.where(F.col(key).isNotNull())


def silver_customers(raw: DataFrame) -> DataFrame:
    cur = latest_by_key(require_key(raw, "customer_id"), ["customer_id"])
    return cur.select(
        "customer_id",
        trim_spaces("full_name").alias("full_name"),
        F.lower(trim_spaces("email")).alias("email"),
        trim_spaces("phone").alias("phone"),
        normalize_country("country_code").alias("country_code"),
        "signup_at", "updated_at")


def silver_stores(raw: DataFrame) -> DataFrame:
    cleaned = require_key(raw, "store_id").select(
        "store_id",
        trim_spaces("store_name").alias("store_name"),
        trim_spaces("city").alias("city"),
        normalize_country("country_code").alias("country_code"),
        "opened_at")
    return cleaned.distinct()


def silver_products(raw: DataFrame) -> DataFrame:
    cur = latest_by_key(require_key(raw, "product_id"), ["product_id"])
    return cur.select(
        "product_id",
        trim_spaces("sku").alias("sku"),
        trim_spaces("product_name").alias("product_name"),
        title_case(trim_spaces("category")).alias("category"),
        "unit_cost", "list_price",
        (F.col("list_price") - F.col("unit_cost")).cast("decimal(13,2)").alias("margin"),
        "updated_at")


def silver_orders(raw: DataFrame) -> DataFrame:
    return require_key(raw, "order_id").select(
        "order_id", "customer_id", "store_id",
        F.lower(trim_spaces("order_status")).alias("order_status"),
        "order_timestamp", "order_total",
        F.coalesce(F.col("discount_amount"), zero_money()).alias("discount_amount"),
        "updated_at",
        utc_day("order_timestamp").alias("order_date"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order: the latest version of the cleaned order rows."""
    return latest_by_key(orders, ["order_id"])


def order_lines(raw: DataFrame) -> DataFrame:
    """Current line versions with their net amount, whether their order is known or not."""
    cur = latest_by_key(require_key(raw, "order_item_id"), ["order_item_id"])
    discount = F.coalesce(F.col("line_discount"), zero_money())
    return cur.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        discount.alias("line_discount"),
        (F.col("quantity") * F.col("unit_price") - discount).try_cast("decimal(12,2)").alias("net_line_amount"),
        "updated_at")


def lines_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines once for every cleaned row of their order, with its day."""
    return lines.join(orders.select("order_id", "order_date"), "order_id", "inner").select(*lines.columns, "order_date")


def silver_order_items(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Current line versions, with net amount, joined to every cleaned order row for its day."""
    return lines_of_orders(order_lines(raw), orders)


def silver_payments(raw: DataFrame) -> DataFrame:
    cur = latest_by_key(require_key(raw, "payment_id"), ["payment_id"])
    return cur.select(
        "payment_id", "order_id",
        F.lower(trim_spaces("payment_method")).alias("payment_method"),
        normalize_payment_status("payment_status").alias("payment_status"),
        "amount", "paid_at", "updated_at",
        utc_day(F.coalesce(F.col("paid_at"), F.col("updated_at"))).alias("payment_date"))


def silver_fulfillment_events(raw: DataFrame) -> DataFrame:
    cur = latest_by_key(require_key(raw, "fulfillment_event_id"), ["fulfillment_event_id"])
    return cur.select(
        "fulfillment_event_id", "order_id",
        F.lower(trim_spaces("event_type")).alias("event_type"),
        "event_timestamp",
        trim_spaces("warehouse_code").alias("warehouse_code"),
        "updated_at",
        utc_day("event_timestamp").alias("event_date"))


def silver_inventory_snapshots(raw: DataFrame) -> DataFrame:
    cur = latest_by_key(require_key(raw, "inventory_snapshot_id"), ["inventory_snapshot_id"])
    return cur.select(
        "inventory_snapshot_id", "product_id", "store_id", "stock_on_hand", "snapshot_at", "updated_at",
        utc_day("snapshot_at").alias("snapshot_date"))

"""Ready-made jobs over an input folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs named for a
stored table write it in full, below the session's checkpoint folder, and
return what they wrote.  Audits of events read the tables of the ``warehouse``
that a full refresh wrote, if one is given, and else write the event tables
that they need.  Other jobs return a lazy DataFrame.  The run clock is the
current time, or the one that the environment variable ``SHELFLINE_AS_OF`` fixes.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline.functions import normalize_country
from shelfline.layers import EVENT_TABLES, Layers
from shelfline.operators import conform, insights, marts, quality, reports
from shelfline.plans.refresh import TABLE_LAYOUT, Warehouse, log_failing_checks, over_warehouse, store_tables
from shelfline import schemas
from shelfline.session import run_clock, work_root


def _layers(spark: SparkSession, folder: str, as_of=None) -> Layers:
    return Layers(spark, folder, as_of)


def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, written in full and read back."""
    return store_tables(_layers(spark, folder), Warehouse(work_root(spark, "tables")), [name])[name]


def _over_events(spark: SparkSession, folder: str, warehouse: str | None = None, needed: Iterable[str] = EVENT_TABLES) -> Layers:
    """The layers over written event tables: those of ``warehouse``, or else the ``needed`` ones, written for this run."""
    lay = _layers(spark, folder)
    if warehouse:
        return over_warehouse(lay, Warehouse(warehouse))
    return lay.over_stored(store_tables(lay, Warehouse(work_root(spark, "tables")), needed))


# --- events ---------------------------------------------------------------

def validated_events(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder).tagged_events


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events; the rejected and duplicate ones are written beside them."""
    return _over_events(spark, folder).clean_events


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "app_events_rejects")


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "app_events_duplicates")


# --- relational Silver ----------------------------------------------------

def customers(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "customers")


def stores(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "stores")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "products")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "orders")


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.latest_orders(_layers(spark, folder).orders)


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "order_items")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "payments")


def fulfillment_events(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fulfillment_events")


def inventory_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "inventory_snapshots")


# --- marts ----------------------------------------------------------------

def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "customer_summary")


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "daily_store_revenue")


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "product_performance")


def payment_health(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "payment_health")


def fulfillment_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder).fulfillment_milestones


def fulfillment_sla(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fulfillment_sla")


def fulfillment_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fulfillment_sla_breaches(_layers(spark, folder).fulfillment_milestones)


def inventory_health(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "inventory_health").orderBy("product_id", "store_id")


def digital_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "digital_funnel_daily")


# --- quality --------------------------------------------------------------

def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The checks of this run; how many of the batch checks fail is logged."""
    lay = _over_events(spark, folder)
    summary = store_tables(lay, Warehouse(work_root(spark, "tables")), ["data_quality_summary"])["data_quality_summary"]
    log_failing_checks(summary)
    return summary


def referential_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_checks(_layers(spark, folder).silver_tables())


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rows(_layers(spark, folder).silver_tables())


def payment_status_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_status_domain_check(_layers(spark, folder).payments)


def reject_breakdown(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse, ["app_events_rejects"])
    return quality.reject_breakdown(lay.event_rejects, lay.raw_events)


def event_volume_checks(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse, ["app_events", "app_events_duplicates"])
    return quality.event_volume_checks(lay.clean_events, lay.event_duplicates, lay.raw_events)


def quality_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_pass_rates(_over_events(spark, folder).data_quality_summary)


def table_row_counts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse)
    return quality.table_row_counts({name: lay.table(name) for name in TABLE_LAYOUT})


def key_uniqueness_check(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse, ["app_events"])
    return quality.key_uniqueness_check({
        "app_events": (lay.clean_events, "event_id"),
        "customers": (lay.customers, "customer_id"),
        "stores": (lay.stores, "store_id"),
        "products": (lay.products, "product_id"),
        "orders": (lay.orders, "order_id"),
        "order_items": (lay.order_items, "order_item_id"),
        "payments": (lay.payments, "payment_id"),
        "fulfillment_events": (lay.fulfillment_events, "fulfillment_event_id"),
        "inventory_snapshots": (lay.inventory_snapshots, "inventory_snapshot_id"),
    })


def partition_offset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_offset_profile(_layers(spark, folder).raw_events)


def duplicate_offset_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_offset_check(_layers(spark, folder).raw_events)


def layer_reconciliation(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse)
    return quality.layer_reconciliation(lay.raw_events, lay.clean_events, lay.event_rejects, lay.event_duplicates)


def late_event_audit(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    lay = _over_events(spark, folder, warehouse, ["app_events", "app_events_duplicates"])
    return quality.late_event_audit(lay.clean_events, lay.event_duplicates)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return quality.revenue_reconciliation(lay.daily_store_revenue, lay.product_performance)


def country_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return quality.country_code_audit(lay.raw("raw_customers"), lay.raw("raw_stores"), normalize_country)


# --- reports --------------------------------------------------------------

def net_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.net_revenue_trend(_layers(spark, folder).daily_store_revenue)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return reports.revenue_by_category(lay.order_items, lay.products, lay.orders)


def total_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return reports.total_net_revenue(lay.order_items, lay.products, lay.orders)


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(_layers(spark, folder).daily_store_revenue)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_layers(spark, folder).customer_summary)


def low_stock_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_stock_detail(_layers(spark, folder).inventory_health)


def fulfillment_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fulfillment_by_warehouse(_layers(spark, folder).fulfillment_sla)


def funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_totals(_layers(spark, folder).digital_funnel_daily)


# --- insights -------------------------------------------------------------

def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once, for jobs that read them several times."""
    path = f"{work_root(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_cohort_retention(_layers(spark, folder).orders)


def store_revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    return insights.store_revenue_rolling_7d(_layers(spark, folder).daily_store_revenue)


def session_path_lengths(spark: SparkSession, folder: str) -> DataFrame:
    events = _layers(spark, folder).clean_events.select("session_id", "channel", "event_type", "event_ts")
    return insights.session_path_lengths(_stored(events, "session-paths"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.abandoned_carts(_layers(spark, folder).clean_events)


def order_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return insights.order_event_reconciliation(lay.clean_events, lay.orders)


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return insights.order_payment_reconciliation(conform.latest_orders(lay.orders), lay.payments)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layers(spark, folder)
    return insights.products_bought_together(_stored(insights.baskets(lay.order_items, lay.orders), "baskets"))


# --- stored tables and raw formats ---------------------------------------

def failing_batch_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failing batch checks over two stored runs, of today and of the day after."""
    from shelfline.plans.quality_history import failing_batch_checks_over_runs
    today = run_clock()
    return failing_batch_checks_over_runs(spark, folder, f"{work_root(spark, 'quality')}/data_quality_summary",
                                          (today, today + timedelta(days=1)))


def delimited_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer extract as delimited raw text and read it back with its schema."""
    from shelfline.sources.delimited import read_delimited, write_delimited
    path = f"{work_root(spark, 'delimited')}/customers"
    write_delimited(_layers(spark, folder).raw("raw_customers"), path)
    return read_delimited(spark, path, schemas.RAW_CUSTOMERS)


def incremental_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts as they stood eight days ago, merge each later day's changes, and count the rows by table and day."""
    from shelfline.plans import changes
    lay, warehouse = _layers(spark, folder), Warehouse(work_root(spark, "changes"))
    since = (run_clock().astimezone(timezone.utc) - timedelta(days=8)).date()
    changes.refresh_day_by_day(spark, lambda name: lay.raw(f"raw_{name}"), warehouse, since)
    return changes.rows_by_day(spark, warehouse)

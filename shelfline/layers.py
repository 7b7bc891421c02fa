"""Lazy Silver and Gold layers built straight from the raw input tables.

``Layers`` wires the transforms together for one input folder and one run
clock.  Nothing is computed until a caller runs an action on a returned
DataFrame, so a report that needs only two tables reads only those.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import conform, events, marts
from shelfline.session import apply_settings, run_clock
from shelfline.sources.tables import read_input

#: Stored name of each event table -> its attribute.
EVENT_TABLES = {"app_events": "clean_events", "app_events_rejects": "event_rejects",
                "app_events_duplicates": "event_duplicates"}


class Layers:
    def __init__(self, spark: SparkSession, folder: str, as_of=None, raw_events: DataFrame | None = None):
        """``raw_events`` replaces the folder's raw event table, e.g. with the landed one."""
        apply_settings(spark)
        self.spark = spark
        self.folder = folder
        self.as_of = run_clock(as_of)
        self._raw_events = raw_events

    def over_stored(self, stored: Mapping[str, DataFrame]) -> Layers:
        """The same run, with the tables of ``stored`` (by their stored names) in place of what would be worked out.

        Marts and checks built from the result read the written folders
        instead of recomputing the cleaning from the raw inputs.
        """
        lay = Layers(self.spark, self.folder, self.as_of, self._raw_events)
        for name, table in stored.items():
            lay.__dict__[EVENT_TABLES.get(name, name)] = table
        return lay

    def table(self, name: str) -> DataFrame:
        """A table by the name that it is stored under."""
        return getattr(self, EVENT_TABLES.get(name, name))

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    # --- events -----------------------------------------------------------
    @cached_property
    def raw_events(self) -> DataFrame:
        return self._raw_events if self._raw_events is not None else self.raw("app_events_raw")

    @cached_property
    def tagged_events(self) -> DataFrame:
        return events.validate_events(self.raw_events, self.as_of)

    @cached_property
    def clean_events(self) -> DataFrame:
        return events.clean_events(self.tagged_events)

    @cached_property
    def event_duplicates(self) -> DataFrame:
        return events.event_duplicates(self.tagged_events)

    @cached_property
    def event_rejects(self) -> DataFrame:
        return events.event_rejects(self.tagged_events)

    # --- relational Silver ------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return conform.silver_customers(self.raw("raw_customers"))

    @cached_property
    def stores(self) -> DataFrame:
        return conform.silver_stores(self.raw("raw_stores"))

    @cached_property
    def products(self) -> DataFrame:
        return conform.silver_products(self.raw("raw_products"))

    @cached_property
    def orders(self) -> DataFrame:
        return conform.silver_orders(self.raw("raw_orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return conform.silver_order_items(self.raw("raw_order_items"), self.orders)

    @cached_property
    def payments(self) -> DataFrame:
        return conform.silver_payments(self.raw("raw_payments"))

    @cached_property
    def fulfillment_events(self) -> DataFrame:
        return conform.silver_fulfillment_events(self.raw("raw_fulfillment_events"))

    @cached_property
    def inventory_snapshots(self) -> DataFrame:
        return conform.silver_inventory_snapshots(self.raw("raw_inventory_snapshots"))

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers, "stores": self.stores, "products": self.products,
            "orders": self.orders, "order_items": self.order_items, "payments": self.payments,
            "fulfillment_events": self.fulfillment_events, "inventory_snapshots": self.inventory_snapshots,
        }

    # --- Gold -------------------------------------------------------------
    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.customers, self.orders, self.as_of)

    @cached_property
    def daily_store_revenue(self) -> DataFrame:
        return marts.daily_store_revenue(self.orders, self.stores)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.order_items, self.products, self.orders)

    @cached_property
    def payment_health(self) -> DataFrame:
        return marts.payment_health(self.payments)

    @cached_property
    def fulfillment_milestones(self) -> DataFrame:
        return marts.fulfillment_milestones(self.fulfillment_events)

    @cached_property
    def fulfillment_sla(self) -> DataFrame:
        return marts.fulfillment_sla(self.fulfillment_milestones)

    @cached_property
    def inventory_health(self) -> DataFrame:
        return marts.inventory_health(self.inventory_snapshots)

    @cached_property
    def digital_funnel_daily(self) -> DataFrame:
        return marts.digital_funnel_daily(self.clean_events)

    @cached_property
    def data_quality_summary(self) -> DataFrame:
        from shelfline.operators import quality
        return quality.data_quality_summary(self.silver_tables(), self.raw_events, self.event_rejects,
                                            self.clean_events, self.event_duplicates, self.as_of)

"""Cleaned tables and marts kept current from changed rows only.

A batch holds the operational rows that changed since the last run.  They are
merged into the cleaned tables by key, and only the days whose rows change are
written anew, with the marts of these days.  Orders are not versioned, so their
rows are added.  An order line whose order is unknown waits in a table of its
own until the order comes.

A run first stages the new content of every day it touches and notes that it
has done so; only then does it replace the days in the tables.  A run that
stopped before the note starts again from untouched tables.  One that stopped
after it puts the staged days in place again, which gives the same result
however far it had come.  A batch that is already in place changes nothing.

Tables are read by their key column to find the stored versions of changed
rows, and in full only for the days that are written anew.  The lists of
these days are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfline import schemas
from shelfline.operators import conform, marts
from shelfline.operators.dedup import latest_by_key
from shelfline.plans.refresh import SORT_KEYS, TABLE_LAYOUT, Warehouse
from shelfline.session import apply_settings
from shelfline.sources.tables import overwrite_table, read_table, read_table_or_empty, rebuild_partitioned

#: Versioned table -> its key and its cleaning.
VERSIONED = {
    "customers": ("customer_id", conform.silver_customers),
    "products": ("product_id", conform.silver_products),
    "payments": ("payment_id", conform.silver_payments),
    "fulfillment_events": ("fulfillment_event_id", conform.silver_fulfillment_events),
    "inventory_snapshots": ("inventory_snapshot_id", conform.silver_inventory_snapshots),
}
#: Lines whose order has not come yet.
WAITING = "order_items_waiting"
SCHEMAS = {
    "customers": schemas.CUSTOMERS, "stores": schemas.STORES, "products": schemas.PRODUCTS, "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS, "payments": schemas.PAYMENTS, "fulfillment_events": schemas.FULFILLMENT_EVENTS,
    "inventory_snapshots": schemas.INVENTORY_SNAPSHOTS, "daily_store_revenue": schemas.DAILY_STORE_REVENUE,
    "payment_health": schemas.PAYMENT_HEALTH,
    WAITING: schemas.struct(*[(f.name, f.dataType) for f in schemas.ORDER_ITEMS if f.name != "order_date"]),
}
LAYOUT = {**{name: TABLE_LAYOUT[name] for name in SCHEMAS if name != WAITING}, WAITING: ("silver", None)}
STAGED, IN_PLACE = "staged", "in place"
_NOTES = "batch string, step string, days map<string, array<string>>"
#: Days of a table that a run writes anew; ``[None]`` for rows without a day and for tables without days.
Days = list[str | None]


def on_days(by: str | None, days: Iterable[str | None]) -> Column:
    """Whether a row lies on one of ``days``, as a filter on folders."""
    if by is None:
        return F.lit(True)
    known = F.coalesce(F.col(by).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(by).isNull() if None in days else known


def _distinct_days(rows: DataFrame, by: str) -> set[str | None]:
    return {r[0] for r in rows.select(by).distinct().collect()}


@dataclass(frozen=True)
class ChangeRun:
    """One batch on its way into the tables of ``warehouse``."""
    spark: SparkSession
    warehouse: Warehouse
    batch: str

    def path(self, name: str) -> str:
        return self.warehouse.path(LAYOUT[name][0], name)

    def staging(self, name: str) -> str:
        return f"{self.warehouse.root.rstrip('/')}/_changes/{self.batch}/{name}"

    def stored(self, name: str) -> DataFrame:
        return read_table_or_empty(self.spark, self.path(name), SCHEMAS[name]).select(*SCHEMAS[name].names)

    def staged(self, name: str) -> DataFrame:
        return read_table(self.spark, self.staging(name), SCHEMAS[name]).select(*SCHEMAS[name].names)

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows that later steps read several times, written once."""
        overwrite_table(rows, self.staging(name))
        return self.spark.read.schema(rows.schema).parquet(self.staging(name))

    def stage(self, name: str, rows: DataFrame) -> None:
        by = LAYOUT[name][1]
        if by is None:
            overwrite_table(rows.select(*SCHEMAS[name].names), self.staging(name))
        else:
            rebuild_partitioned(rows.select(*SCHEMAS[name].names), self.staging(name), by, [SORT_KEYS[name]] if name in SORT_KEYS else [])

    # --- what a batch changes ---------------------------------------------
    def merge_versions(self, name: str, changed: DataFrame, stored: DataFrame) -> Days:
        """Stage the days on which a version of a changed row lies or lay."""
        (key, clean), by = VERSIONED[name], LAYOUT[name][1]
        new = clean(changed)
        versions = self.keep(stored.join(new.select(key), key, "left_semi").select(*new.columns).unionAll(new), f"{name}_versions")
        days = sorted(_distinct_days(versions, by), key=str) if by else [None] * (not versions.isEmpty())
        if days:
            others = stored.where(on_days(by, days)).join(versions.select(key), key, "left_anti")
            self.stage(name, others.unionByName(latest_by_key(versions, [key])))
        return days

    def add_orders(self, new: DataFrame, stored: DataFrame) -> Days:
        days = sorted(_distinct_days(new, "order_date"), key=str)
        if days:
            self.stage("orders", stored.where(on_days("order_date", days)).unionByName(new))
        return days

    def merge_lines(self, changed: DataFrame, new_orders: DataFrame, tables: dict[str, DataFrame]) -> dict[str, Days]:
        """Stage the days of lines that changed or whose order got a row, and the lines that wait."""
        stored, waiting = tables["order_items"], tables[WAITING]
        new, orders = conform.order_lines(changed), new_orders.select("order_id").distinct()
        touched = [rows.join(ids, key, "left_semi").select(*new.columns, day.alias("_day"), F.lit(held).alias("_held"))
                   for rows, day, held in ((stored, F.col("order_date"), True), (waiting, F.lit(None).cast("string"), False))
                   for ids, key in ((new.select("order_item_id"), "order_item_id"), (orders, "order_id"))]
        versions = self.keep(reduce(DataFrame.unionAll, touched, new.select("*", F.lit(None).cast("string"), F.lit(False))).toDF(
            *new.columns, "_day", "_held"), "line_versions")
        if versions.isEmpty():
            return {}
        lines = latest_by_key(versions.select(*new.columns).distinct(), ["order_item_id"])
        every_order = tables["orders"].unionByName(new_orders)
        filed = self.keep(conform.lines_of_orders(lines, every_order), "lines_filed")
        days = sorted(_distinct_days(versions.where("_held"), "_day") | _distinct_days(filed, "order_date"), key=str)
        ids = versions.select("order_item_id")
        if days:
            others = stored.where(on_days("order_date", days)).join(ids, "order_item_id", "left_anti")
            self.stage("order_items", others.unionByName(filed))
        self.stage(WAITING, waiting.join(ids, "order_item_id", "left_anti").unionByName(lines.join(every_order, "order_id", "left_anti")))
        return {"order_items": days, WAITING: [None]}

    def replace_stores(self, raw: DataFrame, stored: DataFrame) -> Days:
        """Stores carry no time of change and are compared as a whole."""
        new = self.keep(conform.silver_stores(raw), "stores_now")
        if new.exceptAll(stored).isEmpty() and stored.exceptAll(new).isEmpty():
            return []
        self.stage("stores", new)
        return [None]

    def build_marts(self, days: dict[str, Days], tables: dict[str, DataFrame]) -> dict[str, Days]:
        """Stage the mart days that follow from the staged tables; changed stores concern all order days."""
        found = {}
        stores = self.staged("stores") if days["stores"] else tables["stores"]
        orders, order_days = self.staged("orders") if days["orders"] else None, days["orders"]
        if days["stores"]:
            others = tables["orders"].where(~on_days("order_date", order_days))
            orders = others if orders is None else orders.unionByName(others)
            order_days = sorted(_distinct_days(orders, "order_date"), key=str)
        if order_days:
            self.stage("daily_store_revenue", marts.daily_store_revenue(orders, stores))
            found["daily_store_revenue"] = [d for d in order_days if d is not None]
        if days["payments"]:
            self.stage("payment_health", marts.payment_health(self.staged("payments")))
            found["payment_health"] = days["payments"]
        return found

    def stage_all(self, changed: Callable[[str], DataFrame]) -> dict[str, Days]:
        """Stage every table; they do not depend on each other, so their jobs run side by side."""
        tables = {name: self.stored(name) for name in SCHEMAS}  # each table's folders are listed once
        orders = conform.silver_orders(changed("orders"))
        steps = [lambda name=name: {name: self.merge_versions(name, changed(name), tables[name])} for name in VERSIONED]
        steps += [lambda: {"orders": self.add_orders(orders, tables["orders"])},
                  lambda: {"stores": self.replace_stores(changed("stores"), tables["stores"])},
                  lambda: self.merge_lines(changed("order_items"), orders, tables)]
        with ThreadPoolExecutor(len(steps)) as pool:
            days = {name: of for found in pool.map(lambda step: step(), steps) for name, of in found.items()}
        return {name: of for name, of in (days | self.build_marts(days, tables)).items() if of}

    # --- putting it in place ----------------------------------------------
    def put_in_place(self, name: str, days: Days) -> None:
        """Replace the days of a table by the staged ones; a day without staged rows becomes empty."""
        by, rows = LAYOUT[name][1], self.staged(name)
        if by is None:
            overwrite_table(rows, self.path(name))
            return
        (rows.sortWithinPartitions(by, *([SORT_KEYS[name]] if name in SORT_KEYS else [])).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self.path(name)))
        for day in set(days) - _distinct_days(rows, by):
            folder = f"{self.path(name)}/{by}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
            overwrite_table(rows.drop(by).limit(0), folder)

    def note(self, step: str, days: dict[str, Days] | None = None) -> None:
        self.spark.createDataFrame([(self.batch, step, days or {})], _NOTES).coalesce(1).write.mode("append").parquet(_notes(self.warehouse))

    def finish(self, days: dict[str, Days]) -> None:
        with ThreadPoolExecutor(max(len(days), 1)) as pool:
            list(pool.map(lambda item: self.put_in_place(*item), days.items()))
        self.note(IN_PLACE)


def _notes(warehouse: Warehouse) -> str:
    return f"{warehouse.root.rstrip('/')}/_changes/notes"


def refresh_changed(spark: SparkSession, batch: str, changed: Callable[[str], DataFrame], warehouse: Warehouse) -> bool:
    """Merge one batch into the tables; False if it is in place already.

    ``changed`` gives the changed raw rows of a table (all rows, for
    ``stores``).  ``batch`` names the batch, for instance by its day.
    """
    apply_settings(spark)
    empty = spark.createDataFrame([], _NOTES)
    notes = read_table_or_empty(spark, _notes(warehouse), empty.schema).collect()  # two small rows per batch
    done = {n["batch"] for n in notes if n["step"] == IN_PLACE}
    for left in (n for n in notes if n["step"] == STAGED and n["batch"] not in done):
        ChangeRun(spark, warehouse, left["batch"]).finish(left["days"])
        done.add(left["batch"])
    if batch in done:
        return False
    run = ChangeRun(spark, warehouse, batch)
    days = run.stage_all(changed)
    run.note(STAGED, days)
    run.finish(days)
    return True


def refresh_day_by_day(spark: SparkSession, raw: Callable[[str], DataFrame], warehouse: Warehouse, since: date) -> None:
    """All that changed before ``since`` (or at an unknown time) as one batch, then each UTC day's changes as one.

    A batch reads only the raw rows with its times of change.
    """
    apply_settings(spark)
    at = F.col("updated_at")
    first = F.lit(since.isoformat()).cast("timestamp")
    versioned = [name for name in schemas.RAW_TABLES if name != "stores"]
    later = reduce(DataFrame.unionAll, [raw(name).where(at >= first).select(F.to_date(at).alias("day")).distinct() for name in versioned])

    def batch(name: str, chosen: Column) -> None:
        refresh_changed(spark, name, lambda table: raw(table) if table == "stores" else raw(table).where(chosen), warehouse)
    batch(f"before-{since}", at.isNull() | (at < first))
    for day in sorted(r["day"] for r in later.distinct().collect()):
        start = F.lit(day.isoformat()).cast("timestamp")
        batch(day.isoformat(), (at >= start) & (at < start + F.expr("INTERVAL 1 DAY")))


def rows_by_day(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """How many rows each table has on each day; ``day`` is NULL for tables without days."""
    run = ChangeRun(spark, warehouse, "")
    counts = []
    for name in SCHEMAS:
        if name != WAITING:
            day = F.col(LAYOUT[name][1]) if LAYOUT[name][1] else F.lit(None).cast("string")
            counts.append(run.stored(name).groupBy(day.alias("day")).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("tbl"), "day", "row_count"))
    return reduce(DataFrame.unionAll, counts)

"""Customer, basket and session insights over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfline.functions import utc_day
from shelfline.operators.marts import live

#: Tasks that share the events of one busy session when they are matched with its path.
SESSION_SPREAD = 16


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers of each first-order month who order again in each later month.

    Every later month in which anybody ordered has a row, also without
    returning customers.
    """
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
              .select("customer_id", F.substring(utc_day("order_timestamp"), 1, 7).alias("order_month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    # From here on there is at most one row for a pair of calendar months.
    by_cohort = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("order_month", "customers"))).alias("customers"))
    months = active.agg(F.collect_set("order_month")).scalar()
    rows = by_cohort.withColumn("_months", months).select(
        "cohort_month", "customers",
        F.explode(F.filter("_months", lambda month: month > F.col("cohort_month"))).alias("order_month"))
    sized = rows.select(
        "cohort_month", "order_month",
        F.try_element_at("customers", F.col("cohort_month")).alias("cohort_customers"),
        F.coalesce(F.try_element_at("customers", F.col("order_month")), F.lit(0)).cast("bigint").alias("returning_customers"))
    rate = F.col("returning_customers").cast("decimal(19,0)") / F.col("cohort_customers").cast("decimal(19,0)")
    return sized.withColumn("retention_rate", F.round(rate, 4).cast("decimal(5,4)"))


def store_revenue_rolling_7d(daily: DataFrame) -> DataFrame:
    """Net revenue of each store over seven calendar days, for every day on which any store has a row."""
    store = ["store_id", "store_name", "country_code"]
    revenue = daily.groupBy(*store).agg(
        F.map_from_entries(F.collect_list(F.struct("order_date", "net_revenue"))).alias("_revenue"))
    days = daily.agg(F.collect_set("order_date")).scalar()
    grid = revenue.withColumn("_days", days).select(*store, "_revenue", F.explode("_days").alias("order_date"))
    amount = F.coalesce(F.try_element_at("_revenue", F.col("order_date")), F.lit(0).cast("decimal(14,2)"))
    week = Window.partitionBy(*store).orderBy(F.unix_date(F.to_date("order_date"))).rangeBetween(-6, 0)
    return grid.select(*store, "order_date", F.sum(amount).over(week).cast("decimal(24,2)").alias("net_revenue_7d"))


def _with_path(events: DataFrame, paths: DataFrame) -> DataFrame:
    """Events with the columns of their session's path on the same channel."""
    spread = paths.withColumnsRenamed({"session_id": "_session", "channel": "_channel"}).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(SESSION_SPREAD - 1))))
    part = F.pmod(F.xxhash64("event_ts"), F.lit(SESSION_SPREAD))
    return events.join(spread, (F.col("session_id") == F.col("_session")) & F.col("channel").eqNullSafe(F.col("_channel"))
                       & (part == F.col("_part"))).drop("_session", "_channel", "_part")


def session_path_lengths(events: DataFrame) -> DataFrame:
    """Per channel and day: how many events sessions take from first product view to order confirmation."""
    path = ["session_id", "channel"]
    seen = events.where(F.col("session_id").isNotNull()).select(*path, "event_type", "event_ts")
    starts = seen.where(F.col("event_type") == "product_viewed").groupBy(*path).agg(F.min("event_ts").alias("started_at"))
    confirmed = seen.where(F.col("event_type") == "order_confirmed")
    paths = (_with_path(confirmed, starts).where(F.col("event_ts") >= F.col("started_at"))
             .groupBy(*path, "started_at").agg(F.min("event_ts").alias("ended_at")))
    lengths = (_with_path(seen, paths).where(F.col("event_ts").between(F.col("started_at"), F.col("ended_at")))
               .groupBy(*path, "started_at").agg(F.count(F.lit(1)).alias("events")))
    return lengths.groupBy("channel", utc_day("started_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("session_count"), F.min("events").alias("min_events"), F.max("events").alias("max_events"),
        F.avg("events").alias("avg_events"), F.median("events").alias("median_events"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Sessions that left products in the cart after their latest order, with customer and products.

    Only the latest cart event of a customer and product matters, so a
    session's events are reduced to those before they meet in one task.
    """
    def latest(kind: str):
        return F.max(F.when(F.col("event_type") == kind, F.col("event_ts")))

    seen = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin("cart_updated", "order_confirmed"))
    reduced = seen.groupBy("session_id", "customer_id", "product_id").agg(
        latest("cart_updated").alias("cart_at"), latest("order_confirmed").alias("ordered_at"))
    ordered_at = F.max("ordered_at").over(Window.partitionBy("session_id"))
    still_open = reduced.withColumn("ordered_at", ordered_at).where(
        F.col("cart_at").isNotNull() & (F.col("ordered_at").isNull() | (F.col("cart_at") > F.col("ordered_at"))))
    return still_open.groupBy("session_id").agg(
        F.when(F.min("customer_id") == F.max("customer_id"), F.min("customer_id")).alias("customer_id"),
        F.max("cart_at").alias("last_cart_at"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"))


def order_event_reconciliation(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders confirmed in the app matched with the orders table; either side may lack one."""
    confirmed = events.where(F.col("event_type") == "order_confirmed").select(
        F.col("order_id").cast("bigint").alias("order_id"), F.lit(1).alias("confirmation"), "event_ts")
    known = orders.select(F.col("order_id").cast("bigint").alias("order_id"), F.lit(0).alias("confirmation"),
                          F.lit(None).cast("timestamp").alias("event_ts"))
    both = confirmed.unionAll(known).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("confirmation").alias("confirmation_count"), F.min("confirmation").alias("_without_order"),
        F.min("event_ts").alias("first_confirmed_at"))
    status = (F.when(F.col("_without_order") == 1, "missing_order")
              .when(F.col("confirmation_count") == 0, "missing_event").otherwise("matched"))
    return both.select("order_id", status.alias("match_status"), "confirmation_count", "first_confirmed_at")


def order_payment_reconciliation(latest_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order should bring in against what was paid for it; a positive balance is money missing."""
    nothing = F.lit(0).cast("decimal(13,2)")
    due = latest_orders.select(
        "order_id", F.lit(True).alias("has_order"), "order_status",
        F.when(live(), F.col("order_total") - F.col("discount_amount")).otherwise(nothing).cast("decimal(13,2)").alias("amount_due"))
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == "paid", F.col("amount"))).alias("amount_paid"))
    has_order = F.coalesce(F.col("has_order"), F.lit(False))
    rows = due.join(paid, "order_id", "full").select(
        "order_id", has_order.alias("has_order"), "order_status",
        F.when(has_order, F.col("amount_due")).otherwise(nothing).alias("amount_due"),
        F.coalesce(F.col("amount_paid"), nothing).cast("decimal(22,2)").alias("amount_paid"))
    return rows.withColumn("balance", (F.col("amount_due") - F.col("amount_paid")).cast("decimal(23,2)"))


def baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct set of products (``products``, ascending) with the number of live orders (``n``) that hold it."""
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", F.col("product_id").cast("bigint").alias("product_id"))
    sold = lines.distinct().join(orders.where(live()).select("order_id"), "order_id", "left_semi")
    sets = sold.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return sets.groupBy("products").agg(F.count(F.lit(1)).alias("n"))


def products_bought_together(basket_counts: DataFrame) -> DataFrame:
    """For each pair of products: the orders that contain both, and how much more often that is than chance."""
    firsts = basket_counts.select("n", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("n", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together"))
    single = basket_counts.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("orders"))
    counted = (together.join(single.withColumnsRenamed({"product": "product_a", "orders": "orders_a"}), "product_a")
               .join(single.withColumnsRenamed({"product": "product_b", "orders": "orders_b"}), "product_b")
               .withColumn("_all", basket_counts.agg(F.sum("n")).scalar()))
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))

"""Gold marts: the aggregates the dashboards read.

"Live" orders are those whose status is known and not ``cancelled``; a NULL
status is neither live nor cancelled.  Aggregations are plain
``groupBy().agg()`` so Spark combines partial results on the map side before
any shuffle, which keeps hot keys (the busiest store, the guest customer,
the monitor session) cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.functions import utc_day
from shelfline.operators.dedup import latest_by_key
from shelfline.operators.events import as_timestamp

#: Stock at or below this (and above zero) counts as low.
LOW_STOCK_THRESHOLD = 10
#: Packed-to-delivered target for the fulfillment breach report, in hours.
SLA_TARGET_HOURS = 48
#: Funnel stages: output column -> event type.
FUNNEL_STAGES = (
    ("sessions_viewed", "product_viewed"),
    ("sessions_cart", "cart_updated"),
    ("sessions_checkout", "checkout_started"),
    ("sessions_confirmed", "order_confirmed"),
)
#: Funnel rates: output column -> (numerator stage, denominator stage).
FUNNEL_RATES = (
    ("view_to_cart_rate", "sessions_cart", "sessions_viewed"),
    ("cart_to_checkout_rate", "sessions_checkout", "sessions_cart"),
    ("checkout_to_order_rate", "sessions_confirmed", "sessions_checkout"),
    ("view_to_order_rate", "sessions_confirmed", "sessions_viewed"),
)


def is_live(status: str = "order_status") -> Column:
    """Known and not cancelled (NULL status gives NULL, i.e. not live)."""
    return F.col(status) != F.lit("cancelled")


def live(status: str = "order_status") -> Column:
    return F.coalesce(is_live(status), F.lit(False))


def customer_summary(customers: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Per customer: live order count, lifetime value, first/last order and recency."""
    o = orders.select(
        "customer_id",
        F.when(live(), F.col("order_id")).alias("_live_order"),
        F.when(live(), F.col("order_total") - F.col("discount_amount"))
         .when(F.col("order_id").isNotNull(), F.lit(0).cast("decimal(13,2)")).alias("_value"),
        "order_timestamp")
    per_customer = o.groupBy("customer_id").agg(
        F.count_distinct("_live_order").alias("completed_order_count"),
        F.sum("_value").alias("_value"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
        F.count(F.lit(1)).alias("_orders"))
    now = as_timestamp(as_of)
    joined = customers.select("customer_id", "full_name", "country_code", "signup_at").join(
        per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "country_code", "signup_at",
        F.coalesce(F.col("completed_order_count"), F.lit(0)).cast("bigint").alias("completed_order_count"),
        F.when(F.col("_orders").isNull(), F.lit(0).cast("decimal(23,2)"))
         .otherwise(F.col("_value")).cast("decimal(23,2)").alias("lifetime_value"),
        "first_order_at", "last_order_at",
        F.datediff(F.to_date(now), F.to_date("last_order_at")).alias("days_since_last_order"))


def daily_store_revenue(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and order day: counts and live revenue; average order value is gross over live count."""
    o = orders.where(F.col("order_date").isNotNull()).select(
        "store_id", "order_date",
        live().alias("_live"),
        (F.col("order_status") == F.lit("cancelled")).alias("_cancelled"),
        "order_total", "discount_amount")
    s = stores.select("store_id", "store_name", "country_code")
    joined = o.join(s, "store_id", "inner")

    def live_sum(expr: Column) -> Column:
        return F.sum(F.when(F.col("_live"), expr).otherwise(F.lit(0)))

    agg = joined.groupBy("store_id", "store_name", "country_code", "order_date").agg(
        F.count(F.when(F.col("_live"), F.lit(1))).alias("order_count"),
        F.count(F.when(F.col("_cancelled"), F.lit(1))).alias("cancelled_count"),
        live_sum(F.col("order_total")).alias("gross_revenue"),
        live_sum(F.col("discount_amount")).alias("total_discount"),
        live_sum(F.col("order_total") - F.col("discount_amount")).alias("net_revenue"))
    aov = F.when(F.col("order_count") > 0,
                 F.round(F.col("gross_revenue") / F.col("order_count").cast("decimal(20,0)"), 2))
    return agg.select(
        "store_id", "store_name", "country_code", "order_date", "order_count", "cancelled_count",
        F.col("gross_revenue").cast("decimal(14,2)").alias("gross_revenue"),
        F.col("total_discount").cast("decimal(14,2)").alias("total_discount"),
        F.col("net_revenue").cast("decimal(14,2)").alias("net_revenue"),
        aov.cast("decimal(12,2)").alias("avg_order_value"))


def live_line_pairings(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (line, product, live order row) pairing; repeated order rows multiply lines."""
    live_orders = orders.where(live()).select("order_id")
    prods = products.select("product_id", "sku", "product_name", "category", "unit_cost")
    lines = items.select("order_id", "product_id", "quantity", "net_line_amount")
    return lines.join(prods, "product_id", "inner").join(live_orders, "order_id", "inner")


def product_performance(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sold product: units, line revenue, cost at current unit cost and realized margin."""
    pairs = live_line_pairings(items, products, orders)
    agg = pairs.groupBy("product_id", "sku", "product_name", "category").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("net_line_amount").alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("total_cost"))
    return agg.select(
        "product_id", "sku", "product_name", "category",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("total_cost").cast("decimal(33,2)").alias("total_cost"),
        (F.col("revenue") - F.col("total_cost")).cast("decimal(34,2)").alias("realized_margin"))


def payment_health(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_method", "payment_status", "payment_date").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast("decimal(14,2)").alias("total_amount"))


def fulfillment_milestones(events: DataFrame) -> DataFrame:
    """Per order and warehouse: earliest packed, shipped and delivered scan."""
    def first(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("event_timestamp"))).alias(f"{kind}_at")

    return events.groupBy("order_id", "warehouse_code").agg(first("packed"), first("shipped"), first("delivered"))


def _seconds_between(start: str, end: str) -> Column:
    return F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))


def fulfillment_sla(milestones: DataFrame) -> DataFrame:
    """Per warehouse and packed day: packed orders and mean hours between milestones."""
    packed = milestones.where(F.col("packed_at").isNotNull()).withColumn("packed_date", utc_day("packed_at"))

    def mean_hours(start: str, end: str, name: str) -> Column:
        return (F.avg(_seconds_between(start, end)) / F.lit(3600.0)).alias(name)

    return packed.groupBy("warehouse_code", "packed_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        mean_hours("packed_at", "shipped_at", "avg_hours_packed_to_shipped"),
        mean_hours("shipped_at", "delivered_at", "avg_hours_shipped_to_delivered"),
        mean_hours("packed_at", "delivered_at", "avg_hours_packed_to_delivered"))


def fulfillment_sla_breaches(milestones: DataFrame, target_hours: int = SLA_TARGET_HOURS) -> DataFrame:
    """Per warehouse and packed day: orders delivered later than the target, and orders not delivered."""
    packed = milestones.where(F.col("packed_at").isNotNull()).withColumn("packed_date", utc_day("packed_at"))
    late = _seconds_between("packed_at", "delivered_at") > F.lit(target_hours * 3600)
    return packed.groupBy("warehouse_code", "packed_date").agg(
        F.count(F.lit(1)).alias("packed_orders"),
        F.count("delivered_at").alias("delivered_orders"),
        F.count(F.when(late, F.lit(1))).alias("late_orders"),
        F.count(F.when(F.col("delivered_at").isNull(), F.lit(1))).alias("undelivered_orders"))


def inventory_health(snapshots: DataFrame, low: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Latest stock per product and store, with out-of-stock and low-stock flags."""
    latest = latest_by_key(
        snapshots.select("product_id", "store_id", "stock_on_hand", "snapshot_at", "inventory_snapshot_id"),
        ["product_id", "store_id"], order_by="snapshot_at")
    stock = F.col("stock_on_hand")
    return latest.select(
        "product_id", "store_id", "stock_on_hand",
        F.col("snapshot_at").alias("as_of"),
        (stock == 0).alias("is_out_of_stock"),
        stock.between(1, low).alias("is_low_stock"),
    ).orderBy("product_id", "store_id")


def session_stages(clean_events: DataFrame) -> DataFrame:
    """One row per (channel, event day, session) with a flag per funnel stage reached.

    Reducing to sessions first turns four distinct counts into one grouping
    plus sums, instead of an ``Expand`` that copies every event four times.
    Events without a session keep their (channel, day) group alive with
    every flag at zero.
    """
    has_session = F.col("session_id").isNotNull()
    flags = [F.max(F.when(has_session & (F.col("event_type") == etype), F.lit(1)).otherwise(F.lit(0))).alias(stage)
             for stage, etype in FUNNEL_STAGES]
    return clean_events.groupBy("channel", "event_date", "session_id").agg(*flags)


def funnel_counts(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("channel", "event_date").agg(
        *[F.sum(s).cast("bigint").alias(s) for s, _ in FUNNEL_STAGES])


def rate(numerator: str, denominator: str) -> Column:
    """Rounded half-up to four places; NULL for a zero denominator or a value of 10 or more."""
    q = F.try_divide(F.col(numerator).cast("decimal(20,0)"), F.col(denominator).cast("decimal(20,0)"))
    rounded = F.round(q, 4)
    return F.when(rounded < 10, rounded).cast("decimal(5,4)")


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "channel", *[s for s, _ in FUNNEL_STAGES],
        *[rate(n, d).alias(name) for name, n, d in FUNNEL_RATES],
        "event_date")


def digital_funnel_daily(clean_events: DataFrame) -> DataFrame:
    """Per channel and event day: distinct sessions at each stage and the rates between them."""
    return funnel_from_counts(funnel_counts(session_stages(clean_events)))

"""Dashboard reports: small aggregates over the Gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.operators.marts import FUNNEL_STAGES, live_line_pairings


def net_revenue_trend(daily: DataFrame) -> DataFrame:
    """Net revenue per order day across all stores."""
    return daily.groupBy("order_date").agg(F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"))


def revenue_by_category(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Net line revenue of live orders per cleaned category (NULL is its own category)."""
    pairs = live_line_pairings(items, products, orders)
    return pairs.groupBy("category").agg(F.sum("net_line_amount").cast("decimal(22,2)").alias("revenue"))


def total_net_revenue(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """The single net revenue figure, on the same pairings as the category breakdown."""
    pairs = live_line_pairings(items, products, orders)
    return pairs.agg(F.sum("net_line_amount").cast("decimal(22,2)").alias("total_net_revenue"))


def top_stores(daily: DataFrame, k: int | None = None) -> DataFrame:
    """Store names by total net revenue, highest first; every name unless ``k`` is given."""
    ranked = daily.groupBy("store_name").agg(F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"))
    ranked = ranked.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("store_name"))
    return ranked.limit(k) if k is not None else ranked


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value (ties by customer id)."""
    return summary.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id")).limit(k)


def low_stock_detail(health: DataFrame) -> DataFrame:
    return health.where(F.col("is_low_stock"))


def fulfillment_by_warehouse(sla: DataFrame) -> DataFrame:
    """Unweighted mean of the daily packed-to-delivered means, per warehouse."""
    return sla.groupBy("warehouse_code").agg(
        F.avg("avg_hours_packed_to_delivered").alias("avg_hours_packed_to_delivered"))


def funnel_totals(funnel: DataFrame) -> DataFrame:
    """Sessions at each stage summed over days and channels, one row per stage."""
    stages = [s for s, _ in FUNNEL_STAGES]
    sums = funnel.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in stages])
    return sums.unpivot([], stages, "stage", "sessions")

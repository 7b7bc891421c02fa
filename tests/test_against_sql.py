"""Each ready-made job equals its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from shelfline import queries, queries_sql
from tests.conftest import assert_same_rows, data_dir

# job name -> (job function, reference SQL, ordered?)
CASES = {
    "validated_events": (queries.validated_events, queries_sql.VALIDATE_EVENTS, False),
    "clean_events": (queries.clean_events, queries_sql.SILVER_EVENTS, False),
    "rejected_events": (queries.rejected_events, queries_sql.EVENT_REJECTS, False),
    "duplicate_events": (queries.duplicate_events, queries_sql.EVENT_DUPLICATES, False),
    "customers": (queries.customers, queries_sql.SILVER_CUSTOMERS, False),
    "stores": (queries.stores, queries_sql.SILVER_STORES, False),
    "products": (queries.products, queries_sql.SILVER_PRODUCTS, False),
    "orders": (queries.orders, queries_sql.SILVER_ORDERS, False),
    "current_orders": (queries.current_orders, queries_sql.LATEST_ORDERS, False),
    "order_items": (queries.order_items, queries_sql.SILVER_ORDER_ITEMS, False),
    "payments": (queries.payments, queries_sql.SILVER_PAYMENTS, False),
    "fulfillment_events": (queries.fulfillment_events, queries_sql.SILVER_FULFILLMENT_EVENTS, False),
    "inventory_snapshots": (queries.inventory_snapshots, queries_sql.SILVER_INVENTORY_SNAPSHOTS, False),
    "customer_summary": (queries.customer_summary, queries_sql.CUSTOMER_SUMMARY, False),
    "daily_store_revenue": (queries.daily_store_revenue, queries_sql.DAILY_STORE_REVENUE, False),
    "product_performance": (queries.product_performance, queries_sql.PRODUCT_PERFORMANCE, False),
    "payment_health": (queries.payment_health, queries_sql.PAYMENT_HEALTH, False),
    "fulfillment_milestones": (queries.fulfillment_milestones, queries_sql.FULFILLMENT_MILESTONES, False),
    "fulfillment_sla": (queries.fulfillment_sla, queries_sql.FULFILLMENT_SLA, False),
    "fulfillment_sla_breaches": (queries.fulfillment_sla_breaches, queries_sql.FULFILLMENT_SLA_BREACHES, False),
    "inventory_health": (queries.inventory_health, queries_sql.INVENTORY_HEALTH, True),
    "digital_funnel_daily": (queries.digital_funnel_daily, queries_sql.DIGITAL_FUNNEL_DAILY, False),
    "data_quality_summary": (queries.data_quality_summary, queries_sql.DATA_QUALITY_SUMMARY, False),
    "referential_checks": (queries.referential_checks, queries_sql.REFERENTIAL_CHECKS, False),
    "orphan_rows": (queries.orphan_rows, queries_sql.ORPHAN_ROWS, False),
    "payment_status_domain_check": (queries.payment_status_domain_check, queries_sql.PAYMENT_STATUS_DOMAIN_CHECK,
                                    False),
    "reject_breakdown": (queries.reject_breakdown, queries_sql.REJECT_BREAKDOWN, False),
    "event_volume_checks": (queries.event_volume_checks, queries_sql.EVENT_VOLUME_CHECKS, False),
    "quality_pass_rates": (queries.quality_pass_rates, queries_sql.QUALITY_PASS_RATES, False),
    "table_row_counts": (queries.table_row_counts, queries_sql.TABLE_ROW_COUNTS, False),
    "key_uniqueness_check": (queries.key_uniqueness_check, queries_sql.KEY_UNIQUENESS_CHECK, False),
    "partition_offset_profile": (queries.partition_offset_profile, queries_sql.PARTITION_OFFSET_PROFILE, False),
    "duplicate_offset_check": (queries.duplicate_offset_check, queries_sql.DUPLICATE_OFFSET_CHECK, False),
    "layer_reconciliation": (queries.layer_reconciliation, queries_sql.LAYER_RECONCILIATION, False),
    "late_event_audit": (queries.late_event_audit, queries_sql.LATE_EVENT_AUDIT, False),
    "revenue_reconciliation": (queries.revenue_reconciliation, queries_sql.REVENUE_RECONCILIATION, False),
    "country_code_audit": (queries.country_code_audit, queries_sql.COUNTRY_CODE_AUDIT, False),
    "net_revenue_trend": (queries.net_revenue_trend, queries_sql.NET_REVENUE_TREND, False),
    "revenue_by_category": (queries.revenue_by_category, queries_sql.REVENUE_BY_CATEGORY, False),
    "total_net_revenue": (queries.total_net_revenue, queries_sql.TOTAL_NET_REVENUE, False),
    "top_stores": (queries.top_stores, queries_sql.TOP_STORES, True),
    "top_customers": (queries.top_customers, queries_sql.TOP_CUSTOMERS, True),
    "low_stock_detail": (queries.low_stock_detail, queries_sql.LOW_STOCK_DETAIL, False),
    "fulfillment_by_warehouse": (queries.fulfillment_by_warehouse, queries_sql.FULFILLMENT_BY_WAREHOUSE, False),
    "funnel_totals": (queries.funnel_totals, queries_sql.FUNNEL_TOTALS, False),
    "customer_cohort_retention": (queries.customer_cohort_retention, queries_sql.CUSTOMER_COHORT_RETENTION, False),
    "store_revenue_rolling_7d": (queries.store_revenue_rolling_7d, queries_sql.STORE_REVENUE_ROLLING_7D, False),
    "session_path_lengths": (queries.session_path_lengths, queries_sql.SESSION_PATH_LENGTHS, False),
    "abandoned_carts": (queries.abandoned_carts, queries_sql.ABANDONED_CARTS, False),
    "order_event_reconciliation": (queries.order_event_reconciliation, queries_sql.ORDER_EVENT_RECONCILIATION, False),
    "order_payment_reconciliation": (queries.order_payment_reconciliation, queries_sql.ORDER_PAYMENT_RECONCILIATION, False),
    "products_bought_together": (queries.products_bought_together, queries_sql.PRODUCTS_BOUGHT_TOGETHER, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    job, sql, ordered = CASES[name]
    rel = duck.sql(sql)
    assert_same_rows(job(spark, data_dir()), rel.fetchall(), rel.columns, ordered=ordered)


#: Jobs also checked over the table set with NULLs, repeated rows and repeated keys.
ODD_CASES = ("clean_events", "duplicate_events", "rejected_events", "customers", "order_items", "customer_summary",
             "daily_store_revenue", "product_performance", "fulfillment_sla", "inventory_health",
             "digital_funnel_daily", "data_quality_summary", "orphan_rows",
             "customer_cohort_retention", "store_revenue_rolling_7d", "session_path_lengths", "abandoned_carts",
             "order_event_reconciliation", "order_payment_reconciliation", "products_bought_together")


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    job, sql, ordered = CASES[name]
    rel = duck_odd.sql(sql)
    assert_same_rows(job(spark, data_dir("odd")), rel.fetchall(), rel.columns, ordered=ordered)

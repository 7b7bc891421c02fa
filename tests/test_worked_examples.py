"""Business rules on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfline import schemas
from shelfline.operators import conform, marts, quality

NOON = dt.datetime(2026, 11, 2, 12, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc)


def table(spark, schema, *rows):
    """Rows given by their non-NULL columns."""
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def order(order_id, status, total, discount="0", **more):
    return {"order_id": order_id, "customer_id": 1, "store_id": 1, "order_status": status, "order_total": Decimal(total),
            "discount_amount": Decimal(discount), "order_timestamp": NOON, "updated_at": NOON, "order_date": "2026-11-02", **more}


def test_store_revenue_counts_live_orders_only(spark):
    orders = table(spark, schemas.ORDERS, order(1, "completed", "100", "10"), order(2, "cancelled", "50"), order(3, None, "30"))
    stores = table(spark, schemas.STORES, {"store_id": 1, "city": "A"})
    row = marts.daily_store_revenue(orders, stores).first()
    assert (row["order_count"], row["cancelled_count"], row["gross_revenue"], row["net_revenue"], row["avg_order_value"]) == (1, 1, 100, 90, 100)
    row = marts.daily_store_revenue(orders.where("order_id = 2"), stores).first()
    assert (row["gross_revenue"], row["avg_order_value"]) == (0, None)
    two_cities = stores.unionAll(table(spark, schemas.STORES, {"store_id": 1, "city": "B"}))
    assert marts.daily_store_revenue(orders, two_cities).first()["net_revenue"] == 180


def test_customers_without_live_orders(spark):
    customers = table(spark, schemas.CUSTOMERS, {"customer_id": 1}, {"customer_id": 2})
    rows = {r["customer_id"]: r for r in marts.customer_summary(customers, table(spark, schemas.ORDERS, order(1, "cancelled", "50")), AS_OF).collect()}
    assert [(rows[i]["completed_order_count"], rows[i]["lifetime_value"]) for i in (1, 2)] == [(0, 0), (0, 0)]
    assert (rows[1]["days_since_last_order"], rows[2]["days_since_last_order"], rows[2]["first_order_at"]) == (30, None, None)


def test_a_repeated_order_repeats_its_lines_but_not_its_count(spark):
    orders = table(spark, schemas.ORDERS, order(1, "completed", "10"), order(1, "completed", "10"))
    items = table(spark, schemas.RAW_ORDER_ITEMS, *[
        {"order_item_id": i, "order_id": o, "product_id": 5, "quantity": 1, "unit_price": Decimal(10), "line_discount": Decimal(0), "updated_at": NOON}
        for i, o in ((1, 1), (2, 99))])
    lines = conform.silver_order_items(items, orders)
    assert [r["order_item_id"] for r in lines.collect()] == [1, 1]  # the line of an absent order is dropped
    products = table(spark, schemas.PRODUCTS, {"product_id": 5, "unit_cost": Decimal(1)})
    assert marts.product_performance(lines, products, orders).first()["revenue"] == 40
    assert marts.customer_summary(table(spark, schemas.CUSTOMERS, {"customer_id": 1}), orders, AS_OF).first()["completed_order_count"] == 1


def test_stock_flags(spark):
    stock = {1: (-1, False, False), 2: (0, True, False), 3: (1, False, True), 4: (10, False, True), 5: (11, False, False), 6: (None, None, None)}
    snapshots = table(spark, schemas.INVENTORY_SNAPSHOTS, *[
        {"inventory_snapshot_id": p, "product_id": p, "store_id": 1, "stock_on_hand": n, "snapshot_at": NOON} for p, (n, _, _) in stock.items()])
    assert {r["product_id"]: (r["stock_on_hand"], r["is_out_of_stock"], r["is_low_stock"]) for r in marts.inventory_health(snapshots).collect()} == stock


@pytest.mark.parametrize("viewed, cart, expected", [(1, 2, "2.0000"), (0, 1, None), (1, 10, None), (32, 1, "0.0313")])
def test_funnel_rates(spark, viewed, cart, expected):
    sessions = [("product_viewed", f"v{i}") for i in range(viewed)] + [("cart_updated", f"c{i}") for i in range(cart)]
    events = table(spark, schemas.APP_EVENTS, *[
        {"event_type": t, "session_id": s, "channel": "web", "event_date": "2026-11-02"} for t, s in sessions])
    rate = marts.digital_funnel_daily(events).first()["view_to_cart_rate"]
    assert rate == (expected and Decimal(expected))


def test_the_latest_version_does_not_depend_on_row_order(spark):
    versions = [{"customer_id": 1, "full_name": n, "updated_at": NOON} for n in ("Ann", "Bob")]
    winners = {conform.silver_customers(table(spark, schemas.RAW_CUSTOMERS, *v)).first()["full_name"] for v in (versions, versions[::-1])}
    assert len(winners) == 1


def test_a_missing_status_is_not_an_unknown_one(spark):
    payments = table(spark, schemas.PAYMENTS, {"payment_id": 1}, {"payment_id": 2, "payment_status": "odd"}, {"payment_id": 3, "payment_status": "paid"})
    row = quality.payment_status_domain_check(payments).first()
    assert (row["bad_rows"], row["total_rows"]) == (1, 3)

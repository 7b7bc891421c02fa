"""Reference SQL for the ready-made jobs, written for DuckDB.

Each constant states, in plain SQL over the raw input tables (registered as
views under their table names), what the job of the same name in
``shelfline.queries`` returns.  They are independent restatements used by
the test suite to check the Spark plans; they are not used at run time.

DuckDB differs from Spark in a few places, handled explicitly here:
decimal division goes through integers so that half-up rounding is exact,
day keys convert instants to UTC first, and ``initcap`` is spelled out.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-12-02 00:00:00+00'"
AS_OF_NEXT = "TIMESTAMPTZ '2026-12-03 00:00:00+00'"


def _day(ts: str) -> str:
    return f"strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%d')"


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _country(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN lower({t}) IN ('eg', 'egypt') THEN 'EG' "
            f"WHEN lower({t}) IN ('sa', 'ksa', 'saudi arabia') THEN 'SA' "
            f"WHEN lower({t}) IN ('ae', 'uae', 'united arab emirates') THEN 'AE' "
            f"ELSE upper({t}) END")


def _latest(table: str, key: str, others: list[str], order: str = "updated_at") -> str:
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order} DESC NULLS LAST, {tie}) AS _rn FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1")


SILVER_CUSTOMERS = f"""
SELECT customer_id, {_trim('full_name')} AS full_name, lower({_trim('email')}) AS email, {_trim('phone')} AS phone,
       {_country('country_code')} AS country_code, signup_at, updated_at
FROM ({_latest('raw_customers', 'customer_id', ['full_name', 'email', 'phone', 'country_code', 'signup_at'])})
"""

SILVER_STORES = f"""
SELECT DISTINCT store_id, {_trim('store_name')} AS store_name, {_trim('city')} AS city,
       {_country('country_code')} AS country_code, opened_at
FROM raw_stores WHERE store_id IS NOT NULL
"""

SILVER_PRODUCTS = f"""
SELECT product_id, {_trim('sku')} AS sku, {_trim('product_name')} AS product_name,
       array_to_string(list_transform(string_split({_trim('category')}, ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
       unit_cost, list_price, CAST(list_price - unit_cost AS DECIMAL(13,2)) AS margin, updated_at
FROM ({_latest('raw_products', 'product_id', ['sku', 'product_name', 'category', 'unit_cost', 'list_price'])})
"""

SILVER_ORDERS = f"""
SELECT order_id, customer_id, store_id, lower({_trim('order_status')}) AS order_status, order_timestamp, order_total,
       coalesce(discount_amount, CAST(0 AS DECIMAL(12,2))) AS discount_amount, updated_at,
       {_day('order_timestamp')} AS order_date
FROM raw_orders WHERE order_id IS NOT NULL
"""

LATEST_ORDERS = f"""
WITH silver_orders AS ({SILVER_ORDERS})
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
  customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_status DESC NULLS LAST,
  order_timestamp DESC NULLS LAST, order_total DESC NULLS LAST, discount_amount DESC NULLS LAST,
  order_date DESC NULLS LAST) AS _rn FROM silver_orders) WHERE _rn = 1
"""

_ITEMS_LATEST = _latest("raw_order_items", "order_item_id",
                        ["order_id", "product_id", "quantity", "unit_price", "line_discount"])

SILVER_ORDER_ITEMS = f"""
WITH silver_orders AS ({SILVER_ORDERS}),
lines AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price,
         coalesce(line_discount, CAST(0 AS DECIMAL(12,2))) AS line_discount,
         CAST(quantity * unit_price - coalesce(line_discount, 0) AS DECIMAL(12,2)) AS net_line_amount, updated_at
  FROM ({_ITEMS_LATEST}))
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.line_discount, l.net_line_amount,
       l.updated_at, o.order_date
FROM lines l JOIN silver_orders o ON l.order_id = o.order_id
"""

SILVER_PAYMENTS = f"""
SELECT payment_id, order_id, lower({_trim('payment_method')}) AS payment_method,
       CASE WHEN lower({_trim('payment_status')}) = 'captured' THEN 'paid' ELSE lower({_trim('payment_status')}) END
         AS payment_status,
       amount, paid_at, updated_at, {_day('coalesce(paid_at, updated_at)')} AS payment_date
FROM ({_latest('raw_payments', 'payment_id', ['order_id', 'payment_method', 'payment_status', 'amount', 'paid_at'])})
"""

SILVER_FULFILLMENT_EVENTS = f"""
SELECT fulfillment_event_id, order_id, lower({_trim('event_type')}) AS event_type, event_timestamp,
       {_trim('warehouse_code')} AS warehouse_code, updated_at, {_day('event_timestamp')} AS event_date
FROM ({_latest('raw_fulfillment_events', 'fulfillment_event_id',
               ['order_id', 'event_type', 'event_timestamp', 'warehouse_code'])})
"""

SILVER_INVENTORY_SNAPSHOTS = f"""
SELECT inventory_snapshot_id, product_id, store_id, stock_on_hand, snapshot_at, updated_at,
       {_day('snapshot_at')} AS snapshot_date
FROM ({_latest('raw_inventory_snapshots', 'inventory_snapshot_id',
               ['product_id', 'store_id', 'stock_on_hand', 'snapshot_at'])})
"""

# --- events -----------------------------------------------------------------

_INT_TEXT = r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _int_text(field: str, to: str = "BIGINT") -> str:
    s = f"json_extract_string(raw_payload, '$.{field}')"
    return (f"CASE WHEN _ok AND regexp_full_match({s}, '{_INT_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({s}, '{_INT_TEXT}', 1) AS {to}) END")


def _text(field: str) -> str:
    return f"CASE WHEN _ok THEN json_extract_string(raw_payload, '$.{field}') END"


VALIDATE_EVENTS = f"""
WITH checked AS (
  SELECT *, coalesce(json_valid(raw_payload), false)
            AND (CASE WHEN json_valid(raw_payload) THEN json_type(CAST(raw_payload AS JSON)) = 'OBJECT' END) AS _ok
  FROM app_events_raw),
fields AS (
  SELECT raw_payload, _ok,
    {_trim(_text('event_id'))} AS event_id,
    lower({_trim(_text('event_type'))}) AS event_type,
    CASE WHEN regexp_full_match({_text('event_timestamp')}, '{_ISO}')
         THEN TRY_CAST({_text('event_timestamp')} AS TIMESTAMPTZ) END AS event_ts,
    {_int_text('customer_id')} AS customer_id,
    {_text('session_id')} AS session_id,
    {_int_text('order_id')} AS order_id,
    {_int_text('product_id')} AS product_id,
    {_int_text('store_id', 'INTEGER')} AS store_id,
    lower({_trim(_text('channel'))}) AS channel,
    {_int_text('sequence')} AS sequence,
    kafka_partition, kafka_offset, kafka_timestamp, ingested_at, ingest_date
  FROM checked)
SELECT raw_payload, event_id, event_type, event_ts, customer_id, session_id, order_id, product_id, store_id, channel,
       sequence, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, ingest_date,
  CASE WHEN NOT _ok THEN 'UNPARSEABLE_JSON'
       WHEN event_id IS NULL OR event_id = '' THEN 'MISSING_EVENT_ID'
       WHEN event_type IS NULL OR event_type NOT IN ('product_viewed', 'cart_updated', 'checkout_started',
            'order_confirmed', 'fulfillment_update') THEN 'INVALID_EVENT_TYPE'
       WHEN event_ts IS NULL THEN 'INVALID_EVENT_TIMESTAMP'
       WHEN event_ts > {{as_of}} + INTERVAL 5 MINUTE THEN 'FUTURE_EVENT_TIMESTAMP'
       WHEN channel IS NULL OR channel NOT IN ('web', 'mobile') THEN 'INVALID_CHANNEL'
       WHEN event_type IN ('order_confirmed', 'fulfillment_update') AND order_id IS NULL THEN 'MISSING_ORDER_ID'
  END AS reject_reason
FROM fields
""".replace("{as_of}", AS_OF)

_RANKED_EVENTS = f"""
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, sequence NULLS LAST, kafka_partition,
                                           kafka_offset) AS _rank
FROM ({VALIDATE_EVENTS}) WHERE reject_reason IS NULL
"""

SILVER_EVENTS = f"""
SELECT event_id, event_type, event_ts, customer_id, session_id, order_id, product_id, store_id, channel, sequence,
       kafka_partition, kafka_offset, ingested_at, {_day('event_ts')} AS event_date
FROM ({_RANKED_EVENTS}) WHERE _rank = 1
"""

EVENT_REJECTS = f"""
SELECT raw_payload, reject_reason, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, ingest_date
FROM ({VALIDATE_EVENTS}) WHERE reject_reason IS NOT NULL
"""

EVENT_DUPLICATES = f"""
SELECT event_id, event_type, event_ts, sequence, kafka_partition, kafka_offset, ingested_at, ingest_date
FROM ({_RANKED_EVENTS}) WHERE _rank > 1
"""

# --- marts ------------------------------------------------------------------

_LIVE = "coalesce(order_status <> 'cancelled', false)"


def _half_up_cents(cents: str, den: str) -> str:
    """round-half-up(cents / den) as a 2-decimal amount, computed exactly in integers."""
    n = f"CAST({cents} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) * CAST(0.01 AS DECIMAL(3,2)) "
            f"AS DECIMAL(12,2))")


CUSTOMER_SUMMARY = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS}), silver_orders AS ({SILVER_ORDERS})
SELECT c.customer_id, c.full_name, c.country_code, c.signup_at,
  count(DISTINCT CASE WHEN coalesce(o.order_status <> 'cancelled', false) THEN o.order_id END) AS completed_order_count,
  CAST(CASE WHEN count(o.order_id) = 0 THEN 0 ELSE sum(CASE WHEN coalesce(o.order_status <> 'cancelled', false)
       THEN o.order_total - o.discount_amount ELSE 0 END) END AS DECIMAL(23,2)) AS lifetime_value,
  min(o.order_timestamp) AS first_order_at, max(o.order_timestamp) AS last_order_at,
  CAST(date_diff('day', CAST(max(o.order_timestamp) AT TIME ZONE 'UTC' AS DATE), DATE '2026-12-02') AS INTEGER)
    AS days_since_last_order
FROM silver_customers c LEFT JOIN silver_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.full_name, c.country_code, c.signup_at
"""

DAILY_STORE_REVENUE = f"""
WITH silver_orders AS ({SILVER_ORDERS}), silver_stores AS ({SILVER_STORES}),
g AS (
  SELECT s.store_id, s.store_name, s.country_code, o.order_date,
    count(*) FILTER (WHERE {_LIVE}) AS order_count,
    count(*) FILTER (WHERE o.order_status = 'cancelled') AS cancelled_count,
    sum(CASE WHEN {_LIVE} THEN o.order_total ELSE 0 END) AS gross_revenue,
    sum(CASE WHEN {_LIVE} THEN o.discount_amount ELSE 0 END) AS total_discount,
    sum(CASE WHEN {_LIVE} THEN o.order_total - o.discount_amount ELSE 0 END) AS net_revenue
  FROM silver_orders o JOIN silver_stores s ON o.store_id = s.store_id
  WHERE o.order_date IS NOT NULL
  GROUP BY s.store_id, s.store_name, s.country_code, o.order_date)
SELECT store_id, store_name, country_code, order_date, order_count, cancelled_count,
  CAST(gross_revenue AS DECIMAL(14,2)) AS gross_revenue, CAST(total_discount AS DECIMAL(14,2)) AS total_discount,
  CAST(net_revenue AS DECIMAL(14,2)) AS net_revenue,
  CASE WHEN order_count > 0 THEN {_half_up_cents('gross_revenue * 100', 'order_count')} END
    AS avg_order_value
FROM g
"""

_LIVE_PAIRINGS = f"""
silver_orders AS ({SILVER_ORDERS}), silver_products AS ({SILVER_PRODUCTS}), silver_order_items AS ({SILVER_ORDER_ITEMS}),
pairs AS (
  SELECT p.product_id, p.sku, p.product_name, p.category, p.unit_cost, i.quantity, i.net_line_amount
  FROM silver_order_items i JOIN silver_products p ON i.product_id = p.product_id
  JOIN (SELECT order_id FROM silver_orders WHERE {_LIVE}) o ON i.order_id = o.order_id)
"""

PRODUCT_PERFORMANCE = f"""
WITH {_LIVE_PAIRINGS}
SELECT product_id, sku, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(sum(net_line_amount) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(quantity * unit_cost) AS DECIMAL(33,2)) AS total_cost,
  CAST(sum(net_line_amount) - sum(quantity * unit_cost) AS DECIMAL(34,2)) AS realized_margin
FROM pairs GROUP BY product_id, sku, product_name, category
"""

PAYMENT_HEALTH = f"""
WITH silver_payments AS ({SILVER_PAYMENTS})
SELECT payment_method, payment_status, payment_date, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount
FROM silver_payments GROUP BY payment_method, payment_status, payment_date
"""

FULFILLMENT_MILESTONES = f"""
WITH silver_fulfillment_events AS ({SILVER_FULFILLMENT_EVENTS})
SELECT order_id, warehouse_code,
  min(CASE WHEN event_type = 'packed' THEN event_timestamp END) AS packed_at,
  min(CASE WHEN event_type = 'shipped' THEN event_timestamp END) AS shipped_at,
  min(CASE WHEN event_type = 'delivered' THEN event_timestamp END) AS delivered_at
FROM silver_fulfillment_events GROUP BY order_id, warehouse_code
"""


def _secs(a: str, b: str) -> str:
    return f"(epoch_us({b}) // 1000000 - epoch_us({a}) // 1000000)"


FULFILLMENT_SLA = f"""
WITH m AS ({FULFILLMENT_MILESTONES})
SELECT warehouse_code, {_day('packed_at')} AS packed_date, count(*) AS order_count,
  avg({_secs('packed_at', 'shipped_at')}) / 3600.0 AS avg_hours_packed_to_shipped,
  avg({_secs('shipped_at', 'delivered_at')}) / 3600.0 AS avg_hours_shipped_to_delivered,
  avg({_secs('packed_at', 'delivered_at')}) / 3600.0 AS avg_hours_packed_to_delivered
FROM m WHERE packed_at IS NOT NULL GROUP BY ALL
"""

FULFILLMENT_SLA_BREACHES = f"""
WITH m AS ({FULFILLMENT_MILESTONES})
SELECT warehouse_code, {_day('packed_at')} AS packed_date, count(*) AS packed_orders,
  count(delivered_at) AS delivered_orders,
  count(*) FILTER (WHERE {_secs('packed_at', 'delivered_at')} > 48 * 3600) AS late_orders,
  count(*) FILTER (WHERE delivered_at IS NULL) AS undelivered_orders
FROM m WHERE packed_at IS NOT NULL GROUP BY ALL
"""

INVENTORY_HEALTH = f"""
WITH s AS ({SILVER_INVENTORY_SNAPSHOTS}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_at DESC NULLS LAST,
    stock_on_hand DESC NULLS LAST, inventory_snapshot_id DESC NULLS LAST) AS _rn FROM s) WHERE _rn = 1)
SELECT product_id, store_id, stock_on_hand, snapshot_at AS as_of, stock_on_hand = 0 AS is_out_of_stock,
       stock_on_hand BETWEEN 1 AND 10 AS is_low_stock
FROM latest ORDER BY product_id NULLS FIRST, store_id NULLS FIRST
"""


def _rate(n: str, d: str) -> str:
    r = f"((20000 * CAST({n} AS HUGEINT) + {d}) // (2 * CAST({d} AS HUGEINT)))"
    return (f"CASE WHEN {d} > 0 AND {r} < 100000 THEN CAST({r} * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(5,4)) END")


DIGITAL_FUNNEL_DAILY = f"""
WITH e AS ({SILVER_EVENTS}),
g AS (
  SELECT channel, event_date,
    count(DISTINCT CASE WHEN event_type = 'product_viewed' THEN session_id END) AS sessions_viewed,
    count(DISTINCT CASE WHEN event_type = 'cart_updated' THEN session_id END) AS sessions_cart,
    count(DISTINCT CASE WHEN event_type = 'checkout_started' THEN session_id END) AS sessions_checkout,
    count(DISTINCT CASE WHEN event_type = 'order_confirmed' THEN session_id END) AS sessions_confirmed
  FROM e GROUP BY channel, event_date)
SELECT channel, sessions_viewed, sessions_cart, sessions_checkout, sessions_confirmed,
  {_rate('sessions_cart', 'sessions_viewed')} AS view_to_cart_rate,
  {_rate('sessions_checkout', 'sessions_cart')} AS cart_to_checkout_rate,
  {_rate('sessions_confirmed', 'sessions_checkout')} AS checkout_to_order_rate,
  {_rate('sessions_confirmed', 'sessions_viewed')} AS view_to_order_rate,
  event_date
FROM g
"""

# --- quality ----------------------------------------------------------------

_SILVER = f"""
silver_customers AS ({SILVER_CUSTOMERS}), silver_stores AS ({SILVER_STORES}), silver_products AS ({SILVER_PRODUCTS}),
silver_orders AS ({SILVER_ORDERS}), silver_order_items AS ({SILVER_ORDER_ITEMS}),
silver_payments AS ({SILVER_PAYMENTS}), silver_fulfillment_events AS ({SILVER_FULFILLMENT_EVENTS}),
silver_inventory_snapshots AS ({SILVER_INVENTORY_SNAPSHOTS})
"""

_RELATIONS = (
    ("orders_missing_customer", "orders", "order_id", "customer_id", "customers", "customer_id"),
    ("orders_missing_store", "orders", "order_id", "store_id", "stores", "store_id"),
    ("order_items_missing_product", "order_items", "order_item_id", "product_id", "products", "product_id"),
    ("payments_missing_order", "payments", "payment_id", "order_id", "orders", "order_id"),
    ("fulfillment_events_missing_order", "fulfillment_events", "fulfillment_event_id", "order_id", "orders",
     "order_id"),
    ("inventory_snapshots_missing_product", "inventory_snapshots", "inventory_snapshot_id", "product_id",
     "products", "product_id"),
    ("inventory_snapshots_missing_store", "inventory_snapshots", "inventory_snapshot_id", "store_id", "stores",
     "store_id"),
)


def _missing(fk: str, parent: str, pk: str) -> str:
    return f"({fk} IS NULL OR {fk} NOT IN (SELECT {pk} FROM silver_{parent} WHERE {pk} IS NOT NULL))"


_REFERENTIAL_ROWS = "\nUNION ALL\n".join(
    f"SELECT 'silver_batch' AS layer, '{child}' AS source_table, '{name}' AS check_name, "
    f"'referential_integrity' AS check_type, count(*) FILTER (WHERE {_missing(fk, parent, pk)}) AS bad_rows, "
    f"count(*) AS total_rows FROM silver_{child}"
    for name, child, _, fk, parent, pk in _RELATIONS)

_DOMAIN_ROW = """
SELECT 'silver_batch' AS layer, 'payments' AS source_table, 'payments_unmapped_status' AS check_name,
  'unmapped_value' AS check_type,
  count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('paid', 'failed', 'pending', 'refunded'))
    AS bad_rows, count(*) AS total_rows
FROM silver_payments
"""

REFERENTIAL_CHECKS = f"WITH {_SILVER}\n{_REFERENTIAL_ROWS}"

PAYMENT_STATUS_DOMAIN_CHECK = f"WITH silver_payments AS ({SILVER_PAYMENTS})\n{_DOMAIN_ROW}"

ORPHAN_ROWS = f"WITH {_SILVER}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST({cid} AS BIGINT) AS child_id, CAST({fk} AS BIGINT) AS missing_key "
    f"FROM silver_{child} WHERE {_missing(fk, parent, pk)}"
    for name, child, cid, fk, parent, pk in _RELATIONS)

_EVENT_TABLES = f"""
v AS ({VALIDATE_EVENTS}),
clean AS (SELECT * FROM ({_RANKED_EVENTS}) WHERE _rank = 1),
dups AS (SELECT * FROM ({_RANKED_EVENTS}) WHERE _rank > 1),
total AS (SELECT count(*) AS total_rows FROM app_events_raw)
"""

REJECT_BREAKDOWN = f"""
WITH {_EVENT_TABLES}
SELECT reject_reason, count(*) AS bad_rows, (SELECT total_rows FROM total) AS total_rows
FROM v WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

EVENT_VOLUME_CHECKS = f"""
WITH {_EVENT_TABLES}
SELECT * FROM (
  SELECT 'duplicate_event_id' AS check_name, (SELECT count(*) FROM dups) AS bad_rows,
         (SELECT total_rows FROM total) AS total_rows
  UNION ALL
  SELECT 'valid_events', (SELECT count(*) FROM clean), (SELECT total_rows FROM total))
WHERE bad_rows > 0
"""


def _summary_rows(as_of: str) -> str:
    return f"""
SELECT layer, source_table, check_name, check_type, bad_rows, total_rows, {as_of} AS checked_at,
       {_day(as_of)} AS run_date
FROM (
  {_REFERENTIAL_ROWS}
  UNION ALL {_DOMAIN_ROW}
  UNION ALL
  SELECT 'silver_streaming', 'app_events', reject_reason, 'validation_rule', count(*), (SELECT total_rows FROM total)
  FROM v WHERE reject_reason IS NOT NULL GROUP BY reject_reason
  UNION ALL
  SELECT * FROM (
    SELECT 'silver_streaming', 'app_events', 'duplicate_event_id', 'duplicate', (SELECT count(*) FROM dups),
           (SELECT total_rows FROM total)
    UNION ALL
    SELECT 'silver_streaming', 'app_events', 'valid_events', 'volume', (SELECT count(*) FROM clean),
           (SELECT total_rows FROM total)) AS ev(layer, source_table, check_name, check_type, bad_rows, total_rows)
  WHERE bad_rows > 0)
"""


DATA_QUALITY_SUMMARY = f"WITH {_SILVER}, {_EVENT_TABLES}\n{_summary_rows(AS_OF)}"

QUALITY_PASS_RATES = f"""
WITH {_SILVER}, {_EVENT_TABLES}, s AS ({_summary_rows(AS_OF)})
SELECT layer, source_table, check_name, check_type, bad_rows, total_rows,
  CASE WHEN total_rows = 0 THEN NULL
       WHEN check_type = 'volume' THEN bad_rows / total_rows
       ELSE 1 - bad_rows / total_rows END AS pass_rate
FROM s
"""

FAILING_BATCH_CHECKS = f"""
WITH {_SILVER}, {_EVENT_TABLES},
stored AS ({_summary_rows(AS_OF)} UNION ALL {_summary_rows(AS_OF_NEXT)})
SELECT count(*) AS failing_batch_checks FROM stored WHERE layer = 'silver_batch' AND bad_rows > 0
"""

_MARTS = f"""
customer_summary AS ({CUSTOMER_SUMMARY}), daily_store_revenue AS ({DAILY_STORE_REVENUE}),
product_performance AS ({PRODUCT_PERFORMANCE}), payment_health AS ({PAYMENT_HEALTH}),
fulfillment_sla AS ({FULFILLMENT_SLA}), inventory_health AS ({INVENTORY_HEALTH}),
digital_funnel_daily AS ({DIGITAL_FUNNEL_DAILY}),
data_quality_summary AS ({_summary_rows(AS_OF)})
"""

_COUNTED = (
    ("customers", "silver_customers"), ("stores", "silver_stores"), ("products", "silver_products"),
    ("orders", "silver_orders"), ("order_items", "silver_order_items"), ("payments", "silver_payments"),
    ("fulfillment_events", "silver_fulfillment_events"), ("inventory_snapshots", "silver_inventory_snapshots"),
    ("app_events", "clean"), ("app_events_rejects", "(SELECT * FROM v WHERE reject_reason IS NOT NULL)"),
    ("app_events_duplicates", "dups"), ("customer_summary", "customer_summary"),
    ("daily_store_revenue", "daily_store_revenue"), ("product_performance", "product_performance"),
    ("payment_health", "payment_health"), ("fulfillment_sla", "fulfillment_sla"),
    ("inventory_health", "inventory_health"), ("digital_funnel_daily", "digital_funnel_daily"),
    ("data_quality_summary", "data_quality_summary"),
)

_COUNT_ROWS = "\nUNION ALL\n".join(f"SELECT '{name}' AS tbl, count(*) AS row_count FROM {src}" for name, src in _COUNTED)

TABLE_ROW_COUNTS = f"WITH {_SILVER}, {_EVENT_TABLES}, {_MARTS}\n{_COUNT_ROWS}"

# The full refresh cleans the landed log: one row per (partition, offset).
_LANDED = """landed AS (SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset
                               ORDER BY ingested_at, kafka_topic, kafka_timestamp, kafka_key, raw_payload) AS _n
  FROM app_events_raw) WHERE _n = 1)"""

FULL_REFRESH = (f"WITH {_LANDED}, "
                + f"{_SILVER}, {_EVENT_TABLES}, {_MARTS}\n{_COUNT_ROWS}".replace("app_events_raw", "landed")
                + "\nUNION ALL\nSELECT 'app_events_raw', count(*) FROM landed")


_KEYED = (
    ("app_events", "event_id", "clean"), ("customers", "customer_id", "silver_customers"),
    ("stores", "store_id", "silver_stores"), ("products", "product_id", "silver_products"),
    ("orders", "order_id", "silver_orders"), ("order_items", "order_item_id", "silver_order_items"),
    ("payments", "payment_id", "silver_payments"),
    ("fulfillment_events", "fulfillment_event_id", "silver_fulfillment_events"),
    ("inventory_snapshots", "inventory_snapshot_id", "silver_inventory_snapshots"),
)

KEY_UNIQUENESS_CHECK = f"WITH {_SILVER}, {_EVENT_TABLES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS row_count, "
    f"count(DISTINCT {key}) AS distinct_keys, count(*) - count(DISTINCT {key}) AS extra_rows FROM {src}"
    for name, key, src in _KEYED)

PARTITION_OFFSET_PROFILE = """
SELECT kafka_partition, count(*) AS row_count, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM app_events_raw GROUP BY kafka_partition
"""

DUPLICATE_OFFSET_CHECK = """
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_offset_pairs,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT kafka_partition, kafka_offset, count(*) AS n FROM app_events_raw GROUP BY ALL)
"""

LAYER_RECONCILIATION = f"""
WITH {_EVENT_TABLES}
SELECT b, c, r, d, b = c + r + d FROM (
  SELECT (SELECT total_rows FROM total) AS b, (SELECT count(*) FROM clean) AS c,
         (SELECT count(*) FROM v WHERE reject_reason IS NOT NULL) AS r, (SELECT count(*) FROM dups) AS d)
  AS t(b, c, r, d)
""".replace("SELECT b, c, r, d, b = c + r + d",
            "SELECT b AS bronze_rows, c AS clean_rows, r AS reject_rows, d AS duplicate_rows, "
            "b = c + r + d AS balanced")

LATE_EVENT_AUDIT = f"""
WITH {_EVENT_TABLES}
SELECT output, days_late, count(*) AS event_count FROM (
  SELECT 'clean' AS output, CAST(date_diff('day', CAST(event_ts AT TIME ZONE 'UTC' AS DATE),
         CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late FROM clean
  UNION ALL
  SELECT 'duplicate', CAST(date_diff('day', CAST(event_ts AT TIME ZONE 'UTC' AS DATE), CAST(ingest_date AS DATE))
         AS INTEGER) FROM dups)
GROUP BY output, days_late
"""

REVENUE_RECONCILIATION = f"""
WITH {_LIVE_PAIRINGS}, silver_stores AS ({SILVER_STORES}),
header AS (
  SELECT coalesce(sum(CASE WHEN {_LIVE} THEN o.order_total - o.discount_amount ELSE 0 END), 0) AS h
  FROM silver_orders o JOIN silver_stores s ON o.store_id = s.store_id WHERE o.order_date IS NOT NULL),
line AS (SELECT coalesce(sum(net_line_amount), 0) AS l FROM pairs)
SELECT CAST(h AS DECIMAL(38,2)) AS header_net_revenue, CAST(l AS DECIMAL(38,2)) AS line_net_revenue,
       CAST(h - l AS DECIMAL(38,2)) AS gap
FROM header, line
"""

COUNTRY_CODE_AUDIT = f"""
SELECT raw_value, {_country('raw_value')} AS normalized_code, CAST(sum(c) AS BIGINT) AS customer_rows,
       CAST(sum(s) AS BIGINT) AS store_rows
FROM (SELECT country_code AS raw_value, 1 AS c, 0 AS s FROM raw_customers
      UNION ALL SELECT country_code, 0, 1 FROM raw_stores)
GROUP BY raw_value
"""

# --- reports ----------------------------------------------------------------

NET_REVENUE_TREND = f"""
WITH d AS ({DAILY_STORE_REVENUE})
SELECT order_date, CAST(sum(net_revenue) AS DECIMAL(24,2)) AS net_revenue FROM d GROUP BY order_date
"""

REVENUE_BY_CATEGORY = f"""
WITH {_LIVE_PAIRINGS}
SELECT category, CAST(sum(net_line_amount) AS DECIMAL(22,2)) AS revenue FROM pairs GROUP BY category
"""

TOTAL_NET_REVENUE = f"""
WITH {_LIVE_PAIRINGS}
SELECT CAST(sum(net_line_amount) AS DECIMAL(22,2)) AS total_net_revenue FROM pairs
"""

TOP_STORES = f"""
WITH d AS ({DAILY_STORE_REVENUE})
SELECT store_name, CAST(sum(net_revenue) AS DECIMAL(24,2)) AS net_revenue FROM d GROUP BY store_name
ORDER BY net_revenue DESC NULLS LAST, store_name
"""

TOP_CUSTOMERS = f"""
WITH c AS ({CUSTOMER_SUMMARY})
SELECT * FROM c ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 10
"""

LOW_STOCK_DETAIL = f"""
WITH h AS ({INVENTORY_HEALTH})
SELECT * FROM h WHERE is_low_stock
"""

FULFILLMENT_BY_WAREHOUSE = f"""
WITH s AS ({FULFILLMENT_SLA})
SELECT warehouse_code, avg(avg_hours_packed_to_delivered) AS avg_hours_packed_to_delivered FROM s
GROUP BY warehouse_code
"""

FUNNEL_TOTALS = f"""
WITH f AS ({DIGITAL_FUNNEL_DAILY})
SELECT 'sessions_viewed' AS stage, CAST(coalesce(sum(sessions_viewed), 0) AS BIGINT) AS sessions FROM f
UNION ALL SELECT 'sessions_cart', CAST(coalesce(sum(sessions_cart), 0) AS BIGINT) FROM f
UNION ALL SELECT 'sessions_checkout', CAST(coalesce(sum(sessions_checkout), 0) AS BIGINT) FROM f
UNION ALL SELECT 'sessions_confirmed', CAST(coalesce(sum(sessions_confirmed), 0) AS BIGINT) FROM f
"""

DELIMITED_ROUNDTRIP = "SELECT * FROM raw_customers"

# --- insights ---------------------------------------------------------------

CUSTOMER_COHORT_RETENTION = f"""
WITH o AS (SELECT DISTINCT customer_id, {_day('order_timestamp')}[:7] AS month FROM ({SILVER_ORDERS})
           WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort),
back AS (SELECT cohort, month, count(*) AS r FROM o JOIN f USING (customer_id) GROUP BY cohort, month)
SELECT s.cohort AS cohort_month, m.month AS order_month, s.n AS cohort_customers,
  coalesce(b.r, 0) AS returning_customers,
  CAST((20000 * coalesce(b.r, 0) + s.n) // (2 * s.n) AS DECIMAL(9,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS retention_rate
FROM sizes s JOIN (SELECT DISTINCT month FROM o) m ON m.month > s.cohort
LEFT JOIN back b ON b.cohort = s.cohort AND b.month = m.month
"""

STORE_REVENUE_ROLLING_7D = f"""
WITH d AS ({DAILY_STORE_REVENUE}),
grid AS (SELECT * FROM (SELECT DISTINCT store_id, store_name, country_code FROM d), (SELECT DISTINCT order_date FROM d))
SELECT g.store_id, g.store_name, g.country_code, g.order_date, coalesce(sum(d.net_revenue), 0) AS net_revenue_7d
FROM grid g LEFT JOIN d ON d.store_id = g.store_id AND d.store_name IS NOT DISTINCT FROM g.store_name
  AND d.country_code IS NOT DISTINCT FROM g.country_code
  AND date_diff('day', CAST(d.order_date AS DATE), CAST(g.order_date AS DATE)) BETWEEN 0 AND 6
GROUP BY ALL
"""

SESSION_PATH_LENGTHS = f"""
WITH e AS (SELECT session_id, coalesce(channel, '?') AS channel, event_type, event_ts FROM ({SILVER_EVENTS})
           WHERE session_id IS NOT NULL),
s AS (SELECT session_id, channel, min(event_ts) AS s FROM e WHERE event_type = 'product_viewed' GROUP BY ALL),
p AS (SELECT session_id, channel, s, min(event_ts) AS t FROM e JOIN s USING (session_id, channel)
      WHERE event_type = 'order_confirmed' AND event_ts >= s GROUP BY ALL),
n AS (SELECT session_id, channel, s, count(*) AS n FROM e JOIN p USING (session_id, channel)
      WHERE event_ts BETWEEN s AND t GROUP BY ALL)
SELECT nullif(channel, '?') AS channel, {_day('s')} AS event_date, count(*) AS session_count, min(n) AS min_events,
  max(n) AS max_events, avg(n) AS avg_events, median(n) AS median_events
FROM n GROUP BY 1, 2
"""

ABANDONED_CARTS = f"""
WITH e AS (SELECT * FROM ({SILVER_EVENTS}) WHERE session_id IS NOT NULL),
c AS (SELECT session_id, max(event_ts) AS t FROM e WHERE event_type = 'order_confirmed' GROUP BY session_id)
SELECT session_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
  max(event_ts) AS last_cart_at,
  coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS product_ids
FROM e LEFT JOIN c USING (session_id)
WHERE event_type = 'cart_updated' AND (t IS NULL OR event_ts > t) GROUP BY session_id
"""

ORDER_EVENT_RECONCILIATION = f"""
WITH c AS (SELECT order_id, count(*) AS n, min(event_ts) AS t FROM ({SILVER_EVENTS})
           WHERE event_type = 'order_confirmed' AND order_id IS NOT NULL GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM ({SILVER_ORDERS}))
SELECT coalesce(o.order_id, c.order_id) AS order_id,
  CASE WHEN o.order_id IS NULL THEN 'missing_order' WHEN c.order_id IS NULL THEN 'missing_event' ELSE 'matched' END
    AS match_status,
  coalesce(n, 0) AS confirmation_count, t AS first_confirmed_at
FROM o FULL JOIN c ON o.order_id = c.order_id
"""

ORDER_PAYMENT_RECONCILIATION = f"""
WITH o AS ({LATEST_ORDERS}),
p AS (SELECT order_id, coalesce(sum(amount) FILTER (WHERE payment_status = 'paid'), 0) AS paid FROM ({SILVER_PAYMENTS})
      WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_id IS NOT NULL AS has_order, order_status,
        CASE WHEN {_LIVE} THEN order_total - discount_amount ELSE 0 END AS amount_due, coalesce(paid, 0) AS amount_paid
      FROM o FULL JOIN p ON o.order_id = p.order_id)
SELECT *, amount_due - amount_paid AS balance FROM b
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH l AS (SELECT DISTINCT order_id, product_id FROM ({SILVER_ORDER_ITEMS}) WHERE product_id IS NOT NULL
           AND order_id IN (SELECT order_id FROM ({SILVER_ORDERS}) WHERE {_LIVE})),
s AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, t.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM l) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b
"""

# --- incremental refresh -----------------------------------------------------

INCREMENTAL_BATCH_REFRESH = f"WITH {_SILVER}, {_MARTS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tbl, {day} AS day, count(*) AS row_count FROM {table} GROUP BY {day}" for name, table, day in (
        ("customers", "silver_customers", "CAST(NULL AS VARCHAR)"), ("stores", "silver_stores", "CAST(NULL AS VARCHAR)"),
        ("products", "silver_products", "CAST(NULL AS VARCHAR)"), ("orders", "silver_orders", "order_date"),
        ("order_items", "silver_order_items", "order_date"), ("payments", "silver_payments", "payment_date"),
        ("fulfillment_events", "silver_fulfillment_events", "event_date"),
        ("inventory_snapshots", "silver_inventory_snapshots", "snapshot_date"),
        ("daily_store_revenue", "daily_store_revenue", "order_date"), ("payment_health", "payment_health", "payment_date")))

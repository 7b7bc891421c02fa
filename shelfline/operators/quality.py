"""Data-quality checks and reconciliations.

Every check is a lazy aggregate; the dated summary is one union of them, so
a run computes all checks in a single job instead of one driver round trip
per count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.functions import utc_day
from shelfline.operators.events import as_timestamp

#: Payment statuses that are part of the known domain (after cleaning).
KNOWN_PAYMENT_STATUSES = ("paid", "failed", "pending", "refunded")

#: Referential relations: (check name, child table, child id, foreign key, parent table, parent key).
REFERENTIAL_RELATIONS = (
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

BATCH_LAYER = "silver_batch"
EVENT_LAYER = "silver_streaming"
EVENT_SOURCE = "app_events"
CHECK_COLUMNS = ("layer", "source_table", "check_name", "check_type", "bad_rows", "total_rows")


def _tagged_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All keys by the table they belong to: those that it has (``relation`` is NULL) and those that others refer to."""
    parents = {parent: key for *_, parent, key in REFERENTIAL_RELATIONS}
    rows = []
    for name in dict.fromkeys([*parents, *(child for _, child, *_ in REFERENTIAL_RELATIONS)]):
        tags = [(parent, fk, i) for i, (_, child, _, fk, parent, _) in enumerate(REFERENTIAL_RELATIONS) if child == name]
        tags += [(name, parents[name], None)] if name in parents else []
        rows.append(tables[name].select(F.inline(F.array(*[F.struct(
            F.lit(parent).alias("parent"), F.col(key).cast("bigint").alias("key"), F.lit(i).cast("int").alias("relation"))
            for parent, key, i in tags]))))
    return _union(rows)


def referential_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan count and child total for each relation (one row per relation).

    Each table is read once, for all relations it takes part in.  Equal keys are
    counted before they are shuffled, so a key that many rows refer to costs little.
    """
    relations = range(len(REFERENTIAL_RELATIONS))
    each = _tagged_keys(tables).groupBy("parent", "key").agg(
        (F.col("key").isNotNull() & F.max(F.col("relation").isNull())).alias("found"),
        *[F.count_if(F.col("relation") == i).alias(f"n{i}") for i in relations])
    totals = each.agg(*[F.coalesce(F.sum(of), F.lit(0)).cast("bigint").alias(f"{name}{i}") for i in relations
                        for name, of in (("bad", F.when(~F.col("found"), F.col(f"n{i}"))), ("total", F.col(f"n{i}")))])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(BATCH_LAYER).alias("layer"), F.lit(child).alias("source_table"), F.lit(name).alias("check_name"),
        F.lit("referential_integrity").alias("check_type"), F.col(f"bad{i}").alias("bad_rows"), F.col(f"total{i}").alias("total_rows"))
        for i, (name, child, *_) in enumerate(REFERENTIAL_RELATIONS)])))


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each child row behind a failed referential check, with its own id and the missing key."""
    rows = []
    for name, child_name, child_id, fk, parent_name, pk in REFERENTIAL_RELATIONS:
        keys = tables[parent_name].select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
        child = tables[child_name].select(child_id, fk)
        missing = child.join(keys, fk, "left_anti")
        rows.append(missing.select(F.lit(name).alias("check_name"),
                                   F.col(child_id).cast("bigint").alias("child_id"),
                                   F.col(fk).cast("bigint").alias("missing_key")))
    return _union(rows)


def payment_status_domain_check(payments: DataFrame, known=KNOWN_PAYMENT_STATUSES) -> DataFrame:
    status = F.col("payment_status")
    return payments.agg(
        F.count_if(status.isNotNull() & ~status.isin(*known)).alias("bad_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(F.lit(BATCH_LAYER).alias("layer"), F.lit("payments").alias("source_table"),
             F.lit("payments_unmapped_status").alias("check_name"), F.lit("unmapped_value").alias("check_type"),
             "bad_rows", "total_rows")


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def counts_row(**frames: DataFrame) -> DataFrame:
    """One row holding the row count of each named frame, as a bigint column per name.

    The frames are tagged and unioned, then counted in a single aggregation,
    so every input is scanned once in one job (map-side partial counts, one
    tiny final merge) and no join between single-row results is needed.
    """
    names = list(frames)
    tagged = _union([df.select(F.lit(i).alias("_src")) for i, df in enumerate(frames.values())])
    return tagged.agg(*[F.count_if(F.col("_src") == i).cast("bigint").alias(n) for i, n in enumerate(names)])


def reject_breakdown(rejects: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected rows per observed reason, against the raw row total."""
    tagged = rejects.select("reject_reason", F.lit(True).alias("_rejected")).unionByName(
        raw.select(F.lit(None).cast("string").alias("reject_reason"), F.lit(False).alias("_rejected")))
    # One pass: counts per reason and the raw total come out of the same grouping sets.
    agg = tagged.groupBy(F.col("_rejected"), F.col("reject_reason")).agg(F.count(F.lit(1)).alias("_n"))
    per_reason = agg.where(F.col("_rejected"))
    total = agg.where(~F.col("_rejected")).select(F.col("_n").alias("total_rows"))
    return (per_reason.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "left")
            .select("reject_reason", F.col("_n").alias("bad_rows"),
                    F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows")))


def event_volume_checks(clean: DataFrame, duplicates: DataFrame, raw: DataFrame) -> DataFrame:
    """Duplicate and valid (good) counts against the raw total; zero counts give no row."""
    counts = counts_row(dups=duplicates, valid=clean, total_rows=raw)
    dup = counts.select(F.lit("duplicate_event_id").alias("check_name"), F.col("dups").alias("bad_rows"),
                        "total_rows")
    valid = counts.select(F.lit("valid_events").alias("check_name"), F.col("valid").alias("bad_rows"),
                          "total_rows")
    return dup.unionByName(valid).where(F.col("bad_rows") > 0)


def event_checks(rejects: DataFrame, clean: DataFrame, duplicates: DataFrame, raw: DataFrame) -> DataFrame:
    """Event-layer rows of the quality summary."""
    reasons = reject_breakdown(rejects, raw).select(
        F.lit(EVENT_LAYER).alias("layer"), F.lit(EVENT_SOURCE).alias("source_table"),
        F.col("reject_reason").alias("check_name"), F.lit("validation_rule").alias("check_type"),
        "bad_rows", "total_rows")
    volume = event_volume_checks(clean, duplicates, raw).select(
        F.lit(EVENT_LAYER).alias("layer"), F.lit(EVENT_SOURCE).alias("source_table"), "check_name",
        F.when(F.col("check_name") == "valid_events", F.lit("volume")).otherwise(F.lit("duplicate"))
        .alias("check_type"), "bad_rows", "total_rows")
    return reasons.unionByName(volume)


def data_quality_summary(tables: Mapping[str, DataFrame], raw_events: DataFrame, rejects: DataFrame,
                         clean: DataFrame, duplicates: DataFrame, as_of=None) -> DataFrame:
    """All checks of one run, stamped with the run clock and its UTC day."""
    now = as_timestamp(as_of)
    checks = _union([referential_checks(tables), payment_status_domain_check(tables["payments"]),
                     event_checks(rejects, clean, duplicates, raw_events)])
    return checks.select(*CHECK_COLUMNS, now.alias("checked_at"), utc_day(now).alias("run_date"))


def failing_batch_checks(summary: DataFrame) -> DataFrame:
    """Stored batch checks with bad rows, over every run date present."""
    return summary.where((F.col("layer") == BATCH_LAYER) & (F.col("bad_rows") > 0)).agg(
        F.count(F.lit(1)).alias("failing_batch_checks"))


def quality_pass_rates(summary: DataFrame) -> DataFrame:
    """Each check with a pass rate; volume rows hold a good count, so their rate is direct."""
    ratio = F.try_divide(F.col("bad_rows").cast("double"), F.col("total_rows").cast("double"))
    rate = F.when(F.col("total_rows") == 0, F.lit(None).cast("double")) \
        .when(F.col("check_type") == "volume", ratio).otherwise(F.lit(1.0) - ratio)
    return summary.select(*CHECK_COLUMNS, rate.alias("pass_rate"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (tbl, row_count) row per named table, all in one job."""
    return _union([row_count(df, "row_count").select(F.lit(name).alias("tbl"), "row_count")
                   for name, df in tables.items()])


def partition_offset_profile(raw: DataFrame) -> DataFrame:
    return raw.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"))


def duplicate_offset_check(raw: DataFrame) -> DataFrame:
    """Log positions stored more than once, and the extra rows they add."""
    per_pos = raw.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    return per_pos.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_offset_pairs"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"))


def key_uniqueness_check(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows beyond the number of distinct non-NULL keys, per table."""
    rows = []
    for name, (df, key) in tables.items():
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_keys"))
                    .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
                            "distinct_keys", (F.col("row_count") - F.col("distinct_keys")).alias("extra_rows")))
    return _union(rows)


def layer_reconciliation(raw: DataFrame, clean: DataFrame, rejects: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Raw rows must equal clean + rejected + duplicate rows."""
    counts = counts_row(bronze_rows=raw, clean_rows=clean, reject_rows=rejects, duplicate_rows=duplicates)
    return counts.withColumn(
        "balanced", F.col("bronze_rows") == F.col("clean_rows") + F.col("reject_rows") + F.col("duplicate_rows"))


def ingest_reconciliation(source_lines: DataFrame, landed: DataFrame) -> DataFrame:
    counts = counts_row(source_lines=source_lines, landed_records=landed)
    return counts.withColumn("matches", F.col("source_lines") == F.col("landed_records"))


def late_event_audit(clean: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Where late events went: rows per output and days from event day to ingest day."""
    c = clean.select(F.lit("clean").alias("output"),
                     F.datediff(F.to_date("ingested_at"), F.to_date("event_ts")).alias("days_late"))
    d = duplicates.select(F.lit("duplicate").alias("output"),
                          F.datediff(F.to_date("ingest_date"), F.to_date("event_ts")).alias("days_late"))
    return c.unionByName(d).groupBy("output", "days_late").agg(F.count(F.lit(1)).alias("event_count"))


def revenue_reconciliation(daily: DataFrame, performance: DataFrame) -> DataFrame:
    """Order-level against line-level net revenue, and the gap."""
    zero = F.lit(0).cast("decimal(38,2)")
    amounts = (daily.select(F.col("net_revenue").cast("decimal(38,2)").alias("_h"),
                            F.lit(None).cast("decimal(38,2)").alias("_l"))
               .unionByName(performance.select(F.lit(None).cast("decimal(38,2)").alias("_h"),
                                               F.col("revenue").cast("decimal(38,2)").alias("_l"))))
    totals = amounts.agg(F.coalesce(F.sum("_h").cast("decimal(38,2)"), zero).alias("header_net_revenue"),
                         F.coalesce(F.sum("_l").cast("decimal(38,2)"), zero).alias("line_net_revenue"))
    return totals.select(
        "header_net_revenue", "line_net_revenue",
        (F.col("header_net_revenue") - F.col("line_net_revenue")).cast("decimal(38,2)").alias("gap"))


def country_code_audit(customers_raw: DataFrame, stores_raw: DataFrame, normalize) -> DataFrame:
    """Each raw country text with its normalized code and the rows that carry it."""
    c = customers_raw.select(F.col("country_code").alias("raw_value"), F.lit(1).alias("_c"), F.lit(0).alias("_s"))
    s = stores_raw.select(F.col("country_code").alias("raw_value"), F.lit(0).alias("_c"), F.lit(1).alias("_s"))
    agg = c.unionByName(s).groupBy("raw_value").agg(
        F.sum("_c").cast("bigint").alias("customer_rows"), F.sum("_s").cast("bigint").alias("store_rows"))
    return agg.select("raw_value", normalize(F.col("raw_value")).alias("normalized_code"),
                      "customer_rows", "store_rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

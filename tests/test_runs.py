"""Run clock, strict payloads, spread writers and the kept quality history, on rows made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators import quality
from shelfline.plans.refresh import write_table
from shelfline.sources.tables import rebuild_partitioned
from shelfline.streaming import landing, spool


def raw_events(spark, payloads):
    now = dt.datetime(2026, 11, 2)
    rows = [("s", p, "t", 0, i, now, now, "2026-11-02") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.APP_EVENTS_RAW)


def test_landed_records_carry_the_given_time_and_its_utc_day(spark, tmp_path):
    """The session's zone is changed on purpose; the job pins UTC."""
    at = dt.datetime(2026, 11, 30, 23, 30, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(b"k", b"v", "t", 0, 1, at)], schemas.EVENT_LOG_RECORD).write.parquet(f"{tmp_path}/log")
    (tmp_path / "spool").mkdir()
    (tmp_path / "spool" / "a.json").write_text("{}\n")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        landing.land_records(landing.exported_records(spark, f"{tmp_path}/log"), f"{tmp_path}/bronze", f"{tmp_path}/_landed", at)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spool.land_spool(spark, f"{tmp_path}/spool", f"{tmp_path}/lines", f"{tmp_path}/_lines")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = landing.read_bronze(spark, f"{tmp_path}/bronze").first()
    assert (row["ingest_date"], row["ingested_at"]) == ("2026-11-30", at.astimezone().replace(tzinfo=None))
    line = spark.read.parquet(f"{tmp_path}/lines").select(F.col("ingest_date").cast("string"), F.date_format("ingested_at", "yyyy-MM-dd")).first()
    assert line[0] == line[1]


def test_a_large_day_has_several_writers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="writers-"), "t")
    rows = spark.range(200_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("2026-11-02").alias("day"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        rebuild_partitioned(rows, path, "day", ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(f"{path}/day=2026-11-02") if f.endswith(".parquet")]) > 2
    assert spark.read.parquet(path).count() == 200_000


def test_quality_records_of_earlier_days_stay(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quality-"), "t")
    for day in ("2026-11-01", "2026-11-02", "2026-11-02"):
        write_table(spark.createDataFrame([("check", day)], "check_name string, run_date string"), path, "data_quality_summary")
    assert sorted(r["run_date"] for r in spark.read.parquet(path).select(F.col("run_date").cast("string")).collect()) == ["2026-11-01", "2026-11-02"]


def test_a_lookup_of_one_id_skips_row_groups(spark, tmp_path):
    """Ids are texts without order here, so only the Bloom filters can tell that a row group lacks one."""
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.lit("2026-11-02").alias("day"))
    rebuild_partitioned(rows, f"{tmp_path}/t", "day", ["event_id"])
    file = next(os.path.join(f"{tmp_path}/t/day=2026-11-02", f) for f in os.listdir(f"{tmp_path}/t/day=2026-11-02") if f.endswith(".parquet"))
    groups = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    block = groups.readFooter(conf, path).getBlocks().get(0)
    assert block.getColumns().get(0).getBloomFilterOffset() > 0
    assert os.path.getsize(file) < 20_000 * 80


def test_each_table_is_read_once_for_all_relations(spark):
    """Made-up keys: repeated parents, repeated children, and keys that are NULL or match nothing."""
    def keys(text, *rows):
        return spark.createDataFrame(list(rows), text)
    tables = {"customers": keys("customer_id long", (1,), (1,)), "stores": keys("store_id int", (7,), (None,)), "products": keys("product_id long", (5,)),
              "orders": keys("order_id long, customer_id long, store_id int", (10, 1, 7), (10, 1, 7), (11, 2, None)),
              "order_items": keys("order_item_id long, product_id long", (1, 5), (2, 6), (3, None)),
              "payments": keys("payment_id long, order_id long", (1, 10), (2, 12)),
              "fulfillment_events": keys("fulfillment_event_id long, order_id long", (1, 11)),
              "inventory_snapshots": keys("inventory_snapshot_id long, product_id long, store_id int", (1, 5, 8), (2, 5, 8))}
    checks = quality.referential_checks(tables)
    assert [(r.bad_rows, r.total_rows) for r in checks.collect()] == [(1, 3), (1, 3), (2, 3), (1, 2), (0, 1), (0, 2), (2, 2)]
    assert checks._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") <= 2 * len(tables)  # the plan is printed twice

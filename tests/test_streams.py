"""Streamed cleaning and funnel against the batch jobs, over several batches and a restart, on events made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.layers import Layers
from shelfline.session import run_clock
from shelfline.streaming import cleaning, spool

START = dt.datetime(2026, 11, 1, 6)
TYPES = ["product_viewed", "cart_updated", "checkout_started", "order_confirmed"]


def made_up_day(day):
    """Events that repeat ids of their own day and of earlier days, come late, or are broken."""
    rows = []
    for i in range(60):
        event = {"event_id": f"e{(day * 25 + i) % 90}", "event_type": TYPES[i % 4], "order_id": 5, "channel": ["web", "mobile"][i % 2],
                 "event_timestamp": (START + dt.timedelta(days=day - i % 3)).isoformat() + "Z", "session_id": f"s{i % 7}" if i % 5 else None, "sequence": i}
        now = START + dt.timedelta(days=day, hours=i % 3)
        rows.append((None, "{" if i == 7 else json.dumps(event), "t", i % 2, day * 100 + i, now, now, now.strftime("%Y-%m-%d")))
    return rows


def test_streams_equal_batch_jobs_after_a_restart(spark, tmp_path):
    tables, funnel = cleaning.StreamEventTables(f"{tmp_path}/events"), cleaning.FunnelTables(f"{tmp_path}/funnel")
    for days in (range(3), range(3, 5), []):
        for day in days:
            spark.createDataFrame(made_up_day(day), schemas.APP_EVENTS_RAW).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw")
            cleaning.clean_event_stream(spark.readStream.schema(schemas.APP_EVENTS_RAW).parquet(f"{tmp_path}/raw"), tables,
                                        f"{tmp_path}/_clean", run_clock())
        cleaning.funnel_stream(cleaning.clean_event_source(spark, tables, 1), funnel, f"{tmp_path}/_funnel")
    raw = spark.createDataFrame([row for day in range(5) for row in made_up_day(day)], schemas.APP_EVENTS_RAW)
    lay = Layers(spark, "unused", run_clock(), raw_events=raw)
    for streamed, batch in ((tables.read_clean(spark), lay.clean_events), (tables.read_duplicates(spark), lay.event_duplicates),
                            (tables.read_rejects(spark), lay.event_rejects), (funnel.read_funnel(spark), lay.digital_funnel_daily)):
        assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.select(*streamed.columns).collect()), key=repr)
    assert tables.read_clean(spark).count() == tables.read_clean(spark).select("event_id").distinct().count() == 90


def test_cleaning_reads_each_raw_event_once(spark, tmp_path):
    """The events and their new ids come from one reading, though both need the validated rows."""
    spark.createDataFrame(made_up_day(0), schemas.APP_EVENTS_RAW).coalesce(1).write.parquet(f"{tmp_path}/raw")
    query = cleaning.clean_event_stream(spark.readStream.schema(schemas.APP_EVENTS_RAW).parquet(f"{tmp_path}/raw"),
                                        cleaning.StreamEventTables(f"{tmp_path}/events"), f"{tmp_path}/_clean", run_clock())
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(made_up_day(0))


def test_a_funnel_batch_holds_only_new_steps(spark, tmp_path):
    """The second batch repeats the first one's sessions and adds one."""
    def clean(*sessions):
        rows = [(f"{s}-{e}", e, START, None, s, None, None, None, "web", None, 0, 0, START, "2026-11-01") for s in sessions for e in TYPES[:2]]
        spark.createDataFrame(rows, schemas.APP_EVENTS).withColumn("_batch", F.lit(0).cast("long")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events/app_events")
    tables, funnel = cleaning.StreamEventTables(f"{tmp_path}/events"), cleaning.FunnelTables(f"{tmp_path}/funnel")
    for sessions in (("a", "b", None), ("a", "b", "c")):
        clean(*sessions)
        cleaning.funnel_stream(cleaning.clean_event_source(spark, tables), funnel, f"{tmp_path}/_funnel")
    changes = spark.read.schema(cleaning.FUNNEL_CHANGES).parquet(funnel.changes).orderBy("_batch").collect()
    assert [(r.sessions_viewed, r.sessions_cart, r.sessions_checkout) for r in changes] == [(2, 2, 0), (1, 1, 0)]
    assert [(r.sessions_viewed, r.sessions_cart) for r in funnel.read_funnel(spark).collect()] == [(3, 3)]


def test_spool_files_are_published_once_when_complete(spark, tmp_path):
    """One file is renamed when complete and one comes late; lines keep their numbers, empty ones too."""
    folder, topic = tmp_path / "spool", f"{tmp_path}/topic"
    folder.mkdir()

    def published():
        spool.publish_spool(spark, str(folder), topic, f"{tmp_path}/_publish")
        return sorted(tuple(r) for r in spark.read.schema(schemas.SPOOL_RECORDS).parquet(topic).select("source_file", "line_number", "record_value").collect())
    (folder / "a.log").write_bytes(b"one\n\nthree\r\n")
    (folder / "b.log.tmp").write_bytes(b"hal")
    first = [("a.log", 1, "one"), ("a.log", 2, ""), ("a.log", 3, "three\r")]
    assert published() == first
    (folder / "b.log.tmp").write_bytes(b"half\nwhole")
    (folder / "b.log.tmp").rename(folder / "b.log")
    (folder / "c.log").write_bytes(b"late\n")
    assert published() == published() == first + [("b.log", 1, "half"), ("b.log", 2, "whole"), ("c.log", 1, "late")]

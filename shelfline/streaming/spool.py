"""Spool-directory ingest: completed event files to keyed records.

Application servers roll event lines into files in a spool directory; a
file still being written carries a ``.tmp`` suffix and is renamed when
complete.  The file stream source remembers every file it has processed in
its checkpoint, so each completed file is ingested exactly once across
restarts, and a renamed ``.tmp`` file is picked up under its final name.

Each file is read whole (``wholetext``) so that line numbers are exact;
spool files are rolled at a bounded size, so one file is one moderate row
and a large backlog spreads over many tasks.  Lines are split and numbered
with built-in array functions and keyed by the session id found in their
text, so a session's events share a log partition downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline.functions import session_key, utc_day
from shelfline.session import apply_settings
from shelfline.streaming.runner import append_parquet, run_available

#: Suffix of spool files that are still being written.
IN_PROGRESS_SUFFIX = ".tmp"

#: How records are sent to the event log unless the caller says otherwise: safely, compressed and in batches.
PRODUCER_SETTINGS = {"kafka.acks": "all", "kafka.compression.type": "snappy", "kafka.linger.ms": "20"}

LINE_COLUMNS = ("source_file", "line_number", "record_key", "record_value")
LANDED_LINE_COLUMNS = ("source_file", "line_number", "kafka_key", "raw_payload", "ingested_at", "ingest_date")


def completed_spool_files(spark: SparkSession, spool_dir: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Stream of (source_file, content) for every completed file in the spool directory."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(spool_dir)
    name = F.col("_metadata.file_name")
    return files.where(~name.endswith(IN_PROGRESS_SUFFIX)).select(name.alias("source_file"),
                                                                  F.col("value").alias("content"))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file, empty lines included, numbered from 1.

    Every line ends with a line feed; the text after the last one (empty for
    a well-formed file) is a final line only when it is not empty.  A
    carriage return before the line feed stays part of the line.
    """
    content = F.col("content")
    parts = F.split(content, "\n", -1)
    lines = (F.when(content == "", F.array().cast("array<string>"))
             .when(content.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
             .otherwise(parts))
    numbered = files.select("source_file", F.posexplode(lines).alias("_pos", "record_value"))
    return numbered.select("source_file", (F.col("_pos") + 1).cast("bigint").alias("line_number"),
                           session_key(F.col("record_value")).alias("record_key"), "record_value")


def spool_records(spark: SparkSession, spool_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return split_lines(completed_spool_files(spark, spool_dir, max_files_per_trigger))


def publish_spool(spark: SparkSession, spool_dir: str, topic_path: str, checkpoint: str,
                  kafka_options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Publish every line of newly completed spool files under its session key.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) records go
    to the event log, with ``PRODUCER_SETTINGS`` where they say nothing else; otherwise ``topic_path`` is a Parquet folder acting as
    the topic, written through the exactly-once file sink.
    """
    apply_settings(spark)
    records = spool_records(spark, spool_dir, max_files_per_trigger)
    if kafka_options:
        out = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
        run_available(out.writeStream.format("kafka").options(**PRODUCER_SETTINGS | kafka_options), checkpoint)
    else:
        append_parquet(records, topic_path, checkpoint)


def landed_lines(records: DataFrame) -> DataFrame:
    """Keyed line records to Bronze rows: file and line stand for log partition and offset."""
    stamp = F.current_timestamp()
    return records.select("source_file", "line_number", F.col("record_key").alias("kafka_key"),
                          F.col("record_value").alias("raw_payload"), stamp.alias("ingested_at"),
                          utc_day(stamp).alias("ingest_date"))


def land_spool(spark: SparkSession, spool_dir: str, bronze_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Spool files straight into the raw event layer, each file once, partitioned by ingest day."""
    apply_settings(spark)
    append_parquet(landed_lines(spool_records(spark, spool_dir, max_files_per_trigger)), bronze_path, checkpoint,
                   partition_by=("ingest_date",))


def land_published(spark: SparkSession, topic_path: str, bronze_path: str, checkpoint: str) -> None:
    """Land records of a Parquet-folder topic into the raw event layer, each record once."""
    from shelfline.schemas import SPOOL_RECORDS
    apply_settings(spark)
    records = spark.readStream.schema(SPOOL_RECORDS).parquet(topic_path)
    append_parquet(landed_lines(records), bronze_path, checkpoint, partition_by=("ingest_date",))

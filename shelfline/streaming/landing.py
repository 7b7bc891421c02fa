"""Landing event-log records into the raw event layer.

Records are read from the earliest retained offset; the checkpoint stores
the offsets already landed, so a rerun (also after a stop mid-run) lands
only new records and no (partition, offset) is landed twice.  Key and
payload are decoded as UTF-8 and stored untouched, valid JSON or not, with
log lineage and the landing time.  Output is appended as Parquet,
partitioned by the UTC ingest day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.session import apply_settings
from shelfline.operators.events import bronze_envelope
from shelfline.streaming.runner import append_parquet


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The event topic as a stream, from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def exported_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of exported log records (key, value, topic, partition, offset, timestamp) as a stream."""
    reader = spark.readStream.schema(schemas.EVENT_LOG_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def land_records(records: DataFrame, bronze_path: str, checkpoint: str, ingested_at=None) -> None:
    """Append every new record to the raw event layer, stamped with ``ingested_at`` or else the micro-batch time; days are UTC days."""
    apply_settings(records.sparkSession)
    append_parquet(bronze_envelope(records, ingested_at), bronze_path, checkpoint, partition_by=("ingest_date",))


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed raw event table (only files committed by the sink are visible)."""
    return spark.read.schema(schemas.APP_EVENTS_RAW).parquet(bronze_path).select(*schemas.APP_EVENTS_RAW.names)

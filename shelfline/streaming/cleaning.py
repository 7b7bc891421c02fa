"""Streaming event cleaning and the live channel funnel.

Both jobs let Spark remember what they have seen, in a state store on disk
that is kept with the checkpoint: the ids of valid events, and the sessions
that reached each stage of the funnel.  The store has no time limit, so late
copies are never dropped and nothing is ever new twice.

* A cleaning batch holds its raw events and, beside them, the event ids that
  are new with it.  The first valid copy of a new id is clean; all other valid
  events are duplicates.  No batch reads the events of earlier ones.  Raw
  rows must arrive in ingest-time order, in batches that never split rows with
  equal ``ingested_at``, so that a copy in an earlier batch always wins, exactly
  as in the batch cleaning.
* A funnel batch holds only what is new: a session that reaches a stage of its
  day for the first time.  These changes are counted and added to the days'
  totals, late events included; no day is ever counted anew.

Every output is partitioned by the micro-batch id (``_batch``) and a batch
overwrites only its own partitions.  A batch that is repeated after a failure
finds the state as it was before it and replaces its partial output, so results
stay exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline import schemas
from shelfline.session import apply_settings, session_settings
from shelfline.operators import events, marts
from shelfline.sources.tables import read_table_or_empty
from shelfline.streaming.runner import STATE_PARTS, run_available, state_on_disk

BATCH = "_batch"


def _write_batch(df: DataFrame, path: str, by: tuple[str, ...] = (BATCH,)) -> None:
    """Replace this batch's partitions of ``path`` with ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


@dataclass(frozen=True)
class StreamEventTables:
    """Folders of the streamed clean, rejected and duplicate events under one root."""
    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/app_events"

    @property
    def rejects(self) -> str:
        return f"{self.root}/app_events_rejects"

    @property
    def duplicates(self) -> str:
        return f"{self.root}/app_events_duplicates"

    def _read(self, spark: SparkSession, path: str, schema) -> DataFrame:
        full = schemas.struct(*[(f.name, f.dataType) for f in schema.fields], (BATCH, schemas.L))
        return read_table_or_empty(spark, path, full)

    def read_clean(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        df = self._read(spark, self.clean, schemas.APP_EVENTS)
        return df if with_batch else df.select(*schemas.APP_EVENTS.names)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.rejects, schemas.APP_EVENTS_REJECTS).select(*schemas.APP_EVENTS_REJECTS.names)

    def read_duplicates(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.duplicates, schemas.APP_EVENTS_DUPLICATES).select(
            *schemas.APP_EVENTS_DUPLICATES.names)


def with_new_ids(tagged_stream: DataFrame) -> DataFrame:
    """The stream's events and, as rows with nothing else, each valid event id in the batch in which it first comes."""
    # Both sides need the same rows in full from one shuffle, so Spark validates once and reads that shuffle twice.
    tagged = events.once(tagged_stream.repartition("kafka_partition", "kafka_offset"))
    new = tagged.where("reject_reason is null").select("event_id").dropDuplicates(["event_id"]).withColumn("_new", F.lit(True))
    return tagged.withColumn("_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def clean_batch(batch: DataFrame, batch_id: int, tables: StreamEventTables) -> None:
    """File one micro-batch of events, given together with its new ids."""
    # Kept because each reading of a streamed batch would run its state store again.
    batch = batch.persist(StorageLevel.DISK_ONLY)
    try:
        batch.count()  # The steps below read the batch at the same time, and each would begin to work it out.
        tagged, new = batch.where("not _new").drop("_new"), batch.where("_new").select("event_id", F.lit(False).alias("_known"))
        rows = events.sort_out(tagged, lambda first: first.join(new, "event_id", "left").fillna(True, ["_known"]))
        rows = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).persist(StorageLevel.DISK_ONLY)
        try:
            for outcome, path, schema in ((events.REJECTED, tables.rejects, schemas.APP_EVENTS_REJECTS), (events.CLEAN, tables.clean, schemas.APP_EVENTS),
                                          (events.DUPLICATE, tables.duplicates, schemas.APP_EVENTS_DUPLICATES)):
                _write_batch(rows.where(F.col("outcome") == outcome).select(*schema.names, BATCH), path)
        finally:
            rows.unpersist()
    finally:
        batch.unpersist()


def clean_event_stream(raw_stream: DataFrame, tables: StreamEventTables, checkpoint: str, as_of=None,
                       available_now: bool = True, parts: int = STATE_PARTS):
    """Run the streaming cleaning; with ``available_now`` it drains the input and stops.

    A large log wants more ``parts`` of state: about one for each 20 million ids.
    """
    spark = raw_stream.sparkSession
    apply_settings(spark)

    def file_batch(batch: DataFrame, number: int) -> None:
        # Streams turn this off for their state, which the steps after it no longer touch.
        with session_settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            clean_batch(batch, number, tables)

    with session_settings(spark, state_on_disk(parts)):
        return run_available(with_new_ids(events.validate_events(raw_stream, as_of)).writeStream.foreachBatch(file_batch), checkpoint, available_now)


def clean_event_source(spark: SparkSession, tables: StreamEventTables,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The streamed clean events as a stream (the input of the live funnel)."""
    full = schemas.struct(*[(f.name, f.dataType) for f in schemas.APP_EVENTS.fields], (BATCH, schemas.L))
    reader = spark.readStream.schema(full)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables.clean).select(*schemas.APP_EVENTS.names)


@dataclass(frozen=True)
class FunnelTables:
    """Folders of the live funnel: each batch's changes by day, and the funnel itself."""
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/funnel_changes"

    @property
    def funnel(self) -> str:
        return f"{self.root}/digital_funnel_daily"

    def read_funnel(self, spark: SparkSession) -> DataFrame:
        return read_table_or_empty(spark, self.funnel, schemas.DIGITAL_FUNNEL_DAILY).select(
            *schemas.DIGITAL_FUNNEL_DAILY.names)


#: One row per channel and day that a batch touched: how many sessions reached each stage with it.
FUNNEL_CHANGES = schemas.struct(("channel", schemas.S), *[(stage, schemas.L) for stage, _ in marts.FUNNEL_STAGES],
                                ("event_date", schemas.S), (BATCH, schemas.L))


def new_in_funnel(clean_stream: DataFrame) -> DataFrame:
    """Each session's first event at each stage of a channel and day, and each channel and day once without a stage."""
    stage = F.create_map(*[F.lit(text) for name, event_type in marts.FUNNEL_STAGES for text in (event_type, name)])[F.col("event_type")]
    reached = F.struct(F.when(F.col("session_id").isNotNull(), stage).alias("stage"), "session_id")
    none = F.struct(F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("session_id"))
    steps = clean_stream.select("channel", "event_date", F.explode(F.array(none, F.when(reached.stage.isNotNull(), reached))).alias("_step"))
    return (steps.where("_step is not null").select("channel", "event_date", "_step.*")
            .dropDuplicates(["channel", "event_date", "stage", "session_id"]))


def funnel_batch(new: DataFrame, batch_id: int, tables: FunnelTables) -> None:
    """Store what one batch adds and bring the totals of its days up to date."""
    spark = new.sparkSession
    stages = [stage for stage, _ in marts.FUNNEL_STAGES]
    counts = new.groupBy("channel", "event_date").agg(*[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in stages])
    _write_batch(counts.withColumn(BATCH, F.lit(batch_id).cast("bigint")), tables.changes, ("event_date", BATCH))
    stored = read_table_or_empty(spark, tables.changes, FUNNEL_CHANGES).where(F.col(BATCH) <= batch_id)
    # At most the days of the batch's own events, a bounded list.
    touched = [r.event_date for r in stored.where(F.col(BATCH) == batch_id).select("event_date").distinct().collect()]
    if touched:
        totals = stored.where(F.col("event_date").isin(touched)).groupBy("channel", "event_date").agg(*[F.sum(s).alias(s) for s in stages])
        _write_batch(marts.funnel_from_counts(totals), tables.funnel, ("event_date",))


def funnel_stream(clean_stream: DataFrame, tables: FunnelTables, checkpoint: str, available_now: bool = True, parts: int = STATE_PARTS):
    """Keep the daily channel funnel current from a stream of clean events."""
    spark = clean_stream.sparkSession
    apply_settings(spark)
    with session_settings(spark, state_on_disk(parts)):
        return run_available(new_in_funnel(clean_stream).writeStream.foreachBatch(lambda batch, number: funnel_batch(batch, number, tables)),
                             checkpoint, available_now)

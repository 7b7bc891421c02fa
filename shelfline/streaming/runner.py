"""Starting a streaming write and waiting for it to drain what is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

#: Parts of a stream's state, each a store of its own that every batch opens; a stream keeps the number it began with.
STATE_PARTS = 8


def state_on_disk(parts: int = STATE_PARTS) -> dict[str, object]:
    """Settings that keep a stream's state on the executors' disks, and its changes in the checkpoint."""
    return {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true", "spark.sql.shuffle.partitions": parts}


def run_available(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a configured ``DataStreamWriter`` with a checkpoint.

    With ``available_now`` the query processes every input present at start
    (in as many micro-batches as the source's rate limits ask for) and stops;
    the call returns when it has stopped.  Otherwise the query keeps running
    and is returned to the caller.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def append_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                   available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint, available_now)

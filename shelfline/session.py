"""Session setup and the shared work area.

All jobs run with a UTC session clock so that day keys (``yyyy-MM-dd``) are
the same wherever the cluster runs.  Adaptive execution stays on: it
coalesces small shuffle partitions and splits skewed join partitions at run
time, which matters because a few keys (a monitor session, the busiest
store, a guest account) carry a large share of the rows.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Environment variable that fixes the clock of all runs, to repeat a past one.
CLOCK_VARIABLE = "SHELFLINE_AS_OF"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Tables have a folder per day: a few tasks list them all, not one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.parquet.compression.codec": "snappy",
}


def run_clock(as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """The clock of one run: as given, else as ``SHELFLINE_AS_OF`` says, else the current time."""
    as_of = as_of or os.environ.get(CLOCK_VARIABLE) or _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=_dt.timezone.utc)


def build_session(master: str | None = None, app_name: str = "shelfline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the pipeline."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the settings every transform relies on (UTC above all)."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Run a block under other session settings and put the old ones back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir``).  Only when the
    setting is absent in a local session is a private folder created and
    registered, so lineage cutting and job state still work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="shelfline-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint area for one run.

    Jobs that materialize tables (landing, full refresh, catalog) write there,
    so a rerun never collides with another run's files.
    """
    return f"{checkpoint_root(spark)}/shelfline/{name}-{uuid.uuid4().hex[:12]}"

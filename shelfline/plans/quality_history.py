"""The stored data-quality history: one dated set of checks per run.

Each run replaces only its own ``run_date`` partition, so reruns of a day
are idempotent and earlier days stay as recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.layers import Layers
from shelfline.operators import quality
from shelfline.sources.tables import overwrite_partitions, read_table


def record_quality(layers: Layers, path: str) -> None:
    """Compute the run's checks and store them under the run's day."""
    overwrite_partitions(layers.data_quality_summary, path, "run_date")


def read_quality_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DATA_QUALITY_SUMMARY)


def failing_batch_checks_over_runs(spark: SparkSession, folder: str, path: str, run_clocks) -> DataFrame:
    """Record the checks once per run clock, then count failing batch checks over all stored runs."""
    for as_of in run_clocks:
        record_quality(Layers(spark, folder, as_of), path)
    return quality.failing_batch_checks(read_quality_history(spark, path))

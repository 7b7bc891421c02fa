"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Each ``node`` of ``edges`` (``a``, ``b``) with ``label``, the smallest node it is connected to.

    Every round gives a node the smallest label around it and then that
    label's own label, so paths shrink by half or more.  Rounds are written
    below ``folder``, which cuts their lineage and survives lost executors.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    now = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    step = 0
    while True:
        now.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        if step and labels.filter("changed").isEmpty():
            return labels.select("node", "label")
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        hooked = labels.select("node", F.col("label").alias("old")).join(near, "node").select(
            "node", "old", F.least("old", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        now = hooked.join(above, "label", "left").select("node", F.least("label", "above").alias("label"), "old")
        now = now.select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
        step += 1

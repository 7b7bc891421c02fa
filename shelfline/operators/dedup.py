"""Version selection and deduplication.

Two different rules live here:

* ``latest_by_key`` keeps the newest version of each key (tables).  It is a
  ``row_number() == 1`` filter, which Spark plans with a partial
  ``WindowGroupLimit`` before the shuffle: every map task forwards at most one
  row per key, so a key holding a third of the rows costs no more than any
  other.
* ``first_arrivals`` keeps the earliest-ingested copy of each event in the
  same way, and ``later_arrivals`` returns every other copy.  Those are ranks
  above one, which the window limit cannot cut, so they are found by
  aggregations that combine on the map side: identical copies collapse into
  one version row with a count, ids that occur once are left out, and copies
  are re-expanded from their counts by ``replicate_rows``, which spreads a
  large count over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: str = "updated_at",
                  tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (NULL counts as oldest).

    Ties on ``order_by`` are broken on ``tie_break`` (by default every other
    column, descending, NULLs last), so the winner does not depend on how the
    input happens to be partitioned.
    """
    keys = list(keys)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != order_by]
    ordering = [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count <= 0 vanish).

    Counts are first cut into chunks of at most ``chunk`` copies and the
    chunks are spread over the cluster, so one row standing for billions of
    copies becomes many moderate tasks rather than a single huge array.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    # Large counts fan out to several chunks; spread them before expanding.
    spread = sized.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    out = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return out.drop("_chunk", "_size", "_copy", count_col)


def first_arrivals(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The row of each ``key`` that is first by ``order``, further ties broken on all columns."""
    window = Window.partitionBy(key).orderBy(*order, *[c for c in rows.columns if c != key])
    return rows.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def later_arrivals(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Every row that ``first_arrivals`` leaves out, one for each stored copy."""
    others = [c for c in rows.columns if c != key]
    rank = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *others)
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = (versions.groupBy(key).agg(F.min(rank).alias("_first"), F.sum("_copies").alias("_rows"))
                .where("_rows > 1").drop("_rows"))
    left = F.col("_copies") - F.when(rank == F.col("_first"), 1).otherwise(0)
    # Merged, as a broadcast would gather the rows of every batch on the driver.
    return replicate_rows(versions.join(repeated.hint("merge"), key).select(*rows.columns, left.alias("_left")), "_left")

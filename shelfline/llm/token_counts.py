"""Token totals by source, language and tokenizer, kept up by signed changes.

A batch of changes adds what documents bring in and takes off what they no
longer bring: an insert counts +, a delete -, a revised document both.  Each
batch is summed and stored as one small file under its own name, and totals
are the sum over batches, so no stored total is ever rewritten.  A batch that
is committed again, after a failure or by a second run, changes nothing: of
several attempts at one name a single one counts.

Each row of a batch counts, repeated ones too.  NULL texts hold no tokens;
NULL sources and languages are groups of their own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfline.llm.tokens import parts, word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, source, lang``, the ``tokenizer``'s name, ``tokens``, and ``text_key``, equal for equal texts."""
    name = os.path.splitext(os.path.basename(tokenizer_path))[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in parts(batches):
            bounds = tokenizer.encode(batch.column("text"))[1]
            kept = [batch.column(c) for c in ("doc_id", "source", "lang", "text_key")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(bounds), pa.int64())],
                                             ["doc_id", "source", "lang", "text_key", "tokens"])
    slim = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    return slim.mapInArrow(count, "doc_id long, source string, lang string, text_key string, tokens long").withColumn("tokenizer", F.lit(name))


def changes(before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """Signed changes from counted documents: ``after`` alone inserts, ``before`` alone deletes, both revise."""
    parts = [counted.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
             for sign, counted in ((-1, before), (1, after)) if counted is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])


def repeated_copies(counted: DataFrame) -> DataFrame:
    """Changes that take off every copy of a text but the one with the lowest ``doc_id``."""
    held = counted.groupBy("text_key", *GROUP, "tokens").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("text_key", "tokenizer").orderBy(F.col("first").asc_nulls_last(), "source", "lang")
    extra = F.col("n") - F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    return held.withColumn("extra", extra).filter("extra > 0").select(
        *GROUP, (-F.col("extra")).alias("documents"), (-F.col("extra") * F.col("tokens")).alias("tokens"))


def with_distinct(totals: DataFrame, copies: DataFrame) -> DataFrame:
    """``totals`` with ``distinct_documents`` and ``distinct_tokens``: what is left after the changes in ``copies``."""
    figures = ["documents", "tokens"]
    both = totals.select(*GROUP, *figures, *[F.col(c).alias(f"distinct_{c}") for c in figures]).unionAll(
        copies.select(*GROUP, *[F.lit(0).cast("long").alias(c) for c in figures], *[F.col(c).alias(f"distinct_{c}") for c in figures]))
    return both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in both.columns[len(GROUP):]])


class TokenLedger:
    """The batches stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _stored(self) -> DataFrame:
        """The batches' rows, of one attempt each."""
        self.spark.createDataFrame([], LEDGER).write.mode("append").parquet(self.folder)  # so that a new ledger can be read
        rows = self.spark.read.schema(LEDGER).parquet(self.folder)
        valid = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return rows.join(valid, ["batch", "attempt"], "left_semi")

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of changes; False if it was there already."""
        if not self._stored().filter(F.col("batch") == batch).isEmpty():
            return False
        sums = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        named = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
        named.coalesce(1).write.mode("append").parquet(self.folder)  # one file: it appears whole or not at all
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer; groups with no document left are gone."""
        sums = self._stored().groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 or tokens != 0")

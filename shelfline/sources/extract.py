"""Full extracts of operational tables into raw delimited folders.

Each requested table is read in full through a table reader (by default a
JDBC connection) and written to ``<root>/<name>/full`` in the delimited raw
layout.  A table that cannot be read or written is reported as failed and
the remaining tables are still extracted, so one broken source does not
stop the nightly import.

For large tables the JDBC reader splits the scan on a numeric column into
``num_partitions`` range queries, so the extract runs as many parallel
tasks instead of one connection streaming the whole table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, types as T

from shelfline.sources.delimited import write_delimited

TableReader = Callable[[str], DataFrame]

EXTRACT_RESULT = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), True),
])

log = logging.getLogger(__name__)


def jdbc_reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                split_columns: Mapping[str, tuple[str, int, int, int]] | None = None) -> TableReader:
    """A reader of whole tables over JDBC.

    ``split_columns`` maps a table to ``(column, lower, upper, num_partitions)``
    for a parallel range-split scan; other tables are read by one query.
    """
    props = dict(properties or {})
    splits = dict(split_columns or {})

    def read(name: str) -> DataFrame:
        if name in splits:
            column, lower, upper, parts = splits[name]
            return spark.read.jdbc(url, name, column=column, lowerBound=lower, upperBound=upper,
                                   numPartitions=parts, properties=props)
        return spark.read.jdbc(url, name, properties=props)

    return read


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/full"


def full_extract(spark: SparkSession, read_table: TableReader, names: Iterable[str], root: str) -> DataFrame:
    """Extract each table in full; one result row per requested name.

    ``rows_written`` is counted from the written folder itself, so an 'ok'
    row certifies what landed, not what was meant to land.
    """
    results = []
    for name in names:
        path = extract_path(root, name)
        try:
            write_delimited(read_table(name), path)
            written = spark.read.text(path, lineSep="\n").count()  # texts may hold carriage returns
            results.append((name, "ok", written))
        except Exception:  # the failure is the reported outcome; the next table still runs
            log.exception("extract of %s failed", name)
            results.append((name, "failed", None))
    return spark.createDataFrame(results, EXTRACT_RESULT)

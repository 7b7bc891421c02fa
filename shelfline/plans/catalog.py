"""Expose the written layer folders as catalog tables.

Three databases (``<prefix>_bronze``, ``<prefix>_silver``, ``<prefix>_gold``)
are created if absent, each located at its layer folder.  Every folder is
registered as an external table over its existing files; nothing is copied.
Partitioned folders are registered with their day column and their existing
partitions are recovered from the folder layout, so partitions written
before registration are visible (folders of a streaming file sink are read
through the sink's commit log instead, which lists only committed files).
Delimited text is registered as a table of its lines, ``<name>_lines``, and a
stored view on it that splits them as the library's own reader does, so that
empty text and NULL stay apart.  Registering again changes nothing: the
statements are ``IF NOT EXISTS`` and partition recovery only adds missing
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, types as T

from shelfline.sources.delimited import field_expressions

LAYER_COMMENTS = {
    "bronze": "Raw landed events and full relational extracts, stored as received",
    "silver": "Validated, deduplicated and conformed tables",
    "gold": "Marts and data-quality results for reporting",
}

CATALOG_RESULT = T.StructType([
    T.StructField("database", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("partition_column", T.StringType(), True),
    T.StructField("row_count", T.LongType(), False),
])


@dataclass(frozen=True)
class LayerTable:
    """One written folder: its layer, table name, schema, day partition and storage format."""
    layer: str
    name: str
    path: str
    schema: T.StructType
    partition_column: str | None = None
    delimited: bool = False


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def database_name(prefix: str, layer: str) -> str:
    return f"{prefix}_{layer}"


def create_layer_databases(spark: SparkSession, prefix: str, layer_roots: dict[str, str]) -> None:
    """Create each layer database if absent, with a comment and its folder as location."""
    for layer, root in layer_roots.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database_name(prefix, layer))} "
                  f"COMMENT {_literal(LAYER_COMMENTS[layer])} LOCATION {_literal(root)}")


def register_table(spark: SparkSession, prefix: str, table: LayerTable) -> str:
    """Register one folder as an external table, or a view of delimited text, if absent; make its partitions visible."""
    qualified = f"{_quote(database_name(prefix, table.layer))}.{_quote(table.name)}"
    if table.delimited:
        lines = f"{_quote(database_name(prefix, table.layer))}.{_quote(table.name + '_lines')}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lines} (value STRING) USING text OPTIONS (lineSep '\\n') LOCATION {_literal(table.path)}")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified} AS SELECT {', '.join(field_expressions(table.schema))} FROM {lines}")
        return qualified
    partitioned = f" PARTITIONED BY ({_quote(table.partition_column)})" if table.partition_column else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_columns(table.schema)}) USING parquet{partitioned} "
              f"LOCATION {_literal(table.path)}")
    if table.partition_column and _catalog_partitioned(spark, database_name(prefix, table.layer), table.name):
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def _catalog_partitioned(spark: SparkSession, database: str, name: str) -> bool:
    """Whether the catalog tracks the table's partitions.

    A folder written by a streaming file sink is read through the sink's
    commit log, which lists its committed files and partitions itself; Spark
    then registers it without catalog partitions, and there is nothing to
    recover.
    """
    return any(c.isPartition for c in spark.catalog.listColumns(f"{_quote(database)}.{_quote(name)}"))


def register_layer_catalog(spark: SparkSession, prefix: str, layer_roots: dict[str, str],
                           tables: Sequence[LayerTable]) -> DataFrame:
    """Create the layer databases, register every folder, and count each table through the catalog."""
    create_layer_databases(spark, prefix, layer_roots)
    counted = []
    for table in tables:
        qualified = register_table(spark, prefix, table)
        counted.append(spark.table(qualified).groupBy().count().selectExpr(
            f"{_literal(database_name(prefix, table.layer))} AS database", f"{_literal(table.name)} AS table_name",
            (f"{_literal(table.partition_column)}" if table.partition_column else "CAST(NULL AS STRING)")
            + " AS partition_column", "CAST(count AS BIGINT) AS row_count"))
    result = counted[0]
    for df in counted[1:]:
        result = result.unionByName(df)
    return result

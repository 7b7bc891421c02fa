"""Full extracts: each table's outcome is reported and a failing table does not stop the rest."""

from __future__ import annotations

import os
import tempfile

from shelfline import schemas
from shelfline.sources.delimited import read_delimited
from shelfline.sources.extract import extract_path, full_extract
from shelfline.sources.tables import read_input
from tests.conftest import data_dir

#: Source table -> given raw extract table; "returns" has no source and must fail.
SOURCES = {"customers": "raw_customers", "stores": "raw_stores", "orders": "raw_orders"}


def test_full_extract_reports_each_table_and_continues(spark):
    folder = data_dir("sf0.001")
    root = os.path.join(tempfile.mkdtemp(prefix="extract-"), "raw")

    def reader(name):
        return read_input(spark, folder, SOURCES[name])  # KeyError for an unknown table

    names = ["customers", "returns", "stores", "orders"]
    result = {r.table_name: (r.status, r.rows_written) for r in full_extract(spark, reader, names, root).collect()}
    assert result["returns"] == ("failed", None)
    for name, raw in SOURCES.items():
        expected = read_input(spark, folder, raw).count()
        assert result[name] == ("ok", expected)
        back = read_delimited(spark, extract_path(root, name), schemas.RAW_TABLES[name])
        assert back.exceptAll(read_input(spark, folder, raw)).count() == 0
        assert read_input(spark, folder, raw).exceptAll(back).count() == 0

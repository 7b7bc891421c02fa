"""Tables kept current from changed rows equal tables built in one go, on the test tables and on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline import queries, queries_sql, schemas
from shelfline.layers import Layers
from shelfline.plans import changes
from shelfline.plans.refresh import Warehouse
from shelfline.session import run_clock, work_root
from tests.conftest import assert_same_rows, data_dir, duck_views

#: ``payment_health`` adds up tied versions too and is compared by its counts.
TABLES = [name for name in changes.SCHEMAS if name not in (changes.WAITING, "payment_health")]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_counts_match_reference_sql(spark):
    rel = duck_views(data_dir("sf0.001")).sql(queries_sql.INCREMENTAL_BATCH_REFRESH)
    assert_same_rows(queries.incremental_batch_refresh(spark, data_dir("sf0.001")), rel.fetchall(), rel.columns)


def test_every_table_equals_the_full_build(spark):
    folder, warehouse = data_dir("sf0.001"), Warehouse(work_root(spark, "test-changes"))
    lay = Layers(spark, folder, run_clock())

    def raw(name):
        return lay.raw(f"raw_{name}")
    changes.refresh_day_by_day(spark, raw, warehouse, dt.date(2026, 11, 28))
    run = changes.ChangeRun(spark, warehouse, "")
    for name in TABLES:
        stored, whole = run.stored(name), lay.table(name)
        # Versions changed at the same instant are equally current, so only the others are compared.
        tied = changes.VERSIONED.get(name) or (("order_item_id", None) if name == "order_items" else None)
        if tied:
            key = tied[0]
            ties = raw(name).groupBy(key, "updated_at").agg(F.count("*").alias("n")).where("n > 1").select(key)
            stored, whole = (t.join(ties, key, "left_anti") for t in (stored, whole))
        assert same(stored.select(*whole.columns), whole), name


NOV = "2026-11-{:02d}T10:00:00"
EMPTY = {name: [] for name in schemas.RAW_TABLES}


def at(day):
    return dt.datetime.fromisoformat(NOV.format(day))


def order(order_id, day, status="completed"):
    return (order_id, 7, 1, status, at(day), 10, None, at(day))


def line(item_id, order_id, quantity, day):
    return (item_id, order_id, 5, quantity, 2, None, at(day))


def payment(payment_id, paid, day):
    return (payment_id, 1, "card", "paid", 10, at(paid) if paid else None, at(day))


def raw_rows(spark, **tables):
    def rows(name):
        from decimal import Decimal
        kinds = schemas.RAW_TABLES[name]
        return spark.createDataFrame([tuple(Decimal(v) if v is not None and k.dataType.typeName() == "decimal" else v
                                            for v, k in zip(r, kinds)) for r in (EMPTY | tables)[name]], kinds)
    return rows


STORES = [(1, "Main", "Cairo", "eg", None)]


@pytest.fixture
def warehouse(spark):
    return Warehouse(work_root(spark, "test-changes"))


def lines_of(run):
    return sorted((r.order_item_id, r.quantity, r.order_date) for r in run.stored("order_items").collect())


def test_a_line_waits_for_its_order(spark, warehouse):
    run = changes.ChangeRun(spark, warehouse, "")
    changes.refresh_changed(spark, "a", raw_rows(spark, stores=STORES, orders=[order(1, 1)], order_items=[line(10, 1, 1, 1), line(20, 2, 1, 1)]), warehouse)
    assert lines_of(run) == [(10, 1, "2026-11-01")]
    changes.refresh_changed(spark, "b", raw_rows(spark, stores=STORES, order_items=[line(20, 2, 3, 2)]), warehouse)
    assert lines_of(run) == [(10, 1, "2026-11-01")]
    # The order comes, and another row of the first one, on another day.
    changes.refresh_changed(spark, "c", raw_rows(spark, stores=STORES, orders=[order(2, 3), order(1, 4)]), warehouse)
    assert lines_of(run) == [(10, 1, "2026-11-01"), (10, 1, "2026-11-04"), (20, 3, "2026-11-03")]
    assert run.stored(changes.WAITING).isEmpty()


def test_a_moved_row_leaves_no_trace_on_its_old_day(spark, warehouse):
    run = changes.ChangeRun(spark, warehouse, "")
    changes.refresh_changed(spark, "a", raw_rows(spark, stores=STORES, payments=[payment(1, None, 1), payment(2, 2, 2)]), warehouse)
    changes.refresh_changed(spark, "b", raw_rows(spark, stores=STORES, payments=[payment(1, 2, 3)]), warehouse)
    assert [(r.day, r.row_count) for r in changes.rows_by_day(spark, warehouse).where("tbl = 'payments'").collect()] == [("2026-11-02", 2)]
    assert [(r.payment_date, r.payment_count) for r in run.stored("payment_health").collect()] == [("2026-11-02", 2)]
    # An older version that comes late does not replace the stored one.
    changes.refresh_changed(spark, "c", raw_rows(spark, stores=STORES, payments=[payment(1, None, 2)]), warehouse)
    assert {r.payment_date for r in run.stored("payments").collect()} == {"2026-11-02"}


@pytest.mark.parametrize("stop", ["stage_all", "put_in_place", "note"])
def test_a_stopped_run_is_finished_by_the_next(spark, warehouse, monkeypatch, stop):
    """The run breaks off before its first call, or after two, of one of its steps."""
    first = raw_rows(spark, stores=STORES, orders=[order(1, 1)], order_items=[line(10, 1, 1, 1)], payments=[payment(1, None, 1)])
    second = raw_rows(spark, stores=STORES, orders=[order(1, 1), order(2, 2)], order_items=[line(10, 1, 4, 2)], payments=[payment(1, 3, 3)])
    changes.refresh_changed(spark, "a", first, warehouse)
    real, calls = getattr(changes.ChangeRun, stop), []

    def breaks_off(self, *args):
        calls.append(args)
        if len(calls) > (stop == "put_in_place") * 2 + (stop == "note"):
            raise RuntimeError("stopped")
        return real(self, *args)
    with monkeypatch.context() as patch:
        patch.setattr(changes.ChangeRun, stop, breaks_off)
        with pytest.raises(RuntimeError):
            changes.refresh_changed(spark, "b", second, warehouse)
    changes.refresh_changed(spark, "b", second, warehouse)
    run = changes.ChangeRun(spark, warehouse, "")
    for _ in range(2):
        assert sorted((r.order_id, r.order_date) for r in run.stored("orders").collect()) == [(1, "2026-11-01"), (1, "2026-11-01"), (2, "2026-11-02")]
        assert lines_of(run) == [(10, 4, "2026-11-01"), (10, 4, "2026-11-01")]
        assert [r.payment_date for r in run.stored("payments").collect()] == ["2026-11-03"]
        assert sorted((r.order_date, r.order_count) for r in run.stored("daily_store_revenue").collect()) == [("2026-11-01", 2), ("2026-11-02", 1)]
        assert not changes.refresh_changed(spark, "b", second, warehouse)


def test_changed_stores_rename_all_days(spark, warehouse):
    changes.refresh_changed(spark, "a", raw_rows(spark, stores=STORES, orders=[order(1, 1), order(2, 2)]), warehouse)
    changes.refresh_changed(spark, "b", raw_rows(spark, stores=[(1, "New", "Cairo", "eg", None)], orders=[order(3, 2)]), warehouse)
    found = changes.ChangeRun(spark, warehouse, "").stored("daily_store_revenue")
    assert sorted((r.order_date, r.store_name, r.order_count) for r in found.collect()) == [("2026-11-01", "New", 1), ("2026-11-02", "New", 2)]

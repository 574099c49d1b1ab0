"""Loads stopped at every moment, backlogs with bad loads, and late deliveries; all lines are made up."""

from __future__ import annotations

import os

import pytest

from stagewright.plans import purchase_jobs
from stagewright.schemas import RAW_PURCHASE_COLUMNS
from stagewright.sources import loads, staging
from stagewright.sources.csv import write_csv
from stagewright.sources.tables import create_purchase_table, scan_table

RAW = ", ".join(f"{c} string" for c in RAW_PURCHASE_COLUMNS)
LINE = ("1", "A", "x", "2", "1/2/2021 3:04", "1.5", "7.0", "UK")
NOBODY = (*LINE[:6], "NaN", "UK")
MISFIT = (*LINE[:3], "12 pcs", *LINE[4:])


@pytest.fixture()
def table(spark, scratch):
    db = "l" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/wh'")
    create_purchase_table(spark, f"{db}.user_purchase")
    return f"{db}.user_purchase"


def delivery(spark, path, lines) -> str:
    write_csv(spark.createDataFrame(lines, RAW), path)
    return path


def stop_at(monkeypatch, step: str, after: bool) -> None:
    """Make the next call of a storage step die, before or after its work, as if the driver had been lost."""
    real = getattr(staging, step)

    def dying(*args):
        if after:
            real(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(staging, step, dying)
    monkeypatch.setattr(staging, "delete_own", lambda *_: None)


@pytest.mark.parametrize("step,after", [("write_text", False), ("write_text", True), ("rename_new", False), ("rename_new", True)])
def test_a_load_stopped_anywhere_and_retried_is_stored_once(spark, scratch, table, monkeypatch, step, after):
    raw = delivery(spark, f"{scratch}/raw", [LINE, LINE, NOBODY])
    purchase_jobs.user_purchase_load(spark, raw, table, "earlier")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, step, after)
        purchase_jobs.user_purchase_load(spark, raw, table, "stopped")
    spark.catalog.refreshTable(table)
    stored = (step, after) == ("rename_new", True)
    assert scan_table(spark, table).count() == (4 if stored else 2)
    retried = purchase_jobs.user_purchase_load(spark, raw, table, "stopped")
    assert retried.skipped == stored
    assert scan_table(spark, table).count() == 4
    assert sorted(r[:3] for r in loads.read_ledger(spark, table).collect()) == [("earlier", raw, 2), ("stopped", raw, 2)]


def test_a_load_stored_by_someone_else_meanwhile_is_not_stored_again(spark, scratch, table, monkeypatch):
    raw = delivery(spark, f"{scratch}/raw", [LINE])
    real, other = staging.write_text, []

    def overtaken(*args):
        if not other:
            other.append("running")
            other.append(purchase_jobs.user_purchase_load(spark, raw, table, "same"))
        real(*args)

    monkeypatch.setattr(staging, "write_text", overtaken)
    assert purchase_jobs.user_purchase_load(spark, raw, table, "same").skipped
    assert other[1].rows == 1 and scan_table(spark, table).count() == 1


def test_a_failing_load_leaves_nothing(spark, scratch, table):
    raw = delivery(spark, f"{scratch}/raw", [LINE] * 50 + [MISFIT])
    with pytest.raises(Exception, match="does not fit"):
        purchase_jobs.user_purchase_load(spark, raw, table, "bad")
    assert scan_table(spark, table).count() == 0 and loads.read_ledger(spark, table).count() == 0
    assert not [name for name in os.listdir(f"{scratch}/wh/user_purchase") if "load" in name]


def test_rows_are_checked_against_the_table(spark, table):
    columns = ["a string", "b string", "c string", "d long", "e timestamp_ntz", "f decimal(8,3)", "g int", "h string"]
    rows = spark.createDataFrame([("1", "A", None, 5, None, None, 7, "UK" + " " * 40)], ", ".join(columns))
    assert loads.store_load(rows, table).rows == 1
    stored = scan_table(spark, table).first()
    assert stored.quantity == 5 and stored.country == "UK" + " " * 18
    for bad in ("cast(99999999999 as long) as d", "repeat('x', 21) as h"):
        changed = rows.selectExpr(*[bad if c == bad[-1] else c for c in rows.columns])
        with pytest.raises(Exception, match="does not fit"):
            loads.store_load(changed, table)
    with pytest.raises(ValueError, match="8 columns"):
        loads.store_load(rows.drop("a"), table)
    assert scan_table(spark, table).count() == 1


def test_a_table_blind_to_inner_folders_is_refused(spark, scratch, table):
    flat = table.replace("user_purchase", "flat")
    spark.sql(f"CREATE TABLE {flat} (a int) USING parquet")
    with pytest.raises(loads.TableLayoutError):
        loads.store_load(spark.createDataFrame([(1,)], "a int"), flat)


def test_backlog_stores_every_sound_load_and_its_entry(spark, table):
    lines = [(1, "a.csv", *LINE)] * 30 + [(1, "b.csv", *LINE), (2, "a.csv", *LINE), (2, "a.csv", *MISFIT)]
    lines += [(3, "c.csv", *NOBODY), (4, "a/é*.csv", *LINE), (5, "d.csv", *MISFIT[:6], "NA", "UK"), (5, "e.csv", *LINE)]
    backlog = spark.createDataFrame(lines, f"load_id long, source string, {RAW}").repartition(4)
    results = {r.load_id: r for r in purchase_jobs.purchase_backlog_load(spark, backlog, table)}
    assert results["2"].misfit == "quantity" and {i for i, r in results.items() if r.misfit} == {"2"}
    expected = [("1", "a.csv", 30), ("1", "b.csv", 1), ("3", "c.csv", 0), ("4", "a/é*.csv", 1), ("5", "d.csv", 0), ("5", "e.csv", 1)]
    assert sorted(r[:3] for r in loads.read_ledger(spark, table).collect()) == expected
    assert scan_table(spark, table).count() == 33
    more = backlog.unionAll(spark.createDataFrame([(6, "f.csv", *LINE)], backlog.schema))
    again = {r.load_id: r for r in purchase_jobs.purchase_backlog_load(spark, more, table)}
    assert [i for i, r in again.items() if r.rows] == ["6"] and again["2"].misfit == "quantity" and again["1"].skipped
    assert scan_table(spark, table).count() == 34
    assert purchase_jobs.purchase_backlog_load(spark, backlog.limit(0), table) == []


def test_backlog_stopped_between_two_loads_goes_on_where_it_stopped(spark, table, monkeypatch):
    backlog = spark.createDataFrame([(i, "a.csv", *LINE) for i in range(4)], f"load_id long, source string, {RAW}")
    real, calls = staging.rename_new, []

    def dying(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        real(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(staging, "rename_new", dying)
        purchase_jobs.purchase_backlog_load(spark, backlog, table)
    spark.catalog.refreshTable(table)
    assert scan_table(spark, table).count() == loads.read_ledger(spark, table).count() == 2
    purchase_jobs.purchase_backlog_load(spark, backlog, table)
    assert scan_table(spark, table).count() == loads.read_ledger(spark, table).count() == 4


def test_late_delivery_is_split_into_skipped_set_aside_and_appended(spark, scratch, table, monkeypatch):
    unnamed = ("2", "B", None, "1", "1/2/2021 3:04", "2", "8", None)
    first = delivery(spark, f"{scratch}/first", [LINE, LINE, unnamed, NOBODY])
    new = ("3", *LINE[1:])
    late = [LINE, LINE, ("2", "B", "NA", "1", "1/2/2021 3:04", "2", "8", "NULL"), new, new, ("4", *NOBODY[1:]), MISFIT, MISFIT, (*LINE[:7], "uk")]
    later = delivery(spark, f"{scratch}/later", late)
    purchase_jobs.user_purchase_load(spark, first, table, "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, "rename_new", after=False)
        purchase_jobs.purchase_late_delivery_merge(spark, later, first, table, "late")
    spark.catalog.refreshTable(table)
    assert scan_table(spark, table).count() == 3 and loads.read_set_aside(spark, table, RAW.replace(" string", ":string")).count() == 0
    for _ in range(2):
        purchase_jobs.purchase_late_delivery_merge(spark, later, first, table, "late")
    assert sorted(r.invoice_number for r in scan_table(spark, table).collect()) == ["1", "1", "1", "2", "3", "3"]
    aside = loads.read_set_aside(spark, table, RAW.replace(" string", ":string"), "late")
    assert [tuple(r) for r in aside.collect()] == [MISFIT, MISFIT]


def test_loads_that_repeat_another_are_taken_out_together(spark, table, monkeypatch):
    swapped = ("1", None, "A", *LINE[3:])
    lines = [(2, LINE), (2, LINE), (2, swapped), (10, swapped), (10, LINE), (10, LINE), (9, LINE), (9, swapped), (9, swapped)]
    lines += [(11, LINE), (11, ("1", "A", None, *LINE[3:])), (11, LINE), (12, LINE), (12, LINE), (12, swapped), (12, NOBODY), (3, NOBODY), (4, NOBODY)]
    backlog = spark.createDataFrame([(i, f"{i}.csv", *line) for i, line in lines], f"load_id long, source string, {RAW}")
    purchase_jobs.purchase_backlog_load(spark, backlog, table)
    assert scan_table(spark, table).count() == 15
    real, calls = staging.rename_new, []

    def dying(*args):
        calls.append(args)
        if len(calls) == stop:
            raise KeyboardInterrupt
        real(*args)

    for stop, left in ((1, 15), (3, 12)):  # before the removal is noted, and between two loads
        calls.clear()
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(staging, "rename_new", dying)
            loads.take_out_repeated_loads(spark, table)
        spark.catalog.refreshTable(table)
        assert scan_table(spark, table).count() == left
    assert loads.take_out_repeated_loads(spark, table) == 0
    assert scan_table(spark, table).count() == 9
    assert sorted(map(tuple, loads.read_removals(spark, table).collect())) == [("10", "2"), ("12", "2")]
    assert sorted(r.load_id for r in loads.read_ledger(spark, table).collect()) == ["11", "2", "3", "4", "9"]
    assert loads.take_out_repeated_loads(spark, table) == 0

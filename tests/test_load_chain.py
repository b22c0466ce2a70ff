"""All load jobs on the real batches equal inserting every row serially.

The oracle walks the tables parent-first in Python, one row at a time in
seq order, keeping the accepted keys of each table for its children.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.serial import (
    PARENT_KEY,
    serial_employees,
    serial_load,
    serial_room_services,
)
from wardbook.plans.loads import LOAD_ORDER, Loader


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def serial_chain(folder, rules=True):
    decided, keys = {}, {}
    for table in LOAD_ORDER:
        rows = _rows(folder, table)
        if table == "employee":
            out = serial_employees(rows, rules)
            acc = {r["employee_id"] for r in rows if out.get(r["seq"]) == (None, None)}
        elif table == "room_service":
            out = serial_room_services(rows, keys["room"], 3 if rules else None)
            acc = set()
        else:
            out, accepted = serial_load(table, rows, keys, rules)
            acc = {r[PARENT_KEY[table]] for r in accepted} if table in PARENT_KEY else set()
        decided[table], keys[table] = out, acc
    return decided


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def chain(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    loader = Loader(spark, folder, str(tmp_path_factory.mktemp("load")))
    return loader, serial_chain(folder)


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_load_job_equals_serial_insertion(chain, table):
    loader, want = chain
    got = {r.seq: (r.rule, r.error_code)
           for r in loader.decisions(table).select("seq", "rule", "error_code").collect()}
    assert got == want[table]
    assert any(v != (None, None) for v in got.values()) or table == "room"


def test_load_without_business_rules(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    loader = Loader(spark, folder, str(tmp_path / "plain"), rules=False)
    want = serial_chain(folder, rules=False)
    for table in ("employee", "room_service", "equipment", "admission"):
        got = {r.seq: (r.rule, r.error_code)
               for r in loader.decisions(table).select("seq", "rule", "error_code").collect()}
        assert got == want[table], table
    supplied = {r["seq"]: r["insurance_payment"] for r in _rows(folder, "admission")}
    stored = loader.stored("admission").select("seq", "insurance_payment").collect()
    assert any(r.insurance_payment is not None for r in stored)
    assert all(r.insurance_payment == supplied[r.seq] for r in stored)


def test_append_run_equals_one_run(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from wardbook.sources.tables import read_batch

    folder = os.path.join(data_root, "sf0.01")
    first, second = tmp_path / "first", tmp_path / "second"
    for table in ("room", "room_service", "employee", "patient"):
        batch = read_batch(spark, folder, table)
        cut = batch.approxQuantile("seq", [0.5], 0.0)[0]
        if table == "room":
            cut = float("inf")
        batch.where(F.col("seq") <= cut).write.parquet(str(first / f"{table}.parquet"))
        batch.where(F.col("seq") > cut).write.parquet(str(second / f"{table}.parquet"))
    one = Loader(spark, folder, str(tmp_path / "one"))
    a = Loader(spark, str(first), str(tmp_path / "a"))
    for table in ("room_service", "employee", "patient"):
        a.run(table)
    b = Loader(spark, str(second), str(tmp_path / "b"), append_to=str(tmp_path / "a"))
    for table in ("room_service", "employee", "patient"):
        got = {r.seq: (r.rule, r.error_code) for r in
               a.decisions(table).unionByName(b.decisions(table))
               .select("seq", "rule", "error_code").collect()}
        want = {r.seq: (r.rule, r.error_code)
                for r in one.decisions(table).select("seq", "rule", "error_code").collect()}
        assert got == want, table
        assert b.stored(table).count() == one.stored(table).count()


def test_load_summary_adds_up(spark, data_root, tmp_path):
    from wardbook.plans.loads import load_summary

    folder = os.path.join(data_root, "odd")
    rows = {r.table_name: r for r in load_summary(spark, folder, out_dir=str(tmp_path)).collect()}
    assert set(rows) == set(LOAD_ORDER)
    for table, r in rows.items():
        assert r.rows_stored + r.rows_quarantined == r.distinct_rows, table
        assert r.rows_received >= r.distinct_rows
        assert r.rows_received == len(_rows(folder, table))

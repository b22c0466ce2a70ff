"""A second batch and renames on stored tables, and rows delivered again to a stream."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tests.serial import (
    parse_date,
    serial_employee_upserts,
    serial_employees,
    serial_load,
    serial_room_services,
)
from tests.test_snapshot_chain import add_months
from wardbook.plans import later_batches, payments
from wardbook.plans.loads import Loader
from wardbook.sources.tables import TABLES, read_batch
from wardbook.streaming import ingest

LATER = 10**15  # more than every seq


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _both(spark, folder, table):
    """Rows of a table in the first and the second batch."""
    mixed = spark.read.parquet(f"{folder}/next_batch.parquet").where(f"table_name = '{table}'")
    columns = TABLES[table].schema.names
    return _rows(read_batch(spark, folder, table).select(columns)), _rows(mixed.select(columns))


def test_append_load_equals_serial_insertion(spark, folder, tmp_path):
    got = later_batches.append_load(spark, folder, str(tmp_path)).collect()
    seqs = spark.read.parquet(f"{folder}/next_batch.parquet").select("seq").distinct().count()
    assert len(got) == len({r.seq for r in got}) == seqs
    rooms = {r.room_num for r in spark.read.parquet(f"{tmp_path}/first/room/stored").collect()}
    for table, simulate in (("employee", serial_employees),
                            ("room_service", lambda rows: serial_room_services(rows, rooms))):
        first, second = _both(spark, folder, table)
        want = simulate(first + second)
        own = {r["seq"] for r in second}
        rows = {r.seq: (r.rule, r.error_code) for r in got if r.table_name == table}
        assert rows == {s: d for s, d in want.items() if s in own}

    changed = {r.admission_num: r for r in spark.read.parquet(f"{tmp_path}/second/admission/changed").collect()}
    third = Loader(spark, folder, str(tmp_path / "third"), mixed=spark.read.parquet(
        f"{folder}/next_batch.parquet").limit(0), append_to=[f"{tmp_path}/first", f"{tmp_path}/second"])
    before = {r.admission_num: r for part in ("first", "second")
              for r in spark.read.parquet(f"{tmp_path}/{part}/admission/stored").collect()}
    after = third.stored("admission").collect()
    assert len(after) == len(before) and changed
    assert {r.admission_num: r.asDict() for r in after} == {
        n: changed.get(n, r).asDict() for n, r in before.items()}


def test_upsert_employees_equals_serial_updates(spark, folder, tmp_path):
    got = {r.employee_id: tuple(r)[1:]
           for r in later_batches.upsert_employees(spark, folder, str(tmp_path)).collect()}
    first, second = _both(spark, folder, "employee")
    stored, refused = serial_employee_upserts(first + second)
    columns = TABLES["employee"].column_names[1:]
    assert got == {i: (*(r[c] for c in columns), n) for i, (r, n) in stored.items()}
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {r.seq: (r.rule, r.error_code) for r in quarantine} == refused
    assert any(n > 1 for _, n in stored.values())


def test_upsert_equipment_equals_serial_updates(spark, folder, tmp_path):
    got = {r.serial_num: tuple(r)[1:]
           for r in later_batches.upsert_equipment(spark, folder, str(tmp_path)).collect()}
    types, rooms = ({r[0] for r in spark.read.parquet(f"{tmp_path}/load/{t}/stored").collect()}
                    for t in ("equipment_type", "room"))
    first, second = _both(spark, folder, "equipment")
    stored: dict = {}
    for r in {r["seq"]: r for r in first + second}.values():
        serial, kind, year, text, room = (r[c] or None if isinstance(r[c], str) else r[c]
                                          for c in TABLES["equipment"].column_names)
        day = parse_date(text)
        if (serial is None or year is None or len(serial.encode()) > 20 or (text and not day)
                or (kind == 2930 and year <= 2005) or (kind is not None and kind not in types)
                or (room is not None and room not in rooms)):
            continue
        stored[serial] = (kind, year, day, room, stored.get(serial, (0,))[-1] + 1)
    assert got == stored
    assert any(v[-1] > 1 for v in stored.values())


def test_renames_equal_serial_renames(spark, folder, tmp_path):
    got = {r.seq: (r.accepted, r.rule)
           for r in later_batches.rename_room_service(spark, folder, str(tmp_path)).collect()}
    offered: dict = {}
    for r in spark.read.parquet(f"{tmp_path}/load/room_service/stored").collect():
        offered.setdefault(r.room_num, []).append(r.service)
    before = sum(map(len, offered.values()))
    want = {}
    changes = _rows(spark.read.parquet(f"{folder}/room_service_update.parquet"))
    for r in sorted({r["seq"]: r for r in changes}.values(), key=lambda r: r["seq"]):
        names, old, new = offered.get(r["room_num"], []), r["service"] or None, r["new_service"]
        rule = ("not_found" if old not in names else "not_null" if not new
                else "type" if len(new.encode()) > 20
                else "primary_key" if new != old and new in names else None)
        if rule is None:
            names[names.index(old)] = new
        want[r["seq"]] = (rule is None, rule)
    assert got == want
    assert {rule for _, rule in want.values()} >= {None, "not_found", "primary_key"}
    renamed = spark.read.parquet(f"{tmp_path}/room_service").collect()
    assert len(renamed) == before
    assert {(r.room_num, r.service) for r in renamed} == {
        (room, name) for room, names in offered.items() for name in names}


def test_one_room_with_very_many_renames(spark):
    services = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "room_num long, service string")
    n = 100_000
    renames = spark.range(n).selectExpr(
        "id seq", "1L room_num", "if(id = 0, 'a', concat('s', id - 1)) service",
        "concat('s', id) new_service")
    got = later_batches.rename_services(services, renames)
    assert got.where("seq is not null and rule is null").count() == n
    assert {(r.room_num, r.service) for r in got.where("seq is null").collect()} == {
        (1, f"s{n - 1}"), (1, "b"), (2, "c")}


def test_admissions_after_append_equal_serial_changes(spark, folder, tmp_path):
    got = later_batches.admissions_after_append(spark, folder, str(tmp_path)).collect()

    def stored(run, table):
        return _rows(spark.read.parquet(f"{tmp_path}/{run}/{table}/stored"))

    columns = payments.ADMISSION_COLUMNS
    want = {r["admission_num"]: r for r in _rows(
        payments.build_admission_snapshot(spark, folder, str(tmp_path / "snapshot")))}
    want |= {r["admission_num"]: {c: r[c] for c in columns} for r in stored("second", "admission")}
    offering = {r["room_num"] for run in ("first", "second") for r in stored(run, "room_service")}
    changed = 0
    for stay in sorted(stored("second", "stay_in"), key=lambda r: r["seq"]):
        if stay["room_num"] in offering:
            row, changed = want[stay["admission_num"]], changed + 1
            total = row["total_payment"]
            row["future_visit"] = add_months(stay["start_date"], 3)
            row["insurance_payment"] = None if total is None else round(total * Decimal("0.7"), 4)
    assert changed and len(got) == len(want)
    assert {r.admission_num: r.asDict() for r in got} == want


def test_row_delivered_again_in_the_next_micro_batch_is_decided_once(spark, tmp_path):
    schema = TABLES["patient"].schema
    rows = [(1, "A", "B", None, None, 1), (2, "C", "D", None, None, 2), (3, "E", "F", None, None, 3)]
    sink = ingest.IngestSink(spark, "patient", str(tmp_path))
    sink(spark.createDataFrame(rows[:2], schema), 0)
    sink(spark.createDataFrame(rows[1:], schema), 1)
    assert sorted((r.seq, r.accepted) for r in sink.decisions().collect()) == [
        (1, True), (2, True), (3, True)]


def test_payment_delivered_again_in_the_next_micro_batch_counts_once(spark, tmp_path):
    admissions = spark.createDataFrame(
        [(1, None, None, Decimal(100), None, None, None)],
        "admission_num long, admission_date date, leave_date date, total_payment decimal(20,4), "
        "insurance_payment decimal(20,4), ssn long, future_visit date")
    change = spark.createDataFrame([(1, Decimal(200), 5)], TABLES["payment_update"].schema)
    landing = str(tmp_path / "landing")
    for _ in range(2):  # the same change in two files, one micro-batch each
        change.coalesce(1).write.mode("append").parquet(landing)
        got = ingest.stream_payment_updates(
            ingest.landing_stream(spark, landing, "payment_update"), admissions,
            str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert [tuple(r) for r in got] == [(1, Decimal(200), Decimal(70), 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_retried_rows_equal_serial_insertion(spark, data_root, name, tmp_path):
    folder = os.path.join(data_root, name)
    got = later_batches.retry_quarantine(spark, folder, str(tmp_path)).collect()

    def read(run, table, part):
        return spark.read.parquet(f"{tmp_path}/{run}/{table}/{part}").collect()

    keys = {t: {r[0] for run in ("first", "second", "third") for r in read(run, t, "stored")}
            for t in ("patient", "doctor", "room", "equipment_type", "employee")}
    keys["admission"] = {r.admission_num for run in ("first", "second", "third")
                         for r in read(run, "admission", "stored")}
    for table in ("employee", "admission", "room_service", "room_access", "equipment", "stay_in", "examine"):
        again = {r.seq: batch for batch, run in enumerate(("first", "second"), 1)
                 for r in read(run, table, "quarantine")
                 if r.rule in ("foreign_key", "unknown_supervisor")}
        stored = {r.seq for run in ("first", "second") for r in read(run, table, "stored")}
        first, second = _both(spark, folder, table)
        rows = [r for r in first + second if r["seq"] in stored]
        # Retried rows come after all stored ones.
        rows += [{**r, "seq": r["seq"] + LATER} for r in first + second if r["seq"] in again]
        serial = (serial_employees(rows) if table == "employee"
                  else serial_room_services(rows, keys["room"]) if table == "room_service"
                  else serial_load(table, rows, keys)[0])
        want = {(again[s - LATER], s - LATER): d for s, d in serial.items() if s >= LATER}
        mine = [r for r in got if r.table_name == table]
        assert {(r.batch, r.seq): (r.rule, r.error_code) for r in mine} == want
        assert len(mine) == len(want) and all(r.accepted == (r.rule is None) for r in mine)
        left = spark.read.parquet(f"{tmp_path}/quarantine/{table}").collect()
        before = sum(len(read(run, table, "quarantine")) for run in ("first", "second"))
        assert len(left) == before - sum(r.accepted for r in mine)
    if name == "sf0.01":
        assert {"employee", "admission", "stay_in"} <= {r.table_name for r in got if r.accepted}

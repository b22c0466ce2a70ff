"""Admission snapshot and upserts on the real batches equal serial application."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.serial import _distinct, parse_date, serial_room_services
from tests.test_load_chain import serial_chain
from wardbook.plans import payments

Q = Decimal("0.0001")


def add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    last = calendar.monthrange(y, m)[1]
    if d.day == calendar.monthrange(d.year, d.month)[1]:
        return dt.date(y, m, last)
    return dt.date(y, m, min(d.day, last))


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def serial_snapshot(folder):
    decided = serial_chain(folder)
    adm = {}
    for r in _distinct(_rows(folder, "admission")):
        if decided["admission"][r["seq"]] == (None, None):
            adm[r["admission_num"]] = {
                "admission_date": parse_date(r["admission_date"]),
                "leave_date": parse_date(r["leave_date"]), "total": r["total_payment"],
                "insurance": None, "ssn": r["ssn"], "future_visit": parse_date(r["future_visit"])}
    rooms = {r["room_num"] for r in _rows(folder, "room")
             if decided["room"].get(r["seq"]) == (None, None)}
    svc = serial_room_services(_rows(folder, "room_service"), rooms)
    service_rooms = {r["room_num"] for r in _rows(folder, "room_service")
                     if svc.get(r["seq"]) == (None, None)}
    for r in _distinct(_rows(folder, "stay_in")):
        if decided["stay_in"][r["seq"]] == (None, None) and r["room_num"] in service_rooms:
            a = adm[r["admission_num"]]
            a["future_visit"] = add_months(parse_date(r["start_date"]), 3)
            a["insurance"] = None if a["total"] is None else a["total"] * Decimal("0.7")
    for c in _distinct(_rows(folder, "payment_update")):
        a = adm.get(c["admission_num"])
        if a is None:
            continue
        a["insurance"] = None if a["total"] is None else a["total"] * Decimal("0.7")
        a["total"] = c["total_payment"]
    return adm


def _q(v):
    return None if v is None else Decimal(v).quantize(Q)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_snapshot_equals_serial(spark, data_root, name, tmp_path):
    folder = os.path.join(data_root, name)
    want = serial_snapshot(folder)
    got = payments.build_admission_snapshot(spark, folder, str(tmp_path / "snap")).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.admission_num]
        assert (r.future_visit, _q(r.total_payment), _q(r.insurance_payment), r.ssn) == (
            w["future_visit"], _q(w["total"]), _q(w["insurance"]), w["ssn"]), r.admission_num


@pytest.mark.parametrize("basis", ["old", "new"])
def test_upsert_equals_serial(spark, data_root, basis, tmp_path):
    folder = os.path.join(data_root, "odd")
    state = {}
    for r in _distinct(_rows(folder, "admission")):
        if r["admission_num"] is None:
            continue
        prev = state.get(r["admission_num"])
        if basis == "old":
            ins = None if prev is None or prev["total"] is None else prev["total"] * Decimal("0.7")
        else:
            ins = None if r["total_payment"] is None else r["total_payment"] * Decimal("0.7")
        state[r["admission_num"]] = {"total": r["total_payment"], "ins": ins,
                                     "versions": (prev["versions"] if prev else 0) + 1,
                                     "date": parse_date(r["admission_date"])}
    got = payments.upsert_admissions(spark, folder, basis, str(tmp_path / "up")).collect()
    assert len(got) == len(state)
    for r in got:
        w = state[r.admission_num]
        assert (_q(r.total_payment), _q(r.insurance_payment), r.versions, r.admission_date) == (
            _q(w["total"]), _q(w["ins"]), w["versions"], w["date"])

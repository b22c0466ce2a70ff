"""Payment changes, upserts and follow-up rules against serial application."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.serial import serial_payments
from wardbook.plans.followups import followup_dates, prior_doctor_names
from wardbook.plans.payments import apply_changes

ADM_SCHEMA = ("admission_num bigint, admission_date date, leave_date date, "
              "total_payment decimal(20,4), insurance_payment decimal(20,4), ssn bigint, "
              "future_visit date")
CHANGE_SCHEMA = "admission_num bigint, total_payment decimal(20,4), seq bigint"


def _apply(spark, totals, changes):
    adm = spark.createDataFrame([(a, None, None, t, None, 1, None) for a, t in totals.items()],
                                ADM_SCHEMA)
    ch = spark.createDataFrame([(c["admission_num"], c["total_payment"], c["seq"])
                                for c in changes], CHANGE_SCHEMA).distinct()
    updated, unknown = apply_changes(adm, ch)
    return ({r.admission_num: (r.total_payment, r.insurance_payment, r.changes)
             for r in updated.collect()}, unknown.count())


def test_two_changes_in_one_batch(spark):
    got, unknown = _apply(spark, {2: Decimal("100")}, [
        {"admission_num": 2, "total_payment": Decimal("200"), "seq": 1},
        {"admission_num": 2, "total_payment": Decimal("300"), "seq": 2},
        {"admission_num": 9, "total_payment": Decimal("1"), "seq": 3},
        {"admission_num": None, "total_payment": Decimal("1"), "seq": 4}])
    assert got[2] == (Decimal("300.0000"), Decimal("140.0000"), 2)
    assert unknown == 2  # an unknown number and a NULL one


def test_null_totals_and_untouched_admissions(spark):
    got, _ = _apply(spark, {1: None, 2: Decimal("50"), 3: Decimal("10")}, [
        {"admission_num": 1, "total_payment": Decimal("80"), "seq": 5},
        {"admission_num": 2, "total_payment": None, "seq": 6},
        {"admission_num": 2, "total_payment": Decimal("20"), "seq": 7}])
    assert got[1] == (Decimal("80.0000"), None, 1)
    assert got[2] == (Decimal("20.0000"), None, 2)
    assert got[3] == (Decimal("10.0000"), None, 0)


@pytest.mark.parametrize("seed", range(3))
def test_random_changes_match_serial(spark, seed):
    rnd = random.Random(seed)
    totals = {a: rnd.choice([None, Decimal(rnd.randint(1, 9999)) / 100]) for a in range(1, 15)}
    changes = [{"admission_num": rnd.choice(list(range(1, 18)) + [None]),
                "total_payment": rnd.choice([None, Decimal(rnd.randint(1, 99999)) / 100]),
                "seq": s} for s in rnd.sample(range(1, 1000), 50)]
    changes += rnd.sample(changes, 4)
    got, _ = _apply(spark, totals, changes)
    want = serial_payments(totals, changes)
    for a, (total, ins, n) in want.items():
        assert got[a][0] == (None if total is None else Decimal(total).quantize(Decimal("0.0001")))
        assert got[a][1] == (None if ins is None else Decimal(ins).quantize(Decimal("0.0001")))
        assert got[a][2] == n


def test_last_inserted_stay_decides_followup(spark):
    stays = spark.createDataFrame([
        (1, 11, dt.date(2018, 1, 1), 1), (1, 293, dt.date(2018, 1, 3), 2),
        (2, 11, dt.date(2018, 5, 1), 3), (2, 11, dt.date(2018, 2, 28), 4),  # later seq, earlier date
        (3, 500, dt.date(2018, 1, 1), 5), (9, 11, dt.date(2018, 1, 1), 6)],
        "admission_num bigint, room_num bigint, start_date date, seq bigint")
    services = spark.createDataFrame([(11, "Intensive Care Unit"), (293, "Ward Room"),
                                      (500, None)], "room_num bigint, service string")
    adm = spark.createDataFrame([(1,), (2,), (3,)], "admission_num bigint")
    any_service = {r.admission_num: r.future_visit
                   for r in followup_dates(stays, services, adm).collect()}
    assert any_service == {1: dt.date(2018, 4, 3), 2: dt.date(2018, 5, 31)}
    icu = {r.admission_num: r.future_visit
           for r in followup_dates(stays, services, adm, "Intensive Care Unit").collect()}
    assert icu == {1: dt.date(2018, 4, 1), 2: dt.date(2018, 5, 31)}


def test_prior_doctors_by_name_pair(spark):
    # Made-up doctors and admissions for the test.
    adm = spark.createDataFrame([(1, 100, 1), (2, 100, 2), (3, 100, 3), (4, 200, 4), (5, None, 5)],
                                "admission_num bigint, ssn bigint, seq bigint")
    exams = spark.createDataFrame([(7, 1), (8, 1), (9, 2), (7, 4), (99, 1)],
                                  "doctor_id bigint, admission_num bigint")
    doctors = spark.createDataFrame([(7, "Ana", "Ruiz"), (8, "Ana", "Ruiz"), (9, None, "Lee")],
                                    "doctor_id bigint, first_name string, last_name string")
    got = sorted(tuple(r) for r in prior_doctor_names(adm, adm, exams, doctors).collect())
    assert got == [(2, "Ana Ruiz"), (3, " Lee"), (3, "Ana Ruiz")]

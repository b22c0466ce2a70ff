"""Load jobs: the set-based decisions equal serial insertion in seq order."""

from __future__ import annotations

import random
import threading
from decimal import Decimal

import pytest

from tests.serial import serial_employees, serial_room_services
from wardbook.plans.loads import LOAD_ORDER, Loader, decide
from wardbook.sources.tables import TABLES


def _batch(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def _decisions(df):
    return {r.seq: (r.rule, r.error_code) for r in df.select("seq", "rule", "error_code").collect()}


def _emp(seq, eid, rank, sup, first="Ana", last="Ruiz", title="Nurse", salary="10.00"):
    # Made-up staff rows for the test.
    return (eid, first, last, None if salary is None else Decimal(salary), title, 1, rank, sup, seq)


EMPLOYEE_CASES = [
    _emp(1, 1, 2, None),            # general manager, no supervisor: accepted
    _emp(2, 2, 1, 1),               # division manager under a rank 2: accepted
    _emp(3, 3, 0, 2),               # regular under a rank 1: accepted
    _emp(4, 4, 0, None),            # rank 0 alone: -20056
    _emp(5, 5, 0, 1),               # rank 0 under rank 2: -20057
    _emp(6, 6, 1, 2),               # rank 1 under rank 1: -20058
    _emp(7, 7, 0, 8),               # supervisor arrives later: unknown
    _emp(8, 8, 1, 1),               # accepted
    _emp(9, 9, 0, 6),               # supervisor was refused: unknown (cascade)
    _emp(10, 2, 1, 1),              # key already accepted: primary_key
    _emp(11, 12, 1, 99),            # unknown supervisor
    _emp(12, 13, 0, 12),            # cascade from a refused manager
    _emp(13, 14, 0, None),          # -20056, then the key comes again
    _emp(14, 14, 0, 2),             # accepted: the first row of 14 failed
    _emp(15, 16, 3, 777),           # unknown supervisor for another rank
    _emp(16, 17, 3, 3),             # rank 3 may report to anyone
    _emp(17, 18, 0, 2, first="A" * 21),   # name over 20 bytes: type
    _emp(18, 19, 0, 2, title=""),   # empty job title: not_null
    _emp(19, 20, None, 1),          # NULL rank: not_null
    _emp(20, 21, 2, 21),            # supervises itself: not accepted earlier
    _emp(20, 21, 2, 21),            # re-delivery of the same row
]


def test_employee_rules_match_serial_insertion(spark):
    rows = _batch(spark, "employee", EMPLOYEE_CASES)
    got = _decisions(decide(rows, "employee"))
    cols = TABLES["employee"].schema.names
    want = serial_employees([dict(zip(cols, r)) for r in EMPLOYEE_CASES])
    assert got == want
    assert got[4] == ("supervisor_required", -20056)
    assert got[5] == ("supervisor_rank", -20057)
    assert got[6] == ("supervisor_rank", -20058)
    assert got[7] == ("unknown_supervisor", None)
    assert got[9] == ("unknown_supervisor", None)
    assert got[14] == (None, None)


@pytest.mark.parametrize("seed", range(4))
def test_employee_rules_random_batches(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(1, 400), 70):
        rows.append(_emp(seq, rnd.randint(1, 25), rnd.choice([0, 0, 0, 1, 1, 2, 3, None]),
                         rnd.choice([None, None] + list(range(1, 28)))))
    rows += rnd.sample(rows, 5)
    got = _decisions(decide(_batch(spark, "employee", rows), "employee"))
    cols = TABLES["employee"].schema.names
    assert got == serial_employees([dict(zip(cols, r)) for r in rows])


def test_employee_rules_with_existing_store(spark):
    cols = TABLES["employee"].schema.names
    first, second = EMPLOYEE_CASES[:9], EMPLOYEE_CASES[9:]
    d1 = decide(_batch(spark, "employee", first), "employee")
    stored = d1.where("accepted").select("employee_id", "seq", "emp_rank")
    got = _decisions(decide(_batch(spark, "employee", second), "employee", existing=stored))
    want = serial_employees([dict(zip(cols, r)) for r in EMPLOYEE_CASES])
    assert got == {s: want[s] for s in got}


def _svc(seq, room, service):
    return (room, service, seq)


SERVICE_CASES = [
    _svc(1, 10, "Ward Room"), _svc(2, 10, "Recovery"),
    _svc(3, 10, "Isolation"),          # third service: accepted
    _svc(4, 10, "Maternity"),          # fourth: -20000
    _svc(5, 10, "Ward Room"),          # pair already accepted: primary_key
    _svc(6, 10, "Maternity"),          # pair refused before, room full: -20000
    _svc(7, 99, "Ward Room"),          # unknown room: foreign_key
    _svc(8, 10, None),                 # not_null
    _svc(9, 11, ""),                   # empty counts as NULL: not_null
    _svc(10, 11, "S" * 21),            # over 20 bytes: type
    _svc(11, 11, "Intensive Care Unit"),
    _svc(12, 11, "intensive care unit"),  # different service (case matters)
    _svc(13, 11, "Intensive Care Unit "),  # different service (blank matters)
    _svc(14, 11, "ICU"),               # fourth: -20000
    _svc(11, 11, "Intensive Care Unit"),  # re-delivery
]


def test_room_service_limit_matches_serial_insertion(spark):
    rooms = spark.createDataFrame([(10, 0, 1), (11, 1, 2)], TABLES["room"].schema)
    got = _decisions(decide(_batch(spark, "room_service", SERVICE_CASES), "room_service",
                            parents={"room": rooms}))
    cols = TABLES["room_service"].schema.names
    want = serial_room_services([dict(zip(cols, r)) for r in SERVICE_CASES], {10, 11})
    assert got == want
    assert got[4] == ("room_service_limit", -20000)
    assert got[5] == ("primary_key", None)
    assert got[6] == ("room_service_limit", -20000)


@pytest.mark.parametrize("seed", range(3))
def test_room_service_limit_random(spark, seed):
    rnd = random.Random(seed)
    names = ["A", "B", "C", "D", "E", "a", "A ", None, ""]
    rows = [_svc(seq, rnd.choice([1, 2, 3, 4]), rnd.choice(names))
            for seq in rnd.sample(range(1, 500), 60)]
    rooms = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 1, 3)], TABLES["room"].schema)
    got = _decisions(decide(_batch(spark, "room_service", rows), "room_service",
                            parents={"room": rooms}))
    cols = TABLES["room_service"].schema.names
    assert got == serial_room_services([dict(zip(cols, r)) for r in rows], {1, 2, 3})


def test_primary_key_first_row_failing_lets_the_next_win(spark):
    # Made-up patients for the test.
    rows = [(1, None, "Ruiz", None, None, 1),   # not_null: frees the key
            (1, "Ana", "Ruiz", None, None, 2),  # accepted
            (1, "Eva", "Ruiz", None, None, 3),  # primary_key
            (2, "Ana", "R" * 21, None, None, 4),  # type
            (None, "Ana", "Ruiz", None, None, 5)]
    got = _decisions(decide(_batch(spark, "patient", rows), "patient"))
    assert got == {1: ("not_null", None), 2: (None, None), 3: ("primary_key", None),
                   4: ("type", None), 5: ("not_null", None)}


def test_loader_checks_children_against_accepted_parents(spark, tmp_path):
    base = tmp_path / "batches"
    base.mkdir()
    # Made-up patients and admissions for the test.
    patients = [(1, "Ana", "Ruiz", None, None, 1), (2, "", "Ruiz", None, None, 2)]
    admissions = [(10, "1-JAN-18", None, Decimal("100"), Decimal("5"), 1, None, 1),
                  (11, "1-JAN-18", None, None, None, 2, None, 2),   # parent refused
                  (12, "1-JAN-18", None, None, None, None, None, 3),  # NULL reference passes
                  (13, "31-FEB-18", None, None, None, 1, None, 4),   # bad date: type
                  (14, "", None, None, None, 1, None, 5)]            # empty date: not_null
    _batch(spark, "patient", patients).write.parquet(str(base / "patient.parquet"))
    _batch(spark, "admission", admissions).write.parquet(str(base / "admission.parquet"))
    loader = Loader(spark, str(base), str(tmp_path / "out"))
    got = _decisions(loader.decisions("admission"))
    assert got == {1: (None, None), 2: ("foreign_key", None), 3: (None, None),
                   4: ("type", None), 5: ("not_null", None)}
    stored = loader.stored("admission").orderBy("seq").collect()
    assert [r.insurance_payment for r in stored] == [None, None]
    assert str(stored[0].admission_date) == "2018-01-01"
    assert loader.quarantine("admission").count() == 3


def test_equipment_age_rule(spark):
    # Made-up units for the test.
    rows = [("U1", 2930, 2005, None, None, 1), ("U2", 2930, 2006, None, None, 2),
            ("U3", None, 1990, None, None, 3), ("U4", 2930, None, None, None, 4)]
    types = spark.createDataFrame([(2930, None, "MRI", None, 1)], TABLES["equipment_type"].schema)
    rooms = spark.createDataFrame([], TABLES["room"].schema)
    got = _decisions(decide(_batch(spark, "equipment", rows), "equipment",
                            parents={"equipment_type": types, "room": rooms}))
    assert got == {1: ("equipment_age", -20001), 2: (None, None), 3: (None, None),
                   4: ("not_null", None)}


def serial_slots(rows, limit=3):
    """The three-services rule alone: ignore NULLs, skip accepted pairs."""
    pairs, per_room, out = set(), {}, {}
    for r in sorted({r[-1]: r for r in rows}.values(), key=lambda r: r[-1]):
        room, service, seq = r
        if room is None or service is None or (room, service) in pairs:
            continue
        if per_room.get(room, 0) >= limit:
            out[seq] = (False, -20000)
        else:
            pairs.add((room, service))
            per_room[room] = per_room.get(room, 0) + 1
            out[seq] = (True, None)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_room_service_slots_alone(spark, seed):
    from wardbook.plans.rules import room_service_slots

    rnd = random.Random(seed)
    rows = [_svc(seq, rnd.choice([1, 2, 3, None]), rnd.choice(["A", "B", "C", "D", "E", None]))
            for seq in rnd.sample(range(1, 300), 50)]
    df = spark.createDataFrame(rows, TABLES["room_service"].schema)
    got = {r.seq: (r.accepted, r.error_code)
           for r in room_service_slots(df.select("seq", "room_num", "service")).collect()}
    assert got == serial_slots(rows)


def test_rows_alone_with_their_key_are_not_shuffled_whole(spark):
    rows = [(i, "Ann", "Lee", f"{i} Main Street", None, i) for i in range(50)]
    decided = decide(_batch(spark, "patient", rows), "patient")
    assert all(r.accepted for r in decided.collect())
    plan = decided._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "address" in line]


def test_copies_of_rows_without_a_key_are_refused_once(spark):
    rows = [(None, "Ann", "Lee", None, None, 1), (None, "Ann", "Lee", None, None, 1),
            (None, "Bob", "Lee", None, None, 2), (5, "Cy", "Lee", None, None, 3)]
    decided = decide(_batch(spark, "patient", rows), "patient").select("seq", "rule").collect()
    assert sorted(map(tuple, decided)) == [(1, "not_null"), (2, "not_null"), (3, None)]


@pytest.mark.parametrize("longest", [0, 100])
def test_only_keys_leave_their_place(spark, capsys, monkeypatch, longest):
    """Rows are joined with few contested keys and unknown parents where they are."""
    monkeypatch.setattr("wardbook.operators.keys.SHORT_LIST", longest)
    batch = _batch(spark, "examine", [(1, 1, "a", 1), (1, 1, "b", 2), (1, 2, "c", 3), (1, 2, "c", 3),
                                      (7, 1, "d", 4), (1, 8, "e", 5), (None, 1, "f", 6), (1, 3, "g", 7)])
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    try:
        decided = decide(batch, "examine", {"doctor": spark.range(1, 2).toDF("doctor_id"),
                                            "admission": spark.range(1, 4).toDF("admission_num")})
        decided.explain()
        assert _decisions(decided) == {
            1: (None, None), 2: ("primary_key", None), 3: (None, None), 4: ("foreign_key", None),
            5: ("foreign_key", None), 6: ("not_null", None), 7: (None, None)}
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line]
    assert joins and all(("BroadcastHashJoin" in line) == (longest > 0) for line in joins)


def test_jobs_wait_only_for_their_own_parents():
    admissions_done, ran = threading.Event(), []

    class Order(Loader):
        def run(self, table):
            if table == "employee":  # slow: many rounds over the hierarchy
                assert admissions_done.wait(20)
            ran.append(table)
            if table == "admission":
                admissions_done.set()

    Order(None, "", "out").run_all()
    assert sorted(ran) == sorted(LOAD_ORDER) and ran.index("admission") < ran.index("employee")
    ran.clear()
    Order(None, "", "out").run_all("stay_in")
    assert sorted(ran) == ["admission", "patient", "room", "stay_in"] and ran[-1] == "stay_in"

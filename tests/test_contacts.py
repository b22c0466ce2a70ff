"""Infections traced through rooms equal a simulation day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from wardbook.plans import contacts
from wardbook.sources.tables import HospitalTables

DAY = dt.timedelta(1)


def day_by_day(stays, ssn):
    """ssn -> (exposed_on, room_num), letting every day pass in turn."""
    begins, ends = defaultdict(list), defaultdict(list)
    for stay in stays:
        if stay[3] is None or stay[2] <= stay[3]:
            begins[stay[2]].append(stay)
            ends[(stay[3] + DAY) if stay[3] else None].append(stay)
    found, guests = {}, defaultdict(list)
    dates = [d for d in (*begins, *ends) if d]
    day, last = min(dates), max(dates)
    while day <= last:
        for stay in ends[day]:
            guests[stay[1]].remove(stay[0])
        for stay in begins[day]:
            guests[stay[1]].append(stay[0])
        today = {}
        for room in sorted(guests):
            if any(g == ssn or g in found for g in guests[room]):
                for g in guests[room]:
                    if g != ssn and g not in found:
                        today.setdefault(g, (day, room))
        found |= today
        day += DAY
    return found


def test_random_stays(spark, tmp_path):
    rng = random.Random(5)
    start = dt.date(2020, 1, 1)
    for case in range(4):
        stays = []
        for _ in range(120):
            begin = start + DAY * rng.randrange(120)
            end = None if rng.random() < 0.01 else begin + DAY * rng.randrange(-1, 5)
            stays.append((rng.randrange(40), rng.randrange(12), begin, end))
        rows = spark.createDataFrame(stays, "ssn long, room_num long, start_date date, end_date date")
        got = {r.ssn: (r.exposed_on, r.room_num)
               for r in contacts.spread(rows, 7, f"{tmp_path}/{case}").collect()}
        assert got == day_by_day(stays, 7)


@pytest.mark.parametrize("ssn", [None, 1])
def test_given_tables(spark, sf_tiny, ssn, tmp_path):
    tables = HospitalTables(spark, sf_tiny)
    patient = {r.admission_num: r.ssn for r in tables.current("admission").collect() if r.ssn is not None}
    stays = [(patient[r.admission_num], r.room_num, r.start_date, r.end_date)
             for r in tables.current("stay_in").collect() if r.admission_num in patient]
    got = contacts.trace_contacts(spark, sf_tiny, ssn, str(tmp_path)).collect()
    if ssn is not None:  # nobody has this number
        assert got == []
        return
    count = defaultdict(int)
    for stay in stays:
        count[stay[0]] += 1
    most = min(count, key=lambda s: (-count[s], s))
    assert {r.ssn: (r.exposed_on, r.room_num) for r in got} == day_by_day(stays, most)
    assert got


def test_rounds_follow_only_new_periods(spark, tmp_path):
    day = dt.date(2020, 1, 1)
    stays = [(1, 1, day, day + DAY)]
    for n in range(1, 4):  # patient n + 1 meets patient n in room n, then moves on to the next room
        stays += [(n + 1, n, day + 3 * (n - 1) * DAY, day + (3 * n - 2) * DAY),
                  (n + 1, n + 1, day + 3 * n * DAY, day + (3 * n + 1) * DAY)]
    rows = spark.createDataFrame(stays, "ssn long, room_num long, start_date date, end_date date")
    assert contacts.spread(rows, 1, str(tmp_path)).count() == 3
    followed = [[r.room_num for r in spark.read.parquet(f"{tmp_path}/reached/{n}").where("new").collect()]
                for n in range(5)]
    assert followed == [[1], [2], [3], [4], []]

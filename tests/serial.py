"""Plain-Python statement of the insert rules, applying rows one at a time.

This is the obvious serial reading of the rules (each row checked against
the rows accepted before it) and serves as the oracle for the set-based
Spark plans. Rows are dicts; ``seq`` orders them.
"""

from __future__ import annotations


def _blank(v):
    return None if v == "" else v


def _too_long(v, n):
    return v is not None and len(v.encode("utf-8")) > n


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append({k: _blank(v) for k, v in r.items()})
    return sorted(out, key=lambda r: r["seq"])


def serial_employees(rows, rules=True):
    """seq -> (rule, error_code); rule None when accepted.

    Without ``rules`` only the reference to an earlier accepted supervisor
    is checked, not the ranks, and a row may name itself.
    """
    accepted: dict = {}
    out = {}
    for r in _distinct(rows):
        rank, sup = r["emp_rank"], r["supervisor_id"]
        if any(r[c] is None for c in ("employee_id", "first_name", "last_name", "salary",
                                      "job_title", "emp_rank")):
            res = ("not_null", None)
        elif (_too_long(r["first_name"], 20) or _too_long(r["last_name"], 20)
              or _too_long(r["job_title"], 30)):
            res = ("type", None)
        elif rules and rank < 2 and sup is None:
            res = ("supervisor_required", -20056)
        elif (sup is not None and sup not in accepted
              and (rules or sup != r["employee_id"])):
            res = ("unknown_supervisor", None)
        elif rules and rank == 0 and accepted[sup] != 1:
            res = ("supervisor_rank", -20057)
        elif rules and rank == 1 and accepted[sup] != 2:
            res = ("supervisor_rank", -20058)
        elif r["employee_id"] in accepted:
            res = ("primary_key", None)
        else:
            accepted[r["employee_id"]] = rank
            res = (None, None)
        out[r["seq"]] = res
    return out


def serial_employee_upserts(rows):
    """Stored versions after applying rows in ``seq`` order, and refused rows by seq.

    employee_id -> (last accepted row, accepted rows); seq -> (rule, error_code).
    """
    stored: dict = {}
    refused = {}
    for r in _distinct(rows):
        rank, sup = r["emp_rank"], r["supervisor_id"]
        version = stored.get(sup, (None, 0))[0] if sup != r["employee_id"] else None
        if any(r[c] is None for c in ("employee_id", "first_name", "last_name", "salary",
                                      "job_title", "emp_rank")):
            refused[r["seq"]] = ("not_null", None)
        elif (_too_long(r["first_name"], 20) or _too_long(r["last_name"], 20)
              or _too_long(r["job_title"], 30)):
            refused[r["seq"]] = ("type", None)
        elif rank < 2 and sup is None:
            refused[r["seq"]] = ("supervisor_required", -20056)
        elif sup is not None and version is None:
            refused[r["seq"]] = ("unknown_supervisor", None)
        elif rank == 0 and version["emp_rank"] != 1:
            refused[r["seq"]] = ("supervisor_rank", -20057)
        elif rank == 1 and version["emp_rank"] != 2:
            refused[r["seq"]] = ("supervisor_rank", -20058)
        else:
            stored[r["employee_id"]] = (r, stored.get(r["employee_id"], (None, 0))[1] + 1)
    return stored, refused


def serial_room_services(rows, rooms, limit=3):
    """``limit`` None applies no per-room limit."""
    """seq -> (rule, error_code) for room services against accepted ``rooms``."""
    pairs: set = set()
    per_room: dict = {}
    out = {}
    for r in _distinct(rows):
        room, service = r["room_num"], r["service"]
        if room is None or service is None:
            res = ("not_null", None)
        elif _too_long(service, 20):
            res = ("type", None)
        elif room not in rooms:
            res = ("foreign_key", None)
        elif (room, service) in pairs:
            res = ("primary_key", None)
        elif limit is not None and per_room.get(room, 0) >= limit:
            res = ("room_service_limit", -20000)
        else:
            pairs.add((room, service))
            per_room[room] = per_room.get(room, 0) + 1
            res = (None, None)
        out[r["seq"]] = res
    return out


def serial_payments(totals, changes):
    """admission -> (total, insurance, changes) after applying changes in seq order."""
    state = {a: [t, None, 0] for a, t in totals.items()}
    for c in sorted({tuple(sorted(c.items())): c for c in changes}.values(),
                    key=lambda c: c["seq"]):
        a = c["admission_num"]
        if a is None or a not in state:
            continue
        old = state[a][0]
        state[a] = [c["total_payment"], None if old is None else old * 7 / 10, state[a][2] + 1]
    return {a: tuple(v) for a, v in state.items()}


MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def parse_date(text):
    """The text-date rule: D-MON-YY / DD-MON-YY, YY >= 50 is 19YY, else NULL."""
    import datetime as dt
    import re

    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})", text)
    if not m or m.group(2).upper() not in MONTHS:
        return None
    yy = int(m.group(3))
    try:
        return dt.date(1900 + yy if yy >= 50 else 2000 + yy,
                       MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)))
    except ValueError:
        return None


def _bad_date(v):
    return v is not None and parse_date(v) is None


# Per table: required columns, byte limits, date columns, references, key.
LOAD_RULES = {
    "patient": (("ssn", "first_name", "last_name"),
                {"first_name": 20, "last_name": 20, "address": 20}, (), (), ("ssn",)),
    "doctor": (("doctor_id", "gender", "first_name", "last_name"),
               {"specialty": 20, "first_name": 20, "last_name": 20}, (), (), ("doctor_id",)),
    "room": (("room_num", "occupied_flag"), {}, (), (), ("room_num",)),
    "equipment_type": (("type_id", "model"),
                       {"description": 200, "model": 20, "instructions": 1000}, (), (),
                       ("type_id",)),
    "admission": (("admission_num", "admission_date"), {},
                  ("admission_date", "leave_date", "future_visit"), (("ssn", "patient"),),
                  ("admission_num",)),
    "room_access": (("room_num", "employee_id"), {}, (),
                    (("room_num", "room"), ("employee_id", "employee")),
                    ("room_num", "employee_id")),
    "equipment": (("serial_num", "purchase_year"), {"serial_num": 20}, ("last_inspection",),
                  (("type_id", "equipment_type"), ("room_num", "room")), ("serial_num",)),
    "stay_in": (("admission_num", "room_num", "start_date"), {}, ("start_date", "end_date"),
                (("admission_num", "admission"), ("room_num", "room")),
                ("admission_num", "room_num", "start_date")),
    "examine": (("doctor_id", "admission_num"), {"doctor_comment": 255}, (),
                (("doctor_id", "doctor"), ("admission_num", "admission")),
                ("doctor_id", "admission_num")),
}

PARENT_KEY = {"patient": "ssn", "doctor": "doctor_id", "room": "room_num",
              "equipment_type": "type_id", "admission": "admission_num",
              "employee": "employee_id"}


def serial_load(table, rows, parents, rules=True):
    """seq -> (rule, error_code), and the accepted rows, inserting one at a time.

    ``parents``: table -> set of accepted parent keys.
    """
    required, limits, dates, refs, key = LOAD_RULES[table]
    accepted_keys: set = set()
    out, accepted = {}, []
    for r in _distinct(rows):
        k = tuple(parse_date(r[c]) if c in dates else r[c] for c in key)
        if any(r[c] is None for c in required):
            res = ("not_null", None)
        elif table in ("doctor", "room") and (
                (table == "doctor" and r["gender"] not in ("M", "F"))
                or (table == "room" and r["occupied_flag"] not in (0, 1))):
            res = ("domain", None)
        elif any(_too_long(r[c], n) for c, n in limits.items()) or any(
                _bad_date(r[c]) for c in dates):
            res = ("type", None)
        elif (rules and table == "equipment" and r["type_id"] == 2930
              and r["purchase_year"] <= 2005):
            res = ("equipment_age", -20001)
        elif any(r[c] is not None and r[c] not in parents[p] for c, p in refs):
            res = ("foreign_key", None)
        elif k in accepted_keys:
            res = ("primary_key", None)
        else:
            accepted_keys.add(k)
            accepted.append(r)
            res = (None, None)
        out[r["seq"]] = res
    return out, accepted

"""Climbs equal a brute-force walk, and the supervisor rules equal serial changes."""

from __future__ import annotations

import random

import pytest

from tests.serial import serial_employee_upserts, serial_employees
from wardbook.operators.hierarchy import accept_with_supervisors, chain_summary, staff_below


def walk(edges: dict, start):
    """Follow nxt from start, stopping at a root or before a revisit."""
    seen, node, steps = {start}, start, 0
    while True:
        nxt = edges.get(node)
        if nxt is None:
            return node, steps, False, seen
        if nxt in seen:
            return node, steps, True, seen
        seen.add(nxt)
        node, steps = nxt, steps + 1


def brute(edges: dict):
    chain, below = {}, {n: 0 for n in edges}
    for n in edges:
        top, depth, cyclic, seen = walk(edges, n)
        chain[n] = (top, depth, cyclic)
        for m in seen - {n}:
            below[m] += 1
    return chain, below


def _frame(spark, edges):
    return spark.createDataFrame(list(edges.items()), "id bigint, nxt bigint")


GRAPHS = {
    "tree": {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: None, 8: 7},
    "cycle_with_tails": {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 2, 10: None, 11: 10},
    "self_loop": {1: 1, 2: 1, 3: 2},
    "two_cycles": {1: 2, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5, 7: 6},
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_chain_and_staff_on_fixed_graphs(spark, name):
    edges = GRAPHS[name]
    chain, below = brute(edges)
    got = {r.id: (r.top_id, r.depth, r.cyclic) for r in chain_summary(_frame(spark, edges)).collect()}
    assert got == chain
    staff = {r.id: r.staff_count for r in staff_below(_frame(spark, edges)).collect()}
    assert staff == below


@pytest.mark.parametrize("seed", range(3))
def test_chain_and_staff_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(1, 41))
    edges = {n: (None if rnd.random() < 0.15 else rnd.choice(nodes)) for n in nodes}
    chain, below = brute(edges)
    got = {r.id: (r.top_id, r.depth, r.cyclic) for r in chain_summary(_frame(spark, edges)).collect()}
    assert got == chain
    staff = {r.id: r.staff_count for r in staff_below(_frame(spark, edges)).collect()}
    assert staff == below


def test_long_chain_needs_few_rounds(spark):
    edges = {n: (n - 1 if n > 1 else None) for n in range(1, 300)}
    got = {r.id: (r.top_id, r.depth) for r in chain_summary(_frame(spark, edges)).collect()}
    assert got[299] == (1, 298)
    staff = {r.id: r.staff_count for r in staff_below(_frame(spark, edges)).collect()}
    assert staff[1] == 298 and staff[299] == 0


def _judged(spark, rows, **how):
    """seq -> (rule, error_code, accepted) of rows (employee_id, emp_rank, supervisor_id)."""
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "seq long, employee_id long, emp_rank long, supervisor_id long")
    return {r.seq: (r._fail.rule if r._fail else None, r._fail.error_code if r._fail else None, r.accepted)
            for r in accept_with_supervisors(frame, **how).collect()}


def _named(rows):
    names = dict.fromkeys(("first_name", "last_name", "job_title"), "x") | {"salary": 1}
    return [{"seq": i, "employee_id": e, "emp_rank": rank, "supervisor_id": s} | names
            for i, (e, rank, s) in enumerate(rows)]


@pytest.mark.parametrize("seed", range(4))
def test_supervisor_rules_equal_serial_changes(spark, seed):
    """Few employees and many rows: promotions, demotions, self-references and deep chains."""
    rnd = random.Random(seed)
    staff = 6 if seed % 2 else 40
    rows = [(1, 2, None)]
    for _ in range(60):
        rank = rnd.choice([0, 1, 2, 2, 2, 3])
        boss = rnd.randint(1, staff) if rank < 2 or rnd.random() < 0.9 else None
        if rank >= 2 or boss:
            rows.append((rnd.randint(1, staff), rank, boss))
    stored, refused = serial_employee_upserts(_named(rows))
    got = _judged(spark, rows, replace=True)
    assert {s: d[:2] for s, d in got.items() if not d[2]} == refused
    accepted = [s for s in sorted(got) if got[s][2]]
    assert {rows[s][0]: s for s in accepted} == {i: r["seq"] for i, (r, _) in stored.items()}

    inserted = serial_employees(_named(rows))
    got = _judged(spark, rows)
    assert {s: d[2] for s, d in got.items()} == {s: rule is None for s, (rule, _) in inserted.items()}
    assert {s: d[:2] for s, d in got.items()} == {
        s: (None, None) if d[0] == "primary_key" else d for s, d in inserted.items()}


@pytest.mark.parametrize("replace", [False, True])
def test_a_chain_of_a_thousand_managers_is_settled_in_few_rounds(spark, monkeypatch, replace):
    from wardbook.operators import hierarchy

    cuts = []
    cut = hierarchy._cut
    monkeypatch.setattr(hierarchy, "_cut", lambda df: cuts.append(1) or cut(df))
    rows = [(i, 2, i - 1 if i else None) for i in range(1000)]
    assert all(d[2] for d in _judged(spark, rows, replace=replace).values())
    assert len(cuts) <= 20
    broken = [*rows[:500], (500, 2, 5000), *rows[501:]]
    assert sum(d[2] for d in _judged(spark, broken, replace=replace).values()) == 500

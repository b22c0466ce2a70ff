"""Properties of the load jobs on the real batches.

Accepted and rejected rows partition the distinct input rows; the stored
tables pass every audit; repartitioning a batch changes no decision.
"""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from wardbook.operators import checks
from wardbook.plans.loads import LOAD_ORDER, Loader, decide
from wardbook.sources.tables import TABLES, read_batch


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, "odd")
    loader = Loader(spark, folder, str(tmp_path_factory.mktemp("props")))
    loader.run_all()
    return folder, loader


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_stored_and_quarantined_partition_the_input(spark, loaded, table):
    folder, loader = loaded
    stored = {r.seq for r in loader.stored(table).select("seq").collect()}
    rejected = {r.seq for r in loader.quarantine(table).select("seq").collect()}
    received = {r.seq for r in read_batch(spark, folder, table).select("seq").distinct().collect()}
    assert not stored & rejected
    assert stored | rejected == received


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_stored_tables_pass_every_audit(spark, loaded, table):
    _, loader = loaded
    # Stored tables hold parsed dates, so they are audited without text-date rules.
    spec = dataclasses.replace(TABLES[table], date_columns=())
    stored = loader.stored(table)
    assert checks.check_primary_key(stored, spec).count() == 0
    assert checks.check_not_null(stored, spec).count() == 0
    assert checks.check_domains(stored, spec).count() == 0
    assert checks.check_types(stored, spec).count() == 0
    for ref in spec.references:
        parent = loader.stored(ref.parent).select(F.col(ref.parent_key).alias("_parent_key"))
        assert checks.check_foreign_key(stored, spec, ref.column, parent).count() == 0


@pytest.mark.parametrize("table", ["patient", "room_service", "employee"])
def test_repartitioning_changes_no_decision(spark, loaded, table):
    folder, loader = loaded
    parents = {p: loader.stored(p) for p in ("room",) if table == "room_service"}
    batch = read_batch(spark, folder, table)
    one = decide(batch.coalesce(1), table, parents)
    many = decide(batch.repartition(13, "seq"), table, parents)
    cols = ["seq", "accepted", "rule", "error_code"]
    assert sorted(tuple(r) for r in one.select(cols).collect()) == sorted(
        tuple(r) for r in many.select(cols).collect())

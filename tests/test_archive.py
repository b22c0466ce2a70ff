"""Archived patients equal SQL over the stored tables; every stored row is kept or archived."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tests.conftest import as_multiset
from wardbook.plans import archive
from wardbook.plans.loads import Loader

TABLES = ("patient", "admission", "stay_in", "examine")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_patients(spark, data_root, name, tmp_path):
    got = archive.archive_patients(spark, os.path.join(data_root, name), out_dir=str(tmp_path))
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS FROM '{tmp_path}/load/{table}/stored/*.parquet'")
    want = con.execute(archive.ARCHIVED_PATIENTS_SQL).fetchall()
    assert want and as_multiset(got.collect()) == as_multiset(want)
    for table in TABLES:
        stored = spark.read.parquet(f"{tmp_path}/load/{table}/stored")
        split = spark.read.parquet(f"{tmp_path}/{table}")
        assert as_multiset(split.select(*stored.columns).collect()) == as_multiset(stored.collect())
    kept = {t: spark.read.parquet(f"{tmp_path}/{t}/archived=false").collect() for t in TABLES}
    patients = {r.ssn for r in kept["patient"]} | {None}
    admissions = {r.admission_num for r in kept["admission"]}
    assert {r.ssn for r in kept["admission"]} <= patients
    assert {r.admission_num for t in ("stay_in", "examine") for r in kept[t]} <= admissions


def test_a_later_date_archives_no_fewer(spark, sf_tiny, tmp_path):
    early, late = ({r.ssn for r in archive.archive_patients(
        spark, sf_tiny, dt.date(year, 1, 1), f"{tmp_path}/{year}").collect()} for year in (2012, 2020))
    assert early < late


def test_tables_stay_in_place(spark, sf_tiny, tmp_path, monkeypatch):
    """A short list of archived keys goes to the rows, however low the limit for other joins is."""
    monkeypatch.setattr(archive, "Loader", lambda *args: stored)
    stored = Loader(spark, sf_tiny, f"{tmp_path}/load")
    stored.run_all("stay_in", "examine")
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        report = archive.archive_patients(spark, sf_tiny, out_dir=f"{tmp_path}/archive")
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("BroadcastHashJoin") == 2  # stays and examinations with their patients

"""Streams split into micro-batches end with the same result as the batch job."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_loads import EMPLOYEE_CASES, SERVICE_CASES
from wardbook.plans.loads import decide
from wardbook.plans.payments import apply_changes
from wardbook.sources.tables import TABLES
from wardbook.streaming import ingest


def _land(spark, folder, table, rows, cuts):
    """Land rows as one file per seq range, oldest first."""
    df = spark.createDataFrame(rows, TABLES[table].schema)
    edges = [None] + cuts + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)


def _decisions(df):
    return {r.seq: (r.rule, r.error_code) for r in df.collect()}


def test_employee_stream_equals_batch_with_restart(spark, tmp_path):
    rows = EMPLOYEE_CASES
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, landing, "employee", [r for r in rows if r[-1] <= 8], [3, 6])
    ingest.stream_ingest(ingest.landing_stream(spark, landing, "employee"), "employee", out, ck)
    _land(spark, landing, "employee", [r for r in rows if r[-1] > 8], [12, 16])
    sink = ingest.stream_ingest(ingest.landing_stream(spark, landing, "employee"),
                                "employee", out, ck)
    batch = decide(spark.createDataFrame(rows, TABLES["employee"].schema), "employee")
    assert _decisions(sink.decisions().select("seq", "rule", "error_code")) == _decisions(
        batch.select("seq", "rule", "error_code"))


def test_room_service_stream_carries_counts_across_batches(spark, tmp_path):
    rooms = spark.createDataFrame([(10, 0, 1), (11, 1, 2)], TABLES["room"].schema)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, landing, "room_service", SERVICE_CASES, [1, 2, 3, 5, 9, 12])
    sink = ingest.stream_ingest(ingest.landing_stream(spark, landing, "room_service"),
                                "room_service", out, ck, parents={"room": rooms})
    batch = decide(spark.createDataFrame(SERVICE_CASES, TABLES["room_service"].schema),
                   "room_service", parents={"room": rooms})
    got = _decisions(sink.decisions().select("seq", "rule", "error_code"))
    assert got == _decisions(batch.select("seq", "rule", "error_code"))
    assert got[4] == ("room_service_limit", -20000)


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    sink = ingest.IngestSink(spark, "employee", str(tmp_path / "out"))
    df = spark.createDataFrame(EMPLOYEE_CASES[:5], TABLES["employee"].schema)
    sink(df, 0)
    first = sorted(tuple(r) for r in sink.decisions().collect())
    sink(df, 0)
    assert sorted(tuple(r) for r in sink.decisions().collect()) == first


def test_payment_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(5)
    adm = spark.createDataFrame(
        [(a, None, None, Decimal(a * 10), None, 1, None) for a in range(1, 8)],
        "admission_num bigint, admission_date date, leave_date date, "
        "total_payment decimal(20,4), insurance_payment decimal(20,4), ssn bigint, "
        "future_visit date")
    changes = [(rnd.choice([1, 2, 3, 9, None]), Decimal(rnd.randint(1, 500)), s)
               for s in range(1, 30)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, landing, "payment_update", changes, [4, 11, 20])
    got = ingest.stream_payment_updates(ingest.landing_stream(spark, landing, "payment_update"),
                                        adm, out, ck)
    want, _ = apply_changes(adm, spark.createDataFrame(changes, TABLES["payment_update"].schema))
    cols = ["admission_num", "total_payment", "insurance_payment", "changes"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(
        tuple(r) for r in want.select(cols).collect())

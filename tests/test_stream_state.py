"""Keys kept by a stream: merged folders, touched buckets and replays."""

from __future__ import annotations

from pyspark.sql.types import LongType, StructField, StructType

from wardbook.streaming.ingest import BatchLog
from wardbook.streaming.state import MERGE, KeyState, spans


def test_spans_cover_every_earlier_micro_batch_once():
    for n in [*range(200), 4095, 4096, 5000]:
        covered = [b for size, first in spans(n) for b in range(first, first + size)]
        assert covered == list(range(n))
        assert len(spans(n)) <= (MERGE - 1) * 5


def test_latest_rows_across_merged_micro_batches(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("version", LongType())])
    state = KeyState(BatchLog(spark, str(tmp_path)), "keys", schema, "id", buckets=4, order="version")
    keys = spark.createDataFrame([(0,), (3,), (99,), (None,)], "id long")
    assert state.before(0, keys) is None
    for n in range(10):
        rows = spark.createDataFrame([(0, n), (n, n)] if n else [], schema)
        state.add(rows, n)
        state.add(rows, n)
    assert (tmp_path / "keys" / f"merged={MERGE}" / "batch=0").exists()
    assert sorted(map(tuple, state.before(10, keys).collect())) == [(0, 9), (3, 3)]
    assert sorted(map(tuple, state.before(3, keys).collect())) == [(0, 2)]


def test_only_touched_buckets_are_read(spark, tmp_path):
    schema = StructType([StructField("seq", LongType())])
    state = KeyState(BatchLog(spark, str(tmp_path)), "seqs", schema, "seq", buckets=None)
    state.add(spark.createDataFrame([(5,), (1_000_005,), (2_000_005,)], schema), 0)
    found = state.before(1, spark.createDataFrame([(1_000_005,), (1_000_006,)], schema))
    assert [tuple(r) for r in found.collect()] == [(1_000_005,)]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in scan or "PartitionFilters: [(bucket" in scan

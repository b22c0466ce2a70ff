"""What a stream has stored so far, by key, in buckets that are merged as it goes on.

Micro-batch n adds the rows it stored. Whenever 8, 64, 512, ... additions are complete, they
are written again as one. So all rows from before micro-batch n lie in at most seven folders
for each digit of n in base 8, and each row is written once for each digit: the work of a
micro-batch hardly grows, however long the stream runs. A micro-batch reads only the buckets
that its own keys fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardbook.operators.keys import last_per_key

MERGE = 8
BUCKET = "bucket"
SEQ_RANGE = 1_000_000  # arrival numbers that share a bucket


def spans(before: int) -> list[tuple[int, int]]:
    """(number, first) of the merged micro-batches that together are all below ``before``."""
    size = 1
    while size * MERGE <= before:
        size *= MERGE
    found, first = [], 0
    while size:
        while first + size <= before:
            found.append((size, first))
            first += size
        size //= MERGE
    return found


class KeyState:
    """Rows of ``schema``, looked up by the column ``key``.

    ``log`` commits what is written, once for each micro-batch. With ``order``, only the row
    with the highest value there counts for a key. ``buckets`` should grow with the number of
    keys; None deals whole numbers by range, which suits keys that arrive in order.
    """

    def __init__(self, log, name: str, schema: StructType, key: str,
                 buckets: int | None = 16, order: str | None = None):
        self.log, self.name, self.key, self.order = log, name, key, order
        self.schema = StructType([*schema.fields, StructField(BUCKET, LongType())])
        dealt = F.floor(F.col(key) / SEQ_RANGE) if buckets is None else F.pmod(
            F.xxhash64(key), F.lit(buckets))
        self.bucket = dealt.cast("long").alias(BUCKET)

    def _folder(self, size: int) -> str:
        return f"{self.name}/merged={size}"

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame | None:
        paths = [self.log.committed(self._folder(size), first) for size, first in parts]
        paths = [p for p in paths if p is not None]
        if not paths:
            return None
        reader = self.log.spark.read.option("basePath", f"{self.log.root}/{self.name}")
        return reader.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows if self.order is None else last_per_key(rows, [self.key], self.order)

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame | None:
        """Rows from earlier micro-batches whose key is in ``keys`` (one column)."""
        rows = self._read(spans(batch_id))
        if rows is None:
            return None
        keys = keys.toDF(self.key).where(F.col(self.key).isNotNull()).distinct()
        touched = [b for b, in keys.select(self.bucket).distinct().collect()]
        found = rows.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        return self._latest(found.join(keys, self.key, "left_semi"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch; a replay of it changes nothing."""
        self._write(rows.withColumn(BUCKET, self.bucket), 1, batch_id)
        size = MERGE
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // MERGE
            whole = self._read([(part, first + i * part) for i in range(MERGE)])
            self._write(self._latest(whole), size, first)
            size *= MERGE

    def _write(self, rows: DataFrame, size: int, first: int) -> None:
        self.log.write(rows.repartition(BUCKET), self._folder(size), first, partition_by=BUCKET)

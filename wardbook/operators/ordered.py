"""Versions and changes applied in arrival order.

For a key with versions v1..vn (by ``seq``), the rules need the last version
and the one it replaced. Both come from a rank <= 2 window, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle: each map task forwards
at most two rows per key, so a key with millions of changes costs no more
than one with two. The number of versions is a separate partially
aggregated count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_two_versions(df: DataFrame, key: Sequence[str], columns: Sequence[str],
                      order: str = "seq") -> DataFrame:
    """Per key: ``last`` and ``prev`` structs of ``columns`` and ``versions``.

    ``prev`` is NULL when the key has a single version. Values inside the
    structs may be NULL; the structs themselves mark presence.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    ranked = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    packed = F.struct(*[F.col(c) for c in columns])
    top = ranked.groupBy(*key).agg(
        F.first(F.when(F.col("_r") == 1, packed), ignorenulls=True).alias("last"),
        F.first(F.when(F.col("_r") == 2, packed), ignorenulls=True).alias("prev"))
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
    return top.join(counts, list(key))

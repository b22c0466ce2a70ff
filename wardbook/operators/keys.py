"""Operators over keys and arrival order (``seq``).

All of them are hash-partitioned on the key and avoid pulling a whole key
group into one task: the rank-1 cut is planned as a partial
``WindowGroupLimit`` before the shuffle, so a key that holds a third of all
rows still ships at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.config import new_output_dir

# Longest list of single values that is sent to every executor: some 50 MB.
SHORT_LIST = 2_000_000


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Remove re-delivered copies: rows equal in every column, ``seq`` included.

    A hash aggregate on all columns, combined map-side before the shuffle.
    """
    return df.distinct()


def first_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key, the one with the lowest ``order``; NULL key parts dropped."""
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return (df.where(not_null)
              .withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def last_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key, the one with the highest ``order``."""
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def flag_first_seq(df: DataFrame, key: Sequence[str], flag: str,
                   order: str = "seq") -> DataFrame:
    """Add boolean ``flag``: whether the row has the lowest ``order`` of its key.

    The minimum per key is a partially aggregated ``groupBy`` joined back on
    the key, rather than a window, so a hot key is combined map-side and the
    join can be split by adaptive skew handling.
    """
    firsts = df.groupBy(*key).agg(F.min(order).alias("_first_seq"))
    return (df.join(firsts, list(key), "left")
              .withColumn(flag, F.col(order) == F.col("_first_seq"))
              .drop("_first_seq"))


def written(df: DataFrame) -> DataFrame:
    """``df`` written and read back: computed once, and its true size is known."""
    folder = new_output_dir(df.sparkSession, "keys")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def short_list(values: DataFrame) -> DataFrame:
    """One column of values, written and read back, and broadcast if there are few.

    So a join with them knows their number beforehand and leaves the rows of a large table
    where they are. If there are many, both sides are shuffled as usual.
    """
    found = written(values)
    return broadcast_if_short(found, found.count())


def broadcast_if_short(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` of a few short columns, sent to every executor unless there are many."""
    return F.broadcast(rows) if count <= SHORT_LIST else rows

"""Ordered rule chains: each row gets the first rule it fails.

A rule is ``(name, failed, error_code)`` where ``failed`` is a boolean column.
The chain becomes one nested ``CASE`` evaluated per row inside codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import too_long


@dataclass(frozen=True)
class Rule:
    name: str
    failed: Column
    error_code: int | None = None


def first_failure(rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, error_code)`` of the first failed rule, NULL if none."""
    expr = None
    for r in rules:
        value = F.struct(F.lit(r.name).alias("rule"),
                         F.lit(r.error_code).cast("bigint").alias("error_code"))
        cond = F.coalesce(r.failed, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def with_first_failure(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rows`` with ``first_failure`` as ``_fail``.

    The number of the rule is a column of its own, so the conditions are evaluated once for a
    row, however often ``_fail`` and its fields are used.
    """
    place = F.lit(None).cast("int")
    for i, r in reversed([*enumerate(rules)]):
        place = F.when(F.coalesce(r.failed, F.lit(False)), i).otherwise(place)
    by_place = [Rule(r.name, F.col("_place") == i, r.error_code) for i, r in enumerate(rules)]
    return rows.withColumn("_place", place).withColumn("_fail", first_failure(by_place)).drop("_place")


def any_null(columns: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def any_too_long(limits: Sequence[tuple[str, int]]) -> Column:
    out = F.lit(False)
    for c, n in limits:
        out = out | F.coalesce(too_long(c, n), F.lit(False))
    return out


def outside(column: str, allowed: Sequence) -> Column:
    """Non-NULL value not in ``allowed`` (case and blanks matter)."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column (blank-only kept)."""
    cols = {f.name: F.when(F.col(f.name) != "", F.col(f.name))
            for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.withColumns(cols) if cols else df

"""Data-quality checks driven by a table spec.

Each check judges every row of a batch on its own and returns violations as
``(table_name, seq, column_name)`` (or ``rule`` for keys). Re-delivered
copies (equal ``seq``) are reported once. Multi-column checks run in one
pass per table: an array of conditional labels is built per row and
exploded, rather than one scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import is_bad_date_text, parse_text_date
from wardbook.functions.text import empty_as_null, is_missing, too_long
from wardbook.sources.tables import TableSpec


def _explode_labels(df: DataFrame, spec: TableSpec, labelled: list[Column]) -> DataFrame:
    if not labelled:
        return df.sparkSession.createDataFrame(
            [], "table_name string, seq bigint, column_name string")
    labels = F.array_compact(F.array(*labelled))
    return (df.select("seq", F.explode(labels).alias("column_name"))
              .select(F.lit(spec.name).alias("table_name"), "seq", "column_name")
              .distinct())


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Required columns that are NULL or an empty string (blanks are not empty)."""
    return _explode_labels(df, spec, [
        F.when(is_missing(c), F.lit(c)) for c in spec.required])


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Strings over their byte limit, and non-empty date texts that do not parse."""
    labelled = [F.when(too_long(c, n), F.lit(c)) for c, n in spec.limits]
    labelled += [F.when(is_bad_date_text(c), F.lit(c)) for c in spec.date_columns]
    return _explode_labels(df, spec, labelled)


def check_domains(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values outside their allowed set; NULL (and an empty string) pass."""
    labelled = []
    for column, allowed in spec.domains:
        value = F.col(column)
        present = value.isNotNull() & (value.cast("string") != "")
        labelled.append(F.when(present & ~value.isin(*allowed), F.lit(column)))
    return _explode_labels(df, spec, labelled)


def check_foreign_key(child: DataFrame, spec: TableSpec, column: str,
                      parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no value in ``parent_keys``.

    ``parent_keys`` has one column named ``_parent_key``. The anti-join is
    planned by adaptive execution: broadcast when the parent key set is
    measured small, sort-merge otherwise.
    """
    refs = child.where(F.col(column).isNotNull()).select("seq", F.col(column).alias("_parent_key"))
    return (refs.join(parent_keys, "_parent_key", "left_anti")
                .select(F.lit(spec.name).alias("table_name"), "seq",
                        F.lit(column).alias("column_name"))
                .distinct())


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key has a NULL part, or whose key another ``seq`` shares.

    Text dates in a key are compared as parsed dates (unparseable = NULL), and an empty
    string counts as NULL; columns that are stored with their types are compared as they are.
    Re-delivered copies share their ``seq`` and so never count as sharing.

    Only 128-bit hashes of the keys are shuffled, combined map-side first, and a second read
    finds the rows of the hashes that repeat. A hot key never lands in one task whole.
    """
    is_text = {f.name: f.dataType.typeName() == "string" for f in df.schema.fields}
    parts = [parse_text_date(c) if is_text[c] and c in spec.date_columns else
             empty_as_null(c) if is_text[c] else F.col(c) for c in spec.key]
    has_null = F.lit(False)
    for part in parts:
        has_null = has_null | part.isNull()
    keyed = df.select("seq", has_null.alias("_null"), F.xxhash64(*parts).alias("_hash"),
                      F.xxhash64(F.lit(spec.name), *parts).alias("_hash2"))
    shared = (keyed.where(~F.col("_null")).groupBy("_hash", "_hash2")
              .agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi")).where("_lo < _hi")
              .select("_hash", "_hash2", F.lit(True).alias("_shared")))
    rule = F.when(F.col("_null"), "null_key").when(F.col("_shared"), "duplicate_key")
    return (keyed.join(shared, ["_hash", "_hash2"], "left").where(rule.isNotNull())
            .select(F.lit(spec.name).alias("table_name"), "seq", rule.alias("rule")).distinct())


def row_rule_labels(spec: TableSpec) -> list[Column]:
    """``(rule, column_name)`` structs (or NULL) for the row-local audits."""
    labelled = []
    for c in spec.required:
        labelled.append(F.when(is_missing(c), F.struct(F.lit("not_null").alias("rule"),
                                                       F.lit(c).alias("column_name"))))
    for column, allowed in spec.domains:
        value = F.col(column)
        present = value.isNotNull() & (value.cast("string") != "")
        labelled.append(F.when(present & ~value.isin(*allowed),
                               F.struct(F.lit("domain").alias("rule"),
                                        F.lit(column).alias("column_name"))))
    for c, n in spec.limits:
        labelled.append(F.when(too_long(c, n), F.struct(F.lit("type").alias("rule"),
                                                         F.lit(c).alias("column_name"))))
    for c in spec.date_columns:
        labelled.append(F.when(is_bad_date_text(c), F.struct(F.lit("type").alias("rule"),
                                                             F.lit(c).alias("column_name"))))
    return labelled


def row_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """All row-local violations of a table in one pass: table_name, seq, rule, column_name."""
    labels = F.array_compact(F.array(*row_rule_labels(spec)))
    return (df.select("seq", F.explode(labels).alias("v"))
              .select(F.lit(spec.name).alias("table_name"), "seq", "v.rule", "v.column_name")
              .distinct())

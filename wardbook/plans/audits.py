"""Table-scale audits of the insert batches as given.

Each audit covers every stored table and returns one row per violation;
``audit_all_tables`` summarises all five per table and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sqltext
from wardbook.operators import checks
from wardbook.sources.tables import AUDITED_TABLES, TABLES, HospitalTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_table(spark: SparkSession, base_dir: str, check) -> DataFrame:
    t = HospitalTables(spark, base_dir)
    return _union([check(t.batch(name), TABLES[name]) for name in AUDITED_TABLES])


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required values that are missing, across all tables."""
    return _per_table(spark, base_dir, checks.check_not_null)


def check_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over-long strings and unparseable date texts, across all tables."""
    return _per_table(spark, base_dir, checks.check_types)


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genders other than M/F and occupied flags other than 0/1."""
    t = HospitalTables(spark, base_dir)
    return _union([checks.check_domains(t.batch(n), TABLES[n])
                   for n in AUDITED_TABLES if TABLES[n].domains])


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and shared primary keys, across all tables."""
    return _per_table(spark, base_dir, checks.check_primary_key)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL references with no row of that key in the parent batch."""
    t = HospitalTables(spark, base_dir)
    frames = []
    for name in AUDITED_TABLES:
        spec = TABLES[name]
        for ref in spec.references:
            parent_keys = (t.batch(ref.parent)
                           .select(F.col(ref.parent_key).alias("_parent_key"))
                           .where(F.col("_parent_key").isNotNull()).distinct())
            frames.append(checks.check_foreign_key(t.batch(name), spec, ref.column, parent_keys))
    return _union(frames)


def audit_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations and distinct affected rows per table and rule.

    The row-local rules (not NULL, domain, type) of a table are evaluated in
    one pass over it; keys and references add one plan each.
    """
    t = HospitalTables(spark, base_dir)
    row_rules = _union([checks.row_rule_violations(t.batch(n), TABLES[n])
                        for n in AUDITED_TABLES]).select("table_name", "seq", "rule")
    labelled = [
        check_primary_keys(spark, base_dir).select("table_name", "seq",
                                                   F.lit("primary_key").alias("rule")),
        check_foreign_keys(spark, base_dir).select("table_name", "seq",
                                                   F.lit("foreign_key").alias("rule")),
        row_rules,
    ]
    return (_union(labelled).groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count_distinct("seq").alias("rows_affected")))


# --- reference SQL ---------------------------------------------------------------
# The audits restated over the raw batches (DuckDB dialect); tests compare them.

def _sql_union(parts: list[str]) -> str:
    return "\nUNION\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{n}' AS table_name, seq, '{c}' AS column_name FROM {n} "
    f"WHERE {c} IS NULL OR CAST({c} AS VARCHAR) = ''"
    for n in AUDITED_TABLES for c in TABLES[n].required])

CHECK_TYPES_SQL = _sql_union(
    [f"SELECT '{n}' AS table_name, seq, '{c}' AS column_name FROM {n} "
     f"WHERE octet_length(encode({c})) > {limit}"
     for n in AUDITED_TABLES for c, limit in TABLES[n].limits]
    + [f"SELECT '{n}', seq, '{c}' FROM {n} "
       f"WHERE {c} IS NOT NULL AND {c} <> '' AND {sqltext.text_date(c)} IS NULL"
       for n in AUDITED_TABLES for c in TABLES[n].date_columns])

CHECK_DOMAINS_SQL = """
SELECT 'doctor' AS table_name, seq, 'gender' AS column_name FROM doctor
WHERE gender IS NOT NULL AND gender <> '' AND gender NOT IN ('M', 'F')
UNION
SELECT 'room', seq, 'occupied_flag' FROM room
WHERE occupied_flag IS NOT NULL AND occupied_flag NOT IN (0, 1)"""

CHECK_FOREIGN_KEYS_SQL = _sql_union([
    f"SELECT '{n}' AS table_name, seq, '{r.column}' AS column_name FROM {n} "
    f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN "
    f"(SELECT {r.parent_key} FROM {r.parent} WHERE {r.parent_key} IS NOT NULL)"
    for n in AUDITED_TABLES for r in TABLES[n].references])


def _primary_key_sql(name: str) -> str:
    spec = TABLES[name]
    types = dict(spec.columns)
    keys = [f"{sqltext.text_date(c)} AS {c}" if c in spec.date_columns else
            f"nullif({c}, '') AS {c}" if types[c].typeName() == "string" else c for c in spec.key]
    any_null = " OR ".join(f"{c} IS NULL" for c in spec.key)
    cols = ", ".join(spec.key)
    return (f"SELECT '{name}' AS table_name, seq, CASE WHEN {any_null} THEN 'null_key' "
            f"ELSE 'duplicate_key' END AS rule FROM (SELECT DISTINCT seq, {', '.join(keys)} "
            f"FROM {name}) k WHERE {any_null} OR ({cols}) IN (SELECT ({cols}) FROM "
            f"(SELECT DISTINCT seq, {', '.join(keys)} FROM {name}) WHERE NOT ({any_null}) "
            f"GROUP BY {cols} HAVING count(DISTINCT seq) > 1)")


CHECK_PRIMARY_KEYS_SQL = _sql_union([_primary_key_sql(n) for n in AUDITED_TABLES])

AUDIT_ALL_TABLES_SQL = f"""
SELECT table_name, rule, count(*) AS violations, count(DISTINCT seq) AS rows_affected FROM (
  SELECT table_name, seq, 'primary_key' AS rule FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT table_name, seq, 'foreign_key' FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, seq, 'not_null' FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, seq, 'domain' FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT table_name, seq, 'type' FROM ({CHECK_TYPES_SQL}))
GROUP BY table_name, rule"""

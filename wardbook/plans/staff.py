"""Reporting lines of the staff.

``reporting_chain``: for each employee, the top of their supervisor chain and
its length. ``headcount_under_manager``: for each manager, the employees
below them at any depth. Both climb ``supervisor_id`` pointers by pointer
doubling (see ``wardbook.operators.hierarchy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sqltext as _sql
from wardbook.operators.hierarchy import chain_summary, staff_below
from wardbook.sources.tables import HospitalTables


def supervisor_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, nxt: each current employee and its supervisor if that is an employee."""
    emp = HospitalTables(spark, base_dir).current("employee").select(
        F.col("employee_id").alias("id"), "supervisor_id")
    known = emp.select(F.col("id").alias("supervisor_id"), F.lit(True).alias("_known"))
    return (emp.join(known, "supervisor_id", "left")
               .select("id", F.when(F.col("_known"), F.col("supervisor_id")).alias("nxt")))


def reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top of each employee's chain, steps taken, and whether a cycle stopped it."""
    return chain_summary(supervisor_edges(spark, base_dir)).select(
        F.col("id").alias("employee_id"), "top_id", "depth", "cyclic")


def headcount_under_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct employees below each employee that has any."""
    return (staff_below(supervisor_edges(spark, base_dir))
            .where(F.col("staff_count") > 0)
            .select(F.col("id").alias("employee_id"), "staff_count"))


# --- reference SQL ---------------------------------------------------------------
# A recursive walk that carries its path and stops before a revisit (DuckDB
# dialect); tests compare the pointer-doubling plans with it.

_WALK = f"""
WITH RECURSIVE e AS (SELECT employee_id, supervisor_id FROM {_sql.current('employee')}),
     edges AS (SELECT e.employee_id AS id,
                      CASE WHEN s.employee_id IS NOT NULL THEN e.supervisor_id END AS nxt
               FROM e LEFT JOIN e s ON s.employee_id = e.supervisor_id),
     walk(start, node, depth, path) AS (
       SELECT id, id, 0, [id] FROM edges
       UNION ALL
       SELECT w.start, g.nxt, w.depth + 1, list_append(w.path, g.nxt)
       FROM walk w JOIN edges g ON g.id = w.node
       WHERE g.nxt IS NOT NULL AND NOT list_contains(w.path, g.nxt))"""

REPORTING_CHAIN_SQL = f"""{_WALK}
SELECT w.start AS employee_id, w.node AS top_id, CAST(w.depth AS BIGINT) AS depth,
       (g.nxt IS NOT NULL) AS cyclic
FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk) w
JOIN edges g ON g.id = w.node
WHERE w.rn = 1"""

HEADCOUNT_UNDER_MANAGER_SQL = f"""{_WALK}
SELECT node AS employee_id, count(DISTINCT start) AS staff_count
FROM walk WHERE depth > 0 GROUP BY node"""

"""Business rules applied on their own, outside the full load jobs.

* ``limit_room_services``: at most three services per room, by arrival.
* ``validate_supervisors``: audit of the supervisor rank rules.
* ``validate_equipment_age``: refuse old MRI units.

Rules that reject rows write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.functions import sqltext as _sql
from wardbook.operators.keys import drop_redeliveries
from wardbook.operators.rules import Rule, first_failure
from wardbook.plans.loads import (
    EQUIPMENT_AGE_CODE,
    OLD_EQUIPMENT_LAST_YEAR,
    OLD_EQUIPMENT_TYPES,
    ROOM_SERVICE_LIMIT,
    ROOM_SERVICE_LIMIT_CODE,
    SUPERVISOR_REQUIRED_CODE,
)
from wardbook.sources.tables import HospitalTables, read_batch


def room_service_slots(rows: DataFrame, limit: int = ROOM_SERVICE_LIMIT) -> DataFrame:
    """Judge (seq, room_num, service) rows in arrival order against the limit.

    The first row of each pair competes for a slot; later rows of a pair are
    skipped when the pair was accepted, and refused when it was not (the
    room was full then and stays full). Returns the taken rows with
    ``accepted`` and ``error_code``.
    """
    rows = rows.where(F.col("room_num").isNotNull() & F.col("service").isNotNull())
    firsts = (rows.groupBy("room_num", "service").agg(F.min("seq").alias("seq"))
              .select("seq", F.lit(True).alias("_first")))
    rows = rows.join(firsts, "seq", "left")
    w = Window.partitionBy("room_num").orderBy("seq")
    accepted_pairs = (rows.where(F.col("_first").isNotNull())
                      .withColumn("_slot", F.row_number().over(w))
                      .where(F.col("_slot") <= limit)
                      .select("room_num", "service", F.lit(True).alias("_pair_ok")))
    judged = rows.join(accepted_pairs, ["room_num", "service"], "left")
    taken = judged.where(F.col("_first").isNotNull() | F.col("_pair_ok").isNull())
    accepted = F.col("_first").isNotNull() & F.col("_pair_ok").isNotNull()
    return taken.select(
        "seq", "room_num", "service", accepted.alias("accepted"),
        F.when(~accepted, F.lit(ROOM_SERVICE_LIMIT_CODE)).cast("bigint").alias("error_code"))


def limit_room_services(spark: SparkSession, base_dir: str, limit: int = ROOM_SERVICE_LIMIT,
                        out_dir: str | None = None) -> DataFrame:
    """The three-services rule alone over the room-service batch."""
    out_dir = out_dir or new_output_dir(spark, "room_service_limit")
    batch = drop_redeliveries(read_batch(spark, base_dir, "room_service"))
    room_service_slots(batch.select("seq", "room_num", "service"), limit).write.parquet(
        f"{out_dir}/decisions")
    decided = spark.read.parquet(f"{out_dir}/decisions")
    decided.where(~F.col("accepted")).write.parquet(f"{out_dir}/quarantine")
    return decided


def validate_supervisors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees breaking a supervisor rule, first failure per employee.

    Audits the current employee table (lowest ``seq`` per id); the
    supervisor is looked up among those rows whatever its arrival order.
    """
    emp = HospitalTables(spark, base_dir).current("employee").select(
        "employee_id", "emp_rank", "supervisor_id")
    sup = emp.select(F.col("employee_id").alias("supervisor_id"),
                     F.col("emp_rank").alias("_sup_rank"), F.lit(True).alias("_sup_found"))
    fail = first_failure([
        Rule("supervisor_required",
             (F.col("emp_rank") < 2) & F.col("supervisor_id").isNull(), SUPERVISOR_REQUIRED_CODE),
        Rule("unknown_supervisor", F.col("supervisor_id").isNotNull()
             & F.col("_sup_found").isNull()),
        Rule("supervisor_rank", (F.col("emp_rank") == 0) & (F.col("_sup_rank") != 1), -20057),
        Rule("supervisor_rank", (F.col("emp_rank") == 1) & (F.col("_sup_rank") != 2), -20058),
    ])
    return (emp.join(sup, "supervisor_id", "left")
               .withColumn("_fail", fail).where(F.col("_fail").isNotNull())
               .select("employee_id", F.col("_fail.rule").alias("rule"),
                       F.col("_fail.error_code").alias("error_code")))


def validate_equipment_age(spark: SparkSession, base_dir: str,
                           type_ids: tuple[int, ...] = OLD_EQUIPMENT_TYPES,
                           after: int = OLD_EQUIPMENT_LAST_YEAR,
                           out_dir: str | None = None) -> DataFrame:
    """Units of ``type_ids`` bought in ``after`` or earlier, quarantined.

    The type is matched by id, not model name; NULL type or year never match.
    """
    out_dir = out_dir or new_output_dir(spark, "equipment_age")
    batch = drop_redeliveries(read_batch(spark, base_dir, "equipment"))
    refused = (batch.where(F.col("type_id").isin(*type_ids) & (F.col("purchase_year") <= after))
                    .select("seq", "serial_num",
                            F.lit(EQUIPMENT_AGE_CODE).cast("bigint").alias("error_code")))
    refused.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


# --- reference SQL ---------------------------------------------------------------
# The rules above restated over the raw batches (DuckDB dialect); tests compare them.

VALIDATE_EQUIPMENT_AGE_SQL = f"""
SELECT DISTINCT seq, serial_num, CAST({EQUIPMENT_AGE_CODE} AS BIGINT) AS error_code FROM equipment
WHERE type_id IN ({', '.join(map(str, OLD_EQUIPMENT_TYPES))})
  AND purchase_year <= {OLD_EQUIPMENT_LAST_YEAR}"""

VALIDATE_SUPERVISORS_SQL = f"""
WITH e AS {_sql.current('employee')},
     j AS (SELECT e.employee_id,
             CASE WHEN e.emp_rank < 2 AND e.supervisor_id IS NULL THEN 'supervisor_required'
                  WHEN e.supervisor_id IS NOT NULL AND s.employee_id IS NULL THEN 'unknown_supervisor'
                  WHEN e.emp_rank = 0 AND s.emp_rank <> 1 THEN 'supervisor_rank'
                  WHEN e.emp_rank = 1 AND s.emp_rank <> 2 THEN 'supervisor_rank'
             END AS rule,
             CASE WHEN e.emp_rank < 2 AND e.supervisor_id IS NULL THEN {SUPERVISOR_REQUIRED_CODE}
                  WHEN e.supervisor_id IS NOT NULL AND s.employee_id IS NULL THEN NULL
                  WHEN e.emp_rank = 0 AND s.emp_rank <> 1 THEN -20057
                  WHEN e.emp_rank = 1 AND s.emp_rank <> 2 THEN -20058
             END AS error_code
           FROM e LEFT JOIN e s ON s.employee_id = e.supervisor_id)
SELECT employee_id, rule, CAST(error_code AS BIGINT) AS error_code FROM j WHERE rule IS NOT NULL"""

LIMIT_ROOM_SERVICES_SQL = f"""
WITH r AS (SELECT DISTINCT room_num, service, seq FROM room_service
           WHERE room_num IS NOT NULL AND service IS NOT NULL),
     f AS (SELECT *, row_number() OVER (PARTITION BY room_num, service ORDER BY seq) AS prn FROM r),
     firsts AS (SELECT *, row_number() OVER (PARTITION BY room_num ORDER BY seq) AS slot
                FROM f WHERE prn = 1),
     ok AS (SELECT room_num, service, true AS ok FROM firsts WHERE slot <= {ROOM_SERVICE_LIMIT})
SELECT f.seq, f.room_num, f.service, (f.prn = 1 AND ok.ok IS NOT NULL) AS accepted,
       CAST(CASE WHEN NOT (f.prn = 1 AND ok.ok IS NOT NULL) THEN {ROOM_SERVICE_LIMIT_CODE}
            END AS BIGINT) AS error_code
FROM f LEFT JOIN ok USING (room_num, service)
WHERE f.prn = 1 OR ok.ok IS NULL"""

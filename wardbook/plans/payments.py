"""Payment changes, admission upserts and the final admission snapshot.

Insurance is derived, never taken from input: when an admission's total
payment is replaced, its insurance becomes 70% of the total being replaced
(the update rule reads the previous row version). With several changes in
one batch only the last two matter: the final total, and the total the last
change replaced. ``last_two_versions`` extracts both per key with a
skew-safe rank <= 2 limit. Decimal arithmetic is exact.

Every job here writes its resulting table to a new folder (never over a path
the plan reads) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.functions.money import MONEY, insurance_share
from wardbook.operators.keys import drop_redeliveries
from wardbook.operators.ordered import last_two_versions
from wardbook.plans.followups import followup_dates
from wardbook.plans.loads import Loader
from wardbook.sources.tables import read_batch, with_parsed_dates

ADMISSION_COLUMNS = ["admission_num", "admission_date", "leave_date", "total_payment",
                     "insurance_payment", "ssn", "future_visit"]


def apply_changes(admissions: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply total-payment changes in ``seq`` order to stored admissions.

    ``admissions``: stored admission rows (``ADMISSION_COLUMNS``).
    ``changes``: admission_num, total_payment, seq (re-deliveries removed).
    Returns (updated admissions with a ``changes`` count, unknown changes).
    A change with a NULL or unknown admission number changes nothing.
    """
    unknown = changes.join(admissions.select("admission_num"), "admission_num", "left_anti")
    applied = last_two_versions(changes.where(F.col("admission_num").isNotNull()),
                                ["admission_num"], ["total_payment"])
    joined = admissions.join(applied, "admission_num", "left")
    has_changes = F.col("versions").isNotNull()
    replaced = F.when(F.col("prev").isNotNull(), F.col("prev.total_payment")).otherwise(
        F.col("total_payment"))
    updated = joined.select(
        "admission_num", "admission_date", "leave_date",
        F.when(has_changes, F.col("last.total_payment")).otherwise(F.col("total_payment"))
         .cast(MONEY).alias("total_payment"),
        F.when(has_changes, insurance_share(replaced)).otherwise(F.col("insurance_payment"))
         .cast(MONEY).alias("insurance_payment"),
        "ssn", "future_visit",
        F.coalesce("versions", F.lit(0).cast("bigint")).alias("changes"))
    return updated, unknown


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def apply_payment_updates(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Stored admissions after all payment changes, with the number applied.

    Starts from the admissions accepted by the admission load job (insurance
    NULL). Writes the updated admission table, the changes whose admission is
    unknown or NULL, and their number.
    """
    out_dir = out_dir or new_output_dir(spark, "payments")
    loader = Loader(spark, base_dir, f"{out_dir}/load")
    admissions = loader.stored("admission").select(*ADMISSION_COLUMNS)
    changes = drop_redeliveries(read_batch(spark, base_dir, "payment_update"))
    updated, unknown = apply_changes(admissions, changes)
    unknown = _write_read(spark, unknown, f"{out_dir}/unknown_changes")
    unknown.agg(F.count("*").alias("unknown_changes")).write.parquet(f"{out_dir}/unknown_count")
    stored = _write_read(spark, updated, f"{out_dir}/admission")
    return stored.select("admission_num", "total_payment", "insurance_payment", "changes")


def upsert_admissions(spark: SparkSession, base_dir: str, basis: str = "old",
                      out_dir: str | None = None) -> DataFrame:
    """Merge the admission batch by key; later arrivals replace earlier ones.

    ``basis='old'``: insurance is 70% of the total of the version just
    replaced (NULL for a single version). ``basis='new'``: 70% of the final
    version's own total. Supplied insurance values are ignored.
    """
    if basis not in ("old", "new"):
        raise ValueError("basis must be 'old' or 'new'")
    out_dir = out_dir or new_output_dir(spark, "upsert")
    rows = drop_redeliveries(read_batch(spark, base_dir, "admission"))
    rows = with_parsed_dates(rows.where(F.col("admission_num").isNotNull()), "admission")
    value_cols = [c for c in ADMISSION_COLUMNS if c not in ("admission_num", "insurance_payment")]
    versions = last_two_versions(rows, ["admission_num"], value_cols)
    if basis == "old":
        insurance = F.when(F.col("prev").isNotNull(), insurance_share("prev.total_payment"))
    else:
        insurance = insurance_share("last.total_payment")
    merged = versions.select(
        "admission_num", "last.admission_date", "last.leave_date",
        F.col("last.total_payment").alias("total_payment"),
        insurance.cast(MONEY).alias("insurance_payment"),
        "last.ssn", "last.future_visit", "versions")
    return _write_read(spark, merged, f"{out_dir}/admission")


def build_admission_snapshot(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None,
                             loader: Loader | None = None) -> DataFrame:
    """Final stored admissions after loads, follow-up rules and payment changes.

    Stays accepted by the stay load job, in rooms with a service accepted by
    the room-service load job, set the follow-up date (last inserted stay
    decides, start + 3 months) and, through the insurance rule, insurance
    to 70% of the unchanged total. Payment changes then apply in order.
    """
    out_dir = out_dir or new_output_dir(spark, "snapshot")
    loader = loader or Loader(spark, base_dir, f"{out_dir}/load")
    loader.run_all("stay_in", "room_service")
    admissions = loader.stored("admission").select(*ADMISSION_COLUMNS)
    stays = loader.stored("stay_in").select("admission_num", "room_num", "start_date", "seq")
    services = loader.stored("room_service")
    follow = followup_dates(stays, services, admissions).select(
        "admission_num", F.col("future_visit").alias("_visit"), F.lit(True).alias("_touched"))
    after_stays = admissions.join(follow, "admission_num", "left").select(
        "admission_num", "admission_date", "leave_date", "total_payment",
        F.when(F.col("_touched"), insurance_share("total_payment"))
         .otherwise(F.col("insurance_payment")).cast(MONEY).alias("insurance_payment"),
        "ssn",
        F.when(F.col("_touched"), F.col("_visit")).otherwise(F.col("future_visit"))
         .alias("future_visit"))
    changes = drop_redeliveries(read_batch(spark, base_dir, "payment_update"))
    updated, _ = apply_changes(after_stays, changes)
    return _write_read(spark, updated.select(*ADMISSION_COLUMNS), f"{out_dir}/admission")


def insurance_by_patient_rules_on(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Insurance total per ssn over the final admission snapshot."""
    snapshot = build_admission_snapshot(spark, base_dir, out_dir)
    return snapshot.groupBy("ssn").agg(F.sum("insurance_payment").alias("total_insurance"))



def upsert_admissions_new_basis(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """As ``upsert_admissions``, insurance from the final version's own total."""
    return upsert_admissions(spark, base_dir, basis="new", out_dir=out_dir)


# --- reference SQL ---------------------------------------------------------------
# Upserts and payment changes restated over the raw batches (DuckDB dialect).

def _upsert_sql(basis: str) -> str:
    from wardbook.functions import sqltext

    insurance = ("CAST(prev_total * 0.7 AS DECIMAL(20,4))" if basis == "old"
                 else "CAST(total_payment * 0.7 AS DECIMAL(20,4))")
    return f"""
WITH r AS (SELECT DISTINCT * FROM admission WHERE admission_num IS NOT NULL),
     v AS (SELECT *, row_number() OVER w AS rn, lead(total_payment) OVER w AS prev_total,
                  count(*) OVER (PARTITION BY admission_num) AS versions
           FROM r WINDOW w AS (PARTITION BY admission_num ORDER BY seq DESC))
SELECT admission_num, {sqltext.text_date('admission_date')} AS admission_date,
       {sqltext.text_date('leave_date')} AS leave_date, total_payment,
       {insurance} AS insurance_payment, ssn,
       {sqltext.text_date('future_visit')} AS future_visit, versions
FROM v WHERE rn = 1"""


UPSERT_ADMISSIONS_SQL = _upsert_sql("old")
UPSERT_ADMISSIONS_NEW_BASIS_SQL = _upsert_sql("new")


def _payments_sql() -> str:
    from wardbook.plans.loads import LOAD_ADMISSIONS_SQL

    return f"""
WITH adm AS (SELECT a.admission_num, a.total_payment
             FROM (SELECT DISTINCT * FROM admission) a
             JOIN ({LOAD_ADMISSIONS_SQL}) d ON d.seq = a.seq WHERE d.accepted),
     ch AS (SELECT DISTINCT * FROM payment_update
            WHERE admission_num IN (SELECT admission_num FROM adm)),
     c AS (SELECT admission_num, total_payment, row_number() OVER w AS rn,
                  lead(total_payment) OVER w AS prev,
                  count(*) OVER (PARTITION BY admission_num) AS n
           FROM ch WINDOW w AS (PARTITION BY admission_num ORDER BY seq DESC))
SELECT adm.admission_num,
       CASE WHEN c.n IS NULL THEN adm.total_payment ELSE c.total_payment END AS total_payment,
       CASE WHEN c.n IS NULL THEN NULL
            WHEN c.n = 1 THEN CAST(adm.total_payment * 0.7 AS DECIMAL(20,4))
            ELSE CAST(c.prev * 0.7 AS DECIMAL(20,4)) END AS insurance_payment,
       CAST(coalesce(c.n, 0) AS BIGINT) AS changes
FROM adm LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (admission_num)"""


APPLY_PAYMENT_UPDATES_SQL = _payments_sql()


def _snapshot_sql() -> str:
    from wardbook.functions import sqltext
    from wardbook.plans.loads import (
        LOAD_ADMISSIONS_SQL,
        LOAD_ROOM_SERVICES_SQL,
        LOAD_STAYS_SQL,
    )

    cols = ("admission_num, admission_date, leave_date, total_payment, insurance_payment, "
            "ssn, future_visit")
    return f"""
WITH adm AS (SELECT a.admission_num, {sqltext.text_date('a.admission_date')} AS admission_date,
                    {sqltext.text_date('a.leave_date')} AS leave_date, a.total_payment,
                    a.ssn, {sqltext.text_date('a.future_visit')} AS future_visit
             FROM (SELECT DISTINCT * FROM admission) a
             JOIN ({LOAD_ADMISSIONS_SQL}) d ON d.seq = a.seq WHERE d.accepted),
     stays AS (SELECT admission_num, arg_max(start_date, seq) AS start_date
               FROM ({LOAD_STAYS_SQL}) WHERE accepted AND room_num IN
                    (SELECT room_num FROM ({LOAD_ROOM_SERVICES_SQL}) WHERE accepted)
               GROUP BY admission_num),
     after_stays AS (
       SELECT adm.admission_num, admission_date, leave_date, total_payment,
              CASE WHEN s.admission_num IS NOT NULL
                   THEN CAST(total_payment * 0.7 AS DECIMAL(20,4)) END AS insurance_payment,
              ssn,
              CASE WHEN s.admission_num IS NOT NULL
                   THEN {sqltext.shift_months('s.start_date', 3)} ELSE future_visit END
                AS future_visit
       FROM adm LEFT JOIN stays s USING (admission_num)),
     ch AS (SELECT DISTINCT * FROM payment_update
            WHERE admission_num IN (SELECT admission_num FROM adm)),
     c AS (SELECT admission_num, total_payment, row_number() OVER w AS rn,
                  lead(total_payment) OVER w AS prev,
                  count(*) OVER (PARTITION BY admission_num) AS n
           FROM ch WINDOW w AS (PARTITION BY admission_num ORDER BY seq DESC)),
     final AS (
       SELECT x.admission_num, x.admission_date, x.leave_date,
              CASE WHEN c.n IS NULL THEN x.total_payment ELSE c.total_payment END
                AS total_payment,
              CASE WHEN c.n IS NULL THEN x.insurance_payment
                   WHEN c.n = 1 THEN CAST(x.total_payment * 0.7 AS DECIMAL(20,4))
                   ELSE CAST(c.prev * 0.7 AS DECIMAL(20,4)) END AS insurance_payment,
              x.ssn, x.future_visit
       FROM after_stays x LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (admission_num))
SELECT {cols} FROM final"""


BUILD_ADMISSION_SNAPSHOT_SQL = _snapshot_sql()

INSURANCE_BY_PATIENT_RULES_ON_SQL = f"""
SELECT ssn, sum(insurance_payment) AS total_insurance FROM ({BUILD_ADMISSION_SNAPSHOT_SQL})
GROUP BY ssn"""

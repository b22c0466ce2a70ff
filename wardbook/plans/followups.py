"""Follow-up scheduling and prior-doctor lists (the insert-time rules).

``schedule_followups``: a stay in a room that offers a service sets the
admission's follow-up date to the stay's start plus three months. The last
inserted qualifying stay (highest ``seq``) decides, not the latest by date.
By default any service qualifies; ``service`` restricts it to one name.

``prior_doctors``: when an admission arrives, the doctors who examined the
same patient in earlier-arriving admissions, by distinct name pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sqltext as _sql
from wardbook.functions.dates import shift_months
from wardbook.functions.text import display_name
from wardbook.sources.tables import HospitalTables

FOLLOWUP_MONTHS = 3


def followup_dates(stays: DataFrame, room_services: DataFrame, admissions: DataFrame,
                   service: str | None = None, months: int = FOLLOWUP_MONTHS) -> DataFrame:
    """(admission_num, future_visit, stay_seq) from the last qualifying stay.

    ``stays``: admission_num, room_num, start_date (date), seq.
    ``room_services``: room_num, service. ``admissions``: admission_num.
    The per-admission pick is a ``max_by`` aggregate, combined map-side.
    """
    services = room_services.where(F.col("service").isNotNull())
    if service is not None:
        services = services.where(F.col("service") == F.lit(service))
    rooms = services.select("room_num").distinct()
    last = (stays.join(rooms, "room_num", "left_semi")
                 .groupBy("admission_num")
                 .agg(F.max_by(F.struct("seq", "start_date"), "seq").alias("_last")))
    return (last.join(admissions.select("admission_num"), "admission_num", "left_semi")
                .select("admission_num",
                        shift_months(F.col("_last.start_date"), months).alias("future_visit"),
                        F.col("_last.seq").alias("stay_seq")))


def schedule_followups(spark: SparkSession, base_dir: str, service: str | None = None,
                       months: int = FOLLOWUP_MONTHS) -> DataFrame:
    """Follow-up dates set by the last inserted stay in a room with a service."""
    t = HospitalTables(spark, base_dir)
    stays = t.current_keys("stay_in", with_seq=True)
    return followup_dates(stays, t.current_keys("room_service"), t.current_keys("admission"),
                          service, months).select("admission_num", "future_visit")


def icu_followups(spark: SparkSession, base_dir: str,
                  service: str = "Intensive Care Unit") -> DataFrame:
    """Follow-up dates set only by stays in rooms offering ``service``."""
    return schedule_followups(spark, base_dir, service=service)


def prior_doctor_names(arrivals: DataFrame, history: DataFrame, exams: DataFrame,
                       doctors: DataFrame) -> DataFrame:
    """Doctor names each arriving admission's patient had in earlier admissions.

    ``arrivals``: admission_num, ssn, seq of the admissions to report on.
    ``history``: admission_num, ssn, seq of all admissions known (arrivals
    included). ``exams``: doctor_id, admission_num. ``doctors``: doctor_id,
    first_name, last_name.

    Instead of pairing every admission with every earlier one, each
    (patient, doctor name) gets the ``seq`` of the first admission it
    appeared in; an arrival then lists the names whose first appearance
    is earlier than itself. Work is proportional to the output.
    """
    named = (exams.select("doctor_id", "admission_num")
             .join(doctors.select("doctor_id", "first_name", "last_name"), "doctor_id")
             .join(history.where(F.col("ssn").isNotNull())
                   .select("admission_num", "ssn", F.col("seq").alias("adm_seq")),
                   "admission_num"))
    first_seen = (named.groupBy("ssn", "first_name", "last_name")
                       .agg(F.min("adm_seq").alias("first_seq")))
    a = arrivals.where(F.col("ssn").isNotNull()).select("admission_num", "ssn", "seq").alias("a")
    f = first_seen.alias("f")
    return (a.join(f, (F.col("a.ssn") == F.col("f.ssn")) & (F.col("f.first_seq") < F.col("a.seq")))
             .select(F.col("a.admission_num").alias("admission_num"),
                     display_name(F.col("f.first_name"), F.col("f.last_name"))
                     .alias("doctor_name"))
             .distinct())


def prior_doctors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each admission, names of doctors who examined the patient earlier."""
    t = HospitalTables(spark, base_dir)
    adm = t.current("admission").select("admission_num", "ssn", "seq")
    return prior_doctor_names(adm, adm, t.current_keys("examine"), t.current("doctor"))


# --- reference SQL ---------------------------------------------------------------
# The rules above restated over the raw batches (DuckDB dialect); tests compare them.

def _followups_sql(service_filter: str) -> str:
    return f"""
SELECT s.admission_num,
       {_sql.shift_months("arg_max(s.start_date, s.seq)", FOLLOWUP_MONTHS)} AS future_visit
FROM {_sql.current('stay_in')} s
WHERE s.room_num IN (SELECT room_num FROM {_sql.current('room_service')} {service_filter})
  AND s.admission_num IN (SELECT admission_num FROM {_sql.current('admission')})
GROUP BY s.admission_num"""


SCHEDULE_FOLLOWUPS_SQL = _followups_sql("")

ICU_FOLLOWUPS_SQL = _followups_sql("WHERE service = 'Intensive Care Unit'")

PRIOR_DOCTORS_SQL = f"""
WITH a AS (SELECT admission_num, ssn, seq FROM {_sql.current('admission')}),
     named AS (
  SELECT a.ssn, d.first_name, d.last_name, a.seq
  FROM {_sql.current('examine')} e
  JOIN {_sql.current('doctor')} d ON d.doctor_id = e.doctor_id
  JOIN a ON a.admission_num = e.admission_num WHERE a.ssn IS NOT NULL)
SELECT DISTINCT x.admission_num,
       coalesce(n.first_name, '') || ' ' || coalesce(n.last_name, '') AS doctor_name
FROM a x JOIN named n ON n.ssn = x.ssn AND n.seq < x.seq"""

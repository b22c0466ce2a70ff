"""Analytic reports over the current tables.

Every report reads the insert batches under one folder and first cuts each
table to one row per primary key (the earliest arrival), dropping rows with
a NULL key part; text dates are parsed. Results are unordered.

Plans aggregate before they join (counts per key are computed on the fact
table, then joined to the dimension for names), so the large side is reduced
map-side before any shuffle, and hot keys (room 11, doctor 10000) are
combined per partition. Dimension joins are left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardbook.functions import sqltext as _sql
from wardbook.functions.dates import parse_text_date, shift_months
from wardbook.functions.text import display_name
from wardbook.operators.keys import drop_redeliveries, first_per_key
from wardbook.sources.tables import HospitalTables

ICU_SERVICE = "Intensive Care Unit"

# Rank labels of the staff headcount report, by emp_rank.
RANK_LABELS = [(0, "Regular employees"), (1, "Division managers"), (2, "General managers")]


def _tables(spark: SparkSession, base_dir: str) -> HospitalTables:
    return HospitalTables(spark, base_dir)


# --- rooms, equipment, staff -------------------------------------------------

def occupied_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms whose occupied flag is exactly 1."""
    room = _tables(spark, base_dir).current("room")
    return room.where(F.col("occupied_flag") == 1).select("room_num")


def direct_reports(spark: SparkSession, base_dir: str, supervisor_id: int = 6) -> DataFrame:
    """Employees one level below ``supervisor_id`` (no indirect staff)."""
    emp = _tables(spark, base_dir).current("employee")
    return (emp.where(F.col("supervisor_id") == F.lit(supervisor_id))
               .select("employee_id", "first_name", "last_name", "salary"))


def equipment_location(spark: SparkSession, base_dir: str, serial_num: str) -> DataFrame:
    """Room of one unit, by exact serial number; the filter reaches the scan."""
    eq = _tables(spark, base_dir).current("equipment")
    return eq.where(F.col("serial_num") == F.lit(serial_num)).select("room_num")


def headcount_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees per rank label; ranks without a label are not counted."""
    emp = _tables(spark, base_dir).current("employee")
    counts = emp.groupBy("emp_rank").agg(F.count(F.lit(1)).alias("employee_count"))
    labels = spark.createDataFrame(
        RANK_LABELS,
        StructType([StructField("emp_rank", LongType(), False),
                    StructField("employee_type", StringType(), False)]))
    # Three literal rows: a fixed-size broadcast.
    return (counts.join(F.broadcast(labels), "emp_rank")
                  .select("employee_type", "employee_count"))


def common_equipment_types(spark: SparkSession, base_dir: str,
                           more_than: int = 3) -> DataFrame:
    """Equipment types with more than ``more_than`` units, with their model."""
    t = _tables(spark, base_dir)
    units = (t.current("equipment").where(F.col("type_id").isNotNull())
              .groupBy("type_id").agg(F.count(F.lit(1)).alias("quantity"))
              .where(F.col("quantity") > more_than))
    types = t.current("equipment_type").select("type_id", "model")
    return units.join(types, "type_id").select("type_id", "model", "quantity")


def types_bought_in_both_years(spark: SparkSession, base_dir: str,
                               a: int = 2010, b: int = 2011) -> DataFrame:
    """Distinct type ids bought in year ``a`` and in year ``b``.

    ``intersect`` matches NULL with NULL, so an unknown type bought in both
    years gives one NULL row.
    """
    eq = _tables(spark, base_dir).current("equipment")
    in_a = eq.where(F.col("purchase_year") == a).select("type_id")
    in_b = eq.where(F.col("purchase_year") == b).select("type_id")
    return in_a.intersect(in_b)


def widest_room_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with access to the most rooms, all ties kept."""
    access = _tables(spark, base_dir).current_keys("room_access")
    counts = access.groupBy("employee_id").agg(F.count(F.lit(1)).alias("room_count"))
    top = counts.agg(F.max("room_count").alias("room_count"))
    return counts.join(top, "room_count").select("employee_id", "room_count")


def room_service_limit_audit(spark: SparkSession, base_dir: str,
                             limit: int = 3) -> DataFrame:
    """Rooms offering more than ``limit`` distinct services."""
    rs = _tables(spark, base_dir).batch("room_service")
    return (rs.where(F.col("room_num").isNotNull() & F.col("service").isNotNull())
              .select("room_num", "service").distinct()
              .groupBy("room_num").agg(F.count(F.lit(1)).alias("service_count"))
              .where(F.col("service_count") > limit))


def display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per patient, doctor and employee."""
    t = _tables(spark, base_dir)
    parts = []
    for table, key in (("patient", "ssn"), ("doctor", "doctor_id"), ("employee", "employee_id")):
        parts.append(t.current(table).select(
            F.lit(table).alias("person_table"),
            F.col(key).alias("person_id"),
            display_name("first_name", "last_name").alias("display_name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- patients and admissions ------------------------------------------------

def insurance_by_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact insurance total per ssn over admissions as supplied (NULL ssn is a group)."""
    adm = _tables(spark, base_dir).current("admission")
    return adm.groupBy("ssn").agg(F.sum("insurance_payment").alias("total_insurance"))


def admissions_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per admitted patient, with names."""
    t = _tables(spark, base_dir)
    counts = (t.current("admission").where(F.col("ssn").isNotNull())
               .groupBy("ssn").agg(F.count(F.lit(1)).alias("admission_count")))
    patients = t.current("patient").select("ssn", "first_name", "last_name")
    return (counts.join(patients, "ssn")
                  .select("ssn", "first_name", "last_name", "admission_count"))


def scheduled_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per admission with a follow-up date and a known patient."""
    t = _tables(spark, base_dir)
    adm = (t.current("admission").where(F.col("future_visit").isNotNull())
            .select("ssn", "future_visit"))
    patients = t.current("patient").select("ssn", "first_name", "last_name")
    return adm.join(patients, "ssn").select("ssn", "first_name", "last_name", "future_visit")


def admissions_of(t: HospitalTables, ssn: int) -> DataFrame:
    """Current admissions of one patient.

    An admission may have come with another ssn first, so the cut to one row needs all its
    rows, but only those of admissions that ever carried this ssn.
    """
    numbers = t.batch("admission").where(F.col("ssn") == F.lit(ssn)).select("admission_num")
    rows = t.typed("admission").join(numbers.distinct(), "admission_num", "left_semi")
    return first_per_key(rows, ["admission_num"]).where(F.col("ssn") == F.lit(ssn))


def patient_scheduled_visits(spark: SparkSession, base_dir: str, ssn: int) -> DataFrame:
    """All follow-up dates of one patient, if the patient is known."""
    t = _tables(spark, base_dir)
    known = t.batch("patient").where(F.col("ssn") == F.lit(ssn)).select("ssn")
    return (admissions_of(t, ssn).where(F.col("future_visit").isNotNull())
            .join(known, "ssn", "left_semi").select("future_visit"))


def repeat_doctors_all_patients(spark: SparkSession, base_dir: str,
                                more_than: int = 2) -> DataFrame:
    """(ssn, doctor) pairs where the doctor examined the patient in more than
    ``more_than`` distinct admissions."""
    t = _tables(spark, base_dir)
    exams = t.current_keys("examine")
    adm = t.current("admission").where(F.col("ssn").isNotNull()).select("admission_num", "ssn")
    return (exams.join(adm, "admission_num")
                 .groupBy("ssn", "doctor_id")
                 .agg(F.count(F.lit(1)).alias("admission_count"))
                 .where(F.col("admission_count") > more_than))


def repeat_doctors(spark: SparkSession, base_dir: str, ssn: int,
                   more_than: int = 2) -> DataFrame:
    """Doctors who examined patient ``ssn`` in more than ``more_than`` admissions."""
    t = _tables(spark, base_dir)
    adm = admissions_of(t, ssn).select("admission_num")
    exams = t.current_keys("examine")
    return (exams.join(adm, "admission_num")
                 .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > more_than).select("doctor_id"))


def patient_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per patient: admissions, examining doctors and number of stays.

    Each detail list is aggregated on its own (admissions, doctors, stays)
    and joined to the patient once, so no admission x doctor x stay product
    is ever formed.
    """
    t = _tables(spark, base_dir)
    patients = t.current("patient").select("ssn", "first_name", "last_name")
    adm = t.current("admission").where(F.col("ssn").isNotNull()).select("admission_num", "ssn")
    admissions = adm.groupBy("ssn").agg(
        F.sort_array(F.collect_list("admission_num")).alias("admission_nums"))
    doctors = (t.current_keys("examine")
               .join(adm, "admission_num").select("ssn", "doctor_id").distinct()
               .groupBy("ssn").agg(F.sort_array(F.collect_list("doctor_id")).alias("doctor_ids")))
    stays = (t.current_keys("stay_in").select("admission_num").join(adm, "admission_num")
             .groupBy("ssn").agg(F.count(F.lit(1)).alias("stay_count")))
    empty = F.array().cast("array<bigint>")
    return (patients.join(admissions, "ssn", "left")
                    .join(doctors, "ssn", "left")
                    .join(stays, "ssn", "left")
                    .select("ssn", "first_name", "last_name",
                            F.coalesce("admission_nums", empty).alias("admission_nums"),
                            F.coalesce("doctor_ids", empty).alias("doctor_ids"),
                            F.coalesce("stay_count", F.lit(0).cast("bigint")).alias("stay_count")))


# --- intensive care ---------------------------------------------------------

def _rooms_with_service(t: HospitalTables, service: str | None) -> DataFrame:
    rs = t.current_keys("room_service")
    if service is not None:
        rs = rs.where(F.col("service") == F.lit(service))
    return rs.select("room_num").distinct()


def critical_stays(t: HospitalTables, service: str = ICU_SERVICE) -> DataFrame:
    """Current stays in rooms offering ``service``, with the admission's ssn.

    The service filter shrinks room_service to a handful of rooms before the
    semi-join, so the hot ward room drops out of the stay side early.
    """
    stays = t.current_keys("stay_in").select("admission_num", "room_num")
    rooms = _rooms_with_service(t, service)
    adm = t.current("admission").where(F.col("ssn").isNotNull()).select("admission_num", "ssn")
    return stays.join(rooms, "room_num", "left_semi").join(adm, "admission_num")


def critical_cases(spark: SparkSession, base_dir: str, service: str = ICU_SERVICE,
                   publish: bool = True) -> DataFrame:
    """Per patient, the number of stays in rooms offering ``service``.

    Two qualifying stays in one admission count twice. The result is also
    published as the temporary view ``critical_cases``.
    """
    t = _tables(spark, base_dir)
    counts = critical_stays(t, service).groupBy("ssn").agg(
        F.count(F.lit(1)).alias("icu_count"))
    patients = t.current("patient").select("ssn", "first_name", "last_name")
    result = counts.join(patients, "ssn").select("ssn", "first_name", "last_name", "icu_count")
    if publish:
        result.createOrReplaceTempView("critical_cases")
    return result


def critical_cases_by_admission(spark: SparkSession, base_dir: str,
                                service: str = ICU_SERVICE) -> DataFrame:
    """Per patient, the number of distinct admissions with a qualifying stay."""
    t = _tables(spark, base_dir)
    counts = (critical_stays(t, service).select("ssn", "admission_num").distinct()
              .groupBy("ssn").agg(F.count(F.lit(1)).alias("icu_admissions")))
    patients = t.current("patient").select("ssn", "first_name", "last_name")
    return counts.join(patients, "ssn").select("ssn", "first_name", "last_name", "icu_admissions")


def frequent_critical_cases(spark: SparkSession, base_dir: str, more_than: int = 4) -> DataFrame:
    """Patients with more than ``more_than`` intensive-care stays."""
    return (critical_cases(spark, base_dir, publish=False)
            .where(F.col("icu_count") > more_than)
            .select("ssn", "first_name", "last_name"))


# --- doctors ------------------------------------------------------------------

def _load_label(count_col, more_than: int):
    return F.when(count_col > more_than, F.lit("Overloaded")).otherwise(F.lit("Underloaded"))


def doctors_load(spark: SparkSession, base_dir: str, more_than: int = 10,
                 publish: bool = True) -> DataFrame:
    """Overloaded / Underloaded label per examining doctor.

    Doctors without examinations are absent. Published as ``doctors_load``.
    """
    t = _tables(spark, base_dir)
    counts = t.current_keys("examine").groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    doctors = t.current("doctor").select("doctor_id", "gender")
    result = counts.join(doctors, "doctor_id").select(
        "doctor_id", "gender", _load_label(F.col("n"), more_than).alias("load"))
    if publish:
        result.createOrReplaceTempView("doctors_load")
    return result


def doctors_load_with_idle(spark: SparkSession, base_dir: str, more_than: int = 10) -> DataFrame:
    """Load label for every doctor; doctors without examinations are Underloaded."""
    t = _tables(spark, base_dir)
    counts = t.current_keys("examine").groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("examinations"))
    doctors = t.current("doctor").select("doctor_id", "gender")
    exams = F.coalesce(F.col("examinations"), F.lit(0).cast("bigint"))
    return doctors.join(counts, "doctor_id", "left").select(
        "doctor_id", "gender", exams.alias("examinations"),
        _load_label(exams, more_than).alias("load"))


def overloaded_doctors(spark: SparkSession, base_dir: str, gender: str = "F",
                       more_than: int = 10) -> DataFrame:
    """Overloaded doctors of one gender, with names."""
    t = _tables(spark, base_dir)
    load = doctors_load(spark, base_dir, more_than, publish=False)
    names = t.current("doctor").select("doctor_id", "first_name", "last_name")
    return (load.where((F.col("load") == "Overloaded") & (F.col("gender") == F.lit(gender)))
                .join(names, "doctor_id").select("doctor_id", "first_name", "last_name"))


def critical_case_comments(spark: SparkSession, base_dir: str,
                           service: str = ICU_SERVICE, more_than: int = 10) -> DataFrame:
    """Comments by underloaded doctors on any admission of an intensive-care patient.

    Both filters are semi-joins against sets unique on their key, so each
    examination appears at most once and equal rows from different
    examinations all stay.
    """
    t = _tables(spark, base_dir)
    exams = t.current("examine").select("doctor_id", "admission_num", "doctor_comment")
    adm = t.current("admission").where(F.col("ssn").isNotNull()).select("admission_num", "ssn")
    critical = critical_cases(spark, base_dir, service, publish=False).select("ssn")
    underloaded = (doctors_load(spark, base_dir, more_than, publish=False)
                   .where(F.col("load") == "Underloaded").select("doctor_id"))
    return (exams.join(adm, "admission_num")
                 .join(critical, "ssn", "left_semi")
                 .join(underloaded, "doctor_id", "left_semi")
                 .select("doctor_id", "ssn", "doctor_comment"))


# --- dates ----------------------------------------------------------------------

def shift_stay_months(spark: SparkSession, base_dir: str, months: int = 3) -> DataFrame:
    """Each stay's parsed start date shifted by ``months``, month ends kept."""
    stays = drop_redeliveries(_tables(spark, base_dir).batch("stay_in").select("seq", "start_date"))
    parsed = stays.select("seq", parse_text_date("start_date").alias("start_date"))
    return (parsed.where(F.col("start_date").isNotNull())
                  .select("seq", "start_date", shift_months("start_date", months).alias("shifted")))


# Date columns of each table that carries text dates.
DATE_COLUMNS = (
    ("admission", ("admission_date", "leave_date", "future_visit")),
    ("stay_in", ("start_date", "end_date")),
    ("equipment", ("last_inspection",)),
)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-NULL text date with its parsed value (NULL where it does not parse)."""
    t = _tables(spark, base_dir)
    parts = []
    for table, columns in DATE_COLUMNS:
        batch = t.batch(table).select("seq", *columns)
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns]))
        long = batch.select("seq", cells.alias("cell")).select("seq", "cell.*")
        parts.append(long.where(F.col("raw").isNotNull())
                         .select(F.lit(table).alias("table_name"), "seq", "column_name", "raw"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return drop_redeliveries(out).withColumn("value", parse_text_date("raw"))


def scan_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admission batch as given, text dates converted to dates."""
    return _tables(spark, base_dir).typed("admission")


# --- reference SQL ---------------------------------------------------------------
# Independent restatements of the reports above over the raw batches
# (DuckDB dialect, tables registered as views by name); tests compare them.

_ICU_STAYS = f"""
  SELECT a.ssn, s.admission_num
  FROM {_sql.current('stay_in')} s
  JOIN (SELECT DISTINCT room_num FROM {_sql.current('room_service')}
        WHERE service = 'Intensive Care Unit') r ON r.room_num = s.room_num
  JOIN {_sql.current('admission')} a ON a.admission_num = s.admission_num
  WHERE a.ssn IS NOT NULL"""

_CRITICAL = f"""
  SELECT p.ssn, p.first_name, p.last_name, c.icu_count
  FROM (SELECT ssn, count(*) AS icu_count FROM ({_ICU_STAYS}) GROUP BY ssn) c
  JOIN {_sql.current('patient')} p ON p.ssn = c.ssn"""

_LOAD = f"""
  SELECT d.doctor_id, d.gender,
         CASE WHEN e.n > 10 THEN 'Overloaded' ELSE 'Underloaded' END AS load
  FROM (SELECT doctor_id, count(*) AS n FROM {_sql.current('examine')} GROUP BY doctor_id) e
  JOIN {_sql.current('doctor')} d ON d.doctor_id = e.doctor_id"""

OCCUPIED_ROOMS_SQL = f"SELECT room_num FROM {_sql.current('room')} WHERE occupied_flag = 1"

DIRECT_REPORTS_SQL = f"""
SELECT employee_id, first_name, last_name, salary FROM {_sql.current('employee')}
WHERE supervisor_id = 6"""

HEADCOUNT_BY_RANK_SQL = f"""
SELECT l.employee_type, count(*) AS employee_count
FROM {_sql.current('employee')} e
JOIN (VALUES (0, 'Regular employees'), (1, 'Division managers'), (2, 'General managers'))
     AS l(emp_rank, employee_type) ON l.emp_rank = e.emp_rank
GROUP BY l.employee_type"""

COMMON_EQUIPMENT_TYPES_SQL = f"""
SELECT t.type_id, t.model, u.quantity
FROM (SELECT type_id, count(*) AS quantity FROM {_sql.current('equipment')}
      WHERE type_id IS NOT NULL GROUP BY type_id HAVING count(*) > 3) u
JOIN {_sql.current('equipment_type')} t ON t.type_id = u.type_id"""

TYPES_BOUGHT_IN_BOTH_YEARS_SQL = f"""
SELECT type_id FROM {_sql.current('equipment')} WHERE purchase_year = 2010
INTERSECT
SELECT type_id FROM {_sql.current('equipment')} WHERE purchase_year = 2011"""

WIDEST_ROOM_ACCESS_SQL = f"""
WITH c AS (SELECT employee_id, count(*) AS room_count FROM {_sql.current('room_access')}
           GROUP BY employee_id)
SELECT employee_id, room_count FROM c WHERE room_count = (SELECT max(room_count) FROM c)"""

ROOM_SERVICE_LIMIT_AUDIT_SQL = """
SELECT room_num, count(*) AS service_count
FROM (SELECT DISTINCT room_num, service FROM room_service
      WHERE room_num IS NOT NULL AND service IS NOT NULL)
GROUP BY room_num HAVING count(*) > 3"""

DISPLAY_NAMES_SQL = f"""
SELECT 'patient' AS person_table, ssn AS person_id,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS display_name
FROM {_sql.current('patient')}
UNION ALL
SELECT 'doctor', doctor_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '')
FROM {_sql.current('doctor')}
UNION ALL
SELECT 'employee', employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '')
FROM {_sql.current('employee')}"""

INSURANCE_BY_PATIENT_SQL = f"""
SELECT ssn, sum(insurance_payment) AS total_insurance FROM {_sql.current('admission')}
GROUP BY ssn"""

ADMISSIONS_PER_PATIENT_SQL = f"""
SELECT p.ssn, p.first_name, p.last_name, c.admission_count
FROM (SELECT ssn, count(*) AS admission_count FROM {_sql.current('admission')}
      WHERE ssn IS NOT NULL GROUP BY ssn) c
JOIN {_sql.current('patient')} p ON p.ssn = c.ssn"""

SCHEDULED_VISITS_SQL = f"""
SELECT p.ssn, p.first_name, p.last_name, a.future_visit
FROM {_sql.current('admission')} a JOIN {_sql.current('patient')} p ON p.ssn = a.ssn
WHERE a.future_visit IS NOT NULL"""

REPEAT_DOCTORS_ALL_PATIENTS_SQL = f"""
SELECT a.ssn, e.doctor_id, count(*) AS admission_count
FROM {_sql.current('examine')} e
JOIN {_sql.current('admission')} a ON a.admission_num = e.admission_num
WHERE a.ssn IS NOT NULL
GROUP BY a.ssn, e.doctor_id HAVING count(*) > 2"""

CRITICAL_CASES_SQL = _CRITICAL

CRITICAL_CASES_BY_ADMISSION_SQL = f"""
SELECT p.ssn, p.first_name, p.last_name, c.icu_admissions
FROM (SELECT ssn, count(DISTINCT admission_num) AS icu_admissions FROM ({_ICU_STAYS})
      GROUP BY ssn) c
JOIN {_sql.current('patient')} p ON p.ssn = c.ssn"""

FREQUENT_CRITICAL_CASES_SQL = f"""
SELECT ssn, first_name, last_name FROM ({_CRITICAL}) WHERE icu_count > 4"""

DOCTORS_LOAD_SQL = _LOAD

DOCTORS_LOAD_WITH_IDLE_SQL = f"""
SELECT d.doctor_id, d.gender, coalesce(e.n, 0) AS examinations,
       CASE WHEN coalesce(e.n, 0) > 10 THEN 'Overloaded' ELSE 'Underloaded' END AS load
FROM {_sql.current('doctor')} d
LEFT JOIN (SELECT doctor_id, count(*) AS n FROM {_sql.current('examine')}
           GROUP BY doctor_id) e ON e.doctor_id = d.doctor_id"""

OVERLOADED_DOCTORS_SQL = f"""
SELECT d.doctor_id, d.first_name, d.last_name
FROM ({_LOAD}) l JOIN {_sql.current('doctor')} d ON d.doctor_id = l.doctor_id
WHERE l.load = 'Overloaded' AND l.gender = 'F'"""

CRITICAL_CASE_COMMENTS_SQL = f"""
SELECT e.doctor_id, a.ssn, e.doctor_comment
FROM {_sql.current('examine')} e
JOIN {_sql.current('admission')} a ON a.admission_num = e.admission_num
WHERE a.ssn IN (SELECT ssn FROM ({_CRITICAL}))
  AND e.doctor_id IN (SELECT doctor_id FROM ({_LOAD}) WHERE load = 'Underloaded')"""

PATIENT_HISTORY_SQL = f"""
WITH adm AS (SELECT admission_num, ssn FROM {_sql.current('admission')} WHERE ssn IS NOT NULL)
SELECT p.ssn, p.first_name, p.last_name,
  coalesce((SELECT list(a.admission_num ORDER BY a.admission_num) FROM adm a
            WHERE a.ssn = p.ssn), []) AS admission_nums,
  coalesce((SELECT list(DISTINCT e.doctor_id ORDER BY e.doctor_id)
            FROM {_sql.current('examine')} e JOIN adm a ON a.admission_num = e.admission_num
            WHERE a.ssn = p.ssn), []) AS doctor_ids,
  (SELECT count(*) FROM {_sql.current('stay_in')} s JOIN adm a ON a.admission_num = s.admission_num
   WHERE a.ssn = p.ssn) AS stay_count
FROM {_sql.current('patient')} p"""

SHIFT_MONTHS_SQL = f"""
SELECT seq, start_date, {_sql.shift_months('start_date', 3)} AS shifted
FROM (SELECT DISTINCT seq, {_sql.text_date('start_date')} AS start_date FROM stay_in)
WHERE start_date IS NOT NULL"""

NORMALIZE_DATES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, seq, '{c}' AS column_name, {c} AS raw, "
    f"{_sql.text_date(c)} AS value FROM {t} WHERE {c} IS NOT NULL"
    for t, cols in DATE_COLUMNS for c in cols)

SCAN_ADMISSIONS_SQL = f"SELECT {_sql.typed('admission')} FROM admission"

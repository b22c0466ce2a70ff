"""Reports for a table of keys.

The console lookups of one key become joins against a ``DataFrame`` of keys,
so one plan answers any number of lookups. Keys are applied with
``left_semi`` joins: repeated keys give one result and unknown keys none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.sources.tables import HospitalTables


def _keyed(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    # Distinct keys: a key that repeats very often would land in one task.
    wanted = keys.select(column).where(F.col(column).isNotNull()).distinct()
    return df.join(wanted, column, "left_semi")


def patient_report(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """Patient details for the ``ssn`` values in ``keys``; phone numbers left out."""
    patients = HospitalTables(spark, base_dir).current("patient")
    return _keyed(patients, keys, "ssn").select("ssn", "first_name", "last_name", "address")


def doctor_report(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """Doctor details for the ``doctor_id`` values in ``keys``; specialty left out."""
    doctors = HospitalTables(spark, base_dir).current("doctor")
    return _keyed(doctors, keys, "doctor_id").select("doctor_id", "first_name", "last_name",
                                                     "gender")


def admission_summary(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """Admission header for the ``admission_num`` values in ``keys``."""
    adm = HospitalTables(spark, base_dir).current("admission")
    return _keyed(adm, keys, "admission_num").select("admission_num", "ssn", "admission_date",
                                                     "total_payment")


def admission_stays(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """Room stays of the key admissions, open stays (NULL end) included."""
    stays = HospitalTables(spark, base_dir).current("stay_in")
    return _keyed(stays, keys, "admission_num").select("admission_num", "room_num",
                                                       "start_date", "end_date")


def admission_doctors(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """Distinct doctors who examined each key admission."""
    exams = HospitalTables(spark, base_dir).current_keys("examine")
    return (_keyed(exams, keys, "admission_num")
            .select("admission_num", "doctor_id").distinct())


def admission_report(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """One master-detail row per key admission: header, stays and doctors.

    Stays and doctors are aggregated separately (never joined to each other),
    each into a sorted array, then left-joined to the header; a missing list
    becomes an empty array.
    """
    header = admission_summary(spark, base_dir, keys)
    stays = (admission_stays(spark, base_dir, keys)
             .groupBy("admission_num")
             .agg(F.sort_array(F.collect_list(F.struct("start_date", "room_num", "end_date")))
                  .alias("_stays")))
    stays = stays.select("admission_num", F.transform(
        "_stays", lambda s: F.struct(s["room_num"].alias("room_num"),
                                     s["start_date"].alias("start_date"),
                                     s["end_date"].alias("end_date"))).alias("stays"))
    doctors = (admission_doctors(spark, base_dir, keys)
               .groupBy("admission_num")
               .agg(F.sort_array(F.collect_list("doctor_id")).alias("doctor_ids")))
    empty_stays = F.array().cast(
        "array<struct<room_num:bigint,start_date:date,end_date:date>>")
    return (header.join(stays, "admission_num", "left")
                  .join(doctors, "admission_num", "left")
                  .select("admission_num", "ssn", "admission_date", "total_payment",
                          F.coalesce("stays", empty_stays).alias("stays"),
                          F.coalesce("doctor_ids", F.array().cast("array<bigint>"))
                          .alias("doctor_ids")))

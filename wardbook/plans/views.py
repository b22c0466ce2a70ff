"""Published views: the intensive-care and doctor-load reports as SQL names.

``register_views`` publishes ``critical_cases`` and ``doctors_load`` as
temporary views so that analysts can filter and join them in SQL; the
queries below are examples written that way, with their thresholds passed
as named parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.reports import critical_cases, doctors_load


def register_views(spark: SparkSession, base_dir: str) -> None:
    """Publish ``critical_cases`` and ``doctors_load`` for SQL."""
    critical_cases(spark, base_dir, publish=True)
    doctors_load(spark, base_dir, publish=True)


def frequent_critical_cases_sql(spark: SparkSession, base_dir: str,
                                more_than: int = 4) -> DataFrame:
    """Patients with more than ``more_than`` intensive-care stays, via SQL."""
    register_views(spark, base_dir)
    return spark.sql("SELECT ssn, first_name, last_name FROM critical_cases "
                     "WHERE icu_count > :more_than", args={"more_than": more_than})


def overloaded_doctors_sql(spark: SparkSession, base_dir: str, gender: str = "F") -> DataFrame:
    """Overloaded doctors of one gender, via SQL over the published view."""
    register_views(spark, base_dir)
    from wardbook.sources.tables import HospitalTables

    HospitalTables(spark, base_dir).current("doctor").createOrReplaceTempView("doctor_current")
    return spark.sql(
        "SELECT d.doctor_id, d.first_name, d.last_name FROM doctors_load l "
        "JOIN doctor_current d ON d.doctor_id = l.doctor_id "
        "WHERE l.load = 'Overloaded' AND l.gender = :gender", args={"gender": gender})

"""Moving patients who left long ago out of the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.operators.keys import broadcast_if_short
from wardbook.plans.loads import Loader


def archive_patients(spark: SparkSession, base_dir: str, before: dt.date = dt.date(2016, 1, 1),
                     out_dir: str | None = None) -> DataFrame:
    """Archive patients whose admissions all began and ended before a date; one row for each.

    Their admissions, stays and examinations go with them. Patients without admissions
    stay. Each of the four tables is written once, to ``<out_dir>/<table>``, in the
    partitions ``archived=true`` and ``archived=false``, so no row can be in both or neither.
    A short list of what is archived goes to the rows of the tables, which stay in place.
    """
    out_dir = out_dir or new_output_dir(spark, "archive")
    loader = Loader(spark, base_dir, f"{out_dir}/load")
    loader.run_all("stay_in", "examine")
    past = (F.col("admission_date") < F.lit(before)) & (F.col("leave_date") < F.lit(before))
    gone = (loader.stored("admission").where("ssn is not null").groupBy("ssn")
            .agg(F.every(F.coalesce(past, F.lit(False))).alias("archived"),
                 F.count("*").alias("admissions"), F.max("leave_date").alias("last_leave_date"))
            .where("archived"))
    gone.write.parquet(f"{out_dir}/archived_patients")
    gone = spark.read.schema(gone.schema).parquet(f"{out_dir}/archived_patients")
    gone = broadcast_if_short(gone, gone.count())

    def split(table: str, key: str, archived: DataFrame) -> DataFrame:
        """Write ``table`` in two partitions; return its archived rows."""
        rows = loader.stored(table)
        flagged = rows.join(archived.select(key, F.lit(True).alias("archived")), key, "left").select(
            *rows.columns, F.coalesce("archived", F.lit(False)).alias("archived"))
        flagged.write.partitionBy("archived").parquet(f"{out_dir}/{table}")
        return spark.read.schema(flagged.schema).parquet(f"{out_dir}/{table}").where("archived")

    split("patient", "ssn", gone)
    admissions = split("admission", "ssn", gone).select("admission_num", "ssn")
    admissions = broadcast_if_short(admissions, admissions.count())
    report = gone.select("ssn", "admissions", "last_leave_date")
    for table, name in (("stay_in", "stays"), ("examine", "examinations")):
        counts = split(table, "admission_num", admissions).groupBy("admission_num").count()
        report = report.join(counts.join(admissions, "admission_num").groupBy("ssn").agg(
            F.sum("count").alias(name)), "ssn", "left")
    return report.select("ssn", "admissions", F.coalesce("stays", F.lit(0)).alias("stays"),
                         F.coalesce("examinations", F.lit(0)).alias("examinations"), "last_leave_date")


# --- reference SQL ---------------------------------------------------------------
# Over the stored tables patient, admission, stay_in and examine.

ARCHIVED_PATIENTS_SQL = """
WITH gone AS (SELECT ssn, count(*) AS admissions, max(leave_date) AS last_leave_date FROM admission
              WHERE ssn IS NOT NULL GROUP BY ssn
              HAVING count(*) = count(*) FILTER (admission_date < DATE '2016-01-01'
                                                 AND leave_date < DATE '2016-01-01'))
SELECT ssn, admissions,
       (SELECT count(*) FROM stay_in JOIN admission a USING (admission_num) WHERE a.ssn = gone.ssn) AS stays,
       (SELECT count(*) FROM examine JOIN admission a USING (admission_num) WHERE a.ssn = gone.ssn)
           AS examinations,
       last_leave_date
FROM gone"""

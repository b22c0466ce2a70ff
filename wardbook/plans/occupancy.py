"""Room occupancy by day, patients who come back soon after leaving, and monthly figures.

Intervals become dated events or sums per pair of months, so neither a stay nor an
admission is ever expanded into days or paired with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import sqltext
from wardbook.sources.tables import HospitalTables


def peak_room_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each room the most stays on one day, and the first day that had as many.

    A stay occupies its room from start to end, both included; one without an end is still
    open. Arrivals and departures are summed up per room and day before any room's days
    come together, so a busy room costs no more than its number of days.
    """
    stays = HospitalTables(spark, base_dir).current("stay_in").where(
        "end_date is null or end_date >= start_date")
    arrivals = stays.select("room_num", F.col("start_date").alias("day"), F.lit(1).alias("change"))
    departures = stays.where("end_date is not null").select(
        "room_num", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"))
    days = arrivals.unionByName(departures).groupBy("room_num", "day").agg(
        F.sum("change").alias("change"))
    so_far = Window.partitionBy("room_num").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = days.withColumn("stays", F.sum("change").over(so_far))
    peak = counted.groupBy("room_num").agg(
        F.max(F.struct("stays", (-F.unix_date("day")).alias("back"))).alias("peak"))
    return peak.select("room_num", F.col("peak.stays").alias("peak_stays"),
                       F.date_from_unix_date(-F.col("peak.back")).alias("peak_date"))


def readmissions(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Admissions of patients who had left at most ``days`` days before.

    Of several earlier admissions the one left last counts, then the highest number. Each
    admission becomes known as an earlier one on the day the patient left (at its own place
    in the order if that isn't after its start), and a running maximum finds the last one.
    """
    stays = HospitalTables(spark, base_dir).current("admission").where(
        "ssn is not null and admission_date is not null").select(
        "ssn", "admission_num", "admission_date", "leave_date")
    left = F.struct("leave_date", "admission_num")
    begins = stays.select("ssn", F.col("admission_date").alias("day"),
                          F.col("admission_num").alias("place"), F.lit(0).alias("ends"),
                          F.lit(None).cast("struct<leave_date:date,admission_num:bigint>")
                          .alias("left"))
    ends = stays.where("leave_date is not null").select(
        "ssn", F.greatest("leave_date", "admission_date").alias("day"),
        F.when(F.col("leave_date") <= F.col("admission_date"), F.col("admission_num"))
         .alias("place"), F.lit(1).alias("ends"), left.alias("left"))
    before = Window.partitionBy("ssn").orderBy(
        "day", F.col("place").asc_nulls_first(), "ends").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    since = F.date_diff("day", "last.leave_date")
    return (begins.unionByName(ends).withColumn("last", F.max("left").over(before))
            .where((F.col("ends") == 0) & (since <= days))
            .select(F.col("place").alias("admission_num"), "ssn",
                    F.col("last.admission_num").alias("previous_admission_num"),
                    since.cast("long").alias("days_since_leave")))


def monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: patients admitted and discharged, patient days, and the payments earned.

    An admission's payment is earned in equal parts on the days it covers; an open one lasts
    until the latest admission date. Admissions are summed up by their first and last month
    before they are laid out over the months between, so that step has the same size however
    many admissions there are.
    """
    rows = HospitalTables(spark, base_dir).current("admission").where(
        "admission_date is not null").select("admission_date", "leave_date", "total_payment")
    latest = rows.agg(F.max("admission_date")).scalar()
    covered = rows.withColumn("end", F.greatest(
        "admission_date", F.coalesce("leave_date", latest))).withColumns({
            "first": F.trunc("admission_date", "month"), "last": F.trunc("end", "month")})
    days = F.date_diff("end", "admission_date") + 1
    in_first = F.date_diff(F.least("end", F.last_day("admission_date")), "admission_date") + 1
    in_last = F.date_diff("end", "last") + 1
    daily = F.coalesce(F.col("total_payment").cast("double"), F.lit(0.0)) / days
    spans = covered.groupBy("first", "last").agg(
        F.count("*").alias("admissions"), F.sum(daily).alias("daily"),
        F.sum(in_first).alias("first_days"), F.sum(in_first * daily).alias("first_earned"),
        F.sum(in_last).alias("last_days"), F.sum(in_last * daily).alias("last_earned"))
    months = spans.select("*", F.explode(F.sequence(
        "first", "last", F.expr("interval 1 month"))).alias("month"))
    length = F.dayofmonth(F.last_day("month"))

    def within(at_first: str, at_last: str, between: str) -> Column:
        return (F.when(F.col("month") == F.col("first"), F.col(at_first))
                .when(F.col("month") == F.col("last"), F.col(at_last))
                .otherwise(F.col(between) * length))

    present = months.select(
        "month", F.when(F.col("month") == F.col("first"), F.col("admissions")).otherwise(0).alias("admitted"),
        F.lit(0).cast("long").alias("discharged"),
        within("first_days", "last_days", "admissions").alias("patient_days"),
        within("first_earned", "last_earned", "daily").alias("payment_earned"))
    left = rows.where("leave_date is not null").groupBy(
        F.trunc("leave_date", "month").alias("month")).agg(F.count("*").alias("discharged")).select(
        "month", F.lit(0).cast("long").alias("admitted"), "discharged",
        F.lit(0).cast("long").alias("patient_days"), F.lit(0.0).alias("payment_earned"))
    return present.unionByName(left).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("admitted", "discharged", "patient_days", "payment_earned")])


# --- reference SQL ---------------------------------------------------------------
# The same results by the plain way (DuckDB dialect): every pair of a stay and a day on
# which one starts, and every pair of a patient's admissions.

PEAK_ROOM_OCCUPANCY_SQL = f"""
WITH s AS (SELECT room_num, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
           FROM {sqltext.current('stay_in')}),
     d AS (SELECT DISTINCT room_num, start_date AS day FROM s),
     n AS (SELECT d.room_num, d.day, count(*) AS stays FROM d JOIN s
           ON s.room_num = d.room_num AND d.day BETWEEN s.start_date AND s.end_date GROUP BY ALL)
SELECT room_num, stays AS peak_stays, day AS peak_date FROM n
QUALIFY row_number() OVER (PARTITION BY room_num ORDER BY stays DESC, day) = 1"""

READMISSIONS_SQL = f"""
WITH a AS (SELECT * FROM {sqltext.current('admission')} WHERE admission_date IS NOT NULL)
SELECT a.admission_num, a.ssn, b.admission_num AS previous_admission_num,
       a.admission_date - b.leave_date AS days_since_leave
FROM a JOIN a b ON a.ssn = b.ssn
 AND (b.admission_date, b.admission_num) < (a.admission_date, a.admission_num)
 AND a.admission_date - b.leave_date BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY a.admission_num
                           ORDER BY b.leave_date DESC, b.admission_num DESC) = 1"""

MONTHLY_REPORT_SQL = f"""
WITH a AS (SELECT * FROM {sqltext.current('admission')} WHERE admission_date IS NOT NULL),
     s AS (SELECT admission_date, total_payment, greatest(admission_date, coalesce(
                  leave_date, (SELECT max(admission_date) FROM a))) AS "end" FROM a),
     d AS (SELECT admission_date, unnest(generate_series(admission_date, "end", INTERVAL 1 DAY)) AS day,
                  coalesce(total_payment, 0)::DOUBLE / ("end" - admission_date + 1) AS earned FROM s),
     m AS (SELECT date_trunc('month', day)::DATE AS month, (day = admission_date)::INT AS admitted,
                  0 AS discharged, 1 AS patient_days, earned FROM d
           UNION ALL
           SELECT date_trunc('month', leave_date)::DATE, 0, 1, 0, 0 FROM a WHERE leave_date IS NOT NULL)
SELECT month, sum(admitted)::BIGINT AS admitted, sum(discharged)::BIGINT AS discharged,
       sum(patient_days)::BIGINT AS patient_days, sum(earned) AS payment_earned
FROM m GROUP BY month"""

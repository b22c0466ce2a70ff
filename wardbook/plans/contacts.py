"""Who meets whom: doctors who share patients, and infections carried from room to room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.functions import sqltext
from wardbook.operators.keys import broadcast_if_short, written
from wardbook.sources.tables import HospitalTables

STILL_OPEN = "9999-12-31"  # stands for the end of a stay that has none


def doctor_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of doctors with patients in common, and how often they shared an admission.

    A doctor's admissions of one patient are gathered first, so doctors meet once for each
    patient. Doctors with very many patients are spread over these.
    """
    tables = HospitalTables(spark, base_dir)
    patients = tables.current("admission").where("ssn is not null").select("admission_num", "ssn")
    care = (tables.current_keys("examine").join(patients, "admission_num")
            .groupBy("ssn", "doctor_id").agg(F.collect_list("admission_num").alias("seen")))
    other = care.select("ssn", F.col("doctor_id").alias("other_doctor_id"),
                        F.col("seen").alias("other_seen"))
    return (care.join(other, "ssn").where("doctor_id < other_doctor_id")
            .groupBy("doctor_id", "other_doctor_id")
            .agg(F.count("*").alias("shared_patients"),
                 F.sum(F.size(F.array_intersect("seen", "other_seen"))).alias("shared_admissions")))


def _with_periods(stays: DataFrame) -> DataFrame:
    """``stays`` with ``since``: the start of the period in which their room was never empty.

    Within a period every day shares a guest with the next one. The longest stay from each
    day decides, so a room brings no more rows together than it has days.
    """
    longest = stays.groupBy("room_num", "start_date").agg(F.max("end_date").alias("until"))
    by_day = Window.partitionBy("room_num").orderBy("start_date")
    before = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("before").isNull() | (F.col("before") < F.col("start_date")),
                   F.col("start_date"))
    periods = longest.withColumn("before", before).withColumn(
        "since", F.max(opens).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return stays.join(periods.select("room_num", "start_date", "since"), ["room_num", "start_date"])


def spread(stays: DataFrame, ssn: int, out_dir: str) -> DataFrame:
    """Everyone whom an infection of patient ``ssn`` could have reached: ssn, exposed_on, room_num.

    ``stays``: ssn, room_num, start_date, end_date (null: still open). Patients are exposed on
    the first day they share a room with a carrier, and carriers from the next day on.

    Once a carrier is in a room, someone there carries the infection on until the room is
    empty. So it is enough to know the first such day of each period in which a room was in
    use. Each round follows only the periods that the round before reached earlier, and ends
    when there are none. These lists of periods are short and meet the stays where they are.
    """
    spark = stays.sparkSession
    filled = stays.withColumn("end_date", F.coalesce("end_date", F.lit(STILL_OPEN).cast("date")))
    _with_periods(filled.where("start_date <= end_date")).write.parquet(f"{out_dir}/stays")
    placed = spark.read.parquet(f"{out_dir}/stays")
    others = placed.where(F.col("ssn") != ssn)
    first = placed.where(F.col("ssn") == ssn).select("room_num", "since", F.col("start_date").alias("day"))

    def exposed(reached: DataFrame) -> DataFrame:
        met = F.greatest("start_date", "day")
        return (others.join(reached, ["room_num", "since"]).where(met <= F.col("end_date"))
                .groupBy("ssn").agg(F.min(F.struct(met.alias("exposed_on"), "room_num")).alias("met")))

    def earliest_days(days: DataFrame, number: int) -> DataFrame:
        """The first day of each period so far, and whether this round found it."""
        earliest = days.groupBy("room_num", "since").agg(
            F.min("day").alias("day"), F.min("known").alias("known")).select(
            "room_num", "since", "day", (F.col("known").isNull() | (F.col("day") < F.col("known"))).alias("new"))
        earliest.write.parquet(f"{out_dir}/reached/{number}")
        return spark.read.schema(earliest.schema).parquet(f"{out_dir}/reached/{number}")

    number, unknown = 0, F.lit(None).cast("date").alias("known")
    reached = earliest_days(first.select("*", unknown), number)
    while True:
        days, new = reached.drop("new"), reached.where("new").drop("new")
        news = new.count()
        if not news:
            return exposed(broadcast_if_short(days, reached.count())).select("ssn", "met.exposed_on", "met.room_num")
        carries = F.greatest("start_date", F.date_add("met.exposed_on", 1))
        met = written(exposed(broadcast_if_short(new, news)))
        carried = others.join(broadcast_if_short(met, met.count()), "ssn").where(carries <= F.col("end_date")).select(
            "room_num", "since", carries.alias("day"), unknown)
        number += 1
        reached = earliest_days(days.withColumn("known", F.col("day")).unionByName(carried), number)


def trace_contacts(spark: SparkSession, base_dir: str, ssn: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Trace an infection from one patient through shared rooms; by default the one with most stays."""
    tables = HospitalTables(spark, base_dir)
    patients = tables.current("admission").where("ssn is not null").select("admission_num", "ssn")
    stays = tables.current("stay_in").join(patients, "admission_num").select(
        "ssn", "room_num", "start_date", "end_date")
    if ssn is None:
        most = stays.groupBy("ssn").count().orderBy(F.desc("count"), "ssn").first()
        ssn = most.ssn if most else 0
    return spread(stays, ssn, out_dir or new_output_dir(spark, "contacts"))


# --- reference SQL ---------------------------------------------------------------

DOCTOR_NETWORK_SQL = f"""
WITH c AS (SELECT DISTINCT doctor_id, admission_num, ssn FROM {sqltext.current('examine')}
           JOIN (SELECT admission_num, ssn FROM {sqltext.current('admission')}) USING (admission_num)
           WHERE ssn IS NOT NULL)
SELECT a.doctor_id, b.doctor_id AS other_doctor_id, count(DISTINCT a.ssn) AS shared_patients,
       count(DISTINCT a.admission_num) FILTER (a.admission_num = b.admission_num) AS shared_admissions
FROM c a JOIN c b ON a.ssn = b.ssn AND a.doctor_id < b.doctor_id GROUP BY ALL"""

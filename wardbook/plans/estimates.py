"""Estimates with bounded error, for dashboards over very large tables.

* distinct intensive-care patients: HyperLogLog++ (``approx_count_distinct``)
  merged across partitions; one small sketch per task, no shuffle of ssn.
* quantiles of examinations per doctor: exact per-doctor counts (a partial
  aggregate), then ``percentile_approx`` with a rank error far below 1%.
* busiest rooms: per-room counts combined map-side; the share threshold is
  applied against their total, a scalar subquery over those counts. The
  number of rooms is bounded, so the counts are exact at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans.reports import ICU_SERVICE, critical_stays
from wardbook.sources.tables import HospitalTables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_critical_patients(spark: SparkSession, base_dir: str,
                                      service: str = ICU_SERVICE,
                                      rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct patients with an intensive-care stay."""
    stays = critical_stays(HospitalTables(spark, base_dir), service)
    return stays.agg(F.approx_count_distinct("ssn", rsd).cast("double").alias("critical_patients"))


def approx_doctor_load_quantiles(spark: SparkSession, base_dir: str,
                                 quantiles: tuple[float, ...] = QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Quantiles of examinations per doctor, one row per quantile.

    The count at the nearest rank: with few doctors the next rank up would be too far off.
    """
    counts = (HospitalTables(spark, base_dir).current_keys("examine")
              .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n")))
    doctors = max(1, counts.count())
    ranks = [min(max(round(q * doctors), 1), doctors) for q in quantiles]
    est = counts.agg(F.percentile_approx("n", [(r - 0.5) / doctors for r in ranks],
                                         accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("v").alias("examinations"))
    return (est.select(F.explode(pairs).alias("p"))
               .select(F.col("p.quantile").alias("quantile"),
                       F.col("p.examinations").cast("double").alias("examinations")))


def approx_busiest_rooms(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Rooms holding more than ``share`` of all stays, with their stay counts."""
    stays = HospitalTables(spark, base_dir).current_keys("stay_in")
    per_room = stays.groupBy("room_num").agg(F.count(F.lit(1)).alias("stays"))
    # The total is a scalar subquery over the same per-room counts.
    total = per_room.agg(F.sum("stays")).scalar()
    return (per_room.where(F.col("stays") > total * F.lit(share))
                    .select("room_num", F.col("stays").cast("double").alias("stays")))

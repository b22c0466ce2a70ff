"""A second insert batch and service renames, applied to tables stored before.

The second batch holds rows of several tables, told apart by ``table_name``. Every job
writes its tables to a new folder and returns what it decided.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.functions.money import MONEY, insurance_share
from wardbook.functions.text import empty_as_null
from wardbook.operators.hierarchy import accept_with_supervisors
from wardbook.operators.ordered import last_two_versions
from wardbook.plans.followups import followup_dates
from wardbook.plans.loads import LOAD_ORDER, PARENTS, Loader, judge, rows_of
from wardbook.plans.payments import ADMISSION_COLUMNS, build_admission_snapshot
from wardbook.sources.tables import TABLES, read_batch, table_path, with_parsed_dates

# Rules that a row may pass later, when its parent has arrived.
MISSING_PARENT = ("foreign_key", "unknown_supervisor")
RENAMED = pa.schema([("seq", pa.int64()), ("room_num", pa.int64()), ("service", pa.string()),
                     ("new_service", pa.string()), ("rule", pa.string())])


def _settle(spark: SparkSession, base_dir: str, out_dir: str, first: Loader) -> None:
    """Store what the stays and payment changes of the first batch made of its admissions."""
    values = F.struct("total_payment", "insurance_payment", "future_visit")
    loaded = first.stored("admission").select("admission_num", "seq", values.alias("_loaded"))
    final = build_admission_snapshot(spark, base_dir, out_dir, first)
    first.change("admission", final.join(loaded, "admission_num").where(
        ~values.eqNullSafe(F.col("_loaded"))).drop("_loaded"))


def _schedule_visits(loader: Loader) -> None:
    """Change the admissions that got stays in rooms with services in this run."""
    visits = followup_dates(
        loader.added("stay_in").select("admission_num", "room_num", "start_date", "seq"),
        loader.stored("room_service"), loader.stored("admission"))
    loader.change("admission", loader.stored("admission").drop("future_visit", "insurance_payment")
                  .join(visits.select("admission_num", "future_visit"), "admission_num")
                  .withColumn("insurance_payment", insurance_share("total_payment").cast(MONEY)))


def _load_both(spark: SparkSession, base_dir: str, out_dir: str, mixed: DataFrame,
               settled: bool) -> Loader:
    """The loader of the second batch, after it changed the admissions with new stays."""
    first = Loader(spark, base_dir, f"{out_dir}/first")
    first.run_all()
    if settled:
        _settle(spark, base_dir, f"{out_dir}/settled", first)
    second = Loader(spark, base_dir, f"{out_dir}/second", append_to=first.out_dir, mixed=mixed)
    second.run_all()
    _schedule_visits(second)
    return second


def append_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the second batch onto the tables stored from the first; decisions per row.

    Admissions, old or new, get their follow-up date and insurance changed by new stays in
    rooms with services.
    """
    mixed = spark.read.parquet(table_path(base_dir, "next_batch"))
    second = _load_both(spark, base_dir, out_dir or new_output_dir(spark, "append"), mixed, False)
    decided = None
    for table in LOAD_ORDER:
        if set(TABLES[table].column_names) <= set(mixed.columns):
            rows = second.decisions(table).select(F.lit(table).alias("table_name"), "seq",
                                                  "accepted", "rule", "error_code")
            decided = rows if decided is None else decided.unionByName(rows)
    return decided


def admissions_after_append(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The stored admissions after both batches, each once.

    The first batch counts with its stays and payment changes. The last new stay in a room
    with services then sets an admission's follow-up date, and its insurance to 70 % of the
    current total. Both runs keep their changes beside the stored table, where later
    batches and reports find them through ``Loader.stored``.
    """
    mixed = spark.read.parquet(table_path(base_dir, "next_batch"))
    second = _load_both(spark, base_dir, out_dir or new_output_dir(spark, "append"), mixed, True)
    return second.stored("admission").select(*ADMISSION_COLUMNS)


def retry_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge rows again that were refused for a missing parent; one decision for each.

    Starts from the tables and the quarantine after both batches. Everything stored by then
    counts as earlier, so staff who arrived before their manager can be stored now, and their
    room access after them. Rows that pass are added to the stored tables. The rest of the
    quarantine is written to ``<out_dir>/quarantine/<table>``, with the latest rule of each row.
    """
    out_dir = out_dir or new_output_dir(spark, "retry")
    mixed = spark.read.parquet(table_path(base_dir, "next_batch"))
    second = _load_both(spark, base_dir, out_dir, mixed, False)
    runs = [*second.earlier, second.out_dir]
    retried, refused = F.col("rule").isin(*MISSING_PARENT), {}
    for table in ("employee", *PARENTS):
        for batch, run in enumerate(runs, 1):
            rows = spark.read.parquet(f"{run}/{table}/quarantine").withColumn(
                "batch", F.lit(batch).cast("long"))
            refused[table] = refused[table].unionByName(rows) if table in refused else rows
    again = None
    for table, rows in refused.items():
        rows = rows.where(retried).drop("rule", "error_code").withColumn("table_name", F.lit(table))
        again = rows if again is None else again.unionByName(rows, allowMissingColumns=True)
    third = Loader(spark, base_dir, f"{out_dir}/third", append_to=runs, mixed=again)
    third.run_all(*refused)

    def settle(table: str) -> DataFrame:
        """Write what is still refused of ``table``; return the new decisions."""
        rows = refused[table]
        batches = rows.where(retried).select("seq", "batch").distinct()
        (third.quarantine(table).join(batches, "seq").unionByName(rows.where(~retried))
         .write.parquet(f"{out_dir}/quarantine/{table}"))
        return third.decisions(table).join(batches, "seq").select(
            F.lit(table).alias("table_name"), "batch", "seq", "accepted", "rule", "error_code")

    with ThreadPoolExecutor() as pool:
        decided = reduce(DataFrame.unionByName, pool.map(settle, refused))
    _schedule_visits(third)
    return decided


def upsert_equipment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Equipment units after both batches, a later row replacing the stored version.

    A row that breaks a rule is refused and the version before it stays. ``versions`` counts
    the accepted rows of a unit.
    """
    out_dir = out_dir or new_output_dir(spark, "equipment")
    loader = Loader(spark, base_dir, f"{out_dir}/load")
    later = rows_of(spark.read.parquet(table_path(base_dir, "next_batch")), "equipment")
    rows = judge(read_batch(spark, base_dir, "equipment").unionByName(later), "equipment",
                 {t: loader.stored(t) for t in ("equipment_type", "room")})
    columns = TABLES["equipment"].column_names
    (rows.where("_fail is not null").select(*columns, "seq", "_fail.rule", "_fail.error_code")
     .write.parquet(f"{out_dir}/quarantine"))
    good = with_parsed_dates(rows.where("_fail is null"), "equipment")
    merged = last_two_versions(good, ["serial_num"], columns[1:]).select(
        "serial_num", *[f"last.{c}" for c in columns[1:]], "versions")
    merged.write.parquet(f"{out_dir}/equipment")
    return spark.read.schema(merged.schema).parquet(f"{out_dir}/equipment")


def upsert_employees(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employees after both batches: raises, transfers, promotions and new hires.

    A later row replaces the stored version if it keeps the supervisor rules at that moment;
    a refused one changes nothing. Staff keep a supervisor whose rank changes later.
    ``versions`` counts the accepted rows of an employee.
    """
    out_dir = out_dir or new_output_dir(spark, "employees")
    later = rows_of(spark.read.parquet(table_path(base_dir, "next_batch")), "employee")
    rows = judge(read_batch(spark, base_dir, "employee").unionByName(later), "employee", {})
    judged = accept_with_supervisors(rows.where("_fail is null"), replace=True).select(
        "seq", F.col("_fail").alias("_refused"), "accepted")
    columns = TABLES["employee"].column_names
    decided = rows.join(judged, "seq", "left").select(
        *columns, "seq", F.coalesce("_fail", "_refused").alias("_fail"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"))
    decided.write.partitionBy("accepted").parquet(f"{out_dir}/judged")
    decided = spark.read.schema(decided.schema).parquet(f"{out_dir}/judged")
    (decided.where("not accepted").select(*columns, "seq", "_fail.rule", "_fail.error_code")
     .write.parquet(f"{out_dir}/quarantine"))
    merged = last_two_versions(decided.where("accepted"), ["employee_id"], columns[1:]).select(
        "employee_id", *[f"last.{c}" for c in columns[1:]], "versions")
    merged.write.parquet(f"{out_dir}/employee")
    return spark.read.schema(merged.schema).parquet(f"{out_dir}/employee")


def _fold_renames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge renames sorted by room and ``seq``; a room's services (no ``seq``) come first.

    Only the services of the room at hand are kept, however many renames it gets.
    """
    limit = dict(TABLES["room_service"].limits)["service"]
    room, names = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["room_num"] != room:
                out += [{"room_num": room, "service": name} for name in names]
                room, names = row["room_num"], []
            old, new = row["service"], row["new_service"]
            if row["seq"] is None:
                names.append(old)
                continue
            rule = ("not_found" if old not in names else "not_null" if new is None
                    else "type" if len(new.encode()) > limit
                    else "primary_key" if new != old and new in names else None)
            if rule is None:
                names[names.index(old)] = new
            out.append({**row, "rule": rule})
        yield pa.RecordBatch.from_pylist(out, RENAMED)
    yield pa.RecordBatch.from_pylist([{"room_num": room, "service": n} for n in names], RENAMED)


def rename_services(services: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply renames in ``seq`` order: their decisions, and the services afterwards.

    ``services``: room_num, service as stored (three a room at most). ``renames``: seq,
    room_num, service, new_service. Returns one row for each rename, ``rule`` null if it was
    accepted, and one without ``seq`` for each service that a room offers in the end. Each
    rename depends on the ones before it in the same room, so rooms are shared out over the
    tasks and each is read through in order.
    """
    offered = services.select(F.lit(None).cast("long").alias("seq"), "room_num", "service",
                              F.lit(None).cast("string").alias("new_service"))
    rows = offered.unionByName(renames.select(*offered.columns))
    return rows.repartition("room_num").sortWithinPartitions(
        "room_num", F.asc_nulls_first("seq")).mapInArrow(
        _fold_renames, "seq long, room_num long, service string, new_service string, rule string")


def rename_room_service(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Rename services that rooms offer; one decision per rename.

    Refused renames change nothing. Writes the renamed services and the refused renames.
    """
    out_dir = out_dir or new_output_dir(spark, "renames")
    services = Loader(spark, base_dir, f"{out_dir}/load").stored("room_service")
    renames = spark.read.parquet(table_path(base_dir, "room_service_update")).dropDuplicates(["seq"])
    renames = renames.withColumns({c: empty_as_null(c) for c in ("service", "new_service")})
    placed = renames.where("room_num is not null")
    rename_services(services, placed).write.parquet(f"{out_dir}/renamed")
    rows = spark.read.parquet(f"{out_dir}/renamed")
    rows.where("seq is null").select("room_num", "service").write.parquet(
        f"{out_dir}/room_service")
    lost = renames.where("room_num is null").select(
        "seq", "room_num", "service", "new_service", F.lit("not_found").alias("rule"))
    decided = rows.where("seq is not null").unionByName(lost)
    decided.where("rule is not null").write.parquet(f"{out_dir}/quarantine")
    return decided.select("seq", "room_num", "service", "new_service",
                          F.col("rule").isNull().alias("accepted"), "rule")

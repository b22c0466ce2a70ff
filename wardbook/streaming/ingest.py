"""Structured Streaming versions of the load jobs and running reports.

Source: insert batches land as Parquet files in a folder, in arrival
(``seq``) order; ``landing_stream`` reads them oldest first, a bounded number
of files per micro-batch, so every row of micro-batch n arrived before every
row of micro-batch n+1.

Sinks are ``foreachBatch`` handlers that reuse the batch jobs. Micro-batch n
looks up its keys among those that earlier micro-batches stored (see
``wardbook.streaming.state``) and commits its own ``batch=n`` folders once. A
replayed micro-batch (after a failure, Spark re-runs the same batch id on
the same offsets) finds its committed output and changes nothing. A row that
is delivered again in a later micro-batch is known by its ``seq`` and dropped.
Progress is checkpointed in the query's checkpoint folder, so a restart
resumes after the last committed micro-batch.

Running counts (doctor load, intensive-care stays) use Spark's own state:
streaming de-duplication on the table key, then a streaming aggregate in
update mode; only changed keys are written per micro-batch. The recommended
settings keep that state in RocksDB, outside the heap.

Writes of different tables inside one micro-batch are not atomic together;
readers should use completed micro-batches (those listed in the query's
commit log).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wardbook.functions.dates import parse_text_date
from wardbook.functions.money import MONEY
from wardbook.operators.keys import drop_redeliveries, first_per_key, last_per_key
from wardbook.plans.followups import followup_dates, prior_doctor_names
from wardbook.plans.loads import PARENTS, decide, decisions, refused_rows, stored_rows
from wardbook.plans.payments import ADMISSION_COLUMNS, apply_changes
from wardbook.sources.tables import TABLES
from wardbook.streaming.state import KeyState

BATCH = "batch"


def landing_stream(spark: SparkSession, folder: str, table: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Stream the batch files landing in ``folder`` in arrival order."""
    return (spark.readStream.schema(TABLES[table].schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder))


class BatchLog:
    """Per-micro-batch output folders: ``<root>/<name>/batch=<id>/attempt=<uid>``.

    A micro-batch's output is written once into a fresh attempt folder; the
    first attempt with a ``_SUCCESS`` marker is the committed one. A replay
    of a committed micro-batch finds it and writes nothing, and a retry
    after a failed attempt writes a new attempt beside the incomplete one,
    so nothing is ever deleted or overwritten. Readers see committed
    attempts only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        hpath = self._path(path)
        return self._fs(hpath).exists(hpath)

    def committed(self, name: str, batch_id: int) -> str | None:
        """The folder of micro-batch ``batch_id``'s ``name`` output, if it is complete."""
        base = self._path(f"{self.root}/{name}/{BATCH}={batch_id}")
        fs = self._fs(base)
        if not fs.exists(base):
            return None
        attempts = sorted((st.getPath() for st in fs.listStatus(base)
                           if st.isDirectory() and st.getPath().getName().startswith("attempt=")),
                          key=lambda p: p.getName())
        for attempt in attempts:
            if fs.exists(self._path(attempt, "_SUCCESS")):
                return attempt.toString()
        return None

    def write(self, df: DataFrame, name: str, batch_id: int,
              partition_by: str | None = None) -> DataFrame:
        """Write micro-batch ``batch_id``'s ``name`` output unless already committed."""
        path = self.committed(name, batch_id)
        if path is None:
            path = f"{self.root}/{name}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}"
            df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, schema: StructType) -> DataFrame | None:
        """Committed rows of all micro-batches under ``name``."""
        base = f"{self.root}/{name}"
        if not self._exists(base):
            return None
        hbase = self._path(base)
        paths = []
        for st in self._fs(hbase).listStatus(hbase):
            folder = st.getPath().getName()
            if not (st.isDirectory() and folder.startswith(f"{BATCH}=")):
                continue
            committed = self.committed(name, int(folder.split("=", 1)[1]))
            if committed is not None:
                paths.append(committed)
        if not paths:
            return None
        full = StructType(list(schema.fields) + [StructField(BATCH, IntegerType(), True)])
        return (self.spark.read.option("basePath", base).schema(full).parquet(*paths)
                .drop("attempt"))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, output_mode: str = "append",
               available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` as a foreachBatch sink and wait until the input is drained."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def handled_seqs(log: BatchLog) -> KeyState:
    """The arrival numbers that a stream has handled."""
    return KeyState(log, "seqs", StructType([StructField("seq", LongType())]), "seq", buckets=None)


def unseen(batch: DataFrame, seqs: KeyState, batch_id: int) -> DataFrame:
    """``batch`` without the rows whose ``seq`` an earlier micro-batch has handled."""
    handled = seqs.before(batch_id, batch.select("seq"))
    return batch if handled is None else batch.join(handled, "seq", "left_anti")


# --- load jobs on a stream ---------------------------------------------------------

# Where the first key column repeats too often, stored keys are looked up by another one.
LOOKUP_COLUMNS = {"examine": "admission_num", "room_access": "employee_id"}


class IngestSink:
    """Validates each micro-batch of ``table`` against what is stored so far.

    ``parents``: stored parent tables (read whole). For stays, the follow-up
    dates of affected admissions are written per micro-batch as well.
    ``buckets``: how many parts the stored keys are kept in.
    """

    def __init__(self, spark: SparkSession, table: str, out_dir: str,
                 parents: dict[str, DataFrame] | None = None,
                 room_services: DataFrame | None = None,
                 admissions: DataFrame | None = None, buckets: int = 16):
        self.spark = spark
        self.table = table
        self.log = BatchLog(spark, out_dir)
        self.parents = parents or {}
        self.room_services = room_services
        self.admissions = admissions
        self.lookup = LOOKUP_COLUMNS.get(table, TABLES[table].key[0])
        kept = [*TABLES[table].key, "emp_rank"]  # the supervisor rules also need the rank
        self.keys = KeyState(self.log, "keys", StructType(
            [f for f in self._stored_schema() if f.name in kept]), self.lookup, buckets)
        self.seqs = handled_seqs(self.log)

    def _stored_schema(self) -> StructType:
        spec = TABLES[self.table]
        return StructType([StructField(f.name, DateType(), True) if f.name in spec.date_columns
                           else f for f in spec.schema.fields])

    def _existing(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The stored keys that decide about this micro-batch."""
        asked = batch.select(self.lookup)
        if self.table == "employee":
            asked = asked.union(batch.select("supervisor_id"))
        return self.keys.before(batch_id, asked)

    def _parents(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Parent rows that this micro-batch refers to."""
        parents = {}
        for column, parent in PARENTS.get(self.table, ()):
            key = TABLES[parent].key[0]
            wanted = (batch.select(F.col(column).alias(key)).where(F.col(key).isNotNull())
                      .distinct())
            parents[parent] = self.parents[parent].join(wanted, key, "left_semi")
        return parents

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = unseen(batch, self.seqs, batch_id)
        decided = self.log.write(
            decide(new, self.table, self._parents(batch), self._existing(batch, batch_id)),
            "decided", batch_id)
        batch.unpersist()
        stored = self.log.write(stored_rows(decided, self.table), "stored", batch_id)
        self.log.write(refused_rows(decided, self.table), "quarantine", batch_id)
        self.keys.add(stored.select(self.keys.schema.names[:-1]), batch_id)
        self.seqs.add(decided.select("seq"), batch_id)
        if self.table == "stay_in" and self.room_services is not None:
            effects = followup_dates(stored.select("admission_num", "room_num", "start_date",
                                                   "seq"),
                                     self.room_services, self.admissions)
            self.log.write(effects, "followups", batch_id)

    def decisions(self) -> DataFrame:
        decided = self.log.read("decided", self._decided_schema())
        if decided is None:
            decided = self.spark.createDataFrame([], self._decided_schema())
        return decisions(decided, self.table)

    def _decided_schema(self) -> StructType:
        return StructType(list(TABLES[self.table].schema.fields) + [
            StructField("accepted", BooleanType(), True),
            StructField("rule", StringType(), True),
            StructField("error_code", LongType(), True)])

    def followups(self) -> DataFrame:
        """Current follow-up date per affected admission: the last stay decides."""
        schema = StructType([StructField("admission_num", LongType()),
                             StructField("future_visit", DateType()),
                             StructField("stay_seq", LongType())])
        effects = self.log.read("followups", schema)
        if effects is None:
            return self.spark.createDataFrame([], schema)
        return last_per_key(effects, ["admission_num"], order="stay_seq").drop(BATCH)


def stream_ingest(stream: DataFrame, table: str, out_dir: str, checkpoint: str,
                  parents: dict[str, DataFrame] | None = None,
                  room_services: DataFrame | None = None,
                  admissions: DataFrame | None = None) -> IngestSink:
    """Run the load job of ``table`` over a stream; returns the sink to read from."""
    sink = IngestSink(stream.sparkSession, table, out_dir, parents, room_services, admissions)
    run_stream(stream, sink, checkpoint)
    return sink


# --- running reports -----------------------------------------------------------------

def _latest(log: BatchLog, name: str, schema: StructType, key: list[str]) -> DataFrame:
    updates = log.read(name, schema)
    if updates is None:
        return log.spark.createDataFrame([], schema)
    return last_per_key(updates, key, order=BATCH).drop(BATCH)


def stream_doctors_load(stream: DataFrame, doctors: DataFrame, out_dir: str, checkpoint: str,
                        more_than: int = 10) -> DataFrame:
    """Keep each examining doctor's load label current; returns the final labels.

    ``stream``: examinations in arrival order. ``doctors``: the current doctor
    table (doctor_id, gender). Each (doctor, admission) key counts once.
    """
    log = BatchLog(stream.sparkSession, out_dir)
    keys = (stream.where(F.col("doctor_id").isNotNull() & F.col("admission_num").isNotNull())
            .dropDuplicates(["doctor_id", "admission_num"]))
    counts = keys.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("examinations"))
    doctors = doctors.select("doctor_id", "gender")

    def handler(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.join(doctors, "doctor_id").select(
            "doctor_id", "gender",
            F.when(F.col("examinations") > more_than, F.lit("Overloaded"))
             .otherwise(F.lit("Underloaded")).alias("load"))
        log.write(labelled, "load", batch_id)

    run_stream(counts, handler, checkpoint, output_mode="update")
    schema = StructType([StructField("doctor_id", LongType()), StructField("gender", StringType()),
                         StructField("load", StringType())])
    return _latest(log, "load", schema, ["doctor_id"])


def stream_critical_cases(stream: DataFrame, critical_rooms: DataFrame, admissions: DataFrame,
                          patients: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep per-patient intensive-care stay counts current; returns the final counts.

    ``stream``: stays in arrival order. ``critical_rooms``: room_num of rooms
    offering intensive care. ``admissions``: admission_num, ssn (current).
    ``patients``: ssn, first_name, last_name (current).
    """
    log = BatchLog(stream.sparkSession, out_dir)
    critical = stream.join(critical_rooms.select("room_num").distinct(), "room_num", "left_semi")
    stays = (critical.withColumn("start_date", parse_text_date("start_date"))
             .where(F.col("admission_num").isNotNull() & F.col("room_num").isNotNull()
                    & F.col("start_date").isNotNull())
             .dropDuplicates(["admission_num", "room_num", "start_date"]))
    adm = admissions.where(F.col("ssn").isNotNull()).select("admission_num", "ssn")
    counts = (stays.join(adm, "admission_num").groupBy("ssn").agg(F.count(F.lit(1)).alias("icu_count")))
    patients = patients.select("ssn", "first_name", "last_name")

    def handler(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.join(patients, "ssn").select("ssn", "first_name", "last_name",
                                                     "icu_count"), "counts", batch_id)

    run_stream(counts, handler, checkpoint, output_mode="update")
    schema = StructType([StructField("ssn", LongType()), StructField("first_name", StringType()),
                         StructField("last_name", StringType()),
                         StructField("icu_count", LongType())])
    return _latest(log, "counts", schema, ["ssn"])


def stream_prior_doctors(stream: DataFrame, exams: DataFrame, doctors: DataFrame,
                         out_dir: str, checkpoint: str) -> DataFrame:
    """List, once per arriving admission, the doctors of the patient's earlier admissions.

    ``stream``: admissions in arrival order. ``exams`` and ``doctors``: the
    current examination and doctor tables, read whole.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, out_dir)
    number = StructField("admission_num", LongType())
    numbers = KeyState(log, "numbers", StructType([number]), "admission_num")
    patients = KeyState(log, "patients", StructType(
        [number, StructField("ssn", LongType()), StructField("seq", LongType())]), "ssn")

    def handler(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_key(batch.select("admission_num", "ssn", "seq"), ["admission_num"])
        known = numbers.before(batch_id, firsts.select("admission_num"))
        if known is not None:
            firsts = firsts.join(known, "admission_num", "left_anti")
        arrivals = log.write(firsts, "seen", batch_id)
        earlier = patients.before(batch_id, arrivals.select("ssn"))
        history = arrivals if earlier is None else earlier.unionByName(arrivals)
        examined = exams.join(history.select("admission_num").distinct(), "admission_num",
                              "left_semi")
        log.write(prior_doctor_names(arrivals, history, examined, doctors), "rows", batch_id)
        numbers.add(arrivals.select("admission_num"), batch_id)
        patients.add(arrivals.where("ssn is not null"), batch_id)

    run_stream(stream, handler, checkpoint)
    rows_schema = StructType([StructField("admission_num", LongType()),
                              StructField("doctor_name", StringType())])
    out = log.read("rows", rows_schema)
    return out.drop(BATCH) if out is not None else spark.createDataFrame([], rows_schema)


def stream_payment_updates(stream: DataFrame, admissions: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Keep total and derived insurance current per admission as changes arrive.

    ``admissions``: the stored admission table the changes apply to.
    Returns admission_num, total_payment, insurance_payment, changes.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, out_dir)
    base = admissions.select(*ADMISSION_COLUMNS).withColumn("changes", F.lit(0).cast("bigint"))
    changed = KeyState(log, "changed", StructType(
        [*base.schema.fields, StructField("version", IntegerType())]), "admission_num",
        order="version")
    seqs = handled_seqs(log)

    def with_updates(start: DataFrame, updates: DataFrame | None) -> DataFrame:
        if updates is None:
            return start
        return start.join(updates.select("admission_num"), "admission_num",
                          "left_anti").unionByName(updates.select(*start.columns))

    def handler(batch: DataFrame, batch_id: int) -> None:
        changes = drop_redeliveries(unseen(batch, seqs, batch_id)).select(
            "admission_num", "total_payment", "seq")
        keys = changes.select("admission_num").where(F.col("admission_num").isNotNull()).distinct()
        touched = with_updates(base.join(keys, "admission_num", "left_semi"),
                               changed.before(batch_id, keys))
        updated, _ = apply_changes(touched.select(*ADMISSION_COLUMNS), changes)
        prior = touched.select("admission_num", F.col("changes").alias("_before"))
        merged = updated.join(prior, "admission_num").select(
            *ADMISSION_COLUMNS, (F.col("changes") + F.col("_before")).alias("changes"))
        state = log.write(merged, "state", batch_id)
        changed.add(state.withColumn("version", F.lit(batch_id)), batch_id)
        seqs.add(changes.select("seq"), batch_id)

    run_stream(stream, handler, checkpoint)
    updates = log.read("state", base.schema)
    latest = None if updates is None else last_per_key(updates, ["admission_num"], order=BATCH)
    return with_updates(base, latest).select(
        "admission_num", F.col("total_payment").cast(MONEY),
        F.col("insurance_payment").cast(MONEY), "changes")

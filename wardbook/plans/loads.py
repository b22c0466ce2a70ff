"""Load jobs: validate an insert batch, store accepted rows, quarantine the rest.

Each row of a batch is accepted or gets the first rule it fails, in the
table's rule order, matching what inserting the rows one by one in ``seq``
order would do:

* row-local rules first (NOT NULL, domain, length/type, equipment age),
* then references, checked against the rows **accepted** by the parent
  table's load job,
* then the primary key: among rows still standing, the lowest ``seq`` per
  key wins (against an existing stored table, a stored key wins),
* then table-specific ordered rules (three services per room; supervisor
  ranks, which cascade and are solved as a fixpoint).

Re-delivered copies are dropped first and empty strings count as NULL.

Outputs, under one run folder: ``<table>/stored`` (accepted rows, typed, dates
parsed) and ``<table>/quarantine`` (rejected rows with rule and error code). Parent
jobs run first and children read the parents' stored tables back from
storage, which also cuts the lineage between jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.functions.dates import parse_text_date
from wardbook.operators.hierarchy import accept_with_supervisors
from wardbook.operators.keys import drop_redeliveries, short_list, written
from wardbook.operators.rules import (
    Rule,
    any_null,
    any_too_long,
    blanks_to_null,
    outside,
    with_first_failure,
)
from wardbook.sources.tables import TABLES, key_columns, read_batch

# Equipment age rule: units of these types bought in or before this year are refused.
OLD_EQUIPMENT_TYPES = (2930,)
OLD_EQUIPMENT_LAST_YEAR = 2005
EQUIPMENT_AGE_CODE = -20001
ROOM_SERVICE_LIMIT = 3
ROOM_SERVICE_LIMIT_CODE = -20000
SUPERVISOR_REQUIRED_CODE = -20056

# Load order: parents before children.
LOAD_ORDER = (
    "patient", "doctor", "room", "equipment_type", "employee",
    "admission", "room_service", "room_access", "equipment",
    "stay_in", "examine",
)

# Tables whose stored rows later jobs change.
CHANGED_LATER = ("admission",)

# References checked by each load job: (column, parent table).
PARENTS = {
    "admission": (("ssn", "patient"),),
    "examine": (("doctor_id", "doctor"), ("admission_num", "admission")),
    "stay_in": (("admission_num", "admission"), ("room_num", "room")),
    "room_service": (("room_num", "room"),),
    "room_access": (("room_num", "room"), ("employee_id", "employee")),
    "equipment": (("type_id", "equipment_type"), ("room_num", "room")),
}

# Columns reported next to seq in each job's decisions.
DECISION_KEYS = {
    "patient": ("ssn",),
    "doctor": ("doctor_id",),
    "room": ("room_num",),
    "equipment_type": ("type_id",),
    "employee": ("employee_id",),
    "admission": ("admission_num",),
    "room_service": ("room_num", "service"),
    "room_access": ("room_num", "employee_id"),
    "equipment": ("serial_num",),
    "stay_in": ("admission_num", "room_num", "start_date"),
    "examine": ("doctor_id", "admission_num"),
}


def _not_parsed(columns: Sequence[str]) -> Column:
    """Whether any text date of a prepared row is no date."""
    out = F.lit(False)
    for c in columns:
        out = out | (F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    return out


def local_rules(table: str, rules: bool = True) -> list[Rule]:
    """Row-local rules of ``table`` in the order they are applied.

    Without ``rules`` only the declared constraints apply (NOT NULL, domain,
    type); the business rules (equipment age, supervisor required) are off.
    """
    spec = TABLES[table]
    not_null = Rule("not_null", any_null(spec.required))
    if table == "doctor":
        return [not_null,
                Rule("domain", outside("gender", ("M", "F"))),
                Rule("type", any_too_long([("specialty", 20), ("first_name", 20),
                                           ("last_name", 20)]))]
    if table == "room":
        return [not_null, Rule("domain", outside("occupied_flag", (0, 1)))]
    if table == "equipment":
        old = (F.col("type_id").isin(*OLD_EQUIPMENT_TYPES)
               & (F.col("purchase_year") <= OLD_EQUIPMENT_LAST_YEAR))
        out = [not_null,
               Rule("type", any_too_long(spec.limits) | _not_parsed(spec.date_columns))]
        return out + [Rule("equipment_age", old, EQUIPMENT_AGE_CODE)] if rules else out
    if table == "employee":
        out = [not_null, Rule("type", any_too_long(spec.limits))]
        required = Rule("supervisor_required",
                        (F.col("emp_rank") < 2) & F.col("supervisor_id").isNull(),
                        SUPERVISOR_REQUIRED_CODE)
        return out + [required] if rules else out
    rules = [not_null]
    if spec.limits or spec.date_columns:
        rules.append(Rule("type", any_too_long(spec.limits) | _not_parsed(spec.date_columns)))
    return rules


def prepare(batch: DataFrame, table: str) -> DataFrame:
    """Turn empty strings into NULL, add each text date parsed, as ``_<column>``."""
    return blanks_to_null(batch).withColumns({f"_{c}": parse_text_date(c) for c in TABLES[table].date_columns})


def _key_columns(table: str) -> list[str]:
    return ["admission_num", "room_num", "_start_date"] if table == "stay_in" else list(TABLES[table].key)


def _unknown_parents(batch: DataFrame, table: str,
                     parents: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """For each reference of ``table``, the values in ``batch`` that no accepted parent has."""
    unknown = []
    for column, parent in PARENTS.get(table, ()):
        keys = parents[parent].select(F.col(TABLES[parent].key[0]).alias(column))
        named = batch.select(column).where(F.col(column).isNotNull()).distinct()
        unknown.append((column, named.join(keys, column, "left_anti")))
    return unknown


def rows_of(mixed: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` in a batch that holds several tables (``table_name``)."""
    return mixed.where(F.col("table_name") == table).select(*TABLES[table].column_names, "seq")


def judge(batch: DataFrame, table: str, parents: dict[str, DataFrame],
          rules: bool = True) -> DataFrame:
    """Every distinct row with ``_fail``: the first row-local or reference rule it fails."""
    return _judge(prepare(drop_redeliveries(batch), table), table,
                  _unknown_parents(batch, table, parents), rules)


def _judge(rows: DataFrame, table: str, unknown: list[tuple[str, DataFrame]],
           rules: bool) -> DataFrame:
    checks, lost = local_rules(table, rules), F.lit(False)
    for i, (column, values) in enumerate(unknown):
        rows = rows.join(values.withColumn(f"_unknown_{i}", F.lit(True)), column, "left")
        lost = lost | F.col(f"_unknown_{i}").isNotNull()
    return with_first_failure(rows, [*checks, Rule("foreign_key", lost)])


def _contested_keys(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Key hashes that several rows have, or that are stored already."""
    found = rows.select("_key", F.lit(True).alias("_new"))
    if stored is not None:
        found = found.unionByName(stored.select("_key", F.lit(False).alias("_new")))
    return found.groupBy("_key").agg(F.count("*").alias("_rows"), F.max("_new").alias("_new")).where(
        "_new and _rows > 1").select("_key")


def decide(batch: DataFrame, table: str, parents: dict[str, DataFrame] | None = None,
           existing: DataFrame | None = None, rules: bool = True) -> DataFrame:
    """Every distinct row of ``batch`` with ``accepted``, ``rule``, ``error_code``.

    ``parents``: stored (accepted) tables of the parents, by table name.
    ``existing``: rows already stored for ``table``, which count as earlier
    whatever their ``seq``; None for an empty table.
    ``rules``: apply the business rules; False checks the declared
    constraints only (keys, references, NOT NULL, domains, types).

    The result also keeps the parsed dates (see ``prepare``), which ``stored_rows`` uses.

    A row that is alone with its key is no re-delivery and loses to no other, so only hashes
    of the keys are compared. The others, mostly few, are told apart whole; a row whose hash
    meets that of another key is just one more of them.
    """
    if table == "employee":
        return _decide_employees(judge(batch, table, parents or {}, rules), existing, rules)
    rows, unknown = prepare(batch, table), [
        (column, short_list(values)) for column, values in _unknown_parents(batch, table, parents or {})]
    if table == "room_service" and rules:  # all rows of a room compete for its slots
        return _decide_keys(_judge(rows.distinct(), table, unknown, rules), table, existing, rules)

    rows = rows.withColumn("_key", F.xxhash64(*_key_columns(table)))
    if existing is not None:
        existing = existing.withColumn("_key", F.xxhash64(*TABLES[table].key))
    contested = short_list(_contested_keys(rows, existing))
    alone = _judge(rows.join(contested, "_key", "left_anti"), table, unknown, rules)
    alone = _finish(alone.withColumns({"rule": F.col("_fail.rule"), "error_code": F.col("_fail.error_code")}), table)

    others = blanks_to_null(batch).withColumn("_key", F.xxhash64(*key_columns(table)))
    others = written(others.join(contested, "_key", "left_semi").drop("_key").distinct())
    if existing is not None:
        existing = existing.join(contested, "_key", "left_semi")
    return alone.unionByName(_decide_keys(_judge(prepare(others, table), table, unknown, rules),
                                          table, existing, rules))


def _decide_keys(rows: DataFrame, table: str, existing: DataFrame | None, rules: bool) -> DataFrame:
    """Decide judged rows whose keys may be taken, by each other or by stored rows."""
    key = _key_columns(table)
    if existing is not None:
        stored_keys = _stored_keys(existing, table).withColumn("_stored", F.lit(True))
        rows = rows.join(stored_keys, key, "left")
    else:
        rows = rows.withColumn("_stored", F.lit(None).cast("boolean"))
    standing = rows.where(F.col("_fail").isNull() & F.col("_stored").isNull())
    winners = (standing.groupBy(*key).agg(F.min("seq").alias("seq"))
               .select("seq", F.lit(True).alias("_first")))
    rows = rows.join(winners, "seq", "left")
    pk_lost = F.col("_fail").isNull() & F.col("_first").isNull()

    if table == "room_service" and rules:
        rows = _room_service_limit(rows, existing)
        rule = (F.when(F.col("_fail").isNotNull(), F.col("_fail.rule"))
                .when(pk_lost & (F.col("_pair_accepted") | F.col("_stored").isNotNull()),
                      F.lit("primary_key"))
                .when(pk_lost | ~F.col("_in_limit"), F.lit("room_service_limit")))
        code = (F.when(F.col("_fail").isNotNull(), F.col("_fail.error_code"))
                .when(rule == "room_service_limit", F.lit(ROOM_SERVICE_LIMIT_CODE).cast("bigint")))
        return _finish(rows.withColumn("rule", rule).withColumn("error_code", code), table)

    rule = F.when(F.col("_fail").isNotNull(), F.col("_fail.rule")).when(
        pk_lost, F.lit("primary_key"))
    code = F.when(F.col("_fail").isNotNull(), F.col("_fail.error_code"))
    return _finish(rows.withColumn("rule", rule).withColumn("error_code", code.cast("bigint")),
                   table)


def _stored_keys(existing: DataFrame, table: str) -> DataFrame:
    if table == "stay_in":
        return existing.select("admission_num", "room_num",
                               F.col("start_date").alias("_start_date")).distinct()
    return existing.select(*TABLES[table].key).distinct()


def _room_service_limit(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """At most three services per room, first come first served.

    Only the first standing row of each (room, service) pair competes for a
    slot; slots go by ``seq`` after the room's already stored services. A
    later row of a pair whose first row was accepted loses on the key; if
    the first row was refused, the room was already full, so it is refused
    for the limit as well. The rank <= limit filter is planned as a partial
    WindowGroupLimit, so a room with many rows still ships few of them.
    """
    spark = rows.sparkSession
    first = rows.where(F.col("_first").isNotNull())
    if existing is not None:
        used = existing.groupBy("room_num").agg(F.count(F.lit(1)).alias("_used"))
    else:
        used = spark.range(0).select(F.col("id").alias("room_num"), F.col("id").alias("_used"))
    free = first.select("room_num").distinct().join(used, "room_num", "left").select(
        "room_num", (F.lit(ROOM_SERVICE_LIMIT) - F.coalesce("_used", F.lit(0))).alias("_free"))
    w = Window.partitionBy("room_num").orderBy("seq")
    ranked = first.select("seq", "room_num", "service").withColumn("_slot", F.row_number().over(w))
    in_limit = (ranked.where(F.col("_slot") <= ROOM_SERVICE_LIMIT)
                .join(free, "room_num").where(F.col("_slot") <= F.col("_free"))
                .select("room_num", "service", F.lit(True).alias("_pair_accepted")))
    rows = rows.join(in_limit, ["room_num", "service"], "left")
    return (rows.withColumn("_pair_accepted", F.coalesce("_pair_accepted", F.lit(False)))
                .withColumn("_in_limit", F.col("_first").isNull() | F.col("_pair_accepted")))


def _decide_employees(rows: DataFrame, existing: DataFrame | None,
                      rank_rules: bool = True) -> DataFrame:
    local_ok = rows.where(F.col("_fail").isNull())
    judged = accept_with_supervisors(local_ok, existing, rank_rules=rank_rules).select(
        "seq", F.col("_fail").alias("_sup_fail"), F.col("accepted").alias("_won"))
    rows = rows.join(judged, "seq", "left")
    fail = F.coalesce("_fail", "_sup_fail")
    rule = F.when(fail.isNotNull(), fail["rule"]).when(~F.col("_won"), F.lit("primary_key"))
    code = F.when(fail.isNotNull(), fail["error_code"])
    return _finish(rows.withColumn("rule", rule).withColumn("error_code", code.cast("bigint")),
                   "employee")


def _finish(rows: DataFrame, table: str) -> DataFrame:
    spec = TABLES[table]
    out = rows.withColumn("accepted", F.col("rule").isNull())
    return out.select(*spec.column_names, *[f"_{c}" for c in spec.date_columns],
                      "seq", "accepted", "rule", "error_code")


def stored_rows(decided: DataFrame, table: str, rules: bool = True) -> DataFrame:
    """Accepted rows as stored: typed, dates parsed, ``seq`` kept."""
    spec = TABLES[table]
    out = decided.where(F.col("accepted")).select(
        *[F.col(f"_{c}").alias(c) if c in spec.date_columns else c for c in spec.column_names], "seq")
    if table == "admission" and rules:
        # Insurance is 70% of the previous total, which an insert does not have.
        out = out.withColumn("insurance_payment", F.lit(None).cast("decimal(20,4)"))
    return out


def refused_rows(decided: DataFrame, table: str) -> DataFrame:
    """Refused rows as they came, with the rule and error code."""
    return decided.where(~F.col("accepted")).select(*TABLES[table].column_names, "seq", "rule", "error_code")


def decisions(decided: DataFrame, table: str) -> DataFrame:
    """The per-seq decision rows: seq, the key, accepted, rule, error_code."""
    keys = [parse_text_date("start_date").alias("start_date") if c == "start_date" else F.col(c)
            for c in DECISION_KEYS[table]]
    return decided.select("seq", *keys, "accepted", "rule", "error_code")


def apply_changes(rows: DataFrame, changes: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """``rows`` with every row whose key was changed replaced by its latest change.

    ``changes`` has the columns of ``rows`` and ``order``, which tells later changes from
    earlier ones. Only keys meet, so few changes to a large table cost no shuffle of it.
    """
    by_order = Window.partitionBy(*key).orderBy(F.desc(order))
    latest = changes.withColumn("_place", F.row_number().over(by_order)).where("_place = 1").drop("_place", order)
    return rows.join(latest.select(*key), list(key), "left_anti").unionByName(latest)


class Loader:
    """Runs load jobs in dependency order into one output folder.

    Each job writes its stored and quarantine tables once; children consume
    their parents' stored tables read back from storage. The decision of
    every row is the union of the two: stored rows are accepted, quarantined
    rows carry their rule and error code.

    ``append_to``: the output folder of an earlier run, or several, oldest
    first. Their stored tables are the current state: the new batches are
    checked against them (keys, references, the room-service limit and
    supervisors carry over). Only newly accepted rows are written;
    ``stored`` reads all runs. Without it every table starts empty.
    ``change`` writes new versions of stored rows next to the stored table;
    ``stored`` shows the latest version of each.
    ``mixed``: a batch with rows of several tables, told apart by
    ``table_name``, to load instead of one file per table.
    ``rules``: False loads with the declared constraints only.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 rules: bool = True, append_to: str | Sequence[str] | None = None,
                 mixed: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.out_dir = out_dir or new_output_dir(spark, "load")
        self.rules = rules
        self.earlier = [append_to] if isinstance(append_to, str) else list(append_to or [])
        self.mixed = mixed
        self._done: set[str] = set()
        self._changed: set[str] = set()

    def _batch(self, table: str) -> DataFrame:
        if self.mixed is None:
            return read_batch(self.spark, self.base_dir, table)
        if set(TABLES[table].column_names) <= set(self.mixed.columns):
            return rows_of(self.mixed, table)
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[table].schema])

    def _earlier(self, table: str) -> DataFrame | None:
        folders = [f"{run.rstrip('/')}/{table}/stored" for run in self.earlier]
        return self.spark.read.parquet(*folders) if folders else None

    def path(self, table: str, part: str) -> str:
        return f"{self.out_dir}/{table}/{part}"

    def added(self, table: str) -> DataFrame:
        """The rows that this run accepted."""
        self.run(table)
        return self.spark.read.parquet(self.path(table, "stored"))

    def _accepted(self, table: str) -> DataFrame:
        """All rows accepted so far, as they were when accepted. Changes never touch keys."""
        added, earlier = self.added(table), self._earlier(table)
        return added if earlier is None else earlier.unionByName(added)

    def stored(self, table: str) -> DataFrame:
        """All rows stored so far, those of earlier runs included, in their latest version."""
        rows = self._accepted(table)
        if table not in CHANGED_LATER or not (self.earlier or table in self._changed):
            return rows
        changes = None
        for number, run in enumerate([*self.earlier, self.out_dir]):
            own = self.spark.read.schema(rows.schema).parquet(
                f"{run.rstrip('/')}/{table}/changed").withColumn("_run", F.lit(number))
            changes = own if changes is None else changes.unionByName(own)
        return apply_changes(rows, changes, TABLES[table].key, "_run")

    def change(self, table: str, rows: DataFrame) -> None:
        """Store new versions of stored rows, one for each key at most, once in a run."""
        if table not in CHANGED_LATER or table in self._changed:
            raise ValueError(f"{table} takes no changes, or has got them already")
        rows.write.mode("append").parquet(self.path(table, "changed"))
        self._changed.add(table)

    def quarantine(self, table: str) -> DataFrame:
        self.run(table)
        return self.spark.read.parquet(self.path(table, "quarantine"))

    def decisions(self, table: str) -> DataFrame:
        """seq, the key, accepted, rule, error_code for every distinct row of this run."""
        keys = DECISION_KEYS[table]
        accepted = self.added(table).select(
            "seq", *keys, F.lit(True).alias("accepted"),
            F.lit(None).cast("string").alias("rule"),
            F.lit(None).cast("bigint").alias("error_code"))
        rejected = decisions(self.quarantine(table).withColumn("accepted", F.lit(False)), table)
        return accepted.unionByName(rejected)

    def run(self, table: str) -> None:
        if table in self._done:
            return
        parents = {}
        for _, parent in PARENTS.get(table, ()):
            parents[parent] = self._accepted(parent)
        decided = decide(self._batch(table), table, parents, existing=self._earlier(table),
                         rules=self.rules).persist(StorageLevel.MEMORY_AND_DISK)
        stored_rows(decided, table, self.rules).write.mode("errorifexists").parquet(self.path(table, "stored"))
        (refused_rows(decided, table)
         .write.mode("errorifexists").parquet(self.path(table, "quarantine")))
        decided.unpersist()
        if table in CHANGED_LATER:
            self.spark.read.parquet(self.path(table, "stored")).limit(0).write.parquet(self.path(table, "changed"))
        self._done.add(table)

    def run_all(self, *tables: str) -> None:
        """Run the load jobs of ``tables`` (of every table if none is named) and of their parents.

        Each starts as soon as its own parents are stored, whatever else is still running.
        """
        wanted, jobs = set(tables or LOAD_ORDER), {}
        for table in reversed(LOAD_ORDER):
            if table in wanted:
                wanted.update(parent for _, parent in PARENTS.get(table, ()))

        def after_parents(table: str) -> None:
            for _, parent in PARENTS.get(table, ()):
                jobs[parent].result()
            self.run(table)

        with ThreadPoolExecutor(len(wanted)) as pool:
            for table in LOAD_ORDER:
                if table in wanted:
                    jobs[table] = pool.submit(after_parents, table)
        for job in jobs.values():
            job.result()


def load_table(spark: SparkSession, base_dir: str, table: str,
               out_dir: str | None = None) -> DataFrame:
    """Run the load job of ``table`` (and its parents); return its decisions."""
    return Loader(spark, base_dir, out_dir).decisions(table)


def quarantine_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected rows per table, rule and error code over all load jobs."""
    loader = Loader(spark, base_dir, out_dir)
    loader.run_all()
    frames = []
    for table in LOAD_ORDER:
        frames.append(loader.quarantine(table)
                      .select(F.lit(table).alias("table_name"), "rule", "error_code", "seq"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.groupBy("table_name", "rule", "error_code")
               .agg(F.count_distinct("seq").alias("row_count")))


def load_patients(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and store the patient batch; decisions per seq."""
    return load_table(spark, base_dir, "patient", out_dir)


def load_doctors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and store the doctor batch; decisions per seq."""
    return load_table(spark, base_dir, "doctor", out_dir)


def load_rooms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and store the room batch; decisions per seq."""
    return load_table(spark, base_dir, "room", out_dir)


def load_room_services(spark: SparkSession, base_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Validate room services under the three-per-room limit; decisions per seq."""
    return load_table(spark, base_dir, "room_service", out_dir)


def load_employees(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate employees under the supervisor rank rules; decisions per seq."""
    return load_table(spark, base_dir, "employee", out_dir)


def load_room_access(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate room access grants against stored rooms and employees."""
    return load_table(spark, base_dir, "room_access", out_dir)


def load_equipment_types(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Validate and store equipment types; decisions per seq."""
    return load_table(spark, base_dir, "equipment_type", out_dir)


def load_equipment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate equipment units, refusing old MRI units; decisions per seq."""
    return load_table(spark, base_dir, "equipment", out_dir)


def load_admissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate admissions; stored rows get NULL insurance. Also writes the
    prior-doctor report for the accepted admissions."""
    from wardbook.plans.followups import prior_doctor_names
    from wardbook.sources.tables import HospitalTables

    loader = Loader(spark, base_dir, out_dir)
    result = loader.decisions("admission")
    t = HospitalTables(spark, base_dir)
    arrivals = loader.stored("admission").select("admission_num", "ssn", "seq")
    prior_doctor_names(arrivals, arrivals, t.current_keys("examine"),
                       t.current("doctor")).write.parquet(
        f"{loader.out_dir}/admission/prior_doctors")
    return result


def load_stays(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate stays; also writes admissions with follow-ups and insurance
    updated by the stays in rooms with services."""
    from wardbook.plans.payments import build_admission_snapshot

    loader = Loader(spark, base_dir, out_dir)
    result = loader.decisions("stay_in")
    build_admission_snapshot(spark, base_dir, f"{loader.out_dir}/snapshot", loader=loader)
    return result


def load_examinations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate examinations against stored doctors and admissions."""
    return load_table(spark, base_dir, "examine", out_dir)


def load_summary(spark: SparkSession, base_dir: str, rules: bool = True,
                 out_dir: str | None = None) -> DataFrame:
    """Per table: rows received, distinct rows, rows stored and rows quarantined.

    Runs every load job parent-first; ``rules`` False loads with the
    declared constraints only, which shows how many rows the business rules
    alone refuse.
    """
    loader = Loader(spark, base_dir, out_dir, rules=rules)
    loader.run_all()
    frames = []
    for table in LOAD_ORDER:
        batch = read_batch(spark, base_dir, table)
        # Each figure is a scalar subquery: one aggregate per table, no joins.
        frames.append(spark.range(1).select(
            F.lit(table).alias("table_name"),
            batch.agg(F.count(F.lit(1))).scalar().alias("rows_received"),
            batch.agg(F.count_distinct("seq")).scalar().alias("distinct_rows"),
            loader.stored(table).agg(F.count(F.lit(1))).scalar().alias("rows_stored"),
            loader.quarantine(table).agg(F.count(F.lit(1))).scalar().alias("rows_quarantined")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_summary_constraints_only(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """``load_summary`` with the business rules off."""
    return load_summary(spark, base_dir, rules=False, out_dir=out_dir)


# --- reference SQL ---------------------------------------------------------------
# The load decisions restated over the raw batches (DuckDB dialect) for the
# jobs without the supervisor fixpoint or the room-service limit; tests
# compare them. Parents are nested as the accepted keys of their own SQL.

def _load_sql(table: str) -> str:
    from wardbook.functions import sqltext

    spec = TABLES[table]
    strings = {n for n, t in spec.columns if t.typeName() == "string"}
    cols = ", ".join(f"nullif({c}, '') AS {c}" if c in strings else c
                     for c in spec.column_names)
    checks = [("not_null", " OR ".join(f"{c} IS NULL" for c in spec.required), None)]
    if table == "doctor":
        checks.append(("domain", "gender NOT IN ('M', 'F')", None))
        limits = [("specialty", 20), ("first_name", 20), ("last_name", 20)]
    elif table == "room":
        checks.append(("domain", "occupied_flag NOT IN (0, 1)", None))
        limits = []
    else:
        limits = list(spec.limits)
    bad = [f"octet_length(encode({c})) > {n}" for c, n in limits]
    bad += [f"({c} IS NOT NULL AND {sqltext.text_date(c)} IS NULL)" for c in spec.date_columns]
    if bad:
        checks.append(("type", " OR ".join(bad), None))
    if table == "equipment":
        checks.append(("equipment_age",
                       f"type_id IN ({', '.join(map(str, OLD_EQUIPMENT_TYPES))}) "
                       f"AND purchase_year <= {OLD_EQUIPMENT_LAST_YEAR}", EQUIPMENT_AGE_CODE))
    fks = [f"({c} IS NOT NULL AND {c} NOT IN (SELECT {TABLES[p].key[0]} FROM "
           f"({_load_sql(p)}) WHERE accepted))" for c, p in PARENTS.get(table, ())]
    if fks:
        checks.append(("foreign_key", " OR ".join(fks), None))
    rule = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond, _ in checks)
    code = " ".join(f"WHEN {cond} THEN {c if c is not None else 'NULL'}"
                    for name, cond, c in checks)
    key = [sqltext.text_date(c) if c in spec.date_columns else c for c in spec.key]
    out_keys = [f"{sqltext.text_date(c)} AS {c}" if c in spec.date_columns else c
                for c in DECISION_KEYS[table]]
    return f"""
WITH b AS (SELECT DISTINCT {cols}, seq FROM {table}),
     f AS (SELECT *, CASE {rule} END AS _fail, CAST(CASE {code} END AS BIGINT) AS _code FROM b),
     w AS (SELECT seq, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY seq) AS _rn
           FROM f WHERE _fail IS NULL)
SELECT seq, {', '.join(out_keys)}, (_fail IS NULL AND _rn = 1) AS accepted,
       coalesce(_fail, CASE WHEN _rn > 1 THEN 'primary_key' END) AS rule, _code AS error_code
FROM f LEFT JOIN w USING (seq)"""


LOAD_PATIENTS_SQL = _load_sql("patient")
LOAD_DOCTORS_SQL = _load_sql("doctor")
LOAD_ROOMS_SQL = _load_sql("room")
LOAD_EQUIPMENT_TYPES_SQL = _load_sql("equipment_type")
LOAD_EQUIPMENT_SQL = _load_sql("equipment")
LOAD_ADMISSIONS_SQL = _load_sql("admission")
LOAD_STAYS_SQL = _load_sql("stay_in")
LOAD_EXAMINATIONS_SQL = _load_sql("examine")


def _room_services_sql() -> str:
    rooms = f"(SELECT room_num FROM ({LOAD_ROOMS_SQL}) WHERE accepted)"
    return f"""
WITH b AS (SELECT DISTINCT room_num, nullif(service, '') AS service, seq FROM room_service),
     f AS (SELECT *, CASE WHEN room_num IS NULL OR service IS NULL THEN 'not_null'
                          WHEN octet_length(encode(service)) > 20 THEN 'type'
                          WHEN room_num NOT IN {rooms} THEN 'foreign_key' END AS _fail FROM b),
     s AS (SELECT seq, room_num, service,
                  row_number() OVER (PARTITION BY room_num, service ORDER BY seq) AS prn
           FROM f WHERE _fail IS NULL),
     slots AS (SELECT room_num, service,
                      row_number() OVER (PARTITION BY room_num ORDER BY seq) AS slot
               FROM s WHERE prn = 1),
     ok AS (SELECT room_num, service, slot <= {ROOM_SERVICE_LIMIT} AS ok FROM slots),
     d AS (SELECT f.seq, f.room_num, f.service, f._fail, s.prn, ok.ok
           FROM f LEFT JOIN s USING (seq) LEFT JOIN ok
           ON ok.room_num = f.room_num AND ok.service = f.service AND f._fail IS NULL)
SELECT seq, room_num, service, (_fail IS NULL AND prn = 1 AND ok) AS accepted,
       CASE WHEN _fail IS NOT NULL THEN _fail
            WHEN prn > 1 AND ok THEN 'primary_key'
            WHEN NOT ok THEN 'room_service_limit' END AS rule,
       CAST(CASE WHEN _fail IS NULL AND NOT (prn = 1 AND ok)
                 AND NOT (prn > 1 AND ok) THEN {ROOM_SERVICE_LIMIT_CODE} END AS BIGINT)
           AS error_code
FROM d"""


LOAD_ROOM_SERVICES_SQL = _room_services_sql()

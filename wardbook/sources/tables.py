"""The hospital tables: declared schemas, keys, rules and readers.

Every table arrives as an insert batch: the stored table's columns followed
by ``seq``, the arrival order. Dates arrive as text. The specs below are the
single description of the stored tables that audits, load jobs and reports
share; checks and rules take these specs rather than hard-coding columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wardbook.functions.dates import parse_text_date

LONG = LongType()
STR = StringType()
MONEY = DecimalType(20, 4)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of this table points at ``parent.parent_key``."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, object], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    limits: tuple[tuple[str, int], ...] = ()
    date_columns: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    domains: tuple[tuple[str, tuple], ...] = field(default=())

    @property
    def schema(self) -> StructType:
        fields = [StructField(n, t, True) for n, t in self.columns]
        fields.append(StructField("seq", LONG, True))
        return StructType(fields)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


TABLES: dict[str, TableSpec] = {
    "patient": TableSpec(
        "patient",
        (("ssn", LONG), ("first_name", STR), ("last_name", STR), ("address", STR),
         ("tel_num", LONG)),
        key=("ssn",),
        required=("ssn", "first_name", "last_name"),
        limits=(("first_name", 20), ("last_name", 20), ("address", 20)),
    ),
    "doctor": TableSpec(
        "doctor",
        (("doctor_id", LONG), ("gender", STR), ("specialty", STR), ("first_name", STR),
         ("last_name", STR)),
        key=("doctor_id",),
        required=("doctor_id", "gender", "first_name", "last_name"),
        limits=(("first_name", 20), ("last_name", 20), ("specialty", 20), ("gender", 1)),
        domains=(("gender", ("M", "F")),),
    ),
    "admission": TableSpec(
        "admission",
        (("admission_num", LONG), ("admission_date", STR), ("leave_date", STR),
         ("total_payment", MONEY), ("insurance_payment", MONEY), ("ssn", LONG),
         ("future_visit", STR)),
        key=("admission_num",),
        required=("admission_num", "admission_date"),
        date_columns=("admission_date", "leave_date", "future_visit"),
        references=(Reference("ssn", "patient", "ssn"),),
    ),
    "examine": TableSpec(
        "examine",
        (("doctor_id", LONG), ("admission_num", LONG), ("doctor_comment", STR)),
        key=("doctor_id", "admission_num"),
        required=("doctor_id", "admission_num"),
        limits=(("doctor_comment", 255),),
        references=(Reference("doctor_id", "doctor", "doctor_id"),
                    Reference("admission_num", "admission", "admission_num")),
    ),
    "stay_in": TableSpec(
        "stay_in",
        (("admission_num", LONG), ("room_num", LONG), ("start_date", STR),
         ("end_date", STR)),
        key=("admission_num", "room_num", "start_date"),
        required=("admission_num", "room_num", "start_date"),
        date_columns=("start_date", "end_date"),
        references=(Reference("admission_num", "admission", "admission_num"),
                    Reference("room_num", "room", "room_num")),
    ),
    "employee": TableSpec(
        "employee",
        (("employee_id", LONG), ("first_name", STR), ("last_name", STR),
         ("salary", MONEY), ("job_title", STR), ("office_num", LONG),
         ("emp_rank", LONG), ("supervisor_id", LONG)),
        key=("employee_id",),
        required=("employee_id", "first_name", "last_name", "salary", "job_title",
                  "emp_rank"),
        limits=(("first_name", 20), ("last_name", 20), ("job_title", 30)),
        references=(Reference("supervisor_id", "employee", "employee_id"),),
    ),
    "room": TableSpec(
        "room",
        (("room_num", LONG), ("occupied_flag", LONG)),
        key=("room_num",),
        required=("room_num", "occupied_flag"),
        domains=(("occupied_flag", (0, 1)),),
    ),
    "room_service": TableSpec(
        "room_service",
        (("room_num", LONG), ("service", STR)),
        key=("room_num", "service"),
        required=("room_num", "service"),
        limits=(("service", 20),),
        references=(Reference("room_num", "room", "room_num"),),
    ),
    "room_access": TableSpec(
        "room_access",
        (("room_num", LONG), ("employee_id", LONG)),
        key=("room_num", "employee_id"),
        required=("room_num", "employee_id"),
        references=(Reference("room_num", "room", "room_num"),
                    Reference("employee_id", "employee", "employee_id")),
    ),
    "equipment_type": TableSpec(
        "equipment_type",
        (("type_id", LONG), ("description", STR), ("model", STR),
         ("instructions", STR)),
        key=("type_id",),
        required=("type_id", "model"),
        limits=(("description", 200), ("model", 20), ("instructions", 1000)),
    ),
    "equipment": TableSpec(
        "equipment",
        (("serial_num", STR), ("type_id", LONG), ("purchase_year", LONG),
         ("last_inspection", STR), ("room_num", LONG)),
        key=("serial_num",),
        required=("serial_num", "purchase_year"),
        limits=(("serial_num", 20),),
        date_columns=("last_inspection",),
        references=(Reference("type_id", "equipment_type", "type_id"),
                    Reference("room_num", "room", "room_num")),
    ),
    "payment_update": TableSpec(
        "payment_update",
        (("admission_num", LONG), ("total_payment", MONEY)),
        key=("admission_num",),
    ),
}

# Tables that the audits cover (the stored tables, not the change feed).
AUDITED_TABLES = (
    "patient", "doctor", "admission", "examine", "stay_in", "employee", "room",
    "room_service", "room_access", "equipment_type", "equipment",
)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_batch(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one insert batch under its declared schema (no inference)."""
    spec = TABLES[table]
    return spark.read.schema(spec.schema).parquet(table_path(base_dir, table))


def with_parsed_dates(df: DataFrame, table: str) -> DataFrame:
    """Replace the table's text date columns by parsed dates, in place."""
    spec = TABLES[table]
    if not spec.date_columns:
        return df
    return df.withColumns({c: parse_text_date(c) for c in spec.date_columns})


def key_columns(table: str) -> list[Column]:
    """The primary key as comparable columns (text dates compared as dates)."""
    spec = TABLES[table]
    return [parse_text_date(c) if c in spec.date_columns else F.col(c) for c in spec.key]


class HospitalTables:
    """Access to the insert batches under one folder.

    ``batch(name)`` is the raw batch under its schema. ``current(name)`` is the
    batch cut to one row per primary key (the lowest ``seq``), with rows whose
    key has a NULL part dropped and text dates parsed: the view most reports
    read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def batch(self, table: str) -> DataFrame:
        return read_batch(self.spark, self.base_dir, table)

    def typed(self, table: str) -> DataFrame:
        return with_parsed_dates(self.batch(table), table)

    def current(self, table: str) -> DataFrame:
        from wardbook.operators.keys import first_per_key

        spec = TABLES[table]
        return first_per_key(self.typed(table), list(spec.key))

    def current_keys(self, table: str, with_seq: bool = False) -> DataFrame:
        """Just the distinct primary keys of ``current(table)``.

        The same rows as ``current(table).select(*key)`` (plus ``seq`` of the
        kept row when ``with_seq``), computed as a partially aggregated hash
        aggregate instead of a sorted window.
        """
        spec = TABLES[table]
        keys = self.typed(table).select(*spec.key, "seq")
        not_null = None
        for k in spec.key:
            cond = F.col(k).isNotNull()
            not_null = cond if not_null is None else not_null & cond
        keys = keys.where(not_null)
        if with_seq:
            return keys.groupBy(*spec.key).agg(F.min("seq").alias("seq"))
        return keys.select(*spec.key).distinct()

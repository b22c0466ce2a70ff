"""Table schemas, batch readers and JDBC transfer."""

from wardbook.sources.tables import (
    AUDITED_TABLES,
    TABLES,
    HospitalTables,
    Reference,
    TableSpec,
    read_batch,
    with_parsed_dates,
)

__all__ = [
    "AUDITED_TABLES",
    "TABLES",
    "HospitalTables",
    "Reference",
    "TableSpec",
    "read_batch",
    "with_parsed_dates",
]

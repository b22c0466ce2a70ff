"""The shared table rules written as portable SQL text (DuckDB dialect).

Each job that has an exact answer also carries a reference SQL statement
over the raw insert batches (tables registered as views by name). The
statements are an independent restatement of what the job computes and are
used to test the Spark plans. These helpers render the rules every
statement needs: text-date parsing and the cut to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from wardbook.functions.dates import CENTURY_PIVOT
from wardbook.sources.tables import TABLES


def text_date(expr: str) -> str:
    """SQL for a ``D-MON-YY``/``DD-MON-YY`` text as a date (NULL if invalid)."""
    parsed = (f"CAST(try_strptime(upper({expr}), '%d-%b-%y') AS DATE)")
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
            f"THEN (CASE WHEN year({parsed}) >= {2000 + CENTURY_PIVOT} "
            f"THEN CAST({parsed} - INTERVAL 100 YEAR AS DATE) ELSE {parsed} END) END)")


def typed(table: str) -> str:
    """SELECT list of ``table`` with its text dates parsed, ``seq`` last."""
    spec = TABLES[table]
    cols = [f"{text_date(c)} AS {c}" if c in spec.date_columns else c
            for c in spec.column_names]
    return ", ".join(cols + ["seq"])


def current(table: str, key: Sequence[str] | None = None) -> str:
    """Subquery: ``table`` cut to its lowest-seq row per key, NULL keys dropped."""
    key = list(key or TABLES[table].key)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {', '.join(key)} ORDER BY seq) AS _rn FROM "
            f"(SELECT {typed(table)} FROM {table}) WHERE {not_null}) WHERE _rn = 1)")


def shift_months(expr: str, months: int) -> str:
    """SQL for adding months while keeping month ends at month ends."""
    shifted = f"CAST({expr} + INTERVAL {months} MONTH AS DATE)"
    return f"(CASE WHEN {expr} = last_day({expr}) THEN last_day({shifted}) ELSE {shifted} END)"

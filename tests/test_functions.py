"""Text dates, month shifts, display names and money."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from wardbook.functions import display_name, insurance_share, parse_text_date, shift_months

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def explicit_parse(text):
    """Plain-Python statement of the text-date rule, used as the oracle."""
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})", text)
    if not m or m.group(2).upper() not in MONTHS:
        return None
    yy = int(m.group(3))
    year = 1900 + yy if yy >= 50 else 2000 + yy
    try:
        return dt.date(year, MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)))
    except ValueError:
        return None


ODD_TEXTS = [
    "03-JAN-18", "3-JAN-18", "3-jan-18", "3-Jan-18", "1-JAN-49", "1-JAN-50", "31-DEC-99",
    "29-FEB-00", "29-FEB-50", "29-feb-52", "31-FEB-18", "31-APR-20", "0-JAN-18", "003-JAN-18",
    "2019-04-11", "12/03/2017", "", " 3-JAN-18", "3-JAN-18 ", "3-JANU-18", "3-XYZ-18",
    "3-JAN-2018", None,
]


def test_parse_text_date_matches_explicit_rule(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    got = {r.t: r.d for r in df.select("t", parse_text_date("t").alias("d")).collect()}
    for text in ODD_TEXTS:
        assert got[text] == explicit_parse(text), text


def test_parse_text_date_on_every_date_in_the_batches(spark, sf_small):
    texts = []
    for table, cols in (("admission", ["admission_date", "leave_date", "future_visit"]),
                        ("stay_in", ["start_date", "end_date"]),
                        ("equipment", ["last_inspection"])):
        df = spark.read.parquet(f"{sf_small}/{table}.parquet")
        for c in cols:
            texts.append(df.select(F.col(c).alias("t")))
    union = texts[0]
    for t in texts[1:]:
        union = union.unionByName(t)
    rows = union.distinct().select("t", parse_text_date("t").alias("d")).collect()
    assert len(rows) > 1000
    for r in rows:
        assert r.d == explicit_parse(r.t), r.t


def test_shift_months_keeps_month_ends(spark):
    cases = [(dt.date(2018, 2, 28), dt.date(2018, 5, 31)),
             (dt.date(2020, 2, 28), dt.date(2020, 5, 28)),
             (dt.date(2017, 11, 29), dt.date(2018, 2, 28)),
             (dt.date(2018, 1, 31), dt.date(2018, 4, 30)),
             (dt.date(2018, 4, 30), dt.date(2018, 7, 31)),
             (dt.date(2019, 11, 30), dt.date(2020, 2, 29))]
    df = spark.createDataFrame([(a,) for a, _ in cases] + [(None,)], "d date")
    got = {r.d: r.s for r in df.select("d", shift_months("d", 3).alias("s")).collect()}
    for start, want in cases:
        assert got[start] == want
    assert got[None] is None


def test_display_name_treats_null_as_empty(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ana", "Ruiz"), (None, "Ruiz"), ("Ana", None), (None, None),
                                (" Ana ", "ruiz")], "f string, l string")
    got = [r.n for r in df.select(display_name("f", "l").alias("n")).collect()]
    assert got == ["Ana Ruiz", " Ruiz", "Ana ", " ", " Ana  ruiz"]


def test_insurance_share_is_exact_decimal(spark):
    df = spark.createDataFrame([(Decimal("100.0000"),), (Decimal("2885.4300"),), (None,),
                                (Decimal("99999999999.9900"),)], "t decimal(20,4)")
    out = df.select(insurance_share("t").alias("i"))
    assert str(out.schema["i"].dataType) == "DecimalType(20,4)"
    assert [r.i for r in out.collect()] == [Decimal("70.0000"), Decimal("2019.8010"), None,
                                            Decimal("69999999999.9930")]


def test_published_views_answer_sql(spark, sf_small):
    from wardbook.plans import reports, views

    got = views.frequent_critical_cases_sql(spark, sf_small).collect()
    want = reports.frequent_critical_cases(spark, sf_small).collect()
    assert sorted(got) == sorted(want) and want
    got = views.overloaded_doctors_sql(spark, sf_small).collect()
    want = reports.overloaded_doctors(spark, sf_small).collect()
    assert sorted(got) == sorted(want) and want


def test_parse_text_date_under_exception_parser_policy(spark):
    key = "spark.sql.legacy.timeParserPolicy"
    before = spark.conf.get(key)
    spark.conf.set(key, "EXCEPTION")
    try:
        df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
        got = {r.t: r.d for r in df.select("t", parse_text_date("t").alias("d")).collect()}
    finally:
        spark.conf.set(key, before)
    for text in ODD_TEXTS:
        assert got[text] == explicit_parse(text), text


def test_days_are_digits_only(spark):
    texts = ["1-JAN-18", "1 -JAN-18", "1T-JAN-18", " 1-JAN-18", "1T3-JAN-18", "0-JAN-18", "1-ſEP-18", "1-sep-18"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text_date("t")).collect()
    assert [r[0] is not None for r in rows] == [True, *[False] * 6, True]

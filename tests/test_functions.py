"""Column rules on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicsift.functions import (
    date_style,
    decimal_read,
    money_read,
    normalised_name,
    plain_money_read,
    read_date,
    region_is_known,
    region_rule,
    status_rule,
    whole_number,
    whole_number_no_commas,
)


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    got = _values(spark, [" 12 ", "12.7", "", "1,000", "+5", "-3", "\t5", "1e2", None, "99999999999"], whole_number)
    assert got == [12, None, None, None, 5, -3, None, None, None, None]


def test_whole_number_after_commas(spark):
    assert _values(spark, ["1,000", "99,000", "n/a", "1,2,3"], whole_number_no_commas) == [1000, 99000, None, 123]


def test_decimal_read_rounds_half_away_from_zero(spark):
    got = _values(spark, ["1.005", "-0.005", "1000", "12,5", ".5", "5.", "1e2", "-5"], lambda c: decimal_read(c, 5, 2))
    assert got == [Decimal("1.01"), Decimal("-0.01"), None, None, None, None, None, Decimal("-5.00")]


def test_money_rule(spark):
    got = _values(spark, ["£1,234.50", "-£5", "(£5)", "TBC", "", " 12 ", "50%", "£0"], money_read)
    assert got == [Decimal("1234.50"), Decimal("-5.00"), None, None, None, Decimal("12.00"), None, Decimal("0.00")]
    assert _values(spark, ["£1,234.50", "1234.5"], plain_money_read) == [None, Decimal("1234.50")]


def test_date_rule_styles_in_order(spark):
    values = ["2021-03-04", "04/03/2021", "Mar 04, 2021", "04 MAR 2021", "04/25/2021", "31/02/2021",
              "3/4/21", "March 4, 2021", "2021/03/15", "", " 2021-3-4 ", None, "2021-03-004"]
    d = dt.date
    assert _values(spark, values, read_date) == [
        d(2021, 3, 4), d(2021, 3, 4), d(2021, 3, 4), d(2021, 3, 4), d(2021, 4, 25), None,
        None, None, None, None, d(2021, 3, 4), None, None,
    ]
    assert _values(spark, values, date_style) == [1, 2, 4, 5, 3, 0, 0, 0, 0, 0, 1, None, 0]


def test_region_rule(spark):
    # "North\u00a0East" carries a no-break space, which is not padding.
    values = [" NW England ", " Wales ", None, "LONDON", "yorkshire & humber", "North\u00a0East", "\tLondon"]
    assert _values(spark, values, region_rule) == [
        "North West", "Wales", None, "London", "Yorkshire and The Humber", "North\u00a0East", "\tLondon",
    ]
    assert _values(spark, values, region_is_known) == [True, False, False, True, True, False, False]


def test_status_rule(spark):
    assert _values(spark, [" planning ", "ONGOING", "On hold", None, "Completed "], status_rule) == [
        "Planning", "Ongoing", "On hold", None, "Completed",
    ]


def test_normalised_name(spark):
    assert _values(spark, ["  Leeds   City  Council ", "LEEDS CITY COUNCIL", None], normalised_name) == [
        "leeds city council", "leeds city council", None,
    ]


def test_reads_and_dates_at_their_limits(spark):
    from civicsift.operators.columns import cast_columns, clean_numbers
    from civicsift.operators.imputation import derive_end_dates

    rows = spark.createDataFrame([("12\n", "£ 5", 99999999), ("12", "£1,000.5", 1)], "n string, money string, m int")
    got = cast_columns(rows, {"n": "int"}).select("n").collect()
    assert [r.n for r in got] == [None, 12]
    money = clean_numbers(rows, {"money": "decimal(18,2)"}, "£,").collect()
    assert [str(r.money) for r in money] == ["5.00", "1000.50"]
    ends = derive_end_dates(rows.selectExpr("date'2024-01-31' AS d", "m"), "d", {"end": "m"}).collect()
    assert [str(r.end) for r in ends] == ["None", "2024-02-29"]

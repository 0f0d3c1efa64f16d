import datetime as dt
from decimal import Decimal

from carepath.functions.parse import coerce_types, parse_date, parse_id, parse_money


def read(spark, parse, texts):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select("k", parse("text").alias("value")).collect()
    return [r.value for r in sorted(rows)]


def test_dates(spark):
    days = {"2024-03-05": (2024, 3, 5), " 2024/3/5\t": (2024, 3, 5), "3/5/2024": (2024, 3, 5), "12/31/2023": (2023, 12, 31), "2024-2-29": (2024, 2, 29)}
    assert read(spark, parse_date, days) == [dt.date(*d) for d in days.values()]
    unreadable = ["2023-02-29", "13/1/2024", "2024-3/5", "5.3.2024", "3/5/24", "2024-3", "20240305", "2024-03-05 x", "", None]
    assert read(spark, parse_date, unreadable) == [None] * len(unreadable)


def test_amounts(spark):
    amounts = {"1234.50": "1234.50", "$1,234.5": "1234.50", "(1,234.50)": "-1234.50", "($1,234.50)": "-1234.50", "-$12": "-12.00", " 7 ": "7.00", "-0": "0.00"}
    assert read(spark, parse_money, amounts) == [Decimal(a) for a in amounts.values()]
    unreadable = ["1.234", "$-12", "(-12)", "1.2.0", "12.", ".5", "N/A", "$", "()", "9" * 17, "1e3", "", None]
    assert read(spark, parse_money, unreadable) == [None] * len(unreadable)


def test_ids(spark):
    assert read(spark, parse_id, [" 42 ", "007", "4 2", "-4", "4.0", "9" * 30, ""]) == [42, 7, None, None, None, None, None]


def test_each_failure_is_named(spark):
    rows = spark.createDataFrame([("5", "2024-1-1"), ("x", " "), (None, "soon")], "ref string, day string")
    typed = coerce_types(rows, {"number": ("ref", parse_id), "date": ("day", parse_date)}).collect()
    assert [r.unread for r in typed] == [[], ["ref is unreadable", "day is missing"], ["ref is missing", "day is unreadable"]]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath.plans import flowsheets
from carepath.sources.schemas import SCHEMAS
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = ["classify_contraception_text", "contraception_before_after", "flowsheet_wide_vitals"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(flowsheets, f"run_{name}")(spark, sf_dir), duck, getattr(flowsheets, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(flowsheets, f"run_{name}")(spark, odd_dir), duck_odd,
                getattr(flowsheets, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("text,code", [
    (None, 0), ("", 29), ("Abstinence  ", 21), ("ABSTINENCE", 21), ("abstinence only", 29), ("Cervical cap", 13),
    ("Female condom", 15), ("Condom, male", 12), ("male condom", 29), ("IUD", 29), ("Hormonal IUD", 2),
    ("Non-hormonal IUD", 3), ("NEXPLANON", 1), ("Non-FDA method", 23), ("No method", 24), ("monitoring", 11),
    ("Píldora oral", 8), ("Not pregnant", 27), ("Rhythm method", 19), ("Lactation amenorrhea", 20),
    ("Seeking pregnancy", 28), ("Spermicide", 17), ("Unknown", 0), ("Vasectomy (partner)", 5),
    ("Withdrawal", 16), ("Declined", 29), ("Depo-Provera injection", 6), ("Tubal ligation", 4)])
def test_method_rules(spark, text, code):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(flowsheets.contraception_code("value").alias("c")).first().c == code


def _flowsheet(spark, rows):
    t = dt.datetime(2024, 3, 1, 9, 0)
    full = [(i, r, dt.date(2024, 3, 1), line, m, "n", v, acc, "u1", t + dt.timedelta(minutes=mins))
            for i, r, line, m, v, acc, mins in rows]
    return spark.createDataFrame(full, SCHEMAS["flowsheet_value"])


def test_unaccepted_line_never_wins(spark, small_dir):
    rows = [("A", "r1", 1, "9303", "Patch", "Y", 0), ("A", "r1", 2, "9303", "Foam", "N", 5),
            ("A", "r2", 1, "9304", "Ring", "Y", 0), ("A", "r3", 1, "9304", "Oral", "Y", 9),
            ("B", "r4", 1, "11", "170", "Y", 0)]
    t = Tables(spark, small_dir).with_table("flowsheet_value", _flowsheet(spark, rows))
    got = {r.inpatient_data_id: r for r in flowsheets.contraception_before_after(t, view_name=None).collect()}
    assert (got["A"].before_value, got["A"].before_code) == ("Patch", 10)
    # Same line: the later recorded time wins.
    assert (got["A"].after_value, got["A"].after_code) == ("Oral", 8)
    assert (got["B"].before_value, got["B"].before_code, got["B"].after_code) == (None, 0, 0)


def test_wide_vitals_keeps_highest_line_even_when_null(spark, small_dir):
    rows = [("A", "r1", 1, "11", "170", "Y", 0), ("A", "r1", 3, "11", None, "Y", 0),
            ("A", "r1", 2, "14", "70", "Y", 0), ("A", "r1", 4, "14", "99", "N", 0), ("A", "r2", 1, "9303", "x", "Y", 0)]
    t = Tables(spark, small_dir).with_table("flowsheet_value", _flowsheet(spark, rows))
    got = flowsheets.flowsheet_wide_vitals(t).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.record_id, r.height, r.weight, r.blood_pressure, r.pulse) == ("r1", None, "70", None, None)


def test_before_after_is_published_as_a_view(spark, small_dir):
    out = flowsheets.run_contraception_before_after(spark, small_dir)
    assert spark.table(flowsheets.BEFORE_AFTER_VIEW).count() == out.count()
    assert out.filter(F.col("before_code").isNull() | F.col("after_code").isNull()).count() == 0

import datetime as dt

import pytest

from carepath.operators.intervals import join_as_of
from carepath.plans import family_planning
from carepath.session import work_dir
from carepath.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name", ["family_planning_visits", "family_planning_report_run"])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder, name):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    assert_same(getattr(family_planning, f"run_{name}")(spark, d), con, getattr(family_planning, f"{name.upper()}_SQL"))


def test_report_leaves_no_stage_and_keeps_other_years(spark, odd_dir, scratch):
    import os
    stages = {f for f in os.listdir(work_dir(spark).removeprefix("file:")) if f.startswith("stage-family")}
    t = Tables(spark, odd_dir)
    before = sorted(family_planning.family_planning_report_run(t, 2023, scratch).collect())
    family_planning.family_planning_report_run(t, 2024, scratch)
    assert sorted(family_planning.family_planning_report_run(t, 2023, scratch).collect()) == before
    assert sorted(os.listdir(scratch)) == ["2023", "2024"]
    assert {f for f in os.listdir(work_dir(spark).removeprefix("file:")) if f.startswith("stage-family")} == stages


def test_income_valid_on_the_visit_day(spark):
    def day(n):
        return dt.date(2024, 1, n)
    visits = [(1, "a", day(5)), (2, "a", day(10)), (3, "a", day(9)), (4, "a", day(20)), (5, "b", day(5)), (6, None, day(5)), (7, "a", None), (8, "a", day(10))]
    history = [("a", day(6), 100), ("a", day(10), 120), ("a", day(10), 150), ("a", day(21), 90), ("c", day(1), 5), (None, day(1), 7)]
    joined = join_as_of(spark.createDataFrame(visits, "id int, account string, day date"),
                        spark.createDataFrame(history, "account string, since date, pct int"), "account", "day", "since", ["pct"])
    assert {r.id: r.pct for r in joined.collect()} == {1: None, 2: 150, 3: 100, 4: 150, 5: None, 6: None, 7: None, 8: 150}

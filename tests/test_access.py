import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from carepath.plans import access, directory
from carepath.sources.tables import Tables
from tests.oracle import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_daily_history_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    assert_same(access.run_access_wait_daily_history(spark, d), con, access.ACCESS_WAIT_DAILY_HISTORY_SQL)


def test_provider_access_wait_on_every_day(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    days = sorted(r[0] for r in duck.execute("SELECT DISTINCT search_time::DATE FROM access_snapshot").fetchall())
    days = days[::7] + days[-1:]
    non_empty = 0
    for day in days:
        as_of = day + dt.timedelta(days=1)
        got = spark_rows(access.provider_access_wait(t, as_of).report)
        sql = access.PROVIDER_ACCESS_WAIT_SQL.replace(access.LATEST_SNAPSHOT_DAY_SQL, f"DATE '{day}'")
        assert got == duck_rows(duck, sql), day
        non_empty += bool(got)
    assert non_empty > 0


def test_provider_access_wait_side_outputs(spark, sf_dir):
    t = Tables(spark, sf_dir)
    day = dt.date(2024, 11, 15)
    out = access.provider_access_wait(t, day)
    assert set(out.established.columns) == {"provider_id", "department_id", "days_wait", "search_time"}
    for side in (out.established, out.new_patient):
        assert side.groupBy("provider_id", "department_id", "days_wait").count().filter("count > 1").count() == 0
        assert side.filter(F.to_date("search_time") != F.lit(day - dt.timedelta(days=1))).count() == 0


def _exact_rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_wait_quantiles_within_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {(r.department_id, r.config_id, r.month): r for r in access.access_wait_quantiles(t).collect()}
    groups = {}
    for r in t.access_snapshot.filter("days_wait is not null").collect():
        key = (r.department_id, r.config_id, r.search_time.date().replace(day=1))
        groups.setdefault(key, []).append(r.days_wait)
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row.n == len(values)
        assert row.p50 <= row.p90
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = _exact_rank_bounds(values, q)
            assert lo <= v <= hi, (key, q, v, lo, hi)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_directory_searches_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    assert_same(directory.run_department_search(spark, d), con, directory.DEPARTMENT_SEARCH_SQL)
    assert_same(directory.run_provider_name_search(spark, d), con, directory.PROVIDER_NAME_SEARCH_SQL)


def test_empty_search_text_matches_every_named_row(spark, sf_dir):
    t = Tables(spark, sf_dir)
    assert directory.department_search(t, "").count() == t.department.filter("department_name is not null").count()
    both = t.provider.filter("last_name is not null and first_name is not null").count()
    assert directory.provider_name_search(t, "", "").count() == both


def test_active_sessions_drop_deleted_and_sort_newest_first(spark):
    # Made-up session rows: one deleted, one with a NULL flag, one 'n '.
    rows = [("1", "A, B", dt.date(2024, 1, 1), dt.date(2024, 1, 31), 4, 7, None, None, None, None, "Y"),
            ("2", "C, D", dt.date(2024, 2, 1), dt.date(2024, 2, 10), 2, 8, None, None, None, None, None),
            ("3", "A, B", dt.date(2024, 2, 1), dt.date(2024, 2, 10), 1, 9, None, None, None, None, "n "),
            ("4", "E, F", dt.date(2024, 2, 1), dt.date(2024, 2, 20), 3, 10, None, None, None, None, "N")]
    schema = ("provider_number string, provider_name string, start_date date, end_date date, "
              "clinic_sessions int, provider_key long, create_timestamp timestamp_ntz, create_user string, "
              "modify_timestamp timestamp_ntz, modify_user string, delete_ind string")
    got = [r.provider_number for r in directory.active_clinic_sessions(spark.createDataFrame(rows, schema)).collect()]
    assert got == ["4", "3", "2"]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_computed_waits_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    assert_same(access.run_third_next_available(spark, d), con, access.THIRD_NEXT_AVAILABLE_SQL)
    assert_same(access.run_access_wait_trend(spark, d), con, access.ACCESS_WAIT_TREND_SQL)


def test_slots_open_and_close_over_time(spark, odd_dir):
    def at(day, hour=9):
        return dt.datetime(2024, 10, day, hour)
    # Made-up slots: two at one time, one taken on the 3rd and released anew on the 4th, one released late.
    slots = [(1, at(8), at(1), None), (2, at(8), at(1), None), (3, at(9), at(1), at(3)), (4, at(9), at(4), None), (5, at(5), at(4, 23), None)]
    rows = [(k, "P", 1, 7, *times) for k, *times in slots]
    table = spark.createDataFrame([*rows, rows[0]], "slot_id long, provider_id string, department_id long, config_id long, "
                                                    "slot_time timestamp_ntz, opened_at timestamp_ntz, taken_at timestamp_ntz")
    t = Tables(spark, odd_dir).with_table("schedule_slot", table)
    got = {r.search_day.day: (r.open_slots, r.days_wait) for r in access.third_next_available(t).collect()}
    assert got == {1: (3, 8), 2: (3, 7), 3: (2, None), 4: (4, 4), 5: (3, 4), 6: (3, 3), 7: (3, 2), 8: (1, None)}

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath.plans import schedule
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = ["weekly_visit_pivot", "registry_monthly_patients", "department_daily_census", "new_patient_visits",
         "encounter_status_changes"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(schedule, f"run_{name}")(spark, sf_dir), duck, getattr(schedule, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(schedule, f"run_{name}")(spark, odd_dir), duck_odd,
                getattr(schedule, f"{name.upper()}_SQL"))


def test_approx_registry_counts_within_error(spark, sf_dir, duck):
    got = {(r.registry, r.department_id, r.month): r.patients
           for r in schedule.run_approx_registry_monthly_patients(spark, sf_dir).collect()}
    exact = dict(((r[0], r[1], r[2]), r[3]) for r in duck.execute(f"""
        WITH cur AS ({schedule.CURRENT_ENCOUNTER_SQL}),
        reg AS (SELECT DISTINCT patient_id, trim(unnest(registries)) AS registry FROM patient)
        SELECT reg.registry, c.department_id, date_trunc('month', c.contact_date)::DATE, count(DISTINCT c.patient_id)
        FROM cur c JOIN reg USING (patient_id)
        WHERE lower(rtrim(c.appt_status)) = 'completed' AND reg.registry IS NOT NULL
        GROUP BY ALL""").fetchall())
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        err = abs(got[key] - n)
        assert err <= 0.15 * n
        close += err <= (1 if n < 20 else 0.05 * n)
    assert close >= 0.95 * len(exact)


def test_census_laws(spark, sf_dir):
    df = schedule.run_department_daily_census(spark, sf_dir)
    depts = df.filter(~F.col("is_total")).groupBy("contact_date").agg(
        F.sum("encounters").alias("e"), F.sum("patients").alias("p"))
    totals = df.filter("is_total").join(depts, "contact_date")
    assert totals.filter("encounters <> e or patients > p").count() == 0


def test_irregular_periods_count_in_every_covering_period(spark, sf_dir):
    t = Tables(spark, sf_dir)
    # Overlapping and gapped periods: week_2 covers week_1's range and more.
    periods = [("week_1", dt.date(2024, 1, 1), dt.date(2024, 1, 7)),
               ("week_2", dt.date(2024, 1, 1), dt.date(2024, 1, 14))] + \
              [(f"week_{i}", dt.date(2024, 2, i), dt.date(2024, 2, i)) for i in range(3, 10)]
    df = schedule.weekly_visit_pivot(t, periods)
    w = {r.period_label: r.n for r in df.groupBy("period_label").agg(
        F.sum(F.greatest(*[F.col(c) for c in schedule.WEEK_COLUMNS])).alias("n")).collect()}
    assert w.get("week_2", 0) >= w.get("week_1", 0)
    assert df.filter("week_1 > 0 and period_label <> 'week_1'").count() == 0


def test_first_visit_prefers_a_timed_visit_on_the_same_day(spark):
    # Made-up encounter versions: two visits on one day, the untimed one has the smaller id.
    rows = [(1, "Z1", dt.date(2024, 1, 5), None, "Completed", 10, "Dental", dt.datetime(2024, 1, 5, 9)),
            (2, "Z1", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 13), "Arrived", 11, "Office Visit",
             dt.datetime(2024, 1, 5, 9)),
            (3, "Z1", dt.date(2024, 1, 4), None, "No Show", 12, "Office Visit", dt.datetime(2024, 1, 4, 9))]
    enc = spark.createDataFrame(rows, "encounter_id long, patient_id string, contact_date date, "
                                      "appt_time timestamp_ntz, appt_status string, department_id long, "
                                      "visit_type string, updated_at timestamp_ntz")
    t = Tables(spark, None).with_table("encounter", enc)
    row = schedule.new_patient_visits(t).first()
    assert (row.first_encounter_id, row.visits) == (2, 2)

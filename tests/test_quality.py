import datetime as dt
import os

import pytest

from carepath.plans import quality
from carepath.sources.sinks import Stages
from carepath.sources.tables import Tables
from tests.oracle import assert_same, spark_rows

CASES = ["followup_cohort", "assessment_by_provider_month", "assessment_patient_counts", "measure_capture_audit",
         "education_minutes"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(quality, f"run_{name}")(spark, sf_dir), duck, getattr(quality, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(quality, f"run_{name}")(spark, odd_dir), duck_odd, getattr(quality, f"{name.upper()}_SQL"),
                allow_empty=True)


def test_followup_window_is_inclusive(spark, sf_dir):
    rows = quality.run_followup_cohort(spark, sf_dir).collect()
    assert rows
    gaps = {(r.followup_date - r.contact_date).days for r in rows}
    assert min(gaps) >= 1 and max(gaps) <= 30


def test_numerator_never_exceeds_denominator(spark, sf_dir):
    for r in quality.run_assessment_by_provider_month(spark, sf_dir).collect():
        assert 0 <= r.numerator <= r.denominator


def test_patient_count_laws(spark, sf_dir):
    r = quality.run_assessment_patient_counts(spark, sf_dir).first()
    assert r.assessed_patients <= r.cohort_patients <= r.cohort_encounters


def test_audit_filters_narrow_the_rows(spark, sf_dir):
    t = Tables(spark, sf_dir)
    everything = quality.measure_capture_audit(t, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    some = everything.select("department_id").first()
    narrowed = quality.measure_capture_audit(t, dt.date(2000, 1, 1), dt.date(2100, 1, 1),
                                             department_ids=[some.department_id])
    assert 0 < narrowed.count() <= everything.count()
    assert {r.department_id for r in narrowed.collect()} == {some.department_id}


def test_report_run_shares_its_cohort_and_removes_it(spark, odd_dir, scratch, monkeypatch):
    t, built = Tables(spark, odd_dir), []
    cohort = quality.followup_cohort
    monkeypatch.setattr(quality, "followup_cohort", lambda *args: built.append(args) or cohort(*args))
    with Stages(spark) as stages:
        first = quality.assessment_report_run(t, scratch, stages).collect()
        assert quality.assessment_report_run(t, scratch, stages).collect() == first and len(built) == 1
        quality.assessment_report_run(t, f"{scratch}/other", stages, hi=10)
        assert len(built) == 2
        folders = list(stages._paths.values())
    assert len(folders) == 2 and not any(os.path.exists(f.removeprefix("file:")) for f in folders)
    want = {"provider_month": quality.assessment_by_provider_month(cohort(t), t), "patient_counts": quality.assessment_patient_counts(cohort(t), t)}
    assert {r.output: r.row_count for r in first} == {name: df.count() for name, df in want.items()}
    for name, df in want.items():
        assert spark_rows(spark.read.parquet(f"{scratch}/{name}")) == spark_rows(df)

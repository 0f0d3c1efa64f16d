import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepath.plans import visits
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = ["registry_encounters", "same_day_encounters", "same_day_totals", "same_day_visit_types",
         "same_day_combinations", "same_day_encounter_detail", "same_day_patient_days", "return_visits",
         "return_visit_rates", "return_visit_chains"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(visits, f"run_{name}")(spark, sf_dir), duck, getattr(visits, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(visits, f"run_{name}")(spark, odd_dir), duck_odd,
                getattr(visits, f"{name.upper()}_SQL"))


def test_trailing_window_of_run_date():
    from carepath.functions.dates import trailing_months
    assert trailing_months(dt.date(2024, 3, 15)) == (dt.date(2023, 3, 1), dt.date(2024, 2, 29))
    assert trailing_months(dt.date(2025, 1, 1)) == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def test_same_day_laws(spark, sf_dir):
    t = Tables(spark, sf_dir)
    sd = visits.same_day_encounters(visits.registry_encounters(t))
    per_day = sd.groupBy("patient_id", "contact_date").agg(
        F.count("*").alias("n"), F.max("visit_seq").alias("top"), F.min("visit_seq").alias("low"),
        F.count_distinct("day_visit_types").alias("lists"))
    assert per_day.filter("n < 2 or top <> n or low <> 1 or lists <> 1").count() == 0
    totals = visits.run_same_day_totals(spark, sf_dir).first()
    assert totals.same_day_encounters <= totals.total_encounters
    assert totals.same_day_patients <= totals.total_patients
    assert totals.same_day_encounters >= 2 * totals.same_day_patients


def test_return_flags_are_monotone(spark, sf_dir):
    df = visits.run_return_visits(spark, sf_dir)
    assert df.filter("return_1 > return_30 or return_30 > return_60 or return_60 > return_90").count() == 0


def test_chains_cover_every_encounter(spark, sf_dir):
    t = Tables(spark, sf_dir)
    pop = visits.registry_encounters(t).filter("patient_id is not null")
    chains = visits.return_visit_chains(pop)
    assert chains.agg(F.sum("visits")).first()[0] == pop.count()


def test_combinations_example(spark):
    # A made-up patient with Therapy and Dental on one day and Therapy on the next.
    rows = [(1, "P1", dt.date(2024, 5, 1), None, 1.0, "Therapy"),
            (2, "P1", dt.date(2024, 5, 1), None, 2.0, "Dental"),
            (3, "P1", dt.date(2024, 5, 2), None, 3.0, "Therapy")]
    pop = spark.createDataFrame(rows, "encounter_id long, patient_id string, contact_date date, "
                                      "appt_time timestamp_ntz, date_order double, visit_type string")
    for c in ["mrn", "patient_name", "appt_status", "provider_name", "cpt_codes"]:
        pop = pop.withColumn(c, F.lit(None).cast("string"))
    got = {(r.is_total, r.day_visit_types, r.encounters)
           for r in visits.same_day_combinations(visits.same_day_encounters(pop)).collect()}
    assert got == {(True, None, 2), (False, "Dental, Therapy", 2)}


def test_report_run_writes_five_outputs(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    out = {r.output: r.row_count for r in visits.same_day_report_run(t, out_dir=scratch).collect()}
    assert set(out) == {"totals", "visit_types", "combinations", "detail", "patient_days"}
    again = {r.output: r.row_count for r in visits.same_day_report_run(t, out_dir=scratch).collect()}
    assert out == again
    assert out["detail"] == visits.run_same_day_encounter_detail(spark, sf_dir).count()


def _brute_same_day(rows):
    """Same-day marks computed row by row in Python, for comparison."""
    days = {}
    for r in rows:
        if r["patient_id"] is not None:
            days.setdefault((r["patient_id"], r["contact_date"]), []).append(r)
    out = {}
    for day_rows in days.values():
        if len(day_rows) < 2:
            continue
        types = ", ".join(sorted(r["visit_type"] for r in day_rows if r["visit_type"] is not None))
        key = [((r["appt_time"] is not None, r["appt_time"]), (r["date_order"] is not None, r["date_order"]),
                r["encounter_id"]) for r in day_rows]
        ranked = sorted(zip(key, day_rows), key=lambda kr: kr[0])
        for seq, (_, r) in enumerate(ranked, start=1):
            out[r["encounter_id"]] = (len(day_rows), seq, types)
    return out


def test_same_day_marks_on_crowded_and_patientless_days(spark):
    # Made-up population: one patient with many visits on one day, rows with no
    # patient on the same day, a tie on time broken by encounter id, and NULL
    # visit types and times.
    day = dt.date(2024, 3, 4)
    rows = []
    for i in range(40):
        rows.append(dict(encounter_id=i, patient_id="P1", contact_date=day,
                         appt_time=None if i % 7 == 0 else dt.datetime(2024, 3, 4, 8 + i % 5),
                         date_order=i % 3, visit_type=None if i % 11 == 0 else f"T{i % 4}"))
    for i in range(40, 70):
        rows.append(dict(encounter_id=i, patient_id=None, contact_date=day, appt_time=None,
                         date_order=1, visit_type="T9"))
    rows.append(dict(encounter_id=70, patient_id="P2", contact_date=day, appt_time=None, date_order=1,
                     visit_type="T1"))
    rows += [dict(encounter_id=71, patient_id="P3", contact_date=day, appt_time=None, date_order=1,
                  visit_type="T2"),
             dict(encounter_id=72, patient_id="P3", contact_date=day, appt_time=None, date_order=1,
                  visit_type="T1")]
    schema = ("encounter_id long, patient_id string, contact_date date, appt_time timestamp, "
              "date_order int, visit_type string")
    population = spark.createDataFrame(rows, schema)
    for c in ["mrn", "patient_name", "appt_status", "provider_name"]:
        population = population.withColumn(c, F.lit(None).cast("string"))
    population = population.withColumn("cpt_codes", F.lit(None).cast("string"))
    got = {r.encounter_id: (r.day_visits, r.visit_seq, r.day_visit_types)
           for r in visits.mark_same_day(population).collect()}
    assert got == _brute_same_day(rows)
    totals = visits.same_day_totals(population).first()
    assert (totals.total_encounters, totals.total_patients) == (73, 3)
    assert (totals.same_day_encounters, totals.same_day_patients) == (42, 2)


def test_registry_uses_the_current_version_of_a_moved_appointment(spark, small_dir):
    """An encounter made up for this test: completed in the period at first, then moved past it and canceled."""
    t = Tables(spark, small_dir)
    one = visits.registry_encounters(t).limit(1).collect()[0]
    moved = (t.encounter.filter(F.col("encounter_id") == one["encounter_id"]).limit(1)
             .withColumns({"contact_date": F.to_date(F.lit("2025-02-03")), "appt_status": F.lit("Canceled"),
                           "updated_at": F.lit("2030-01-01").cast(t.encounter.schema["updated_at"].dataType)}))
    after = t.with_table("encounter", t.encounter.unionByName(moved))
    assert visits.registry_encounters(after).filter(F.col("encounter_id") == one["encounter_id"]).count() == 0
    assert visits.registry_encounters(after).count() == visits.registry_encounters(t).count() - 1

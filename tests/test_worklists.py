"""Work lists and rates for billing, laboratory and front desk."""

import datetime as dt

import pytest

from carepath.functions.text import classify_text
from carepath.plans import access, charges, flowsheets, labs, quality, receivables, schedule, unduplicated, visits
from carepath.sources.tables import Tables
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [(charges, "unbilled_visits"), (labs, "lab_flag_conflicts"), (labs, "lab_abnormal_rates"),
         (schedule, "missed_appointment_causes"), (flowsheets, "contraception_method_changes"),
         (labs, "abnormal_result_followup"), (access, "provider_panels"), (quality, "measure_capture_summary"),
         (visits, "service_crossover"), (receivables, "receivables_aging"), (receivables, "payment_reconciliation")]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder, module, name):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    assert_same(getattr(module, f"run_{name}")(spark, d), con, getattr(module, f"{name.upper()}_SQL"))


def test_unbilled_visits(spark, odd_dir):
    # Made-up visits: never charged, all charges voided (one re-sent), one charge still valid, not completed.
    day, time = dt.date(2024, 5, 6), dt.datetime(2024, 5, 6, 9)
    visits = [(k, day, time, "Completed" if k < 4 else "No Show", time) for k in (1, 2, 3, 4)]
    posted = [(10, 2, day), (10, 2, day), (11, 2, day), (12, 3, day), (13, 3, None), (14, None, None)]
    t = Tables(spark, odd_dir)
    for name, rows, schema in (("encounter", visits, "encounter_id long, contact_date date, appt_time timestamp_ntz, appt_status string, updated_at timestamp_ntz"),
                               ("charge", posted, "transaction_id long, encounter_id long, void_date date")):
        made = spark.createDataFrame(rows, schema)
        t = t.with_table(name, t.get(name).limit(0).unionByName(made, allowMissingColumns=True))
    assert {r.encounter_id: r.voided_charges for r in charges.unbilled_visits(t).collect()} == {1: 0, 2: 2}


def test_rules_of_the_caller(spark, odd_dir):
    texts = spark.createDataFrame([("Not Detected",), ("DETECTED ",), ("ASC-US",), (None,)], "text string")
    assert [r[0] for r in texts.select(classify_text("text", labs.FINDING_RULES)).collect()] == ["negative", "positive", None, None]
    rules = [("low", "equals", ["asc-us"]), ("high", "all_not", (["det"], ["not"]))]
    assert [r[0] for r in texts.select(classify_text("text", rules, "none", "other")).collect()] == ["other", "high", "low", "none"]
    with pytest.raises(ValueError):
        classify_text("text", [("x", "some", ["y"])])
    t = Tables(spark, odd_dir)
    everything = [("positive", "any", [""])]
    flagged = t.lab_result.filter("is_abnormal = 'N' AND result IS NOT NULL AND coalesce(result_kind, '') <> 'pregnancy'")
    assert labs.lab_flag_conflicts(t, everything).count() == flagged.select("order_id").distinct().count()


def test_unduplicated_patients_stay_within_their_error(spark, sf_dir, duck):
    exact = {r[:4]: r[4] for r in duck_rows(duck, unduplicated.EXACT_UNDUPLICATED_PATIENTS_SQL)}
    got = {r[:4]: r[4] for r in spark_rows(unduplicated.run_unduplicated_patients(spark, sf_dir))}
    assert got.keys() == exact.keys()
    close = [abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close) and all(abs(got[k] - n) <= max(2, 0.15 * n) for k, n in exact.items())


def _made(spark, t, name, rows, schema):
    """``t`` with only the given made-up rows in one table; columns not given are NULL."""
    return t.with_table(name, t.get(name).limit(0).unionByName(spark.createDataFrame(rows, schema), allowMissingColumns=True))


def test_payments_against_the_ledger(spark, odd_dir):
    # Made-up payments: three that add up, one never posted, one for no charge; transaction 4 is posted but not paid.
    paid = [(1, "1", "40.00"), (2, "1", "$40"), (3, "1", "(10.00)"), (3, "1", "(10.00)"), (4, "2", "5"), (5, "99", "5"), (6, "3", "7")]
    t = _made(spark, Tables(spark, odd_dir), "payment_extract", [(k, ref, "2024-05-06", money) for k, ref, money in paid],
              "row_id long, transaction_ref string, paid_date string, paid_amount string")
    t = _made(spark, t, "charge", [(k,) for k in (1, 2, 3, 4)], "transaction_id long")
    lines = [(10, 1, 7, "70"), (11, 1, 8, "70"), (12, 2, 7, None), (13, 2, 7, "5"), (14, 3, None, "6"), (15, 4, 7, "1"), (16, 5, 7, None)]
    t = _made(spark, t, "ledger_line", lines, "line_id long, transaction_id long, payer_id long, paid string")
    t = t.with_table("ledger_line", t.ledger_line.withColumn("insurance_paid", t.ledger_line.paid.cast("decimal(18,2)")))
    got = {r.transaction_id: (r.payer_id, r.payments, float(r.difference), r.status) for r in receivables.payment_reconciliation(t).collect()}
    assert got == {1: (7, 3, 0.0, "agrees"), 2: (7, 1, 5.0, "not posted"), 3: (None, 1, 1.0, "differs"), 4: (7, 0, -1.0, "not remitted")}


def test_receivables_at_a_closing_day(spark, odd_dir):
    day, late = dt.date(2024, 12, 31), dt.date(2025, 1, 2)
    # Made-up lines: transaction 1 is paid only after the closing day, 2 is settled, 3 voided, 4 overpaid by a patient.
    lines = [(1, 1, 7, dt.date(2024, 12, 1), day, "", 100), (2, 1, 7, dt.date(2024, 12, 1), late, "", -100),
             (3, 2, 7, day, day, "", 50), (4, 2, 7, day, day, "", -50), (5, 3, 7, day, day, "voided charge [10] ", 20),
             (6, 4, None, dt.date(2024, 8, 1), day, "", None), (7, 4, 7, day, day, "", -3), (7, 4, 7, day, day, "", -3)]
    t = _made(spark, Tables(spark, odd_dir), "ledger_line", lines, "line_id long, transaction_id long, payer_id long, service_date date, "
              "post_date date, detail_type string, amount int")
    got = {tuple(r)[:3]: (int(r.owed), int(r.credits), int(r.balance)) for r in receivables.receivables_aging(t, day).collect()}
    assert got == {(7, "0-30", 1): (100, 0, 100), (None, "over 120", 1): (0, -3, -3)}
    assert {r.payer_id for r in receivables.receivables_aging(t, late).collect()} == {None}

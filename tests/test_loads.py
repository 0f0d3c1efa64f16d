import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carepath.sources import loads
from carepath.sources.tables import Tables
from tests.oracle import assert_same, spark_rows

CASES = ["charge_load", "lab_load", "flowsheet_load", "patient_load", "ledger_load", "encounter_upsert", "payment_extract_load"]


@pytest.mark.parametrize("name", CASES)
def test_clean_table_matches_sql(spark, odd_dir, duck_odd, name):
    assert_same(getattr(loads, f"run_{name}")(spark, odd_dir), duck_odd, getattr(loads, f"{name.upper()}_SQL"))


def test_charge_load_is_idempotent_and_partitioned(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    first = loads.run_load(t.charge, loads.CHARGE_LOAD, scratch)
    before = spark_rows(first.clean)
    n_months = first.clean.select("service_month").distinct().count()
    # The same batch again, then a part of it a third time.
    loads.run_load(t.charge, loads.CHARGE_LOAD, scratch)
    again = loads.run_load(t.charge.filter(F.month("service_date") == 3), loads.CHARGE_LOAD, scratch)
    assert spark_rows(again.clean) == before
    # Part of some months: the rest of those months must stay.
    partial = loads.run_load(t.charge.filter(F.dayofmonth("service_date") <= 10), loads.CHARGE_LOAD, scratch)
    assert spark_rows(partial.clean) == before
    months = {d for d in os.listdir(os.path.join(scratch, "clean")) if d.startswith("service_month=")}
    assert len(months) == n_months


def test_quarantine_holds_every_bad_row_with_reasons(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    out = loads.run_load(t.charge, loads.CHARGE_LOAD, scratch)
    assert out.quarantine.filter("reason = '' or reason is null").count() == 0
    ids = t.charge.filter("transaction_id is not null").select("transaction_id").distinct()
    seen = out.clean.select("transaction_id").union(out.quarantine.select("transaction_id")).distinct()
    assert ids.join(seen, "transaction_id", "left_anti").count() == 0
    assert out.clean.join(out.quarantine.select("transaction_id"), "transaction_id", "left_semi").count() == 0


def test_reasons_of_made_up_rows(spark):
    # Made-up lab rows: a good one, one with an impossible status, one with a result but no time.
    rows = [(1, "Z1", 3, "Negative", dt.datetime(2024, 1, 2)), (2, "Z1", 9, None, None),
            (3, None, 3, "Positive", None)]
    df = spark.createDataFrame(rows, "order_id long, patient_id string, lab_status_code int, result string, "
                                     "result_time timestamp_ntz")
    good, bad = loads.split_bad_rows(df, loads.LAB_LOAD.checks)
    assert [r.order_id for r in good.collect()] == [1]
    reasons = {r.order_id: r.reason for r in bad.collect()}
    assert reasons[2] == "lab_status_code outside 1..5"
    assert reasons[3] == "patient_id is null; result without result_time"


def test_encounter_upsert_ignores_older_versions_and_order(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    enc = t.encounter
    cut = enc.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    newer, older = enc.filter(F.col("updated_at") > F.lit(cut)), enc.filter(F.col("updated_at") <= F.lit(cut))
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    loads.upsert_encounters(newer, a)
    result_a = loads.upsert_encounters(older, a)
    loads.upsert_encounters(older, b)
    loads.upsert_encounters(newer, b)
    result_b = loads.upsert_encounters(newer, b)
    assert spark_rows(result_a) == spark_rows(result_b)
    assert result_a.count() == enc.select("encounter_id").distinct().count()


def test_patient_names_and_registries_are_normalised(spark, odd_dir):
    df = loads.run_patient_load(spark, odd_dir)
    assert df.filter("patient_name <> upper(trim(patient_name))").count() == 0
    assert df.filter("registries is null or exists(registries, r -> r is null or r = '' or r <> trim(r))").count() == 0


def test_each_load_keeps_its_own_bad_rows(spark, scratch):
    schema = loads.clean_schema(loads.ENCOUNTER_UPSERT)
    path = f"{scratch}/current"

    def batch(provider):
        return spark.createDataFrame([tuple(provider if f.name == "provider_id" else None for f in schema)], schema)

    for load_id, provider in (("monday", "P1"), ("tuesday", "P2"), ("tuesday", "P3")):
        loads.upsert_encounters(batch(provider), path, load_id)
    kept = spark.read.parquet(f"{path}-quarantine").select("load_id", "provider_id").collect()
    assert sorted(map(tuple, kept)) == [("monday", "P1"), ("tuesday", "P3")]


def test_payments_in_quarantine_stay_as_delivered(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    first = loads.load_payments(t, scratch, "monday")
    bad = first.quarantine
    assert bad.columns == [*t.payment_extract.columns, "reason"]
    assert bad.exceptAll(bad.join(t.payment_extract.select("row_id"), "row_id", "left_semi").select(*bad.columns)).count() == 0
    reasons = {r.reason for r in bad.select(F.explode(F.split("reason", "; ")).alias("reason")).distinct().collect()}
    assert {"paid_date is missing", "paid_amount is unreadable", "transaction_ref is missing", "transaction matches no charge"} <= reasons
    before = spark_rows(first.clean)
    assert spark_rows(loads.load_payments(t, scratch, "monday").clean) == before


def test_every_delivered_row_is_accounted_for(spark, odd_dir, scratch, monkeypatch):
    t = Tables(spark, odd_dir)
    rows = loads.extract_load_run(t, scratch, "monday").collect()
    assert [r.load_name for r in rows] == list(loads.NIGHTLY_LOADS)
    for r in rows:
        table = {"charge": "charge", "ledger": "ledger_line", "lab": "lab_result", "flowsheet": "flowsheet_value", "patient": "patient",
                 "payment": "payment_extract"}[r.load_name.split("_")[0]]
        assert r.delivered_rows == t.get(table).count() == r.clean_rows + r.quarantined_rows + r.repeated_rows
        assert r.clean_rows == spark.read.parquet(f"{scratch}/{r.load_name}/clean").count()
        assert r.quarantined_rows == spark.read.parquet(f"{scratch}/{r.load_name}/quarantine").count()
    again = ["patient_load", "payment_extract_load"]
    monkeypatch.setattr(loads, "NIGHTLY_LOADS", {name: loads.NIGHTLY_LOADS[name] for name in again})
    assert loads.extract_load_run(t, scratch, "monday").collect() == [r for r in rows if r.load_name in again]
    # An empty delivery changes nothing and has nothing to count.
    nothing = Tables(spark, odd_dir).with_table("patient", t.patient.limit(0))
    assert loads.NIGHTLY_LOADS["patient_load"](nothing, f"{scratch}/patient_load").rows == dict.fromkeys(["delivered", "clean", "quarantined", "repeated"], 0)


@pytest.mark.parametrize("partition_by", [None, "record_month"])
def test_a_move_that_was_stopped_is_completed(spark, scratch, monkeypatch, partition_by):
    """The job stops when the old files are gone and the new ones not yet there."""
    path, schema = f"{scratch}/clean", loads.clean_schema(loads.FLOWSHEET_LOAD)
    fields = schema.fieldNames()

    def batch(keys):
        values = {"record_month": dt.date(2024, 1, 1), "line": 1}
        return spark.createDataFrame([tuple(str(k) if f == "record_id" else values.get(f) for f in fields) for k in keys], schema)

    def merge(keys):
        return loads.merge_into_table(batch(keys), path, ["record_id", "line"], schema, partition_by)

    merge([1, 2])
    note = loads._note_publish

    def stop(spark, path, staging):
        if not staging:
            batch([]).write.mode("overwrite").parquet(path)
            raise KeyboardInterrupt
        note(spark, path, staging)

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_note_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge([3])
    assert spark.read.schema(schema).parquet(path).count() == 0
    assert sorted(r.record_id for r in merge([4]).collect()) == ["1", "2", "3", "4"]

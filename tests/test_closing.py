import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from carepath.plans import closing, finance
from carepath.sources.tables import Tables
from tests.oracle import assert_same, spark_rows


#: The tests close the metric of the last months only.
SINCE = "DATE '2024-08-15'"


def recent(spark, folder):
    t = Tables(spark, folder)
    return t.with_table("charge", t.charge.filter(f"service_date >= {SINCE}"))


def recent_sql(sql):
    return f"SELECT * FROM ({sql}) WHERE interval_date >= {SINCE}"


def files(path):
    return set(glob.glob(f"{path}/interval_date=*/*.parquet"))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_restated_figures_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, folder, scratch):
    d, con = (sf_dir, duck) if folder == "sf" else (odd_dir, duck_odd)
    path = f"{scratch}/metric"
    changes = closing.metric_restatement_run(recent(spark, d), path)
    assert_same(changes, con, recent_sql(closing.METRIC_RESTATEMENT_RUN_SQL))
    assert_same(finance.read_metric_rows(spark, path), con, recent_sql(closing.closed_metric_sql(closing.DEFAULT_CURRENT)))
    if folder == "odd":
        stored = files(path)
        assert spark_rows(closing.metric_restatement_run(recent(spark, d), path)) == spark_rows(changes)
        assert files(path) == stored


def test_a_late_void_changes_only_its_date(spark, odd_dir, scratch):
    t, path = recent(spark, odd_dir), f"{scratch}/metric"
    t = t.with_table("charge", closing.charges_at(t.charge, dt.date(2030, 1, 1)))
    finance.store_metric(t, path)
    before = files(path)
    voided = finance.billable_charges(t).orderBy("transaction_id").first()
    late = F.when(F.col("transaction_id") == voided.transaction_id, F.lit(dt.date(2031, 1, 1))).otherwise(F.col("void_date"))
    t = t.with_table("charge", t.charge.withColumn("void_date", late))
    finance.store_metric(t, path, after=dt.date(2030, 12, 31))
    assert {f.split("/")[-2] for f in files(path) ^ before} == {f"interval_date={voided.service_date}"}
    want = finance.financial_encounter_summary(finance.billable_charges(t))
    assert spark_rows(finance.read_metric_rows(spark, path)) == spark_rows(want)

import pytest
from pyspark.sql import functions as F

from carepath.plans import revenue
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = ["ledger_lines", "payer_plan_summary", "top_procedure_codes", "encounter_revenue_detail",
         "payer_monthly_totals", "latest_income_record", "payer_mix_share"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    df = getattr(revenue, f"run_{name}")(spark, sf_dir)
    assert_same(df, duck, getattr(revenue, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(revenue, f"run_{name}")(spark, odd_dir)
    assert_same(df, duck_odd, getattr(revenue, f"{name.upper()}_SQL"))


def test_first_line_allocation_sums_to_transaction_amounts(spark, sf_dir):
    t = Tables(spark, sf_dir)
    stage = revenue.ledger_lines(t)
    allocated = stage.groupBy("transaction_id").agg(F.sum("charge_amt").alias("allocated"))
    lines = (t.ledger_line.dropDuplicates(["line_id"])
             .filter("plan_id > 0 and service_date between date'2022-01-01' and date'2022-12-31'"))
    firsts = (lines.groupBy("transaction_id").agg(F.min("line_id").alias("first_id"))
              .join(lines.select(F.col("line_id").alias("first_id"), "amount", "detail_type"), "first_id")
              .filter("lower(rtrim(detail_type)) <> 'voided charge [10]' and amount is not null")
              .select("transaction_id", "amount"))
    assert firsts.count() > 0
    assert firsts.join(allocated, "transaction_id").filter("allocated <> amount").count() == 0


def test_payer_monthly_total_rows_equal_sum_of_payers(spark, sf_dir):
    df = revenue.run_payer_monthly_totals(spark, sf_dir)
    payers = df.filter("not is_total").groupBy("service_month").agg({"lines": "sum"})
    totals = df.filter("is_total").select("service_month", "lines")
    joined = totals.join(payers, "service_month")
    assert joined.filter("lines <> `sum(lines)`").count() == 0


def test_revenue_report_run_writes_and_overwrites(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    first = {r.output: r.row_count for r in revenue.revenue_report_run(t, out_dir=scratch).collect()}
    again = {r.output: r.row_count for r in revenue.revenue_report_run(t, out_dir=scratch).collect()}
    assert first == again
    assert set(first) == {"plan_summary", "top_codes", "visit_detail"}
    assert spark.read.parquet(f"{scratch}/top_codes").count() == first["top_codes"]
    stage = revenue.ledger_lines(t)
    plan = revenue.busiest_plan(stage)
    assert first["visit_detail"] == revenue.encounter_revenue_detail(stage, plan).count()

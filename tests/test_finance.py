from pyspark.sql import functions as F

from carepath.plans import finance
from carepath.sources.tables import Tables
from tests.oracle import assert_same, spark_rows


def test_billable_charges_matches_sql(spark, sf_dir, duck):
    assert_same(finance.run_billable_charges(spark, sf_dir), duck, finance.BILLABLE_CHARGES_SQL)


def summary(spark, folder):
    return finance.financial_encounter_summary(finance.billable_charges(Tables(spark, folder)))


def test_summary_matches_sql(spark, sf_dir, duck):
    df = summary(spark, sf_dir)
    assert_same(df, duck, finance.FINANCIAL_ENCOUNTER_SUMMARY_SQL)
    levels = {r.level_id for r in df.select("level_id").distinct().collect()}
    assert levels == {31, 47, 55, 59, 61, 62, 58}


def test_summary_laws(spark, sf_dir):
    df = summary(spark, sf_dir)
    assert df.filter("value < 1").count() == 0
    dept = df.filter("level_id = 59").selectExpr("target_3 d", "interval_date", "value v59")
    pair = df.filter("level_id = 58").selectExpr("target_3 d", "interval_date", "value v58")
    assert pair.join(dept, ["d", "interval_date"]).filter("v58 > v59").count() == 0


def test_detail_matches_sql(spark, sf_dir, duck):
    assert_same(finance.run_financial_encounter_detail(spark, sf_dir), duck,
                finance.FINANCIAL_ENCOUNTER_DETAIL_SQL)


def test_detail_date_range_equals_filtered_full_run(spark, sf_dir):
    """A ranged run aggregates only its encounters; the rows must not change."""
    import datetime as dt
    t = Tables(spark, sf_dir)
    full = finance.financial_encounter_detail(t)
    bounds = full.selectExpr("min(service_date) lo", "max(service_date) hi").first()
    start = bounds.lo + dt.timedelta(days=(bounds.hi - bounds.lo).days // 3)
    end = bounds.hi - dt.timedelta(days=(bounds.hi - bounds.lo).days // 3)
    ranged = finance.financial_encounter_detail(t, start=start, end=end)
    expected = full.filter((full.service_date >= start) & (full.service_date <= end))
    assert ranged.count() > 0
    assert sorted(spark_rows(ranged)) == sorted(spark_rows(expected))


def test_detail_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(finance.run_financial_encounter_detail(spark, odd_dir), duck_odd,
                finance.FINANCIAL_ENCOUNTER_DETAIL_SQL)


def test_summary_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(finance.run_financial_encounter_summary(spark, odd_dir), duck_odd,
                finance.FINANCIAL_ENCOUNTER_SUMMARY_SQL)


def test_approx_daily_close_to_exact(spark, sf_dir):
    t = Tables(spark, sf_dir)
    billable = finance.billable_charges(t, dedupe=False)
    exact = finance.daily_department_encounters(billable).withColumnRenamed("value", "exact")
    approx = finance.approx_daily_billable_encounters(billable)
    joined = exact.join(approx, ["department_id", "service_date"], "full")
    rows = joined.collect()
    assert all(r.exact is not None and r.value is not None for r in rows)
    for r in rows:
        tol = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.value - r.exact) <= tol


def test_metric_rows_rewrite_only_recomputed_dates(spark, sf_dir, scratch):
    df = summary(spark, sf_dir).filter("interval_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'")
    path = f"{scratch}/metrics"
    first, last = df.agg(F.min("interval_date"), F.max("interval_date")).first()
    finance.write_metric_rows(df, path, first, last)
    assert spark_rows(finance.read_metric_rows(spark, path).select(*df.columns)) == spark_rows(df)

    # All charges of one day have been voided since: the re-run finds no row for it.
    day = df.select("interval_date").first()[0]
    finance.write_metric_rows(df.filter(F.col("interval_date") != F.lit(day)), path, day, day)
    left = finance.read_metric_rows(spark, path).select(*df.columns)
    assert spark_rows(left) == spark_rows(df.filter(F.col("interval_date") != F.lit(day)))

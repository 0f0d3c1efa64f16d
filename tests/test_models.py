import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carepath.plans import models
from carepath.sources.tables import Tables
from tests.oracle import assert_same

SCORED_SQL = """
WITH cur AS (
  SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1
)
SELECT encounter_id, CASE WHEN lower(rtrim(appt_status)) = 'no show' THEN 1 ELSE 0 END
FROM cur
WHERE appt_time IS NOT NULL AND contact_date >= DATE '2024-07-01'
  AND lower(rtrim(appt_status)) IN ('completed', 'arrived', 'no show', 'left without seen')
"""


def test_no_show_scores_every_held_out_appointment(spark, sf_dir, duck):
    scored = models.run_no_show_model(spark, sf_dir).cache()
    assert scored.columns == ["encounter_id", "label", "risk"]
    assert_same(scored.select("encounter_id", "label"), duck, SCORED_SQL)
    assert scored.filter(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_no_show_ranks_and_calibrates_on_held_out_rows(spark, sf_dir):
    scored = models.run_no_show_model(spark, sf_dir).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    mean_risk, rate = scored.agg(F.avg("risk"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(mean_risk - rate) <= 0.03


def test_no_show_handles_odd_rows(spark, odd_dir):
    scored = models.run_no_show_model(spark, odd_dir)
    assert scored.groupBy("encounter_id").count().filter("count > 1").count() == 0


def test_forecast_matches_sql(spark, sf_dir, duck):
    assert_same(models.run_visit_volume_forecast(spark, sf_dir), duck, models.VISIT_VOLUME_FORECAST_SQL)


def test_forecast_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(models.run_visit_volume_forecast(spark, odd_dir), duck_odd, models.VISIT_VOLUME_FORECAST_SQL)


def test_forecast_of_a_steady_weekly_pattern(spark):
    # Made-up visits: one department with 3 completed visits every Monday and none on other days.
    start = dt.date(2024, 1, 1)
    rows = [(i * 3 + k, "p", start + dt.timedelta(weeks=i), "Completed", 7, dt.datetime(2024, 6, 1))
            for i in range(8) for k in range(3)]
    enc = spark.createDataFrame(rows, "encounter_id long, patient_id string, contact_date date, "
                                      "appt_status string, department_id long, updated_at timestamp")
    t = Tables(spark, None).with_table("encounter", enc)
    got = {r.forecast_date: (r.forecast, r.lower, r.upper)
           for r in models.visit_volume_forecast(t, horizon_days=14, history_weeks=8).collect()}
    last = start + dt.timedelta(weeks=7)
    assert len(got) == 14
    for day, (forecast, lower, upper) in got.items():
        expected = 3.0 if day.weekday() == 0 else 0.0
        assert (forecast, lower, upper) == (expected, expected, expected)
        assert last < day <= last + dt.timedelta(days=14)

"""Appointment no-show risk and department visit-volume forecasts.

``no_show_model`` learns, with Spark ML logistic regression, the chance that a
scheduled appointment ends as a no-show from attributes known when it is
booked: department, visit type, the hour and weekday of the appointment, and
the patient's sex and ten-year age band.  Provider and month are left out on
purpose: a provider sees too few appointments for a stable effect of their
own (the department carries the site effect), and month carries no signal
beyond noise in the history, so both only made held-out ranking worse.  It trains on appointments
before a cut-off date and scores every appointment on or after it.

``visit_volume_forecast`` projects daily completed visits per department for
the coming weeks as the average of the same weekday over the trailing weeks,
with an 80% band from the spread of those weeks.  Days without a visit count
as zero.

Plan notes.  Both read the current encounter versions through the map-side
``max_by`` reduction.  Model fitting is Spark ML's distributed optimiser (each
iteration is one tree-aggregate of gradients over the partitions), and the
one-hot features are sparse, so a large department directory costs no memory
per row.  The forecast is two aggregates and equi-joins on department and
weekday; the dense day grid is generated per department with ``sequence``,
bounded by the window length, never by a cross join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import text_eq, text_in
from carepath.operators.versions import current_encounters
from carepath.sources.tables import Tables

# Appointment outcomes the model learns from; the first is the positive class.
NO_SHOW_STATUS = "No Show"
OUTCOME_STATUSES = ["Completed", "Arrived", "No Show", "Left without seen"]
TRAIN_BEFORE = _dt.date(2024, 7, 1)
CATEGORICAL = ["department", "visit_kind", "hour", "weekday", "sex", "age_band"]
# Width of the age bands in years; ages from OLDEST_BAND on share one band.
AGE_BAND_YEARS = 10
OLDEST_BAND = 80


def _age_band(age):
    lo = F.least(F.floor(age / F.lit(AGE_BAND_YEARS)) * F.lit(AGE_BAND_YEARS), F.lit(OLDEST_BAND))
    return F.when(age.isNull() | (age < 0), F.lit("unknown")).otherwise(lo.cast("int").cast("string"))


def appointment_outcomes(t: Tables) -> DataFrame:
    """Current appointments with a known outcome, their booking-time attributes and ``label``."""
    enc = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_time", "appt_status",
                                            "department_id", "visit_type"])
           .filter(F.col("appt_time").isNotNull() & text_in("appt_status", OUTCOME_STATUSES)))
    patients = t.patient.select("patient_id", "sex", "birth_date").dropDuplicates(["patient_id"])
    age = F.floor(F.months_between("contact_date", "birth_date") / F.lit(12))
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)"))
    return (enc.join(patients, "patient_id", "left")
            .select("encounter_id", "contact_date",
                    F.when(text_eq("appt_status", NO_SHOW_STATUS), 1).otherwise(0).cast("int").alias("label"),
                    known("department_id").alias("department"), known("visit_type").alias("visit_kind"),
                    F.hour("appt_time").cast("string").alias("hour"),
                    F.dayofweek("appt_time").cast("string").alias("weekday"),
                    F.coalesce(F.upper(F.rtrim("sex")), F.lit("(none)")).alias("sex"),
                    _age_band(age).alias("age_band")))


def no_show_pipeline(reg_param: float = 0.02, max_iter: int = 50) -> Pipeline:
    """Index and one-hot encode the attributes (unseen values get their own slot), then logistic regression."""
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def fit_no_show(rows: DataFrame, train_before: _dt.date = TRAIN_BEFORE, **options) -> PipelineModel:
    return no_show_pipeline(**options).fit(rows.filter(F.col("contact_date") < F.lit(train_before)))


def score_no_show(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """encounter_id, label and risk (the model's no-show probability) of each row."""
    return (model.transform(rows)
            .select("encounter_id", "label", vector_to_array("probability")[1].alias("risk")))


def no_show_model(t: Tables, train_before: _dt.date = TRAIN_BEFORE, **options) -> DataFrame:
    """Train on appointments before ``train_before``; score the appointments on or after it."""
    rows = appointment_outcomes(t)
    model = fit_no_show(rows, train_before, **options)
    return score_no_show(model, rows.filter(F.col("contact_date") >= F.lit(train_before)))


def daily_completed_visits(t: Tables) -> DataFrame:
    """department_id, visit_date, visits: completed current appointments per department and day."""
    return (current_encounters(t.encounter, ["contact_date", "appt_status", "department_id"])
            .filter(text_eq("appt_status", "Completed") & F.col("contact_date").isNotNull())
            .groupBy("department_id", F.col("contact_date").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visits")))


def visit_volume_forecast(t: Tables, horizon_days: int = 28, history_weeks: int = 8,
                          last_day: _dt.date | None = None) -> DataFrame:
    """Forecast per department and day after ``last_day`` (default: the latest visit day).

    forecast = mean of the department's visits on the same weekday over the
    ``history_weeks`` weeks ending at ``last_day``; lower and upper are
    forecast -/+ 1.2816 sample standard deviations (lower at least 0).
    Departments with no completed visit in the window are left out.
    """
    daily = daily_completed_visits(t)
    if last_day is None:
        last_day = daily.agg(F.max("visit_date")).first()[0]
    if last_day is None:
        return daily.select("department_id", F.col("visit_date").alias("forecast_date"),
                            F.lit(0).alias("weekday"), F.lit(0.0).alias("forecast"),
                            F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper")).limit(0)
    first_day = last_day - _dt.timedelta(days=7 * history_weeks - 1)
    window = daily.filter(F.col("visit_date").between(F.lit(first_day), F.lit(last_day)))
    grid = (window.select("department_id").distinct()
            .select("department_id",
                    F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("visit_date")))
    profile = (grid.join(window, ["department_id", "visit_date"], "left")
               .groupBy("department_id", F.dayofweek("visit_date").alias("weekday"))
               .agg(F.avg(F.coalesce("visits", F.lit(0))).alias("forecast"),
                    F.coalesce(F.stddev_samp(F.coalesce("visits", F.lit(0))), F.lit(0.0)).alias("_sd")))
    future = (profile.select("department_id").distinct()
              .select("department_id",
                      F.explode(F.sequence(F.lit(last_day + _dt.timedelta(days=1)),
                                           F.lit(last_day + _dt.timedelta(days=horizon_days)))).alias("forecast_date"))
              .withColumn("weekday", F.dayofweek("forecast_date")))
    band = F.lit(1.2816) * F.col("_sd")
    return (future.join(profile, ["department_id", "weekday"], "inner")
            .select("department_id", "forecast_date", "weekday", "forecast",
                    F.greatest(F.col("forecast") - band, F.lit(0.0)).alias("lower"),
                    (F.col("forecast") + band).alias("upper")))


def run_no_show_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return no_show_model(Tables(spark, tables_dir))


def run_visit_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_volume_forecast(Tables(spark, tables_dir))


# Reference SQL of the forecast (8 weeks of history, 28 days ahead).
VISIT_VOLUME_FORECAST_SQL = """
WITH cur AS (
  SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1
),
daily AS (
  SELECT department_id, contact_date AS d, count(*) AS visits FROM cur
  WHERE lower(rtrim(appt_status)) = 'completed' AND contact_date IS NOT NULL GROUP BY 1, 2
),
bounds AS (SELECT max(d) AS last_day, max(d) - INTERVAL 55 DAY AS first_day FROM daily),
win AS (SELECT daily.* FROM daily, bounds WHERE d BETWEEN first_day AND last_day),
grid AS (
  SELECT department_id, g::DATE AS d
  FROM (SELECT DISTINCT department_id FROM win), bounds,
       generate_series(first_day, last_day, INTERVAL 1 DAY) AS s(g)
),
profile AS (
  SELECT grid.department_id, dayofweek(grid.d) + 1 AS weekday, avg(coalesce(visits, 0)) AS forecast,
         coalesce(stddev_samp(coalesce(visits, 0)), 0) AS sd
  FROM grid LEFT JOIN win USING (department_id, d) GROUP BY 1, 2
),
future AS (
  SELECT g::DATE AS forecast_date FROM bounds,
         generate_series(last_day + INTERVAL 1 DAY, last_day + INTERVAL 28 DAY, INTERVAL 1 DAY) AS s(g)
)
SELECT department_id, forecast_date, weekday, forecast, greatest(forecast - 1.2816 * sd, 0) AS lower,
       forecast + 1.2816 * sd AS upper
FROM profile JOIN future ON dayofweek(forecast_date) + 1 = weekday
"""

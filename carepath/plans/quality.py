"""Quality measures: dental follow-up cohort, pain assessment, height capture and education minutes.

``followup_cohort`` is the shared stage of the two pain-assessment reports:
oral-evaluation encounters whose patient has another dental charge 1 to 30
days later.  ``assessment_report_run`` builds it once and writes both reports.

Plan notes.  The follow-up search is the date-bucketed equi-join
``join_within_days`` on (patient, bucket), applied to distinct
(patient, date, code) follow-ups; the work per index encounter is bounded by
the patient's charges in two 30-day buckets, never by the patient's whole
history.  Flowsheet look-ups are left-semi joins on the flowsheet data id, so
an encounter with many flowsheet rows is never multiplied.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import clean_code, flag_is_yes, text_eq, text_in
from carepath.operators.intervals import join_within_days
from carepath.operators.versions import current_encounters
from carepath.session import output_root
from carepath.sources.sinks import Stages, export_results
from carepath.sources.tables import Tables

# Limited and comprehensive oral evaluation codes that open a cohort episode.
INDEX_CODES = ["D0140", "D0150"]
FOLLOWUP_PREFIX = "D"
# Flowsheet measures that hold a pain score.
PAIN_MEASURES = ["R PAIN SCORE", "PAIN SCORE (CATEGORY LIST)"]
HEIGHT_MEASURE = "11"
EDUCATION_MEASURE = "7451"
# Brief nurse visit and diabetes self-management training codes.
EDUCATION_CODES = ["99211", "G0108"]
DEFAULT_AUDIT_START = _dt.date(2024, 1, 1)
DEFAULT_AUDIT_END = _dt.date(2024, 12, 31)
DEFAULT_EDUCATION_SINCE = _dt.date(2022, 1, 1)

COHORT_COLUMNS = ["patient_id", "encounter_id", "contact_date", "index_code", "index_date", "serv_provider_id",
                  "billing_provider_id", "followup_date", "followup_code"]


def followup_cohort(t: Tables, index_codes: Sequence[str] = INDEX_CODES, prefix: str = FOLLOWUP_PREFIX,
                    lo: int = 1, hi: int = 30) -> DataFrame:
    """Index oral evaluations with each follow-up dental charge ``lo``..``hi`` days after the visit."""
    charges = (t.charge.filter(F.col("void_date").isNull())
               .select("encounter_id", "patient_id", "service_date", "serv_provider_id", "billing_provider_id",
                       clean_code("cpt_code").alias("code")))
    visits = current_encounters(t.encounter, ["patient_id", "contact_date"])
    index = (charges.filter(F.col("code").isin([c.strip().upper() for c in index_codes]))
             .select("encounter_id", F.col("code").alias("index_code"), F.col("service_date").alias("index_date"),
                     "serv_provider_id", "billing_provider_id")
             .join(visits, "encounter_id", "inner"))
    followups = (charges.filter(F.col("code").startswith(prefix.strip().upper()) & F.col("patient_id").isNotNull())
                 .select("patient_id", F.col("service_date").alias("followup_date"),
                         F.col("code").alias("followup_code"))
                 .distinct())
    pairs = join_within_days(index, followups, "patient_id", "contact_date", "followup_date", lo, hi)
    return pairs.select(*COHORT_COLUMNS).distinct()


def assessed_encounters(t: Tables) -> DataFrame:
    """Current encounters (id, patient) whose flowsheet record holds a pain-score entry."""
    pain = t.flowsheet_value.filter(text_in("measure_name", PAIN_MEASURES)).select(
        F.col("inpatient_data_id").alias("flowsheet_data_id"))
    return (current_encounters(t.encounter, ["patient_id", "flowsheet_data_id"])
            .join(pain, "flowsheet_data_id", "left_semi").select("encounter_id", "patient_id"))


def assessment_by_provider_month(cohort: DataFrame, t: Tables) -> DataFrame:
    """Cohort rows (denominator) and assessed cohort rows (numerator) per billing provider and month end."""
    assessed = assessed_encounters(t).select("encounter_id", F.lit(1).alias("_assessed"))
    providers = t.provider.select(F.col("provider_id").alias("billing_provider_id"), "provider_name")
    counts = (cohort.join(assessed, "encounter_id", "left")
              .groupBy("billing_provider_id", F.last_day("index_date").alias("month_end"))
              .agg(F.count(F.col("_assessed")).alias("numerator"), F.count("*").alias("denominator")))
    return counts.join(providers, "billing_provider_id", "left").select(
        "billing_provider_id", "provider_name", "month_end", "numerator", "denominator")


def assessment_patient_counts(cohort: DataFrame, t: Tables) -> DataFrame:
    """One row: cohort patients, cohort encounters, and cohort patients assessed on any encounter.

    The cohort is first reduced to one row per patient, so that a patient with
    very many encounters does not weigh on the join.
    """
    assessed_patients = (assessed_encounters(t).filter(F.col("patient_id").isNotNull())
                         .select("patient_id").distinct().withColumn("_assessed", F.lit(True)))
    patients = cohort.groupBy("patient_id").agg(F.count_distinct("encounter_id").alias("_encounters"))
    return (patients.join(assessed_patients, "patient_id", "left")
            .agg(F.count("patient_id").alias("cohort_patients"),
                 F.coalesce(F.sum("_encounters"), F.lit(0)).alias("cohort_encounters"),
                 F.count("_assessed").alias("assessed_patients")))


def assessment_report_run(t: Tables, out_dir: str | None = None, stages: Stages | None = None, index_codes: Sequence[str] = INDEX_CODES,
                          prefix: str = FOLLOWUP_PREFIX, lo: int = 1, hi: int = 30) -> DataFrame:
    """Write both pain-assessment reports from one cohort stage; returns (output, row_count).

    A larger job passes its own ``stages``: runs for the same tables and
    parameters then share the cohort.  Otherwise it is removed after the run.
    """
    with nullcontext(stages) if stages else Stages(t.spark) as shared:
        cohort = shared.get("followup-cohort", lambda: followup_cohort(t, index_codes, prefix, lo, hi),
                            t.tables_dir, tuple(index_codes), prefix, lo, hi)
        results = {"provider_month": assessment_by_provider_month(cohort, t), "patient_counts": assessment_patient_counts(cohort, t)}
        return export_results(t.spark, results, out_dir or f"{output_root(t.spark)}/pain_assessment")


def _in_list(column: str, ids: Sequence | None):
    return F.lit(True) if ids is None else F.col(column).isin(list(ids))


def height_capture(t: Tables, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Completed visits from ``start`` to ``end`` with their department and ``height_captured``.

    That is 1 when an accepted height was recorded, 0 when none was, and NULL
    for visits without a flowsheet.
    """
    heights = (t.flowsheet_value
               .filter((F.trim("measure_id") == F.lit(HEIGHT_MEASURE)) & flag_is_yes("is_accepted")
                       & (F.trim("value") != F.lit("")))
               .select(F.col("inpatient_data_id").cast("string").alias("_record")).distinct()
               .withColumn("_height", F.lit(1)))
    # Many visits have no flowsheet record: a key of their own, which matches nothing, spreads them over all tasks.
    record = F.coalesce(F.col("flowsheet_data_id").cast("string"), F.concat(F.lit("none "), F.col("encounter_id").cast("string")))
    departments = t.department.select("department_id", "department_name", "location_id", "location_name", "service_area_id")
    visits = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status", "department_id",
                                               "provider_id", "flowsheet_data_id"])
              .filter(text_eq("appt_status", "Completed")
                      & (F.lit(True) if start is None else F.col("contact_date") >= F.lit(start))
                      & (F.lit(True) if end is None else F.col("contact_date") <= F.lit(end)))
              .join(departments, "department_id", "left"))
    captured = (F.when(F.col("flowsheet_data_id").isNull(), F.lit(None).cast("int"))
                .otherwise(F.coalesce(F.col("_height"), F.lit(0))))
    return (visits.withColumn("_record", record).join(heights, "_record", "left")
            .withColumn("height_captured", captured).drop("_record", "_height"))


def measure_capture_audit(t: Tables, start: _dt.date = DEFAULT_AUDIT_START, end: _dt.date = DEFAULT_AUDIT_END,
                          department_ids: Sequence[int] | None = None, location_ids: Sequence[int] | None = None,
                          provider_ids: Sequence[str] | None = None) -> DataFrame:
    """Completed visits in the range, labelled Met / Not Met by whether an accepted height was recorded."""
    out = (height_capture(t, start, end)
           .filter(_in_list("department_id", department_ids) & _in_list("provider_id", provider_ids) & _in_list("location_id", location_ids))
           .join(t.patient.select("patient_id", "patient_name", "mrn"), "patient_id", "left")
           .join(t.provider.select("provider_id", "provider_name"), "provider_id", "left"))
    status = (F.when(F.col("height_captured") == 1, F.lit("Met"))
              .when(F.col("height_captured") == 0, F.lit("Not Met")))
    return out.select("encounter_id", "patient_id", "patient_name", "mrn", "contact_date", "department_id",
                      "department_name", "location_id", "location_name", "provider_id", "provider_name",
                      "height_captured", status.alias("status"))


def measure_capture_summary(t: Tables, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Height-capture rate per day at five levels: service area, location, department, provider and recording employee.

    A visit counts once for each employee who recorded anything in it.  A visit
    without the target of a level is left out of that level only.
    """
    visits = height_capture(t, start, end).filter(F.col("height_captured").isNotNull())
    own = F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").cast("string").alias("target"))
                    for level in ("service_area", "location", "department", "provider")])
    recorders = t.flowsheet_value.filter(F.col("user_id").isNotNull()).select(
        F.col("inpatient_data_id").cast("string").alias("_record"), F.col("user_id").alias("target")).distinct()
    by_place = visits.select("contact_date", "height_captured", F.inline(own)).filter(F.col("target").isNotNull())
    by_employee = (visits.join(recorders, F.col("flowsheet_data_id").cast("string") == F.col("_record"))
                   .select("contact_date", "height_captured", F.lit("employee").alias("level"), "target"))
    rates = (by_place.unionByName(by_employee).groupBy("level", "target", F.col("contact_date").alias("interval_date"))
             .agg(F.count(F.lit(1)).alias("visits"), F.sum("height_captured").alias("met")))
    return rates.withColumn("met_rate", F.col("met") / F.col("visits"))


def education_minutes(t: Tables, user_id: str, measure_id: str = EDUCATION_MEASURE,
                      codes: Sequence[str] = EDUCATION_CODES,
                      since: _dt.date = DEFAULT_EDUCATION_SINCE) -> DataFrame:
    """Minutes one user recorded since ``since`` on encounters charged with one of ``codes``."""
    entries = (t.flowsheet_value
               .filter((F.col("measure_id") == F.lit(measure_id)) & (F.col("user_id") == F.lit(user_id))
                       & (F.col("record_date") >= F.lit(since)))
               .select(F.col("inpatient_data_id").alias("flowsheet_data_id"), "record_date", "recorded_time",
                       F.col("value").alias("minutes"), "user_id"))
    charged = (t.charge.filter(F.trim("cpt_code").isin(list(codes))).select("encounter_id"))
    visits = (current_encounters(t.encounter, ["patient_id", "flowsheet_data_id"])
              .join(charged, "encounter_id", "left_semi"))
    recorders = t.provider.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("provider_name").alias("recorder_name"), "provider_type")
    return (entries.join(visits, "flowsheet_data_id", "inner").join(recorders, "user_id", "left")
            .select("encounter_id", "patient_id", "record_date", "recorded_time", "minutes", "user_id",
                    "recorder_name", "provider_type").distinct())


def most_active_recorder(t: Tables, measure_id: str = EDUCATION_MEASURE) -> str | None:
    """The user with the most entries of ``measure_id`` (smallest id on a tie): the runner's default user."""
    row = (t.flowsheet_value.filter((F.col("measure_id") == F.lit(measure_id)) & F.col("user_id").isNotNull())
           .groupBy("user_id").count().orderBy(F.col("count").desc(), F.col("user_id")).first())
    return None if row is None else row.user_id


def run_followup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup_cohort(Tables(spark, tables_dir))


def run_assessment_by_provider_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assessment_by_provider_month(followup_cohort(t), t)


def run_assessment_patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assessment_patient_counts(followup_cohort(t), t)


def run_assessment_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assessment_report_run(Tables(spark, tables_dir))


def run_measure_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_capture_audit(Tables(spark, tables_dir))


def run_measure_capture_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_capture_summary(Tables(spark, tables_dir))


def run_education_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return education_minutes(t, most_active_recorder(t) or "")


_CURRENT_SQL = ("(SELECT * FROM encounter QUALIFY row_number() OVER "
                "(PARTITION BY encounter_id ORDER BY updated_at DESC) = 1)")

FOLLOWUP_COHORT_SQL = f"""
WITH c AS (SELECT DISTINCT transaction_id, encounter_id, patient_id, service_date, serv_provider_id,
                  billing_provider_id, upper(trim(cpt_code)) AS code FROM charge WHERE void_date IS NULL),
e AS {_CURRENT_SQL}
SELECT DISTINCT e.patient_id, e.encounter_id, e.contact_date, i.code AS index_code, i.service_date AS index_date,
       i.serv_provider_id, i.billing_provider_id, f.service_date AS followup_date, f.code AS followup_code
FROM c i JOIN e ON e.encounter_id = i.encounter_id
JOIN c f ON f.patient_id = e.patient_id AND f.code LIKE 'D%'
  AND f.service_date BETWEEN e.contact_date + 1 AND e.contact_date + 30
WHERE i.code IN ('D0140', 'D0150')
"""

_ASSESSED_SQL = f"""
SELECT encounter_id, patient_id FROM {_CURRENT_SQL} e
WHERE flowsheet_data_id IN (SELECT inpatient_data_id FROM flowsheet_value
                            WHERE lower(rtrim(measure_name)) IN ('r pain score', 'pain score (category list)'))
"""

ASSESSMENT_BY_PROVIDER_MONTH_SQL = f"""
WITH k AS ({FOLLOWUP_COHORT_SQL}),
k2 AS (SELECT * FROM k)
SELECT k.billing_provider_id, p.provider_name, last_day(k.index_date) AS month_end,
       count(*) FILTER (WHERE k.encounter_id IN (SELECT encounter_id FROM ({_ASSESSED_SQL}))) AS numerator,
       count(*) AS denominator
FROM k LEFT JOIN provider p ON p.provider_id = k.billing_provider_id
GROUP BY ALL
"""

ASSESSMENT_PATIENT_COUNTS_SQL = f"""
WITH k AS ({FOLLOWUP_COHORT_SQL})
SELECT count(DISTINCT patient_id) AS cohort_patients, count(DISTINCT encounter_id) AS cohort_encounters,
       count(DISTINCT patient_id) FILTER (WHERE patient_id IN (SELECT patient_id FROM ({_ASSESSED_SQL})))
         AS assessed_patients
FROM k
"""

MEASURE_CAPTURE_AUDIT_SQL = f"""
WITH e AS {_CURRENT_SQL},
h AS (SELECT DISTINCT inpatient_data_id FROM flowsheet_value
      WHERE trim(measure_id) = '11' AND lower(rtrim(is_accepted)) = 'y' AND trim(value) <> ''),
v AS (
  SELECT e.*, CASE WHEN e.flowsheet_data_id IS NULL THEN NULL
                   WHEN e.flowsheet_data_id IN (SELECT inpatient_data_id FROM h) THEN 1 ELSE 0 END AS hc
  FROM e WHERE lower(rtrim(appt_status)) = 'completed' AND contact_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT v.encounter_id, v.patient_id, p.patient_name, p.mrn, v.contact_date, v.department_id, d.department_name,
       d.location_id, d.location_name, v.provider_id, pr.provider_name, v.hc AS height_captured,
       CASE v.hc WHEN 1 THEN 'Met' WHEN 0 THEN 'Not Met' END AS status
FROM v LEFT JOIN patient p ON p.patient_id = v.patient_id LEFT JOIN department d ON d.department_id = v.department_id
LEFT JOIN provider pr ON pr.provider_id = v.provider_id
"""

MEASURE_CAPTURE_SUMMARY_SQL = f"""
WITH v AS (
  SELECT e.*, d.service_area_id, d.location_id, (flowsheet_data_id IN (
           SELECT inpatient_data_id FROM flowsheet_value
           WHERE trim(measure_id) = '11' AND lower(rtrim(is_accepted)) = 'y' AND trim(value) <> ''))::INTEGER AS hc
  FROM {_CURRENT_SQL} e LEFT JOIN department d ON d.department_id = e.department_id
  WHERE lower(rtrim(appt_status)) = 'completed' AND flowsheet_data_id IS NOT NULL
),
x AS (
  {" UNION ALL ".join(f"SELECT '{level}' AS level, {level}_id::VARCHAR AS target, contact_date, hc FROM v"
                      for level in ("service_area", "location", "department", "provider"))}
  UNION ALL
  SELECT 'employee', u.user_id, contact_date, hc
  FROM v JOIN (SELECT DISTINCT inpatient_data_id, user_id FROM flowsheet_value) u ON u.inpatient_data_id = v.flowsheet_data_id
)
SELECT level, target, contact_date AS interval_date, count(*) AS visits, sum(hc) AS met, sum(hc) / count(*) AS met_rate
FROM x WHERE target IS NOT NULL GROUP BY ALL
"""

EDUCATION_MINUTES_SQL = f"""
WITH u AS (SELECT user_id FROM flowsheet_value WHERE measure_id = '7451' AND user_id IS NOT NULL
           GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
e AS {_CURRENT_SQL}
SELECT DISTINCT e.encounter_id, e.patient_id, f.record_date, f.recorded_time, f.value AS minutes, f.user_id,
       p.provider_name AS recorder_name, p.provider_type
FROM flowsheet_value f JOIN e ON e.flowsheet_data_id = f.inpatient_data_id
LEFT JOIN provider p ON p.user_id = f.user_id
WHERE f.measure_id = '7451' AND f.user_id = (SELECT user_id FROM u) AND f.record_date >= DATE '2022-01-01'
  AND e.encounter_id IN (SELECT encounter_id FROM charge WHERE trim(cpt_code) IN ('99211', 'G0108'))
"""

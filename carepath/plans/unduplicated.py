"""Unduplicated patients of any period and level from stored daily summaries.

Distinct counts do not add up: a patient seen in March and in May counts once in the
year.  Each department's day is therefore stored as a sketch of its patients, and
sketches merge.  Months, quarters and years at every level come from the stored
sketches alone, without going back to the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import text_in
from carepath.operators.versions import current_encounters
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import Tables

KEPT_STATUSES = ["Completed", "Arrived"]
PERIODS = ["month", "quarter", "year"]
#: Size of a sketch as a power of two; 12 gives a standard error of 1.6 %.  Small counts are nearly exact and take little room.
SKETCH_SIZE = 12


def daily_patient_sketches(t: Tables) -> DataFrame:
    """``department_id, contact_date, patients``: a sketch of the patients with a kept visit."""
    visits = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status", "department_id"])
              .filter(text_in("appt_status", KEPT_STATUSES) & F.col("patient_id").isNotNull()))
    return visits.groupBy("department_id", "contact_date").agg(F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))


def unduplicated_patients(sketches: DataFrame, department: DataFrame) -> DataFrame:
    """Estimated distinct patients per level, target, period and first day of the period.

    Departments that the directory does not list count for their own id and for
    the whole centre only.
    """
    known = department.select("department_id", "location_id", "service_area_id", F.lit(True).alias("listed"))
    levels = [F.struct(F.lit(name).alias("level"), target.cast("long").alias("target"), listed.alias("counts")) for name, target, listed in (
        ("department", F.col("department_id"), F.lit(True)), ("location", F.col("location_id"), F.col("listed")),
        ("service_area", F.col("service_area_id"), F.col("listed")), ("all", F.lit(None), F.lit(True)))]
    periods = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "contact_date")).alias("period_start")) for p in PERIODS]
    key = ["level", "target", "period", "period_start"]
    # Months are merged first: quarters and years then merge a few sketches instead of one for each day.
    monthly = (sketches.groupBy("department_id", F.trunc("contact_date", "month").alias("contact_date"))
               .agg(F.hll_union_agg("patients").alias("patients")))
    return (monthly.join(known, "department_id", "left").select("contact_date", "patients", F.inline(F.array(*levels))).filter("counts")
            .select("level", "target", "patients", F.inline(F.array(*periods)))
            .groupBy(*key).agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients")))


def run_unduplicated_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unduplicated_patients(materialize_stage(daily_patient_sketches(t), "daily-patients"), t.department)


#: Exact counts, to which the estimates are compared.
EXACT_UNDUPLICATED_PATIENTS_SQL = """
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
v AS (SELECT e.*, d.location_id, d.service_area_id, d.department_id IS NOT NULL AS listed FROM e LEFT JOIN department d USING (department_id)
      WHERE lower(rtrim(appt_status)) IN ('completed', 'arrived') AND patient_id IS NOT NULL),
l AS (
  SELECT 'department' AS level, department_id AS target, patient_id, contact_date FROM v
  UNION ALL SELECT 'location', location_id, patient_id, contact_date FROM v WHERE listed
  UNION ALL SELECT 'service_area', service_area_id, patient_id, contact_date FROM v WHERE listed
  UNION ALL SELECT 'all', NULL, patient_id, contact_date FROM v
),
p AS (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM l)
SELECT level, target, period, date_trunc(period, contact_date)::DATE AS period_start, count(DISTINCT patient_id) AS patients FROM p GROUP BY ALL
"""

"""Scheduling reports: weekly visit counts, registry enrolment, census, new patients, status changes.

Every report starts from the current state of each encounter (its latest
version, ``current_encounters``).  Filters on non-key columns are applied after
that choice, because a filter on an older version must not decide whether the
current version counts.

Plan notes.  Month and week columns are produced from a narrow aggregate
(one row per group and month/week) and then turned into columns, so the
pivot never sees raw encounter rows.  Distinct counts at several levels use
one grouping-sets aggregate; the approximate variants use HyperLogLog sketches,
which merge map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.dates import month_start
from carepath.functions.text import text_eq, text_in
from carepath.operators.intervals import join_periods, period_table, weekly_periods
from carepath.operators.versions import current_encounters, latest_by
from carepath.sources.tables import Tables

# Visit types left out of the weekly provider visit counts.
WEEKLY_EXCLUDED_VISIT_TYPES = ["Telephone", "Orders Only", "Patient Message", "Refill", "History",
                               "Erroneous Encounter"]
WEEKLY_PROVIDER_TYPES = ["Physician", "Nurse Practitioner"]
WEEKLY_FIRST_DAY = _dt.date(2024, 1, 1)
WEEK_COLUMNS = [f"week_{i}" for i in range(1, 10)]
COMPLETED_STATUS_CODE = 2

# Administrative encounter types that are not registry visits.
REGISTRY_EXCLUDED_VISIT_TYPES = ["Documentation", "Scanned Document", "Travel", "History", "Wait List",
                                 "Letter (Out)", "Plan of Care Documentation", "Patient Message", "Orders Only",
                                 "Clinical Documentation Only"]
MONTH_COLUMNS = [f"m{i:02d}" for i in range(1, 13)]
KEPT_STATUSES = ["Completed", "Arrived"]


def weekly_visit_pivot(t: Tables, periods: Sequence[tuple[str, _dt.date, _dt.date]] | None = None,
                       location_ids: Sequence[int] | None = None,
                       excluded_visit_types: Sequence[str] = WEEKLY_EXCLUDED_VISIT_TYPES) -> DataFrame:
    """Completed appointments of physicians and nurse practitioners, one count column per week.

    ``periods`` are nine ``(label, start, end)`` closed ranges labelled
    ``week_1``..``week_9``; they may be irregular, overlap or leave gaps.  An
    appointment counts in every period holding the date of its ``appt_time``.
    """
    periods = list(periods or weekly_periods(WEEKLY_FIRST_DAY, 9))
    calendar = period_table(t.spark, periods)
    providers = (t.provider.filter(text_in("provider_type", WEEKLY_PROVIDER_TYPES)
                                   & text_eq("referral_source", "Provider"))
                 .select("provider_id", "provider_name", "provider_type"))
    departments = t.department
    if location_ids is not None:
        departments = departments.filter(F.col("location_id").isin(list(location_ids)))
    departments = departments.select("department_id", "department_name", "location_name")
    visits = (current_encounters(t.encounter, ["appt_time", "appt_status_code", "visit_type", "department_id",
                                               "provider_id"])
              .filter((F.col("appt_status_code") == F.lit(COMPLETED_STATUS_CODE)) & F.col("appt_time").isNotNull()
                      & ~text_in("visit_type", excluded_visit_types))
              .join(providers, "provider_id", "inner")
              .join(departments, "department_id", "inner"))
    keys = ["period_label", "start_date", "end_date", "location_name", "department_name", "provider_name",
            "provider_type"]
    counts = (join_periods(visits, "appt_time", calendar)
              .groupBy(*keys).agg(F.count_distinct("encounter_id").alias("_n")))
    weeks = [F.when(F.col("period_label") == F.lit(w), F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias(w)
             for w in WEEK_COLUMNS]
    return counts.select(*keys, *weeks)


def registry_contains(registries: str, registry: str) -> Column:
    """Some registries entry contains ``registry`` as a substring, case ignored."""
    wanted = F.lit(registry.lower())
    return F.coalesce(F.exists(F.col(registries), lambda r: F.contains(F.lower(r), wanted)), F.lit(False))


def _months_to_columns(df: DataFrame, keys: Sequence[str], month_number: str, value: str) -> DataFrame:
    """One column per calendar month ``m01``..``m12`` from rows (keys, month number, value); 0 when missing."""
    wide = df.groupBy(*keys).pivot(month_number, list(range(1, 13))).agg(F.first(value))
    return wide.select(*keys, *[F.coalesce(F.col(str(i)), F.lit(0)).cast("bigint").alias(name)
                                for i, name in enumerate(MONTH_COLUMNS, start=1)])


def registry_monthly_patients(t: Tables, registry: str = "Behavioral Health", service_area_id: int = 10,
                              department_ids: Sequence[int] | None = None, year: int = 2023,
                              start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Distinct registry patients with a completed visit per department name, one column per month."""
    start = start or _dt.date(year, 1, 1)
    end = end or _dt.date(year, 12, 31)
    departments = t.department.filter(F.col("service_area_id") == F.lit(service_area_id))
    if department_ids is not None:
        departments = departments.filter(F.col("department_id").isin(list(department_ids)))
    patients = t.patient.filter(registry_contains("registries", registry)).select("patient_id")
    visits = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status", "visit_type",
                                               "department_id"])
              .filter(F.col("contact_date").between(F.lit(start), F.lit(end)) & text_eq("appt_status", "Completed")
                      & ~text_in("visit_type", REGISTRY_EXCLUDED_VISIT_TYPES))
              .join(patients, "patient_id", "left_semi")
              .join(departments.select("department_id", "department_name"), "department_id", "inner"))
    per_month = (visits.groupBy("department_name", F.month("contact_date").alias("_month"))
                 .agg(F.count_distinct("patient_id").alias("_patients")))
    return _months_to_columns(per_month, ["department_name"], "_month", "_patients")


def approx_registry_monthly_patients(t: Tables, sketch_size: int = 12) -> DataFrame:
    """Estimated distinct patients per registry, department and month, all registries in one pass.

    Each trimmed registries entry of a patient names one registry.  The
    estimate comes from HyperLogLog sketches of ``2 ** sketch_size`` entries; the
    set of groups is exact.
    """
    registries = (t.patient.select("patient_id", F.explode("registries").alias("_entry"))
                  .filter(F.col("_entry").isNotNull())
                  .select("patient_id", F.trim("_entry").alias("registry")).distinct())
    visits = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status", "department_id"])
              .filter(text_eq("appt_status", "Completed") & F.col("patient_id").isNotNull()))
    return (visits.join(registries, "patient_id", "inner")
            .groupBy("registry", "department_id", month_start("contact_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", sketch_size)).alias("patients")))


def missed_appointment_causes(t: Tables) -> DataFrame:
    """Appointments lost per department and month: no-shows, and cancellations by who ended the appointment.

    The latest entry of the front desk decides, even if it leaves open who it was.
    """
    month = month_start("contact_date").alias("month")
    appointments = (current_encounters(t.encounter, ["contact_date", "appt_time", "appt_status", "department_id"])
                    .filter(F.col("appt_time").isNotNull() & ~text_eq("appt_status", "Scheduled")))
    causes = latest_by(t.missed_appointment, "encounter_id", "recorded_at", ["ended_by"])
    canceled, ended_by = text_eq("appt_status", "Canceled"), F.lower(F.trim("ended_by"))
    by_patient, by_clinic = (canceled & F.coalesce(ended_by == who, F.lit(False)) for who in ("patient", "clinic"))
    counts = appointments.join(causes, "encounter_id", "left").groupBy("department_id", month).agg(
        F.count(F.lit(1)).alias("appointments"), F.count_if(text_eq("appt_status", "No Show")).alias("no_shows"),
        F.count_if(by_patient).alias("patient_cancels"), F.count_if(by_clinic).alias("clinic_cancels"),
        F.count_if(canceled & ~by_patient & ~by_clinic).alias("unknown_cancels"))
    lost = F.col("no_shows") + F.col("patient_cancels") + F.col("clinic_cancels") + F.col("unknown_cancels")
    return counts.withColumn("lost_share", lost / F.col("appointments"))


def run_missed_appointment_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_appointment_causes(Tables(spark, tables_dir))


def kept_current_encounters(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Current encounters whose status is Completed or Arrived."""
    cols = list(dict.fromkeys([*columns, "appt_status"]))
    return current_encounters(t.encounter, cols).filter(text_in("appt_status", KEPT_STATUSES))


def department_daily_census(t: Tables) -> DataFrame:
    """Distinct patients and encounters per department and day, plus an all-department row per day.

    Both levels come from one grouping-sets aggregate.  After the current-version
    choice each encounter is one row, so the encounter count is a plain count.
    """
    visits = kept_current_encounters(t, ["patient_id", "contact_date", "department_id"])
    out = (visits.groupingSets([["contact_date", "department_id"], ["contact_date"]], "contact_date", "department_id")
           .agg(F.count_distinct("patient_id").alias("patients"), F.count("*").alias("encounters"),
                (F.grouping("department_id") == F.lit(1)).alias("is_total")))
    return out.select("contact_date", "department_id", "is_total", "patients", "encounters")


def new_patient_visits(t: Tables) -> DataFrame:
    """Each patient's first kept visit (earliest date, then time with NULLs last, then id) and visit count."""
    visits = (kept_current_encounters(t, ["patient_id", "contact_date", "appt_time", "department_id", "visit_type"])
              .filter(F.col("patient_id").isNotNull()))
    order = F.struct(F.col("contact_date"), F.col("appt_time").isNull(), F.col("appt_time"), F.col("encounter_id"))
    first = F.min_by(F.struct("encounter_id", "contact_date", "department_id", "visit_type"), order)
    out = visits.groupBy("patient_id").agg(first.alias("_first"), F.count("*").alias("visits"))
    return out.select("patient_id", F.col("_first.encounter_id").alias("first_encounter_id"),
                      F.col("_first.contact_date").alias("first_date"), "_first.department_id", "_first.visit_type",
                      "visits")


def encounter_status_changes(t: Tables) -> DataFrame:
    """Final status counts of encounters that had an earlier Scheduled version.

    One aggregate per encounter finds its current row (``max_by`` on
    ``updated_at``) and the earliest Scheduled version; the encounter qualifies
    when that version is older than the current one.  Copies share
    ``updated_at`` and are identical, so they need no separate pass.
    """
    scheduled_at = F.when(F.coalesce(text_eq("appt_status", "Scheduled"), F.lit(False)), F.col("updated_at"))
    per_encounter = (t.encounter.groupBy("encounter_id")
                     .agg(F.max_by(F.struct("appt_status", "contact_date", "department_id"), "updated_at")
                          .alias("_cur"),
                          F.max("updated_at").alias("_last"), F.min(scheduled_at).alias("_first_scheduled")))
    qualifying = per_encounter.filter(F.col("_first_scheduled") < F.col("_last"))
    return (qualifying.groupBy(F.col("_cur.department_id").alias("department_id"),
                               month_start("_cur.contact_date").alias("month"),
                               F.col("_cur.appt_status").alias("final_status"))
            .agg(F.count("*").alias("encounters")))


def run_weekly_visit_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_visit_pivot(Tables(spark, tables_dir))


def run_registry_monthly_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_monthly_patients(Tables(spark, tables_dir))


def run_approx_registry_monthly_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_registry_monthly_patients(Tables(spark, tables_dir))


def run_department_daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_daily_census(Tables(spark, tables_dir))


def run_new_patient_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_patient_visits(Tables(spark, tables_dir))


def run_encounter_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_status_changes(Tables(spark, tables_dir))


CURRENT_ENCOUNTER_SQL = """
SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1
"""

WEEKLY_VISIT_PIVOT_SQL = f"""
WITH cur AS ({CURRENT_ENCOUNTER_SQL}),
weeks AS (
  SELECT 'week_' || (i + 1) AS period_label, DATE '2024-01-01' + (7 * i)::INTEGER AS start_date,
         DATE '2024-01-01' + (7 * i + 6)::INTEGER AS end_date
  FROM range(9) r(i)
),
v AS (
  SELECT c.encounter_id, c.appt_time::DATE AS d, d.location_name, d.department_name, p.provider_name, p.provider_type
  FROM cur c JOIN provider p ON p.provider_id = c.provider_id JOIN department d ON d.department_id = c.department_id
  WHERE c.appt_status_code = 2 AND c.appt_time IS NOT NULL
    AND lower(rtrim(p.provider_type)) IN ('physician', 'nurse practitioner')
    AND lower(rtrim(p.referral_source)) = 'provider'
    AND lower(rtrim(c.visit_type)) NOT IN ('telephone', 'orders only', 'patient message', 'refill', 'history',
                                           'erroneous encounter')
),
g AS (
  SELECT w.period_label, w.start_date::DATE AS start_date, w.end_date::DATE AS end_date, location_name,
         department_name, provider_name, provider_type, count(DISTINCT encounter_id) AS n
  FROM v JOIN weeks w ON v.d BETWEEN w.start_date AND w.end_date
  GROUP BY ALL
)
SELECT period_label, start_date, end_date, location_name, department_name, provider_name, provider_type,
  {", ".join(f"CASE WHEN period_label = 'week_{i}' THEN n ELSE 0 END AS week_{i}" for i in range(1, 10))}
FROM g
"""

REGISTRY_MONTHLY_PATIENTS_SQL = f"""
WITH cur AS ({CURRENT_ENCOUNTER_SQL}),
v AS (
  SELECT d.department_name, month(c.contact_date) AS m, c.patient_id
  FROM cur c JOIN department d ON d.department_id = c.department_id
  WHERE d.service_area_id = 10 AND c.contact_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND lower(rtrim(c.appt_status)) = 'completed'
    AND lower(rtrim(c.visit_type)) NOT IN ('documentation', 'scanned document', 'travel', 'history', 'wait list',
        'letter (out)', 'plan of care documentation', 'patient message', 'orders only', 'clinical documentation only')
    AND c.patient_id IN (SELECT patient_id FROM patient
                         WHERE len(list_filter(registries, lambda r: contains(lower(r), 'behavioral health'))) > 0)
)
SELECT department_name,
  {", ".join(f"count(DISTINCT patient_id) FILTER (WHERE m = {i}) AS m{i:02d}" for i in range(1, 13))}
FROM v GROUP BY department_name
"""

DEPARTMENT_DAILY_CENSUS_SQL = f"""
WITH cur AS ({CURRENT_ENCOUNTER_SQL}),
v AS (SELECT * FROM cur WHERE lower(rtrim(appt_status)) IN ('completed', 'arrived'))
SELECT contact_date, department_id, false AS is_total, count(DISTINCT patient_id) AS patients,
       count(DISTINCT encounter_id) AS encounters
FROM v GROUP BY contact_date, department_id
UNION ALL
SELECT contact_date, NULL, true, count(DISTINCT patient_id), count(DISTINCT encounter_id) FROM v GROUP BY contact_date
"""

NEW_PATIENT_VISITS_SQL = f"""
WITH cur AS ({CURRENT_ENCOUNTER_SQL}),
v AS (SELECT * FROM cur WHERE lower(rtrim(appt_status)) IN ('completed', 'arrived') AND patient_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY contact_date, appt_time NULLS LAST, encounter_id) AS rn,
         count(*) OVER (PARTITION BY patient_id) AS visits
  FROM v
)
SELECT patient_id, encounter_id AS first_encounter_id, contact_date AS first_date, department_id, visit_type, visits
FROM r WHERE rn = 1
"""

ENCOUNTER_STATUS_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM encounter),
cur AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
q AS (
  SELECT c.* FROM cur c
  WHERE (SELECT count(DISTINCT updated_at) FROM e WHERE e.encounter_id = c.encounter_id) >= 2
    AND EXISTS (SELECT 1 FROM e WHERE e.encounter_id = c.encounter_id AND e.updated_at < c.updated_at
                AND lower(rtrim(e.appt_status)) = 'scheduled')
)
SELECT department_id, date_trunc('month', contact_date)::DATE AS month, appt_status AS final_status,
       count(*) AS encounters
FROM q GROUP BY ALL
"""

MISSED_APPOINTMENT_CAUSES_SQL = """
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
m AS (SELECT encounter_id, lower(trim(ended_by)) AS who FROM missed_appointment
      QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_at DESC) = 1),
a AS (SELECT department_id, date_trunc('month', contact_date)::DATE AS month,
             CASE appt_status WHEN 'No Show' THEN 'none' WHEN 'Canceled' THEN CASE WHEN who IN ('patient', 'clinic') THEN who ELSE 'unknown' END END AS lost
      FROM e LEFT JOIN m USING (encounter_id) WHERE appt_time IS NOT NULL AND appt_status <> 'Scheduled')
SELECT department_id, month, count(*) AS appointments, count(*) FILTER (WHERE lost = 'none') AS no_shows,
       count(*) FILTER (WHERE lost = 'patient') AS patient_cancels, count(*) FILTER (WHERE lost = 'clinic') AS clinic_cancels,
       count(*) FILTER (WHERE lost = 'unknown') AS unknown_cancels, count(lost) / count(*) AS lost_share
FROM a GROUP BY ALL
"""

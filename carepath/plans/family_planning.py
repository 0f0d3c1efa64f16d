"""Annual family-planning report: its visits and the tables of users by age.

``family_planning_visits`` gathers one record per visit from the flowsheets, the
lab summary and the income history.  ``family_planning_report_run`` counts each
patient of a year once and writes the report's four tables.

Plan notes.  A visit belongs to the report because of an answer or a lab result,
so both are reduced to one row per encounter first and then joined to the visits
with an inner join.  Encounters without a flowsheet, the greater part, never
enter that shuffle.  The income valid on the visit day comes from ``join_as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import text_in
from carepath.operators.intervals import join_as_of
from carepath.operators.versions import current_encounters, latest_by
from carepath.plans.flowsheets import CONTRACEPTION_BEFORE_AFTER_SQL, contraception_before_after
from carepath.plans.labs import KEY_TESTS, LAB_RESULTS_ROLLUP_SQL, lab_results_rollup
from carepath.session import output_root
from carepath.sources.sinks import Stages, export_results
from carepath.sources.tables import Tables

KEPT_STATUSES = ["Completed", "Arrived"]
DEFAULT_YEAR = 2024
#: First age of each group but the first, and the groups' names.
AGE_LIMITS = [15, 18, 20, 25, 30, 35, 40, 45]
AGE_GROUPS = ["under 15", "15-17", "18-19", "20-24", "25-29", "30-34", "35-39", "40-44", "over 44"]
#: Highest poverty percentage of each income group but the last.
INCOME_LIMITS = [100, 150, 200, 250]
REPORTED_TESTS = ["chlamydia", "gc", "vdrl", "hiv"]


def family_planning_visits(t: Tables, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Kept visits with a contraception answer or a key lab result, one row per encounter.

    ``poverty_pct`` is the household's on the visit day: income recorded later
    never counts.  Contraception codes are 0 without an answer; each test result
    is the greatest of the encounter's.
    """
    visits = current_encounters(t.encounter, ["patient_id", "contact_date", "department_id", "provider_id", "appt_status", "flowsheet_data_id"])
    visits = visits.filter(text_in("appt_status", KEPT_STATUSES))
    if start is not None:
        visits = visits.filter(F.col("contact_date") >= F.lit(start))
    if end is not None:
        visits = visits.filter(F.col("contact_date") <= F.lit(end))
    answers = (contraception_before_after(t, view_name=None).filter("before_value IS NOT NULL OR after_value IS NOT NULL")
               .select(F.col("inpatient_data_id").alias("flowsheet_data_id"), "before_code", "after_code"))
    answered = visits.select("encounter_id", "flowsheet_data_id").join(answers, "flowsheet_data_id").drop("flowsheet_data_id")
    tested = lab_results_rollup(t, view_name=None).filter("encounter_id IS NOT NULL").select("encounter_id", "abnormal", *KEY_TESTS)
    facts = (answered.unionByName(tested, allowMissingColumns=True).groupBy("encounter_id")
             .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("before_code", "after_code")],
                  *[F.max(c).alias(c) for c in ("abnormal", *KEY_TESTS)]))
    people = t.patient.select("patient_id", "birth_date", "sex", "account_id")
    rows = visits.join(facts, "encounter_id").join(people, "patient_id", "left")
    return join_as_of(rows, t.income_history, "account_id", "contact_date", "effective_date", ["poverty_pct"]).select(
        "encounter_id", "patient_id", "contact_date", "department_id", "provider_id", "birth_date", "sex", "account_id",
        "poverty_pct", "before_code", "after_code", "abnormal", *KEY_TESTS)


def _group(value: Column, limits: list[int], names: list[str]) -> Column:
    """Name of the group that holds a value: each limit is the first value of the next group."""
    out = F.when(value.isNull(), F.lit("unknown"))
    for limit, name in zip(limits, names):
        out = out.when(value < limit, F.lit(name))
    return out.otherwise(F.lit(names[-1]))


def family_planning_users(visits: DataFrame, year: int) -> DataFrame:
    """One row per patient of the year's visits, as of the last visit, with the tests of the whole year."""
    known = visits.filter("patient_id IS NOT NULL")
    last = latest_by(known, "patient_id", ["contact_date", "encounter_id"], ["birth_date", "sex", "poverty_pct", "after_code"])
    tests = known.groupBy("patient_id").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in REPORTED_TESTS])
    mid_year = F.lit(_dt.date(year, 6, 30))
    had_birthday = F.date_format("birth_date", "MMdd") <= F.lit("0630")
    age = F.year(mid_year) - F.year("birth_date") - F.when(had_birthday, 0).otherwise(1)
    return last.join(tests, "patient_id").withColumn("age_group", _group(age, AGE_LIMITS, AGE_GROUPS))


def family_planning_tables(users: DataFrame) -> dict[str, DataFrame]:
    """The report's tables: users by age group with sex, income, method and tests."""
    income = F.when(F.col("poverty_pct").isNull(), F.lit("unknown"))
    for limit in INCOME_LIMITS:
        income = income.when(F.col("poverty_pct") <= limit, F.lit(f"to {limit}"))
    tested = F.explode(F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in REPORTED_TESTS])))
    categories = {"sex": F.coalesce("sex", F.lit("unknown")), "income": income.otherwise(F.lit(f"over {INCOME_LIMITS[-1]}")),
                  "method": F.col("after_code").cast("string"), "tests": tested}
    return {name: users.select("age_group", category.alias("category")).groupBy("age_group", "category").agg(F.count(F.lit(1)).alias("users"))
            for name, category in categories.items()}


def family_planning_report_run(t: Tables, year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Write the four tables of one year under their names, replacing an earlier run of that year.

    Returns their rows as stored: ``table_name, age_group, category, users``.
    """
    root = out_dir or f"{output_root(t.spark)}/family_planning"
    with Stages(t.spark) as stages:
        users = stages.get("family-planning-users", lambda: family_planning_users(
            family_planning_visits(t, _dt.date(year, 1, 1), _dt.date(year, 12, 31)), year), t.tables_dir, year)
        tables = family_planning_tables(users)
        export_results(t.spark, tables, f"{root}/{year}")
    stored = [t.spark.read.parquet(f"{root}/{year}/{name}").select(F.lit(name).alias("table_name"), "*") for name in tables]
    rows = stored[0]
    for more in stored[1:]:
        rows = rows.unionByName(more)
    return rows


def run_family_planning_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family_planning_visits(Tables(spark, tables_dir))


def run_family_planning_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family_planning_report_run(Tables(spark, tables_dir))


FAMILY_PLANNING_VISITS_SQL = f"""
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
b AS ({CONTRACEPTION_BEFORE_AFTER_SQL}),
l AS (SELECT encounter_id, max(abnormal) AS abnormal, {", ".join(f"max({c}) AS {c}" for c in KEY_TESTS)}
      FROM ({LAB_RESULTS_ROLLUP_SQL}) WHERE encounter_id IS NOT NULL GROUP BY encounter_id)
SELECT e.encounter_id, e.patient_id, e.contact_date, e.department_id, e.provider_id, p.birth_date, p.sex, p.account_id,
       (SELECT i.poverty_pct FROM income_history i WHERE i.account_id = p.account_id AND i.effective_date <= e.contact_date
        ORDER BY i.effective_date DESC, i.poverty_pct DESC LIMIT 1) AS poverty_pct,
       coalesce(b.before_code, 0) AS before_code, coalesce(b.after_code, 0) AS after_code, l.abnormal, {", ".join(f"l.{c}" for c in KEY_TESTS)}
FROM e LEFT JOIN patient p ON p.patient_id = e.patient_id
LEFT JOIN b ON b.inpatient_data_id = e.flowsheet_data_id
LEFT JOIN l ON l.encounter_id = e.encounter_id
WHERE lower(rtrim(e.appt_status)) IN ('completed', 'arrived')
  AND (b.before_value IS NOT NULL OR b.after_value IS NOT NULL OR l.encounter_id IS NOT NULL)
"""

FAMILY_PLANNING_REPORT_RUN_SQL = f"""
WITH v AS (SELECT * FROM ({FAMILY_PLANNING_VISITS_SQL}) WHERE year(contact_date) = 2024 AND patient_id IS NOT NULL),
tested AS (SELECT patient_id, {", ".join(f"count({c}) > 0 AS {c}" for c in REPORTED_TESTS)} FROM v GROUP BY patient_id),
last_visit AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY contact_date DESC, encounter_id DESC) = 1),
u AS (SELECT *, date_diff('year', birth_date, DATE '2024-06-30')
                - CASE WHEN month(birth_date) > 6 THEN 1 ELSE 0 END AS age FROM last_visit),
g AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 15 THEN 'under 15' WHEN age < 18 THEN '15-17' WHEN age < 20 THEN '18-19'
                     WHEN age < 25 THEN '20-24' WHEN age < 30 THEN '25-29' WHEN age < 35 THEN '30-34' WHEN age < 40 THEN '35-39'
                     WHEN age < 45 THEN '40-44' ELSE 'over 44' END AS age_group FROM u),
c AS (
  SELECT 'sex' AS table_name, age_group, coalesce(sex, 'unknown') AS category FROM g
  UNION ALL SELECT 'income', age_group, CASE WHEN poverty_pct IS NULL THEN 'unknown' WHEN poverty_pct <= 100 THEN 'to 100'
                   WHEN poverty_pct <= 150 THEN 'to 150' WHEN poverty_pct <= 200 THEN 'to 200' WHEN poverty_pct <= 250 THEN 'to 250'
                   ELSE 'over 250' END FROM g
  UNION ALL SELECT 'method', age_group, after_code::VARCHAR FROM g
  {" ".join(f"UNION ALL SELECT 'tests', age_group, '{c}' FROM g JOIN tested x USING (patient_id) WHERE x.{c}" for c in REPORTED_TESTS)}
)
SELECT table_name, age_group, category, count(*) AS users FROM c GROUP BY ALL
"""

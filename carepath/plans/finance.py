"""Billable-encounter metric and its drill-down.

``billable_charges`` is the shared stage: the charge lines that count as
billable professional work.  ``financial_encounter_summary`` counts distinct
billable encounters per service date at seven organisational levels in one
grouping-sets aggregate; ``financial_encounter_detail`` lists the charges
behind the numbers.

Plan notes.  The dimension filters (procedure, department) are small fixed
tables that adaptive execution broadcasts; the patient and encounter existence
checks are left-semi joins, so a charge never fans out.  The summary skips the
re-send de-duplication of the stage because a distinct count is unchanged by
exact copies, which saves a full shuffle of the charge table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import any_equals, flag_is_yes, norm
from carepath.operators.metrics import level_metrics
from carepath.operators.versions import current_encounters, distinct_by_key
from carepath.session import scratch_path
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import Tables

BILLABLE_COLUMNS = [
    "transaction_id", "encounter_id", "patient_id", "service_date", "facility_id",
    "service_area_id", "location_id", "department_id", "user_id", "serv_provider_id", "cpt_code",
]

# Level ids of the billable-encounter metric: the bit mask of rolled-up columns
# over (facility, service area, location, department, user, provider).
LEVEL_COLUMNS = ["facility_id", "service_area_id", "location_id", "department_id", "user_id",
                 "serv_provider_id"]
LEVELS = [
    ["facility_id"],                        # 31
    ["service_area_id"],                    # 47
    ["location_id"],                        # 55
    ["department_id"],                      # 59
    ["user_id"],                            # 61
    ["serv_provider_id"],                   # 62
    ["department_id", "serv_provider_id"],  # 58
]
# Output order of the six target columns.
TARGET_COLUMNS = ["facility_id", "service_area_id", "location_id", "department_id",
                  "serv_provider_id", "user_id"]
METRIC_SCHEMA = ("level_id int, target_0 long, target_1 long, target_2 long, target_3 long, target_4 string, target_5 string, "
                 "interval_date date, metric int, value long")


def billable_charges(t: Tables, service_area_id: int = 10, report_group: str = "100001",
                     dedupe: bool = True) -> DataFrame:
    """Charges that count as billable work, one row per transaction.

    Kept: not void, in the service area, an active procedure of the report
    group, a valid patient, an existing encounter and department.  Dropped: a
    NULL code, a code ending in ``WP`` (waived) and any ``WP`` modifier.  Text
    tests ignore case and trailing spaces.  ``dedupe=False`` leaves exact
    re-sends in place for callers that only count distinct values.
    """
    charge = t.charge
    procedures = (t.procedure_code
                  .filter(flag_is_yes("is_active") & (F.rtrim("report_group") == F.lit(report_group)))
                  .select("procedure_id"))
    departments = t.department.select("department_id", "location_id")
    patients = t.patient.filter(flag_is_yes("is_valid")).select("patient_id")
    encounters = t.encounter.select("encounter_id")

    kept = (charge
            .filter(F.col("void_date").isNull()
                    & (F.col("service_area_id") == F.lit(service_area_id))
                    & F.col("cpt_code").isNotNull()
                    & ~F.upper(F.rtrim("cpt_code")).endswith("WP")
                    & ~any_equals(["modifier_1", "modifier_2", "modifier_3", "modifier_4"], "WP"))
            .join(procedures, "procedure_id", "left_semi")
            .join(departments, "department_id", "inner")
            .join(patients, "patient_id", "left_semi")
            .join(encounters, "encounter_id", "left_semi")
            .select(*[F.trim("cpt_code").alias("cpt_code") if c == "cpt_code" else F.col(c)
                      for c in BILLABLE_COLUMNS]))
    return distinct_by_key(kept, "transaction_id") if dedupe else kept


def financial_encounter_summary(billable: DataFrame) -> DataFrame:
    """Distinct billable encounters per service date at the seven levels.

    One metric row per level, service date and value combination of the
    level's columns (a NULL value is its own group).  There is no grand total.
    """
    rolled = level_metrics(
        billable.select(*LEVEL_COLUMNS, "service_date", "encounter_id"),
        LEVEL_COLUMNS, LEVELS, ["service_date"],
        [F.count_distinct("encounter_id").alias("value")])
    return rolled.select(
        F.col("level_id").cast("int").alias("level_id"),
        *[F.col(c).alias(f"target_{i}") for i, c in enumerate(TARGET_COLUMNS)],
        F.col("service_date").alias("interval_date"),
        F.lit(1).cast("int").alias("metric"),
        F.col("value").cast("long").alias("value"))


def write_metric_rows(metrics: DataFrame, path: str, start: _dt.date, end: _dt.date) -> None:
    """Replace the stored metric rows of every date from ``start`` to ``end`` by those of ``metrics``.

    The table is partitioned by ``interval_date`` and only the partitions of
    the range are overwritten.  Each of them also gets one marker row without a
    level, so that a date whose charges were all voided since loses its rows
    too.  Read the table with ``read_metric_rows``, which leaves the markers out.
    """
    dates = metrics.sparkSession.sql("SELECT explode(sequence(:start, :end)) AS interval_date", {"start": start, "end": end})
    replace_metric_dates(metrics.filter(F.col("interval_date").between(F.lit(start), F.lit(end))), dates, path)


def replace_metric_dates(metrics: DataFrame, dates: DataFrame, path: str) -> None:
    """Replace the stored rows of each of ``dates`` (one column, ``interval_date``) by ``metrics``, which has rows of these dates only."""
    (metrics.unionByName(dates, allowMissingColumns=True)
     .repartition("interval_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("interval_date")
     .parquet(path))


def read_metric_rows(spark: SparkSession, path: str) -> DataFrame:
    """The metric rows stored at ``path``, in the columns of ``financial_encounter_summary``."""
    columns = [field.split()[0] for field in METRIC_SCHEMA.split(", ")]
    return spark.read.schema(METRIC_SCHEMA).parquet(path).filter(F.col("level_id").isNotNull()).select(*columns)


def touched_dates(charge: DataFrame, after: _dt.date, until: _dt.date | None = None) -> DataFrame:
    """Service dates of the charges posted or voided after one day and, if given, until another: ``interval_date``."""
    def arrived(day):
        return (day > F.lit(after)) & (F.lit(True) if until is None else day <= F.lit(until))
    return (charge.filter(arrived(F.to_date("posted_at")) | arrived(F.col("void_date")))
            .select(F.col("service_date").alias("interval_date")).distinct())


def write_metric_table(metrics: DataFrame, path: str) -> None:
    """Store the metric rows of all dates as a new table at ``path``, partitioned by ``interval_date``."""
    metrics.repartition("interval_date").write.mode("overwrite").partitionBy("interval_date").parquet(path)


def store_metric(t: Tables, path: str, after: _dt.date | None = None, **billable_options) -> None:
    """Store the billable-encounter metric at ``path``, partitioned by ``interval_date``.

    With ``after``, the day of the last run, only the dates that charges posted
    or voided since then touch are computed and replaced.
    """
    if after is None:
        write_metric_table(financial_encounter_summary(billable_charges(t, dedupe=False, **billable_options)), path)
        return
    dates = touched_dates(t.charge, after)
    charges = t.charge.join(dates, F.col("service_date") == F.col("interval_date"), "left_semi")
    metrics = financial_encounter_summary(billable_charges(t.with_table("charge", charges), dedupe=False, **billable_options))
    replace_metric_dates(metrics, dates, path)


def approx_daily_billable_encounters(billable: DataFrame, sketch_size: int = 12) -> DataFrame:
    """Department-day billable encounters estimated from HyperLogLog sketches of ``2 ** sketch_size`` entries.

    The set of rows is exact; the standard error of a value is 1.6 % at size 12,
    and small counts are nearly exact.  Unlike the exact count, sketches merge in a
    single aggregation stage with no per-encounter shuffle, and those of small
    groups stay small.
    """
    return (billable.groupBy("department_id", "service_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("encounter_id", sketch_size)).alias("value")))


def daily_department_encounters(billable: DataFrame) -> DataFrame:
    """Exact department-day distinct billable encounters (the level-59 metric rows)."""
    return (billable.groupBy("department_id", "service_date")
            .agg(F.count_distinct("encounter_id").alias("value")))


def _in_list(column: str, ids: Sequence | None):
    return F.lit(True) if ids is None else F.col(column).isin(list(ids))


def financial_encounter_detail(t: Tables, start: _dt.date | None = None, end: _dt.date | None = None,
                               facility_ids: Sequence[int] | None = None,
                               service_area_ids: Sequence[int] | None = None,
                               location_ids: Sequence[int] | None = None,
                               department_ids: Sequence[int] | None = None,
                               user_ids: Sequence[str] | None = None,
                               provider_ids: Sequence[str] | None = None,
                               service_area_id: int = 10, report_group: str = "100001") -> DataFrame:
    """Drill-down: each billable charge with names, visit type and the encounter's codes.

    ``encounter_codes`` lists every distinct trimmed code charged on the
    encounter, void and waived charges included, sorted and joined by ``, ``.
    Unset target lists pass everything; the date range is inclusive.
    """
    billable = billable_charges(t, service_area_id, report_group)
    cond = (_in_list("facility_id", facility_ids) & _in_list("service_area_id", service_area_ids)
            & _in_list("location_id", location_ids) & _in_list("department_id", department_ids)
            & _in_list("user_id", user_ids) & _in_list("serv_provider_id", provider_ids))
    if start is not None:
        cond = cond & (F.col("service_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("service_date") <= F.lit(end))
    rows = billable.filter(cond)

    charges = t.charge.select("encounter_id", F.trim("cpt_code").alias("code"))
    encounters = t.encounter
    if start is not None or end is not None:
        # A date range keeps a slice of the encounters: aggregate only those.
        # Without one, nearly every encounter is in scope, and re-running the
        # billable filter just to list its encounters would cost more than
        # aggregating every encounter in one map-side-combined pass.
        in_scope = rows.select("encounter_id").distinct()
        charges = charges.join(in_scope, "encounter_id", "left_semi")
        encounters = encounters.join(in_scope, "encounter_id", "left_semi")
    codes = (charges
             .filter(F.col("encounter_id").isNotNull() & F.col("code").isNotNull())
             .groupBy("encounter_id")
             .agg(F.array_join(F.array_sort(F.collect_set("code")), ", ").alias("encounter_codes")))
    visit = current_encounters(encounters, ["visit_type"])
    providers = t.provider.select(F.col("provider_id").alias("serv_provider_id"), "provider_name")
    departments = t.department.select("department_id", "department_name")
    patients = t.patient.select("patient_id", "mrn")
    return (rows
            .join(providers, "serv_provider_id", "left")
            .join(departments, "department_id", "left")
            .join(patients, "patient_id", "left")
            .join(visit, "encounter_id", "left")
            .join(codes, "encounter_id", "left")
            .select("transaction_id", "encounter_id", "service_date", "patient_id", "mrn",
                    "provider_name", "department_name", "visit_type", "cpt_code", "encounter_codes"))


# ---------------------------------------------------------------------------
# Runners over a folder of extract tables, with the default parameters.

def run_billable_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billable_charges(Tables(spark, tables_dir))


def run_financial_encounter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the metric of all dates in a new table and return its rows."""
    metrics = materialize_stage(financial_encounter_summary(billable_charges(Tables(spark, tables_dir), dedupe=False)), "metric")
    write_metric_table(metrics, scratch_path(spark, "billable-encounter-metric"))
    return metrics


def run_financial_encounter_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return financial_encounter_detail(Tables(spark, tables_dir))


def run_approx_daily_billable_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_billable_encounters(billable_charges(Tables(spark, tables_dir), dedupe=False))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named like the extract tables.
# Tests compare the Spark results with these independent formulations.

BILLABLE_CHARGES_SQL = """
SELECT DISTINCT c.transaction_id, c.encounter_id, c.patient_id, c.service_date, c.facility_id,
       c.service_area_id, d.location_id, c.department_id, c.user_id, c.serv_provider_id,
       trim(c.cpt_code) AS cpt_code
FROM charge c
JOIN department d ON d.department_id = c.department_id
WHERE c.void_date IS NULL
  AND c.service_area_id = 10
  AND c.cpt_code IS NOT NULL
  AND NOT upper(rtrim(c.cpt_code)) LIKE '%WP'
  AND coalesce(lower(rtrim(c.modifier_1)), '') <> 'wp'
  AND coalesce(lower(rtrim(c.modifier_2)), '') <> 'wp'
  AND coalesce(lower(rtrim(c.modifier_3)), '') <> 'wp'
  AND coalesce(lower(rtrim(c.modifier_4)), '') <> 'wp'
  AND c.procedure_id IN (SELECT procedure_id FROM procedure_code
                         WHERE lower(rtrim(is_active)) = 'y' AND rtrim(report_group) = '100001')
  AND c.patient_id IN (SELECT patient_id FROM patient WHERE lower(rtrim(is_valid)) = 'y')
  AND c.encounter_id IN (SELECT encounter_id FROM encounter)
"""

FINANCIAL_ENCOUNTER_SUMMARY_SQL = f"""
WITH b AS ({BILLABLE_CHARGES_SQL}),
levels AS (
  SELECT 31 AS level_id, facility_id AS t0, NULL::BIGINT AS t1, NULL::BIGINT AS t2, NULL::BIGINT AS t3,
         NULL::VARCHAR AS t4, NULL::VARCHAR AS t5, service_date, encounter_id FROM b
  UNION ALL SELECT 47, NULL, service_area_id, NULL, NULL, NULL, NULL, service_date, encounter_id FROM b
  UNION ALL SELECT 55, NULL, NULL, location_id, NULL, NULL, NULL, service_date, encounter_id FROM b
  UNION ALL SELECT 59, NULL, NULL, NULL, department_id, NULL, NULL, service_date, encounter_id FROM b
  UNION ALL SELECT 61, NULL, NULL, NULL, NULL, NULL, user_id, service_date, encounter_id FROM b
  UNION ALL SELECT 62, NULL, NULL, NULL, NULL, serv_provider_id, NULL, service_date, encounter_id FROM b
  UNION ALL SELECT 58, NULL, NULL, NULL, department_id, serv_provider_id, NULL, service_date, encounter_id FROM b
)
SELECT level_id::INTEGER AS level_id, t0 AS target_0, t1 AS target_1, t2 AS target_2, t3 AS target_3,
       t4 AS target_4, t5 AS target_5, service_date AS interval_date, 1::INTEGER AS metric,
       count(DISTINCT encounter_id)::BIGINT AS value
FROM levels
GROUP BY ALL
"""

FINANCIAL_ENCOUNTER_DETAIL_SQL = f"""
WITH b AS ({BILLABLE_CHARGES_SQL}),
cur AS (
  SELECT encounter_id, visit_type,
         row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn
  FROM encounter
),
codes AS (
  SELECT encounter_id, string_agg(code, ', ' ORDER BY code) AS encounter_codes
  FROM (SELECT DISTINCT encounter_id, trim(cpt_code) AS code FROM charge
        WHERE encounter_id IS NOT NULL AND cpt_code IS NOT NULL)
  GROUP BY encounter_id
)
SELECT b.transaction_id, b.encounter_id, b.service_date, b.patient_id, p.mrn, pr.provider_name,
       d.department_name, cur.visit_type, b.cpt_code, codes.encounter_codes
FROM b
LEFT JOIN provider pr ON pr.provider_id = b.serv_provider_id
LEFT JOIN department d ON d.department_id = b.department_id
LEFT JOIN patient p ON p.patient_id = b.patient_id
LEFT JOIN cur ON cur.encounter_id = b.encounter_id AND cur.rn = 1
LEFT JOIN codes ON codes.encounter_id = b.encounter_id
"""

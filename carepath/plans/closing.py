"""Closing of the billable-encounter metric: what changed between two closing days.

A charge can be posted or voided months after its service date, so figures that
were already published change.  The closing job computes the metric as it stood
at each of two closing days, reports every figure that differs, and brings the
stored table to the later day.

Plan notes.  Only service dates with a charge posted or voided between the two
days can differ.  Charges of other dates are left out by a semi-join before the
metric is computed twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans.finance import (FINANCIAL_ENCOUNTER_SUMMARY_SQL, TARGET_COLUMNS, billable_charges, financial_encounter_summary,
                                    read_metric_rows, replace_metric_dates, store_metric, touched_dates)
from carepath.session import file_system, scratch_path
from carepath.sources.sinks import Stages, materialize_stage
from carepath.sources.tables import Tables

DEFAULT_PREVIOUS, DEFAULT_CURRENT = _dt.date(2024, 9, 30), _dt.date(2024, 12, 31)
METRIC_KEY = ["level_id", *[f"target_{i}" for i in range(len(TARGET_COLUMNS))], "interval_date"]


def charges_at(charge: DataFrame, day: _dt.date) -> DataFrame:
    """The charges as they stood at the end of ``day``: later ones not posted yet, later voids not made yet."""
    return (charge.filter(F.to_date("posted_at") <= F.lit(day))
            .withColumn("void_date", F.when(F.col("void_date") <= F.lit(day), F.col("void_date"))))


def metric_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Metric rows whose value differs, with both values; a row that one side lacks counts 0 there."""
    return (before.select(*METRIC_KEY, F.col("value").alias("previous_value"), F.lit(0).cast("long").alias("current_value"))
            .unionByName(after.select(*METRIC_KEY, F.lit(0).cast("long").alias("previous_value"), F.col("value").alias("current_value")))
            .groupBy(*METRIC_KEY).agg(F.sum("previous_value").alias("previous_value"), F.sum("current_value").alias("current_value"))
            .filter("previous_value <> current_value"))


def metric_restatement_run(t: Tables, path: str, previous: _dt.date = DEFAULT_PREVIOUS, current: _dt.date = DEFAULT_CURRENT) -> DataFrame:
    """Bring the metric stored at ``path`` to the ``current`` closing day and report what changed since ``previous``.

    A missing table is first stored as of ``previous``.  Only dates whose stored
    rows differ from the current ones are replaced, so a repeated run writes
    nothing.  ``restated`` marks figures that were part of the previous closing.
    """
    spark = t.spark
    fs, table = file_system(spark, path)
    if not fs.exists(table):
        store_metric(t.with_table("charge", charges_at(t.charge, previous)), path)
    dates = touched_dates(t.charge, previous, current)

    def metric_at(day: _dt.date) -> DataFrame:
        charges = charges_at(t.charge, day).join(dates, F.col("service_date") == F.col("interval_date"), "left_semi")
        return financial_encounter_summary(billable_charges(t.with_table("charge", charges), dedupe=False))

    with Stages(spark) as stages:
        now = stages.get("metric-now", lambda: metric_at(current))
        stored = read_metric_rows(spark, path).join(dates, "interval_date", "left_semi")
        outdated = stages.get("outdated-dates", lambda: metric_changes(stored, now).select("interval_date").distinct())
        replace_metric_dates(now.join(outdated, "interval_date", "left_semi"), outdated, path)
        changes = metric_changes(metric_at(previous), now).select(
            "*", (F.col("current_value") - F.col("previous_value")).alias("change"), (F.col("interval_date") <= F.lit(previous)).alias("restated"))
        return materialize_stage(changes, "metric-changes")


def run_metric_restatement_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_restatement_run(Tables(spark, tables_dir), scratch_path(spark, "closed-metric"))


def closed_metric_sql(day: _dt.date) -> str:
    """The metric as it stood at a closing day, in DuckDB's SQL."""
    known = (f"(SELECT * REPLACE (CASE WHEN void_date <= DATE '{day}' THEN void_date END AS void_date) FROM charge "
             f"WHERE posted_at::DATE <= DATE '{day}')")
    return FINANCIAL_ENCOUNTER_SUMMARY_SQL.replace("FROM charge c", f"FROM {known} c")


METRIC_RESTATEMENT_RUN_SQL = f"""
WITH p AS ({closed_metric_sql(DEFAULT_PREVIOUS)}), n AS ({closed_metric_sql(DEFAULT_CURRENT)}),
u AS (SELECT * REPLACE (0 AS metric), 0 AS now FROM p UNION ALL SELECT * REPLACE (0 AS metric, 0 AS value), value FROM n)
SELECT {", ".join(METRIC_KEY)}, sum(value)::BIGINT AS previous_value, sum(now)::BIGINT AS current_value,
       (sum(now) - sum(value))::BIGINT AS change, interval_date <= DATE '{DEFAULT_PREVIOUS}' AS restated
FROM u GROUP BY {", ".join(METRIC_KEY)} HAVING sum(value) <> sum(now)
"""

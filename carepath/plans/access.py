"""Appointment access: the "third next available" wait of providers.

``provider_access_wait`` is yesterday's established versus new-patient view of
the waits that the scheduler recorded in availability searches;
``access_wait_daily_history``, ``access_wait_quantiles`` and
``access_wait_trend`` are their time series, dashboard percentiles and weekly
changes.  ``third_next_available`` computes the wait itself from the slots that
were open at the end of each day.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.dates import month_start, on_day
from carepath.functions.text import text_contains, text_eq, text_in
from carepath.operators.versions import current_encounters, distinct_by_key
from carepath.sources.tables import Tables

ESTABLISHED_CONFIG = 4400201
NEW_PATIENT_CONFIG = 4400203
# Provider types whose access is reported.
MEDICAL_PROVIDER_TYPES = ["Physician", "Nurse Practitioner", "Physician Assistant"]
# Days for which the wait is computed from slots.
SLOT_DAYS_START, SLOT_DAYS_END = _dt.date(2024, 10, 1), _dt.date(2024, 12, 31)
# Visits that decide to whose panel a patient belongs.
PANEL_START, PANEL_END = _dt.date(2023, 7, 1), _dt.date(2024, 12, 31)
# Parts of one provider's day in which the earliest slot times are found.
SLOT_PARTS = 8
# Department-name fragments left out of the access report.
EXCLUDED_DEPARTMENT_FRAGMENTS = ["Behavioral", "MidWifery", "OB/GYN", "Lactation"]


class AccessWait(NamedTuple):
    """The joined report and its two side outputs."""
    report: DataFrame
    established: DataFrame
    new_patient: DataFrame


def medical_providers(t: Tables) -> DataFrame:
    """Physicians, nurse practitioners and physician assistants who take appointments."""
    return (t.provider
            .filter(text_in("provider_type", MEDICAL_PROVIDER_TYPES) & text_eq("referral_source", "Provider"))
            .select("provider_id", "provider_name", "provider_type"))


def _latest_search_per_wait(snapshots: DataFrame, config_id: int) -> DataFrame:
    return (snapshots.filter(F.col("config_id") == F.lit(config_id))
            .groupBy("provider_id", "department_id", "days_wait")
            .agg(F.max("search_time").alias("search_time")))


def provider_access_wait(t: Tables, as_of: _dt.date, service_area_id: int = 10,
                         established_config: int = ESTABLISHED_CONFIG,
                         new_config: int = NEW_PATIENT_CONFIG) -> AccessWait:
    """Yesterday's established and new-patient waits per medical provider and department.

    For each configuration the latest search per provider, department and
    wait is kept; the two are joined on provider and department, so several
    waits on one day multiply.  Departments whose names contain an excluded
    fragment are dropped.
    """
    providers = medical_providers(t)
    excluded: Column = F.lit(False)
    for fragment in EXCLUDED_DEPARTMENT_FRAGMENTS:
        excluded = excluded | F.coalesce(text_contains("department_name", fragment), F.lit(False))
    departments = (t.department.filter(F.col("service_area_id") == F.lit(service_area_id))
                   .select("department_id", "department_name", "specialty", excluded.alias("_excluded")))
    snapshots = (t.access_snapshot
                 .filter(on_day("search_time", as_of - _dt.timedelta(days=1))
                         & F.col("config_id").isin(established_config, new_config))
                 .join(providers.select("provider_id"), "provider_id", "left_semi")
                 .join(departments.select("department_id"), "department_id", "left_semi"))
    established = _latest_search_per_wait(snapshots, established_config)
    new_patient = _latest_search_per_wait(snapshots, new_config)
    est = established.select("provider_id", "department_id",
                             F.col("search_time").alias("established_search_time"),
                             F.col("days_wait").alias("established_days_wait"))
    new = new_patient.select("provider_id", "department_id",
                             F.col("search_time").alias("new_search_time"),
                             F.col("days_wait").alias("new_days_wait"))
    report = (est.join(new, ["provider_id", "department_id"], "inner")
              .join(departments.filter(~F.col("_excluded")), "department_id", "inner")
              .join(providers, "provider_id", "inner")
              .select("provider_id", "provider_name", "department_id", "department_name", "specialty",
                      "provider_type", "established_search_time", "established_days_wait",
                      "new_search_time", "new_days_wait"))
    return AccessWait(report, established, new_patient)


def _wait_at_latest_search() -> Column:
    """days_wait of the latest search; on a tie the smallest non-NULL wait."""
    order = F.struct(F.col("search_time"), F.col("days_wait").isNotNull(), -F.col("days_wait"))
    return F.max_by("days_wait", order)


def access_wait_daily_history(t: Tables) -> DataFrame:
    """Per provider, department, configuration and day: latest search, its wait, and the search count."""
    return (t.access_snapshot
            .groupBy("provider_id", "department_id", "config_id", F.to_date("search_time").alias("search_day"))
            .agg(F.max("search_time").alias("last_search_time"), _wait_at_latest_search().alias("days_wait"),
                 F.count("*").alias("searches")))


def access_wait_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile wait per department, configuration and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    percentiles come from one partial/final aggregation with no sort of the
    group's values; its rank error is at most ``n / accuracy``.
    """
    pct = F.percentile_approx("days_wait", [0.5, 0.9], accuracy)
    out = (t.access_snapshot.filter(F.col("days_wait").isNotNull())
           .groupBy("department_id", "config_id", month_start("search_time").alias("month"))
           .agg(F.count("*").alias("n"), pct.alias("_p")))
    return out.select("department_id", "config_id", "month", "n", F.col("_p")[0].cast("int").alias("p50"),
                      F.col("_p")[1].cast("int").alias("p90"))


def earliest_times(counts: Column, n: int = 3) -> Column:
    """The first ``n`` times of an array of (time, number of slots) structs, a time repeated for each of its slots."""
    repeated = F.flatten(F.transform(counts, lambda c: F.array_repeat(c["slot_time"], F.least(c["n"], F.lit(n)).cast("int"))))
    return F.slice(F.array_sort(repeated), 1, n)


def third_next_available(t: Tables, start: _dt.date = SLOT_DAYS_START, end: _dt.date = SLOT_DAYS_END) -> DataFrame:
    """The wait for the third-next open slot per provider, department, configuration and day.

    A slot is open at the end of each day from its release to the day before it
    is taken or takes place.  ``recorded_days_wait`` is what the scheduler
    recorded on that day.

    Plan notes.  A slot counts on every day it is open, so the rows per day are
    first counted by slot time, which combines before the shuffle.  What a group
    then keeps are its three earliest times only: times go to parts by their
    hash, each part keeps its three earliest, and those are ranked together.  No
    task ever holds all slots of a provider.
    """
    key = ["provider_id", "department_id", "config_id", "search_day"]
    first = F.greatest(F.to_date("opened_at"), F.lit(start))
    last = F.least(F.date_sub(F.to_date("slot_time"), 1), F.coalesce(F.date_sub(F.to_date("taken_at"), 1), F.lit(end)), F.lit(end))
    open_days = (distinct_by_key(t.schedule_slot, "slot_id").filter(first <= last)
                 .select(*key[:3], "slot_time", F.explode(F.sequence(first, last)).alias("search_day")))
    by_time = open_days.groupBy(*key, "slot_time").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("slot_time"), F.lit(SLOT_PARTS)).alias("part")
    nth = F.row_number().over(Window.partitionBy(*key, "part").orderBy("slot_time"))
    parts = by_time.select("*", part).withColumn("nth", nth).groupBy(*key, "part").agg(
        F.sum("n").alias("open_slots"),
        F.collect_list(F.when(F.col("nth") <= 3, F.struct("slot_time", "n"))).alias("earliest"))
    waits = parts.groupBy(*key).agg(F.sum("open_slots").alias("open_slots"), F.flatten(F.collect_list("earliest")).alias("earliest"))
    third = F.get(earliest_times(F.col("earliest")), F.lit(2))
    recorded = access_wait_daily_history(t).select(*key, F.col("days_wait").alias("recorded_days_wait"))
    return (waits.withColumn("third_slot_time", third).join(recorded, key, "left")
            .select(*key, "open_slots", "third_slot_time", F.date_diff(F.to_date("third_slot_time"), "search_day").alias("days_wait"),
                    "recorded_days_wait"))


def access_wait_trend(t: Tables) -> DataFrame:
    """Mean wait per department, configuration and week from Monday, with its change since the week before."""
    key = ["department_id", "config_id"]
    weekly = (access_wait_daily_history(t).filter(F.col("days_wait").isNotNull())
              .groupBy(*key, F.to_date(F.date_trunc("week", "search_day")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("provider_days"), F.avg("days_wait").alias("avg_days_wait")))
    # A look back by value, not by row: a week without searches leaves the next one without a comparison.
    previous = F.max("avg_days_wait").over(Window.partitionBy(*key).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7))
    return (weekly.withColumn("previous_avg_days_wait", previous)
            .withColumn("change", F.col("avg_days_wait") - F.col("previous_avg_days_wait")))


def provider_panels(t: Tables, start: _dt.date = PANEL_START, end: _dt.date = PANEL_END) -> DataFrame:
    """The medical provider whom each patient saw most from ``start`` to ``end``, and the size of that provider's panel.

    On a tie the provider seen last counts, then the smallest id.  Visits are
    counted per patient and provider first; the choice and the panel sizes are
    aggregates of those counts, so a provider with very many patients is never
    sorted in one task.
    """
    visits = (current_encounters(t.encounter, ["patient_id", "provider_id", "contact_date", "appt_status"])
              .filter(F.col("contact_date").between(F.lit(start), F.lit(end)) & F.col("patient_id").isNotNull()
                      & text_in("appt_status", ["Completed", "Arrived"]))
              .join(medical_providers(t).select("provider_id"), "provider_id", "left_semi"))
    seen = visits.groupBy("patient_id", "provider_id").agg(F.count(F.lit(1)).alias("n"), F.max("contact_date").alias("last_visit"))
    first_choice = F.struct(-F.col("n"), -F.unix_date("last_visit"), F.col("provider_id"))
    panels = (seen.groupBy("patient_id")
              .agg(F.min_by(F.struct("provider_id", "n", "last_visit"), first_choice).alias("own"), F.sum("n").alias("visits"))
              .select("patient_id", "own.provider_id", F.col("own.n").alias("provider_visits"), "visits", "own.last_visit"))
    sizes = panels.groupBy("provider_id").agg(F.count(F.lit(1)).alias("panel_size"))
    return (panels.join(sizes, "provider_id")
            .select("patient_id", "provider_id", "provider_visits", "visits", "last_visit", "panel_size"))


def latest_snapshot_run_date(t: Tables) -> _dt.date | None:
    """The run date whose "yesterday" is the newest snapshot day (default ``as_of`` of the runner)."""
    last = t.access_snapshot.agg(F.max(F.to_date("search_time"))).first()[0]
    return None if last is None else last + _dt.timedelta(days=1)


def run_provider_access_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return provider_access_wait(t, latest_snapshot_run_date(t)).report


def run_access_wait_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_wait_daily_history(Tables(spark, tables_dir))


def run_access_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_wait_quantiles(Tables(spark, tables_dir))


def run_third_next_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    return third_next_available(Tables(spark, tables_dir))


def run_provider_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_panels(Tables(spark, tables_dir))


def run_access_wait_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_wait_trend(Tables(spark, tables_dir))


# The report day of the SQL below; tests replace it to check other days.
LATEST_SNAPSHOT_DAY_SQL = "(SELECT max(search_time::DATE) FROM access_snapshot)"


PROVIDER_ACCESS_WAIT_SQL = """
WITH prov AS (
  SELECT provider_id, provider_name, provider_type FROM provider
  WHERE lower(rtrim(provider_type)) IN ('physician', 'nurse practitioner', 'physician assistant')
    AND lower(rtrim(referral_source)) = 'provider'
),
dep AS (SELECT * FROM department WHERE service_area_id = 10),
snap AS (
  SELECT s.* FROM access_snapshot s
  WHERE s.search_time::DATE = (SELECT max(search_time::DATE) FROM access_snapshot)
    AND s.provider_id IN (SELECT provider_id FROM prov)
    AND s.department_id IN (SELECT department_id FROM dep)
),
est AS (SELECT provider_id, department_id, days_wait, max(search_time) AS t FROM snap
        WHERE config_id = 4400201 GROUP BY ALL),
new AS (SELECT provider_id, department_id, days_wait, max(search_time) AS t FROM snap
        WHERE config_id = 4400203 GROUP BY ALL)
SELECT e.provider_id, p.provider_name, e.department_id, d.department_name, d.specialty, p.provider_type,
       e.t AS established_search_time, e.days_wait AS established_days_wait,
       n.t AS new_search_time, n.days_wait AS new_days_wait
FROM est e
JOIN new n ON n.provider_id = e.provider_id AND n.department_id = e.department_id
JOIN dep d ON d.department_id = e.department_id
JOIN prov p ON p.provider_id = e.provider_id
WHERE NOT (contains(lower(d.department_name), 'behavioral') OR contains(lower(d.department_name), 'midwifery')
           OR contains(lower(d.department_name), 'ob/gyn') OR contains(lower(d.department_name), 'lactation'))
"""

ACCESS_WAIT_DAILY_HISTORY_SQL = """
WITH g AS (
  SELECT provider_id, department_id, config_id, search_time::DATE AS search_day, search_time, days_wait,
         max(search_time) OVER (PARTITION BY provider_id, department_id, config_id, search_time::DATE) AS last_t,
         count(*) OVER (PARTITION BY provider_id, department_id, config_id, search_time::DATE) AS searches
  FROM access_snapshot
)
SELECT provider_id, department_id, config_id, search_day, last_t AS last_search_time,
       min(days_wait) FILTER (WHERE search_time = last_t) AS days_wait, max(searches) AS searches
FROM g GROUP BY provider_id, department_id, config_id, search_day, last_t
"""

THIRD_NEXT_AVAILABLE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM schedule_slot),
d AS (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS search_day),
o AS (
  SELECT provider_id, department_id, config_id, search_day, count(*) AS open_slots, list_sort(list(slot_time))[3] AS third_slot_time
  FROM s JOIN d ON opened_at::DATE <= search_day AND (taken_at IS NULL OR taken_at::DATE > search_day) AND slot_time::DATE > search_day
  GROUP BY ALL
)
SELECT o.*, (third_slot_time::DATE - search_day)::INTEGER AS days_wait, h.days_wait AS recorded_days_wait
FROM o LEFT JOIN ({ACCESS_WAIT_DAILY_HISTORY_SQL}) h USING (provider_id, department_id, config_id, search_day)
"""

PROVIDER_PANELS_SQL = """
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
c AS (
  SELECT patient_id, provider_id, count(*) AS provider_visits, max(contact_date) AS last_visit FROM e
  WHERE contact_date BETWEEN DATE '2023-07-01' AND DATE '2024-12-31' AND patient_id IS NOT NULL
    AND lower(rtrim(appt_status)) IN ('completed', 'arrived')
    AND provider_id IN (SELECT provider_id FROM provider WHERE lower(rtrim(referral_source)) = 'provider'
                        AND lower(rtrim(provider_type)) IN ('physician', 'nurse practitioner', 'physician assistant'))
  GROUP BY ALL
),
o AS (
  SELECT *, sum(provider_visits) OVER (PARTITION BY patient_id) AS visits FROM c
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY provider_visits DESC, last_visit DESC, provider_id) = 1
)
SELECT patient_id, provider_id, provider_visits, visits, last_visit, count(*) OVER (PARTITION BY provider_id) AS panel_size FROM o
"""

ACCESS_WAIT_TREND_SQL = f"""
WITH w AS (
  SELECT department_id, config_id, date_trunc('week', search_day)::DATE AS week_start, count(*) AS provider_days, avg(days_wait) AS avg_days_wait
  FROM ({ACCESS_WAIT_DAILY_HISTORY_SQL}) WHERE days_wait IS NOT NULL GROUP BY ALL
)
SELECT w.*, p.avg_days_wait AS previous_avg_days_wait, w.avg_days_wait - p.avg_days_wait AS change
FROM w LEFT JOIN w p ON p.department_id = w.department_id AND p.config_id = w.config_id AND p.week_start = w.week_start - 7
"""

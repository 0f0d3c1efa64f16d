"""Same-day and return visits of a registry population.

``registry_encounters`` is the population stage: the kept encounters of one
registry's patients in the last twelve complete months, with their charged
codes.  ``same_day_encounters`` marks the patient-days that hold more than one
of them; five result sets summarise those days.  ``return_visits`` and
``return_visit_chains`` follow each patient forward in time.

Plan notes.  Per-day work (position in the day, the day's list of visit
types) is one window partitioned by patient and day.  Return visits and chains
are computed on distinct patient-days, whose number per patient is bounded by
the calendar rather than by the number of rows, and the forward look-up is a
date-bucketed equi-join (``join_within_days``), never a self-join of all of a
patient's visits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.dates import format_mdy, trailing_months
from carepath.functions.text import norm, text_eq, text_in
from carepath.operators.intervals import join_within_days
from carepath.operators.versions import current_encounters, distinct_by_key
from carepath.session import output_root
from carepath.sources.sinks import export_results, materialize_stage
from carepath.sources.tables import Tables

DEFAULT_REGISTRY = "Behavioral Health"
# Run date of the scheduled report; its window is calendar year 2024.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)
# Appointment outcomes that are not kept visits.
NOT_KEPT_STATUSES = ["No Show", "Canceled"]
ERRONEOUS_VISIT = "Erroneous Encounter"

STAGE_COLUMNS = ["encounter_id", "patient_id", "mrn", "patient_name", "contact_date", "appt_time",
                 "date_order", "visit_type", "appt_status", "provider_name", "cpt_codes"]


def kept_visit(status: str = "appt_status", visit_type: str = "visit_type"):
    """A kept visit: a status is set, it is not a no-show or cancellation, and the visit is not erroneous."""
    return (F.col(status).isNotNull() & ~text_in(status, NOT_KEPT_STATUSES)
            & ~F.coalesce(text_eq(visit_type, ERRONEOUS_VISIT), F.lit(False)))


def in_registry(registries: str, registry: str):
    """The patient's registries list holds ``registry`` (case and trailing spaces ignored)."""
    wanted = registry.rstrip().lower()
    return F.coalesce(F.exists(F.col(registries), lambda r: norm(r) == F.lit(wanted)), F.lit(False))


def registry_visits(t: Tables, as_of: _dt.date = DEFAULT_AS_OF, registry: str = DEFAULT_REGISTRY) -> DataFrame:
    """Kept encounters of the registry's patients in the twelve complete months before ``as_of``, as stored."""
    start, end = trailing_months(as_of, 12)
    patients = (t.patient.filter(in_registry("registries", registry))
                .select("patient_id", "mrn", "patient_name"))
    # An appointment may have been moved into or out of the period, so every version of an
    # encounter that was ever dated in it takes part in the choice of the current one.
    in_period = F.col("contact_date").between(F.lit(start), F.lit(end))
    ever_in_period = t.encounter.filter(in_period).select("encounter_id")
    return (current_encounters(t.encounter.join(ever_in_period, "encounter_id", "left_semi"),
                               ["patient_id", "contact_date", "appt_time", "date_order", "visit_type",
                                "appt_status", "provider_id", "department_id"])
            .filter(in_period & kept_visit())
            .join(patients, "patient_id", "inner"))


def registry_encounters(t: Tables, as_of: _dt.date = DEFAULT_AS_OF,
                        registry: str = DEFAULT_REGISTRY) -> DataFrame:
    """The registry's visits, one row each, with patient, provider and ``cpt_codes``.

    These are the trimmed codes of the visit's charges (re-sends once, voids
    included), sorted, repeats kept, joined by ``, ``; NULL when it has none.
    """
    visits = registry_visits(t, as_of, registry)
    providers = t.provider.select("provider_id", "provider_name")
    codes = (distinct_by_key(t.charge.select("transaction_id", "encounter_id", "cpt_code"), "transaction_id")
             .filter(F.col("cpt_code").isNotNull())
             .join(visits.select("encounter_id"), "encounter_id", "left_semi")
             .groupBy("encounter_id")
             .agg(F.array_join(F.array_sort(F.collect_list(F.trim("cpt_code"))), ", ").alias("cpt_codes")))
    return (visits.join(providers, "provider_id", "left")
            .join(codes, "encounter_id", "left")
            .select(*STAGE_COLUMNS))


def multi_visit_days(population: DataFrame) -> DataFrame:
    """Patient-days with two or more population encounters: ``day_visits`` and ``day_visit_types``.

    A plain aggregate, combined map-side, so a patient with many visits never
    puts a whole partition's rows behind one window.  Rows without a patient
    belong to no patient-day.
    """
    return (population.filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id", "contact_date")
            .agg(F.count("*").alias("day_visits"),
                 F.array_join(F.array_sort(F.collect_list("visit_type")), ", ").alias("day_visit_types"))
            .filter(F.col("day_visits") >= 2))


def mark_same_day(population: DataFrame) -> DataFrame:
    """Rows on multi-visit patient-days, with ``day_visits``, ``visit_seq`` and ``day_visit_types``.

    Position in the day is ordered by appointment time, then ``date_order``,
    then encounter id, NULLs first.  The window sees only rows of multi-visit
    days, which the join has already partitioned by patient and day.
    """
    days = multi_visit_days(population)
    ordered = (Window.partitionBy("patient_id", "contact_date")
               .orderBy(F.col("appt_time").asc_nulls_first(), F.col("date_order").asc_nulls_first(),
                        F.col("encounter_id").asc_nulls_first()))
    return (population.join(days, ["patient_id", "contact_date"])
            .select(*population.columns, "day_visits",
                    F.row_number().over(ordered).cast("int").alias("visit_seq"), "day_visit_types"))


def same_day_encounters(population: DataFrame) -> DataFrame:
    """Encounters on a patient-day with two or more population encounters."""
    return mark_same_day(population).select(*STAGE_COLUMNS, "visit_seq", "day_visit_types")


def same_day_totals(population: DataFrame) -> DataFrame:
    """Distinct encounters and patients overall and on multi-visit days, in one aggregate."""
    days = multi_visit_days(population).select("patient_id", "contact_date", "day_visits")
    marked = population.join(days, ["patient_id", "contact_date"], "left")
    same = F.col("day_visits").isNotNull()
    return marked.agg(
        F.count_distinct("encounter_id").alias("total_encounters"),
        F.count_distinct("patient_id").alias("total_patients"),
        F.count_distinct(F.when(same, F.col("encounter_id"))).alias("same_day_encounters"),
        F.count_distinct(F.when(same, F.col("patient_id"))).alias("same_day_patients"))


def same_day_visit_types(same_day: DataFrame) -> DataFrame:
    """Same-day encounters per visit type, largest first, with a 1-based position."""
    counts = same_day.groupBy("visit_type").agg(F.count("*").alias("encounters"))
    w = Window.orderBy(F.col("encounters").desc(), F.col("visit_type").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "visit_type", "encounters")


def same_day_combinations(same_day: DataFrame, k: int = 25) -> DataFrame:
    """A grand-total row and the ``k`` most common day visit-type lists (encounters counted).

    One ``rollup`` computes both; the top-k is a distributed take-ordered.
    """
    rolled = (same_day.rollup("day_visit_types")
              .agg(F.count("*").alias("encounters"), (F.grouping("day_visit_types") == 1).alias("is_total")))
    top = rolled.orderBy(F.col("is_total").desc(), F.col("encounters").desc(),
                         F.col("day_visit_types").asc()).limit(k + 1)
    return top.select("is_total", F.when(~F.col("is_total"), F.col("day_visit_types")).alias("day_visit_types"),
                      "encounters")


def same_day_encounter_detail(same_day: DataFrame) -> DataFrame:
    """One listing row per same-day encounter; present it sorted by date, patient and position."""
    return same_day.select("patient_id", "mrn", "patient_name", "encounter_id", "appt_time", "contact_date",
                           format_mdy("contact_date").alias("date_text"), "visit_type", "appt_status",
                           "provider_name", "visit_seq")


def same_day_patient_days(same_day: DataFrame) -> DataFrame:
    """One row per multi-visit patient-day with its visit count, list and first encounter."""
    first = F.min_by(F.struct("encounter_id", "mrn", "patient_name"), F.col("visit_seq"))
    out = (same_day.groupBy("patient_id", "contact_date")
           .agg(F.count("*").alias("visits"), F.max("day_visit_types").alias("day_visit_types"),
                first.alias("_first")))
    return out.select("patient_id", "contact_date", F.col("_first.mrn").alias("mrn"),
                      F.col("_first.patient_name").alias("patient_name"), "visits", "day_visit_types",
                      F.col("_first.encounter_id").alias("first_encounter_id"))


def kept_visit_days(t: Tables, *columns: str) -> DataFrame:
    """Distinct (patient, day) and given columns of kept current encounters in any department and on any date."""
    current = current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status", "visit_type", *columns])
    return (current.filter(kept_visit() & F.col("patient_id").isNotNull())
            .select("patient_id", "contact_date", *columns).distinct())


def mark_returns(population: DataFrame, t: Tables, horizons: tuple[int, ...] = (1, 30, 60, 90)) -> DataFrame:
    """Population rows with ``return_h`` flags for each horizon and ``next_visit_date``.

    Only the first later visit day matters: ``return_h`` is 1 when it falls
    within ``h`` days.  It is found per distinct patient-day with a bucketed
    range join over the longest horizon.
    """
    longest = max(horizons)
    index_days = (population.filter(F.col("patient_id").isNotNull())
                  .select("patient_id", F.col("contact_date").alias("index_date")).distinct())
    later = kept_visit_days(t).withColumnRenamed("contact_date", "visit_date")
    nearest = (join_within_days(index_days, later, "patient_id", "index_date", "visit_date", 1, longest)
               .groupBy("patient_id", "index_date").agg(F.min("visit_date").alias("next_visit_date")))
    nearest = nearest.withColumnRenamed("patient_id", "_index_patient")
    rows = population.join(
        nearest, (F.col("patient_id") == F.col("_index_patient"))
        & (F.col("contact_date") == F.col("index_date")), "left")
    gap = F.datediff("next_visit_date", "contact_date")
    flags = [F.coalesce((gap <= F.lit(h)).cast("int"), F.lit(0)).alias(f"return_{h}") for h in horizons]
    return rows.select(*population.columns, *flags, "next_visit_date")


def return_visits(population: DataFrame, t: Tables, horizons: tuple[int, ...] = (1, 30, 60, 90)) -> DataFrame:
    """For each population encounter: a later kept visit within each horizon, and the next visit date."""
    return mark_returns(population, t, horizons).select(
        "encounter_id", "patient_id", "contact_date", *[f"return_{h}" for h in horizons], "next_visit_date")


def return_visit_rates(population: DataFrame, t: Tables,
                       horizons: tuple[int, ...] = (1, 30, 60, 90)) -> DataFrame:
    """Headline numbers of the return-visit study, per month of the index visit.

    One row per month and visit type, plus one row per month over all types
    (``all_types`` true, ``visit_type`` NULL): encounters, how many were
    followed by a kept visit within each horizon (``returned_h``), and that
    share rounded to four places (``rate_h``).  Both levels come from one
    aggregate over two grouping sets.
    """
    marked = mark_returns(population, t, horizons).select(
        F.trunc("contact_date", "month").alias("index_month"), "visit_type", *[f"return_{h}" for h in horizons])
    counts = (marked.groupingSets([["index_month", "visit_type"], ["index_month"]], "index_month", "visit_type")
              .agg(F.count("*").alias("encounters"),
                   *[F.sum(f"return_{h}").alias(f"returned_{h}") for h in horizons],
                   (F.grouping("visit_type") == 1).alias("all_types")))
    return counts.select(
        "index_month", "visit_type", "all_types", "encounters",
        *[F.col(f"returned_{h}").cast("long").alias(f"returned_{h}") for h in horizons],
        *[F.round(F.col(f"returned_{h}") / F.col("encounters"), 4).alias(f"rate_{h}") for h in horizons])


def service_crossover(t: Tables, as_of: _dt.date = DEFAULT_AS_OF, registry: str = DEFAULT_REGISTRY,
                      horizons: tuple[int, ...] = (1, 30, 60, 90)) -> DataFrame:
    """How many registry visits to one service were followed by a visit to another, within each horizon.

    A visit's service is its department's specialty; ``back_h`` includes visits
    of the same day.  Both sides are reduced to one row per patient, day and
    service before they meet, so busy patients do not multiply.
    """
    longest = max(horizons)
    services = t.department.filter(F.col("specialty").isNotNull()).select("department_id", "specialty")
    index = (registry_visits(t, as_of, registry).join(services, "department_id")
             .groupBy("patient_id", F.col("contact_date").alias("index_date"), F.col("specialty").alias("from_service"))
             .agg(F.count(F.lit(1)).alias("n")))
    other = (kept_visit_days(t, "department_id").join(services, "department_id")
             .select("patient_id", F.col("contact_date").alias("visit_date"), F.col("specialty").alias("to_service")).distinct())
    soonest = (join_within_days(index, other, "patient_id", "index_date", "visit_date", 0, longest)
               .filter("from_service <> to_service")
               .groupBy("patient_id", "index_date", "from_service", "to_service", "n")
               .agg(F.min(F.datediff("visit_date", "index_date")).alias("days")))
    followed = soonest.groupBy("from_service", "to_service").agg(
        *[F.sum(F.when(F.col("days") <= h, F.col("n")).otherwise(0)).alias(f"back_{h}") for h in horizons])
    visits = index.groupBy("from_service").agg(F.sum("n").alias("visits"))
    return (followed.join(visits, "from_service")
            .select("from_service", "to_service", "visits", *[f"back_{h}" for h in horizons],
                    (F.col(f"back_{longest}") / F.col("visits")).alias(f"share_{longest}")))


def return_visit_chains(population: DataFrame, gap_days: int = 30) -> DataFrame:
    """Runs of a patient's encounters where each follows the previous within ``gap_days``.

    Computed on distinct patient-days: same-day encounters never split a chain,
    and the per-patient window holds at most one row per calendar day.
    """
    days = (population.filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id", "contact_date")
            .agg(F.count("*").alias("n"), F.min("encounter_id").alias("first_id")))
    w = Window.partitionBy("patient_id").orderBy("contact_date")
    starts = days.select("*", F.when(F.datediff("contact_date", F.lag("contact_date").over(w)) <= gap_days, 0)
                         .otherwise(1).alias("_start"))
    numbered = starts.select("*", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
                             .alias("_chain"))
    return (numbered.groupBy("patient_id", "_chain")
            .agg(F.min("contact_date").alias("chain_start"), F.max("contact_date").alias("chain_end"),
                 F.sum("n").alias("visits"), F.min_by("first_id", "contact_date").alias("first_encounter_id"))
            .select("patient_id", "chain_start", "chain_end", F.col("visits").cast("long").alias("visits"),
                    "first_encounter_id"))


def same_day_report_run(t: Tables, as_of: _dt.date = DEFAULT_AS_OF, registry: str = DEFAULT_REGISTRY,
                        k: int = 25, out_dir: str | None = None) -> DataFrame:
    """Whole same-day job: the population stage once, five named result sets, their row counts.

    The population and the same-day stage are written once to the shared
    working folder; the outputs replace those of an earlier run.
    """
    population = materialize_stage(registry_encounters(t, as_of, registry), "registry_encounters")
    same_day = materialize_stage(same_day_encounters(population), "same_day_encounters")
    results = {
        "totals": same_day_totals(population),
        "visit_types": same_day_visit_types(same_day),
        "combinations": same_day_combinations(same_day, k),
        "detail": same_day_encounter_detail(same_day),
        "patient_days": same_day_patient_days(same_day),
    }
    root = out_dir or f"{output_root(t.spark)}/same_day_report_run/as_of={as_of.isoformat()}"
    return export_results(t.spark, results, root)


# ---------------------------------------------------------------------------
# Runners with the default registry and run date.

def _population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_encounters(Tables(spark, tables_dir))


def run_registry_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _population(spark, tables_dir)


def run_same_day_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_encounters(_population(spark, tables_dir))


def run_same_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_totals(_population(spark, tables_dir))


def run_same_day_visit_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_visit_types(same_day_encounters(_population(spark, tables_dir)))


def run_same_day_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_combinations(same_day_encounters(_population(spark, tables_dir)))


def run_same_day_encounter_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_encounter_detail(same_day_encounters(_population(spark, tables_dir)))


def run_same_day_patient_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_patient_days(same_day_encounters(_population(spark, tables_dir)))


def run_return_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return return_visits(registry_encounters(t), t)


def run_return_visit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return return_visit_rates(registry_encounters(t), t)


def run_service_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_crossover(Tables(spark, tables_dir))


def run_return_visit_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_visit_chains(_population(spark, tables_dir))


def run_same_day_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_day_report_run(Tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), run date 2025-01-01: window 2024-01-01..2024-12-31.

REGISTRY_ENCOUNTERS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM encounter
  ) WHERE rn = 1
),
reg AS (
  SELECT patient_id, mrn, patient_name FROM patient
  WHERE len(list_filter(registries, lambda r: lower(rtrim(r)) = 'behavioral health')) > 0
),
pop AS (
  SELECT c.encounter_id, c.patient_id, reg.mrn, reg.patient_name, c.contact_date, c.appt_time,
         c.date_order, c.visit_type, c.appt_status, c.provider_id
  FROM cur c JOIN reg ON reg.patient_id = c.patient_id
  WHERE c.contact_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND c.appt_status IS NOT NULL
    AND lower(rtrim(c.appt_status)) NOT IN ('no show', 'canceled')
    AND coalesce(lower(rtrim(c.visit_type)), '') <> 'erroneous encounter'
),
codes AS (
  SELECT encounter_id, string_agg(trim(cpt_code), ', ' ORDER BY trim(cpt_code)) AS cpt_codes
  FROM (SELECT DISTINCT transaction_id, encounter_id, cpt_code FROM charge)
  WHERE cpt_code IS NOT NULL
  GROUP BY encounter_id
)
SELECT pop.encounter_id, pop.patient_id, pop.mrn, pop.patient_name, pop.contact_date, pop.appt_time,
       pop.date_order, pop.visit_type, pop.appt_status, pr.provider_name, codes.cpt_codes
FROM pop
LEFT JOIN provider pr ON pr.provider_id = pop.provider_id
LEFT JOIN codes ON codes.encounter_id = pop.encounter_id
"""

_SAME_DAY_CTE = f"""
WITH pop AS ({REGISTRY_ENCOUNTERS_SQL}),
marked AS (
  SELECT *,
    CASE WHEN patient_id IS NULL THEN 0
         ELSE count(*) OVER (PARTITION BY patient_id, contact_date) END AS day_visits,
    row_number() OVER (PARTITION BY patient_id, contact_date
                       ORDER BY appt_time ASC NULLS FIRST, date_order ASC NULLS FIRST,
                                encounter_id ASC NULLS FIRST)::INTEGER AS visit_seq,
    string_agg(visit_type, ', ' ORDER BY visit_type) OVER (PARTITION BY patient_id, contact_date)
      AS day_visit_types
  FROM pop
),
sd AS (SELECT * EXCLUDE (day_visits) FROM marked WHERE day_visits >= 2)
"""

SAME_DAY_ENCOUNTERS_SQL = _SAME_DAY_CTE + "SELECT * FROM sd"

SAME_DAY_TOTALS_SQL = _SAME_DAY_CTE + """
SELECT count(DISTINCT encounter_id) AS total_encounters, count(DISTINCT patient_id) AS total_patients,
       count(DISTINCT CASE WHEN day_visits >= 2 THEN encounter_id END) AS same_day_encounters,
       count(DISTINCT CASE WHEN day_visits >= 2 THEN patient_id END) AS same_day_patients
FROM marked
"""

SAME_DAY_VISIT_TYPES_SQL = _SAME_DAY_CTE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, visit_type ASC)::INTEGER AS position, visit_type,
       count(*) AS encounters
FROM sd GROUP BY visit_type
"""

SAME_DAY_COMBINATIONS_SQL = _SAME_DAY_CTE + """
SELECT true AS is_total, NULL::VARCHAR AS day_visit_types, count(*) AS encounters FROM sd
UNION ALL
SELECT * FROM (
  SELECT false, day_visit_types, count(*) AS n FROM sd GROUP BY day_visit_types
  ORDER BY n DESC, day_visit_types ASC LIMIT 25
)
"""

SAME_DAY_ENCOUNTER_DETAIL_SQL = _SAME_DAY_CTE + """
SELECT patient_id, mrn, patient_name, encounter_id, appt_time, contact_date,
       strftime(contact_date, '%m/%d/%Y') AS date_text, visit_type, appt_status, provider_name, visit_seq
FROM sd
"""

SAME_DAY_PATIENT_DAYS_SQL = _SAME_DAY_CTE + """
SELECT s.patient_id, s.contact_date, f.mrn, f.patient_name, s.visits, s.day_visit_types,
       f.encounter_id AS first_encounter_id
FROM (SELECT patient_id, contact_date, count(*) AS visits, max(day_visit_types) AS day_visit_types
      FROM sd GROUP BY patient_id, contact_date) s
JOIN sd f ON f.patient_id = s.patient_id AND f.contact_date = s.contact_date AND f.visit_seq = 1
"""

RETURN_VISITS_SQL = f"""
WITH pop AS ({REGISTRY_ENCOUNTERS_SQL}),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM encounter
  ) WHERE rn = 1
),
cand AS (
  SELECT DISTINCT patient_id, contact_date FROM cur
  WHERE patient_id IS NOT NULL AND appt_status IS NOT NULL
    AND lower(rtrim(appt_status)) NOT IN ('no show', 'canceled')
    AND coalesce(lower(rtrim(visit_type)), '') <> 'erroneous encounter'
),
nxt AS (
  SELECT p.encounter_id,
         (SELECT min(c.contact_date) FROM cand c
          WHERE c.patient_id = p.patient_id
            AND c.contact_date BETWEEN p.contact_date + 1 AND p.contact_date + 90) AS next_visit_date
  FROM pop p
)
SELECT p.encounter_id, p.patient_id, p.contact_date,
       coalesce((n.next_visit_date - p.contact_date <= 1)::INTEGER, 0) AS return_1,
       coalesce((n.next_visit_date - p.contact_date <= 30)::INTEGER, 0) AS return_30,
       coalesce((n.next_visit_date - p.contact_date <= 60)::INTEGER, 0) AS return_60,
       coalesce((n.next_visit_date - p.contact_date <= 90)::INTEGER, 0) AS return_90,
       n.next_visit_date
FROM pop p JOIN nxt n ON n.encounter_id = p.encounter_id
"""

RETURN_VISIT_RATES_SQL = f"""
WITH r AS ({RETURN_VISITS_SQL}),
pop AS ({REGISTRY_ENCOUNTERS_SQL}),
m AS (SELECT date_trunc('month', r.contact_date)::DATE AS index_month, pop.visit_type, r.*
      FROM r JOIN pop ON pop.encounter_id = r.encounter_id)
SELECT index_month, visit_type, grouping(visit_type) = 1 AS all_types, count(*) AS encounters,
       sum(return_1)::BIGINT AS returned_1, sum(return_30)::BIGINT AS returned_30,
       sum(return_60)::BIGINT AS returned_60, sum(return_90)::BIGINT AS returned_90,
       round(sum(return_1) / count(*), 4) AS rate_1, round(sum(return_30) / count(*), 4) AS rate_30,
       round(sum(return_60) / count(*), 4) AS rate_60, round(sum(return_90) / count(*), 4) AS rate_90
FROM m GROUP BY GROUPING SETS ((index_month, visit_type), (index_month))
"""

SERVICE_CROSSOVER_SQL = f"""
WITH v AS (
  SELECT e.encounter_id, patient_id, contact_date, specialty AS service,
         appt_status IS NOT NULL AND lower(rtrim(appt_status)) NOT IN ('no show', 'canceled')
         AND coalesce(lower(rtrim(visit_type)), '') <> 'erroneous encounter' AS kept
  FROM (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1) e
  JOIN department USING (department_id) WHERE specialty IS NOT NULL
),
i AS (SELECT * FROM v WHERE encounter_id IN (SELECT encounter_id FROM ({REGISTRY_ENCOUNTERS_SQL}))),
b AS (SELECT i.encounter_id, i.service AS from_service, o.service AS to_service, min(o.contact_date - i.contact_date) AS days
      FROM i JOIN v o ON o.patient_id = i.patient_id AND o.kept AND o.service <> i.service
       AND o.contact_date BETWEEN i.contact_date AND i.contact_date + 90 GROUP BY ALL),
n AS (SELECT service AS from_service, count(*) AS visits FROM i GROUP BY ALL)
SELECT from_service, to_service, visits,
       count(*) FILTER (WHERE days <= 1) AS back_1, count(*) FILTER (WHERE days <= 30) AS back_30,
       count(*) FILTER (WHERE days <= 60) AS back_60, count(*) AS back_90, count(*) / visits AS share_90
FROM b JOIN n USING (from_service) GROUP BY from_service, to_service, visits
"""

RETURN_VISIT_CHAINS_SQL = f"""
WITH pop AS ({REGISTRY_ENCOUNTERS_SQL}),
o AS (
  SELECT patient_id, encounter_id, contact_date,
         contact_date - lag(contact_date) OVER (PARTITION BY patient_id ORDER BY contact_date, encounter_id)
           AS gap
  FROM pop WHERE patient_id IS NOT NULL
),
c AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id ORDER BY contact_date, encounter_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM o
)
SELECT patient_id, min(contact_date) AS chain_start, max(contact_date) AS chain_end, count(*) AS visits,
       arg_min(encounter_id, (contact_date, encounter_id)) AS first_encounter_id
FROM c GROUP BY patient_id, chain
"""

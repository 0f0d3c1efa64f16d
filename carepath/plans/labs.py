"""Lab reports: the family-planning lab summary, standing-order families and turnaround percentiles.

Plan notes.  The summary is one aggregate over the categorised orders plus a
per-encounter aggregate (earliest specimen date over all of the encounter's
orders) joined on the encounter.  A standing order's family is found by
emitting each row once under its own order id and once under its parent's,
then aggregating; there is no self-join, so an order with very many children
is reduced by the map-side partial aggregate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.dates import month_start
from carepath.functions.text import classify_text, flag_is_yes, norm, text_eq, text_in
from carepath.operators.versions import current_encounters, distinct_by_key
from carepath.sources.sinks import publish_view
from carepath.sources.tables import Tables

# Result kinds that get their own column in the lab summary, in output order.
KEY_TESTS = ["pap", "chlamydia", "gc", "hpv", "vdrl", "hiv", "pregnancy"]
ROLLUP_VIEW = "lab_results_rollup"
# Appointment outcomes that mean the patient was seen.
SEEN_STATUSES = ["Completed", "Arrived"]
DEFAULT_WORKLIST_DAY = _dt.date(2024, 12, 15)
# What a result's text says, first match wins: "not detected" must not count as "detected".
FINDING_RULES = [
    ("negative", "any", ["not detected", "negative", "non-reactive", "nonreactive"]),
    ("positive", "any", ["detected", "positive", "reactive"]),
]


def lab_results_rollup(t: Tables, view_name: str | None = ROLLUP_VIEW) -> DataFrame:
    """Per patient, encounter, category, test and status: latest order, earliest specimen, key results.

    Only orders past status 2 whose procedure has a lab category count.  The
    result is also registered as the temporary view ``view_name``.
    """
    labs = t.lab_result
    categories = (t.procedure_code.filter(F.col("lab_category").isNotNull())
                  .select("procedure_id", F.col("lab_category").alias("category")))
    rows = (labs.filter(F.col("lab_status_code") > F.lit(2)).join(categories, "procedure_id", "inner")
            .withColumn("_result", F.upper(F.trim("result"))).withColumn("_kind", norm("result_kind")))
    key_results = [F.max(F.when(F.col("_kind") == F.lit(kind), F.col("_result"))).alias(kind) for kind in KEY_TESTS]
    grouped = (rows.groupBy("patient_id", "encounter_id", "category", "description", "lab_status")
               .agg(F.max("order_id").alias("order_id"), F.max("result_time").alias("result_time"),
                    F.max(flag_is_yes("is_abnormal").cast("int")).alias("abnormal"), *key_results))
    specimens = (labs.filter(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
                 .agg(F.min("specimen_taken_date").alias("specimen_date")))
    out = (grouped.join(specimens, "encounter_id", "left")
           .select("patient_id", "encounter_id", "category", "description", "lab_status", "order_id",
                   "specimen_date", "result_time", "abnormal", *KEY_TESTS))
    return publish_view(out, view_name) if view_name else out


def lab_flag_conflicts(t: Tables, rules: Sequence[tuple] = FINDING_RULES) -> DataFrame:
    """Results whose text says ``positive`` but whose flag says normal, or ``negative`` and abnormal.

    ``rules`` are those of ``classify_text`` and may be replaced, as when a new
    test words its results differently.  Pregnancy tests are left out: a positive
    one is not abnormal.
    """
    tests = t.lab_result.filter(F.coalesce(norm("result_kind") != F.lit("pregnancy"), F.lit(True)))
    found = tests.withColumn("finding", classify_text("result", rules))
    conflict = ((F.col("finding") == "positive") & text_eq("is_abnormal", "N")) | ((F.col("finding") == "negative") & text_eq("is_abnormal", "Y"))
    return distinct_by_key(found.filter(conflict).select(
        "order_id", "patient_id", "encounter_id", "result_kind", "result", "finding", "is_abnormal"), "order_id")


def lab_abnormal_rates(t: Tables) -> DataFrame:
    """Results, abnormal results and their share per key test and month of the lab summary.

    The summary has a column for each test; these become rows, so that a summary
    row with two tests counts for both.
    """
    rows = (lab_results_rollup(t, view_name=None)
            .select(month_start("result_time").alias("month"), (F.col("abnormal") == 1).alias("is_abnormal"), *KEY_TESTS)
            .unpivot(["month", "is_abnormal"], KEY_TESTS, "test", "result").filter(F.col("result").isNotNull()))
    rates = rows.groupBy("test", "month").agg(F.count(F.lit(1)).alias("results"), F.count_if("is_abnormal").alias("abnormal"))
    return rates.withColumn("abnormal_rate", F.col("abnormal") / F.col("results"))


def abnormal_result_followup(t: Tables, as_of: _dt.date = DEFAULT_WORKLIST_DAY) -> DataFrame:
    """Abnormal results up to ``as_of`` whose patient has not been seen on a later day, with the next appointment.

    Only a patient's last visit up to ``as_of`` and first appointment after it
    matter, so visits become one row per patient before they meet the results.
    """
    results = distinct_by_key(t.lab_result.filter(flag_is_yes("is_abnormal") & (F.to_date("result_time") <= F.lit(as_of))).select(
        "order_id", "patient_id", "description", "result", F.to_date("result_time").alias("result_date")), "order_id")
    past = F.col("contact_date") <= F.lit(as_of)
    visits = (current_encounters(t.encounter, ["patient_id", "contact_date", "appt_status"]).groupBy("patient_id")
              .agg(F.max(F.when(past & text_in("appt_status", SEEN_STATUSES), F.col("contact_date"))).alias("last_seen"),
                   F.min(F.when(~past & text_eq("appt_status", "Scheduled"), F.col("contact_date"))).alias("next_appointment")))
    still_open = F.col("last_seen").isNull() | (F.col("last_seen") <= F.col("result_date"))
    return (results.join(visits, "patient_id", "left").filter(still_open)
            .join(t.patient.select("patient_id", "patient_name", "mrn"), "patient_id", "left")
            .select("order_id", "patient_id", "patient_name", "mrn", "description", "result", "result_date",
                    F.datediff(F.lit(as_of), "result_date").alias("days_open"), "next_appointment"))


def standing_order_results(t: Tables) -> DataFrame:
    """For each order: the rows of its family (itself and orders released from it), results, latest result."""
    labs = distinct_by_key(t.lab_result.select("order_id", "parent_order_id", "result", "result_time"), "order_id")
    as_self = labs.select(F.col("order_id").alias("family"), "result", "result_time")
    as_child = (labs.filter(F.col("parent_order_id").isNotNull() & (F.col("parent_order_id") != F.col("order_id")))
                .select(F.col("parent_order_id").alias("family"), "result", "result_time"))
    orders = labs.select(F.col("order_id").alias("family")).filter(F.col("family").isNotNull())
    members = as_self.unionByName(as_child).join(orders, "family", "left_semi")
    return (members.groupBy(F.col("family").alias("order_id"))
            .agg(F.count("*").alias("family_rows"), F.count("result").alias("results"),
                 F.max("result_time").alias("latest_result_time")))


def lab_turnaround_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile hours from specimen day to result, per result kind and month."""
    waited = F.col("result_time").cast("timestamp_ntz") - F.col("specimen_taken_date").cast("timestamp_ntz")
    hours = waited.cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    rows = (distinct_by_key(t.lab_result.select("order_id", "specimen_taken_date", "result_time", "result_kind"), "order_id")
            .filter(F.col("specimen_taken_date").isNotNull() & F.col("result_time").isNotNull()
                    & F.col("result_kind").isNotNull())
            .select("result_kind", month_start("specimen_taken_date").alias("month"), hours.alias("hours")))
    out = rows.groupBy("result_kind", "month").agg(F.count("*").alias("n"),
                                                   F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_p"))
    return out.select("result_kind", "month", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def run_abnormal_result_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abnormal_result_followup(Tables(spark, tables_dir))


def run_lab_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab_flag_conflicts(Tables(spark, tables_dir))


def run_lab_abnormal_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab_abnormal_rates(Tables(spark, tables_dir))


def run_lab_results_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab_results_rollup(Tables(spark, tables_dir))


def run_standing_order_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standing_order_results(Tables(spark, tables_dir))


def run_lab_turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab_turnaround_quantiles(Tables(spark, tables_dir))


LAB_RESULTS_ROLLUP_SQL = f"""
WITH r AS (
  SELECT l.*, p.lab_category AS category, upper(trim(l.result)) AS res, lower(rtrim(l.result_kind)) AS kind
  FROM lab_result l JOIN procedure_code p ON p.procedure_id = l.procedure_id
  WHERE l.lab_status_code > 2 AND p.lab_category IS NOT NULL
),
s AS (SELECT encounter_id, min(specimen_taken_date) AS specimen_date FROM lab_result
      WHERE encounter_id IS NOT NULL GROUP BY encounter_id)
SELECT r.patient_id, r.encounter_id, r.category, r.description, r.lab_status, max(r.order_id) AS order_id,
       any_value(s.specimen_date) AS specimen_date, max(r.result_time) AS result_time,
       max(CASE WHEN lower(rtrim(r.is_abnormal)) = 'y' THEN 1 ELSE 0 END) AS abnormal,
       {", ".join(f"max(res) FILTER (WHERE kind = '{k}') AS {k}" for k in KEY_TESTS)}
FROM r LEFT JOIN s ON s.encounter_id = r.encounter_id
GROUP BY r.patient_id, r.encounter_id, r.category, r.description, r.lab_status
"""

STANDING_ORDER_RESULTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lab_result)
SELECT o.order_id, count(*) AS family_rows, count(r.result) AS results, max(r.result_time) AS latest_result_time
FROM (SELECT DISTINCT order_id FROM l WHERE order_id IS NOT NULL) o
JOIN l r ON r.order_id = o.order_id OR r.parent_order_id = o.order_id
GROUP BY o.order_id
"""

ABNORMAL_RESULT_FOLLOWUP_SQL = """
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
r AS (SELECT DISTINCT order_id, patient_id, description, result, result_time::DATE AS day FROM lab_result
      WHERE lower(rtrim(is_abnormal)) = 'y' AND result_time::DATE <= DATE '2024-12-15')
SELECT r.order_id, r.patient_id, p.patient_name, p.mrn, r.description, r.result, r.day AS result_date,
       DATE '2024-12-15' - r.day AS days_open,
       (SELECT min(contact_date) FROM e WHERE e.patient_id = r.patient_id AND contact_date > DATE '2024-12-15'
          AND lower(rtrim(appt_status)) = 'scheduled') AS next_appointment
FROM r LEFT JOIN patient p ON p.patient_id = r.patient_id
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.patient_id = r.patient_id AND contact_date > r.day
                    AND contact_date <= DATE '2024-12-15' AND lower(rtrim(appt_status)) IN ('completed', 'arrived'))
"""

LAB_FLAG_CONFLICTS_SQL = """
WITH f AS (
  SELECT DISTINCT order_id, patient_id, encounter_id, result_kind, result,
         CASE WHEN regexp_matches(lower(result), 'not detected|negative|non-?reactive') THEN 'negative'
              WHEN regexp_matches(lower(result), 'detected|positive|reactive') THEN 'positive' END AS finding, is_abnormal
  FROM lab_result WHERE coalesce(result_kind, '') <> 'pregnancy'
)
SELECT * FROM f WHERE (finding = 'positive' AND is_abnormal = 'N') OR (finding = 'negative' AND is_abnormal = 'Y')
"""

LAB_ABNORMAL_RATES_SQL = " UNION ALL ".join(f"""
SELECT '{test}' AS test, date_trunc('month', result_time)::DATE AS month, count({test}) AS results,
       count(*) FILTER (WHERE abnormal = 1) AS abnormal, count(*) FILTER (WHERE abnormal = 1) / count({test}) AS abnormal_rate
FROM ({LAB_RESULTS_ROLLUP_SQL}) WHERE {test} IS NOT NULL GROUP BY ALL
""" for test in KEY_TESTS)

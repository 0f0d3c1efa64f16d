"""Charge audits and diagnosis reports.

``flag_duplicate_charges`` and ``late_posted_charges`` are billing audits;
``charge_amount_quantiles`` supports fee review; ``encounter_diagnoses`` and
``diagnosis_top_codes`` read the diagnosis codes carried on each charge.

Plan notes.  Every report first drops exact re-sends (one row per
``transaction_id``).  Duplicate counts are an aggregate joined back on the
group key rather than a window, so a group holding a large share of the
charges is counted with a map-side partial aggregate instead of being sorted
in one task; adaptive execution splits the hot join partition.  The top-k
ranking runs per department over one row per distinct code, whose size is
bounded by the code list, not by the charges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.text import clean_code, text_contains, text_eq
from carepath.operators.versions import current_encounters, distinct_by_key
from carepath.sources.tables import Tables

DEFAULT_LAG_DAYS = 30
DEFAULT_TOP_K = 10
# Defaults of the diagnosis listing: providers whose name contains the text, charges since the date.
DEFAULT_PROVIDER_TEXT = "an"
DEFAULT_SINCE = _dt.date(2024, 7, 1)


def unique_charges(t: Tables, *columns: str) -> DataFrame:
    """Transaction id and the given columns (default: all) of the charge table, exact re-sends counted once."""
    return distinct_by_key(t.charge.select("transaction_id", *columns) if columns else t.charge, "transaction_id")


def flag_duplicate_charges(t: Tables) -> DataFrame:
    """Each charge with the number of charges sharing its account, batch and amount (NULL amounts equal)."""
    charges = unique_charges(t, "account_id", "batch_number", "amount")
    groups = (charges.groupBy("account_id", "batch_number", "amount").agg(F.count("*").alias("dup_count"))
              .select(F.col("account_id").alias("_a"), F.col("batch_number").alias("_b"),
                      F.col("amount").alias("_m"), "dup_count"))
    cond = ((F.col("account_id").eqNullSafe(F.col("_a"))) & (F.col("batch_number").eqNullSafe(F.col("_b")))
            & (F.col("amount").eqNullSafe(F.col("_m"))))
    return (charges.join(groups, cond, "inner")
            .select("transaction_id", "account_id", "batch_number", "amount", "dup_count",
                    F.when(F.col("dup_count") > 1, F.lit(1)).otherwise(F.lit(2)).alias("duplicate_flag")))


def late_posted_charges(t: Tables, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Charges posted more than ``lag_days`` after service, per department and posting month."""
    lag = F.datediff("post_date", "service_date")
    late = unique_charges(t, "department_id", "post_date", "service_date", "amount").select("department_id", "post_date", "amount", lag.alias("_lag")) \
        .filter(F.col("_lag") > F.lit(lag_days))
    return (late.groupBy("department_id", F.trunc("post_date", "month").alias("post_month"))
            .agg(F.count("*").alias("late_charges"), F.sum("amount").cast("decimal(38,2)").alias("late_amount"),
                 F.max("_lag").alias("max_lag_days")))


def charge_amount_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile amount of non-void charges per trimmed, upper-case code.

    ``percentile_approx`` merges per-partition sketches, with rank error at
    most ``n / accuracy``; ``n`` is exact.
    """
    charges = (unique_charges(t, "void_date", "amount", "cpt_code")
               .filter(F.col("void_date").isNull() & F.col("amount").isNotNull() & F.col("cpt_code").isNotNull())
               .select(clean_code("cpt_code").alias("cpt_code"), F.col("amount").cast("double").alias("amount")))
    out = charges.groupBy("cpt_code").agg(F.count("*").alias("n"),
                                          F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_p"))
    return out.select("cpt_code", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def _diagnosis_entries(charges: DataFrame) -> DataFrame:
    """One row per charge and trimmed, non-empty diagnosis code (column ``icd_code``)."""
    exploded = charges.withColumn("icd_code", F.explode(F.transform("diagnosis_codes", lambda c: F.trim(c))))
    return exploded.filter(F.col("icd_code").isNotNull() & (F.col("icd_code") != F.lit(""))).drop("diagnosis_codes")


def encounter_diagnoses(t: Tables, provider_text: str = DEFAULT_PROVIDER_TEXT,
                        since: _dt.date = DEFAULT_SINCE) -> DataFrame:
    """One charge row per encounter and diagnosis code for providers whose name contains ``provider_text``.

    The row is the code's charge with the smallest ``transaction_id`` in the
    encounter; patient, procedure, department and provider columns are
    looked up with left joins.
    """
    providers = (t.provider.filter(F.coalesce(text_contains("provider_name", provider_text), F.lit(False)))
                 .select(F.col("provider_id").alias("serv_provider_id"), "provider_name"))
    charges = (unique_charges(t, "encounter_id", "patient_id", "procedure_id", "department_id",
                              "serv_provider_id", "service_date", "diagnosis_codes")
               .filter(F.col("service_date") >= F.lit(since))
               .join(providers.select("serv_provider_id"), "serv_provider_id", "left_semi"))
    first = (_diagnosis_entries(charges).groupBy("encounter_id", "icd_code")
             .agg(F.min_by(F.struct("transaction_id", "service_date", "patient_id", "procedure_id", "department_id",
                                    "serv_provider_id"), "transaction_id").alias("_c"))
             .select("encounter_id", "icd_code", "_c.*"))
    return (first.join(t.patient.select("patient_id", "patient_name", "mrn", "birth_date"), "patient_id", "left")
            .join(t.procedure_code.select("procedure_id", "cpt_code", "description"), "procedure_id", "left")
            .join(t.department.select("department_id", "department_name", "location_name"), "department_id", "left")
            .join(providers, "serv_provider_id", "left")
            .select("encounter_id", "icd_code", "transaction_id", "service_date", "patient_id", "patient_name", "mrn",
                    "birth_date", "cpt_code", "description", "department_name", "location_name", "provider_name"))


def diagnosis_top_codes(t: Tables, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` diagnosis codes with most distinct encounters per department (ties by code)."""
    charges = (unique_charges(t, "void_date", "encounter_id", "department_id", "diagnosis_codes")
               .filter(F.col("void_date").isNull() & F.col("encounter_id").isNotNull())
               .select("department_id", "encounter_id", "diagnosis_codes"))
    entries = _diagnosis_entries(charges).withColumn("icd_code", F.upper("icd_code"))
    counts = (entries.select("department_id", "icd_code", "encounter_id").distinct()
              .groupBy("department_id", "icd_code").agg(F.count("*").alias("encounters")))
    rank = F.row_number().over(Window.partitionBy("department_id")
                               .orderBy(F.col("encounters").desc(), F.col("icd_code")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= F.lit(k))
            .select("department_id", F.col("rank").cast("int").alias("rank"), "icd_code", "encounters"))


def unbilled_visits(t: Tables) -> DataFrame:
    """Completed appointments without a valid charge, with the number of their voided ones.

    Charges are reduced to one row per encounter before each join, so an
    encounter with very many charges weighs no more than others.
    """
    visits = (current_encounters(t.encounter, ["patient_id", "department_id", "provider_id", "contact_date", "visit_type", "appt_status", "appt_time"])
              .filter(text_eq("appt_status", "Completed") & F.col("appt_time").isNotNull()))
    charged = t.charge.filter(F.col("encounter_id").isNotNull())
    billed = charged.filter(F.col("void_date").isNull()).select("encounter_id").distinct()
    voided = (charged.filter(F.col("void_date").isNotNull()).select("encounter_id", "transaction_id").distinct()
              .groupBy("encounter_id").agg(F.count(F.lit(1)).alias("voided_charges")))
    return (visits.join(billed, "encounter_id", "left_anti").join(voided, "encounter_id", "left")
            .select("encounter_id", "patient_id", "department_id", "provider_id", "contact_date", "visit_type",
                    F.coalesce("voided_charges", F.lit(0)).alias("voided_charges")))


def run_unbilled_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unbilled_visits(Tables(spark, tables_dir))


def run_flag_duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_duplicate_charges(Tables(spark, tables_dir))


def run_late_posted_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_posted_charges(Tables(spark, tables_dir))


def run_charge_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_amount_quantiles(Tables(spark, tables_dir))


def run_encounter_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_diagnoses(Tables(spark, tables_dir))


def run_diagnosis_top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis_top_codes(Tables(spark, tables_dir))


FLAG_DUPLICATE_CHARGES_SQL = """
WITH c AS (SELECT DISTINCT transaction_id, account_id, batch_number, amount FROM charge)
SELECT transaction_id, account_id, batch_number, amount, dup_count,
       CASE WHEN dup_count > 1 THEN 1 ELSE 2 END AS duplicate_flag
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, batch_number, amount) AS dup_count FROM c)
"""

LATE_POSTED_CHARGES_SQL = """
WITH c AS (SELECT DISTINCT transaction_id, department_id, post_date, service_date, amount FROM charge),
l AS (SELECT *, datediff('day', service_date, post_date) AS lag FROM c)
SELECT department_id, date_trunc('month', post_date)::DATE AS post_month, count(*) AS late_charges,
       sum(amount) AS late_amount, max(lag) AS max_lag_days
FROM l WHERE lag > 30 GROUP BY ALL
"""

ENCOUNTER_DIAGNOSES_SQL = """
WITH prov AS (SELECT provider_id, provider_name FROM provider WHERE contains(lower(provider_name), 'an')),
c AS (SELECT DISTINCT transaction_id, encounter_id, patient_id, procedure_id, department_id, serv_provider_id,
             service_date, diagnosis_codes FROM charge
      WHERE service_date >= DATE '2024-07-01' AND serv_provider_id IN (SELECT provider_id FROM prov)),
e AS (SELECT c.* EXCLUDE (diagnosis_codes), trim(unnest(diagnosis_codes)) AS icd_code FROM c),
f AS (SELECT * FROM e WHERE icd_code IS NOT NULL AND icd_code <> ''
      QUALIFY row_number() OVER (PARTITION BY encounter_id, icd_code ORDER BY transaction_id) = 1)
SELECT f.encounter_id, f.icd_code, f.transaction_id, f.service_date, f.patient_id, p.patient_name, p.mrn,
       p.birth_date, pc.cpt_code, pc.description, d.department_name, d.location_name, pr.provider_name
FROM f LEFT JOIN patient p ON p.patient_id = f.patient_id
LEFT JOIN procedure_code pc ON pc.procedure_id = f.procedure_id
LEFT JOIN department d ON d.department_id = f.department_id
LEFT JOIN prov pr ON pr.provider_id = f.serv_provider_id
"""

DIAGNOSIS_TOP_CODES_SQL = """
WITH c AS (SELECT DISTINCT transaction_id, department_id, encounter_id, diagnosis_codes FROM charge
           WHERE void_date IS NULL AND encounter_id IS NOT NULL),
e AS (SELECT department_id, encounter_id, upper(trim(unnest(diagnosis_codes))) AS icd_code FROM c),
n AS (SELECT department_id, icd_code, count(DISTINCT encounter_id) AS encounters FROM e
      WHERE icd_code IS NOT NULL AND icd_code <> '' GROUP BY ALL)
SELECT department_id, rank, icd_code, encounters FROM (
  SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY encounters DESC, icd_code) AS rank FROM n)
WHERE rank <= 10
"""

UNBILLED_VISITS_SQL = """
WITH e AS (SELECT * FROM encounter QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1)
SELECT encounter_id, patient_id, department_id, provider_id, contact_date, visit_type,
       (SELECT count(DISTINCT transaction_id) FROM charge c WHERE c.encounter_id = e.encounter_id) AS voided_charges
FROM e WHERE lower(rtrim(appt_status)) = 'completed' AND appt_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM charge c WHERE c.encounter_id = e.encounter_id AND c.void_date IS NULL)
"""

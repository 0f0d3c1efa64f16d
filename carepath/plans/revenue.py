"""Revenue by benefit plan and payer.

``ledger_lines`` is the shared stage: insured transaction detail lines in a
service-date range.  Amounts that belong to the whole transaction (billed
amount, charge amount, collection totals) are kept on the transaction's first
line and zeroed on the others, so sums never count them twice.  Voided-charge
lines are removed only after that allocation, so a voided first line takes the
transaction amounts with it.

Plan notes.  The first line of each transaction comes from a ``min`` aggregate
joined back on ``transaction_id``; the charge lookup joins on the same key, so
both joins share one partitioning of the lines.  The stage is written once to
the shared working folder when several reports read it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.dates import format_mdy, month_start
from carepath.functions.text import text_eq
from carepath.operators.versions import distinct_by_key, rows_at_latest
from carepath.session import output_root
from carepath.sources.sinks import export_results, materialize_stage
from carepath.sources.tables import Tables

DEFAULT_START = _dt.date(2022, 1, 1)
DEFAULT_END = _dt.date(2022, 12, 31)
# Kind of ledger line that marks a voided charge.
VOIDED_CHARGE = "Voided Charge [10]"

LEDGER_COLUMNS = [
    "line_id", "transaction_id", "account_id", "encounter_id", "patient_name", "service_date",
    "cpt_code", "plan_id", "plan_name", "payer_name", "detail_type", "charge_amt", "charge_amt2",
    "co_pay", "adjustment", "insurance_payment", "pre_payment", "covered",
]


def allocated_lines(detail: DataFrame) -> DataFrame:
    """Detail lines without copies and voided charges, transaction amounts on the transaction's first line only."""
    lines = distinct_by_key(detail, "line_id")
    # Copies share their transaction, so the first line needs no de-duplication.
    first = detail.groupBy("transaction_id").agg(F.min("line_id").alias("first_line_id"))
    on_first = F.col("line_id") == F.col("first_line_id")

    def first_only(c: str):
        return F.when(on_first, F.col(c)).otherwise(F.lit(0).cast("decimal(18,2)"))

    allocated = (lines.join(first, "transaction_id", "inner")
                 .select("*",
                         first_only("amount").alias("charge_amt"),
                         first_only("charge_amount").alias("charge_amt2"),
                         first_only("insurance_paid").alias("insurance_payment"),
                         first_only("self_paid").alias("pre_payment")))
    return allocated.filter(~F.coalesce(text_eq("detail_type", VOIDED_CHARGE), F.lit(False)))


def ledger_lines(t: Tables, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """Insured detail lines in ``[start, end]`` with transaction amounts on the first line only."""
    in_range = t.ledger_line.filter((F.col("plan_id") > 0)
                                    & F.col("service_date").between(F.lit(start), F.lit(end)))
    kept = allocated_lines(in_range)
    encounter_of = (t.charge.select("transaction_id", "encounter_id")
                    .dropDuplicates(["transaction_id"]))
    names = t.patient.select("patient_id", "patient_name")
    return (kept.join(encounter_of, "transaction_id", "left")
            .join(names, "patient_id", "left")
            .select("line_id", "transaction_id", "account_id", "encounter_id", "patient_name",
                    "service_date", "cpt_code", "plan_id", "plan_name", "payer_name", "detail_type",
                    "charge_amt", "charge_amt2",
                    F.col("patient_amount").alias("co_pay"),
                    F.col("adjustment_amount").alias("adjustment"),
                    "insurance_payment", "pre_payment",
                    F.col("payment_amount").alias("covered")))


def payer_plan_summary(stage: DataFrame, plan_id: int | None = None) -> DataFrame:
    """Per plan and payer: accounts, encounters, money sums, collections and money per visit.

    ``total_collections`` sums ``co_pay + insurance_payment`` line by line,
    skipping a line where either is NULL.  ``money_per_visit`` is
    ``(sum(insurance_payment) - sum(adjustment)) / encounters``, NULL when
    there are no encounters.
    """
    rows = stage if plan_id is None else stage.filter(F.col("plan_id") == F.lit(plan_id))
    out = rows.groupBy("plan_id", "plan_name", "payer_name").agg(
        F.count_distinct("account_id").alias("total_accounts"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.sum("charge_amt").alias("charge_amount"),
        F.sum("adjustment").alias("adjustment"),
        F.sum("insurance_payment").alias("insurance_payment"),
        F.sum("co_pay").alias("co_pay"),
        F.sum(F.col("co_pay") + F.col("insurance_payment")).alias("total_collections"))
    per_visit = F.try_divide((F.col("insurance_payment") - F.col("adjustment")).cast("double"),
                             F.when(F.col("encounters") > 0, F.col("encounters")))
    return out.select(
        "plan_id", "plan_name", "payer_name", "total_accounts", "encounters",
        *[F.col(c).cast("decimal(38,2)").alias(c)
          for c in ("charge_amount", "adjustment", "insurance_payment", "co_pay", "total_collections")],
        F.round(per_visit, 6).alias("money_per_visit"))


def top_procedure_codes(stage: DataFrame, plan_id: int, k: int = 25) -> DataFrame:
    """The plan's ``k`` most frequent codes over detail lines, ties by code, with rank 1..k.

    The ranking runs on the per-code counts (one row per code), and the limit
    is planned as a single top-k, never a global sort of the lines.
    """
    counts = (stage.filter((F.col("plan_id") == F.lit(plan_id)) & F.col("cpt_code").isNotNull())
              .groupBy("cpt_code").agg(F.count("*").alias("total")))
    top = counts.orderBy(F.col("total").desc(), F.col("cpt_code").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("cpt_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cpt_code", "total")


def encounter_revenue_detail(stage: DataFrame, plan_id: int) -> DataFrame:
    """Per patient, account, date, encounter, plan and payer: billed, adjustment, insurance and co-pay."""
    keys = ["patient_name", "account_id", "service_date", "encounter_id", "plan_id", "payer_name"]
    out = (stage.filter(F.col("plan_id") == F.lit(plan_id))
           .groupBy(*keys).agg(F.sum("charge_amt").alias("charge_amount"),
                               F.sum("adjustment").alias("adjustment"),
                               F.sum("insurance_payment").alias("insurance_payment"),
                               F.sum("co_pay").alias("co_pay")))
    return out.select(
        "patient_name", "account_id", "service_date", format_mdy("service_date").alias("service_date_text"),
        "encounter_id", "plan_id", "payer_name",
        *[F.col(c).cast("decimal(38,2)").alias(c)
          for c in ("charge_amount", "adjustment", "insurance_payment", "co_pay")])


def busiest_plan(stage: DataFrame) -> int | None:
    """The plan with the most stage lines (smallest id on ties): the default plan of the runners."""
    row = (stage.groupBy("plan_id").count()
           .orderBy(F.col("count").desc(), F.col("plan_id").asc()).first())
    return None if row is None else row.plan_id


def revenue_report_run(t: Tables, plan_id: int | None = None, start: _dt.date = DEFAULT_START,
                       end: _dt.date = DEFAULT_END, k: int = 25, out_dir: str | None = None) -> DataFrame:
    """Whole revenue job: one ledger stage, three named outputs, one row per output with its count.

    The stage is written once to the shared working folder and read back, so
    the three reports do not recompute it and an executor loss does not send
    them back to the raw tables.  Outputs are overwritten on a re-run.
    """
    spark = t.spark
    stage = materialize_stage(ledger_lines(t, start, end), "ledger_lines")
    if plan_id is None:
        plan_id = busiest_plan(stage)
    results = {
        "plan_summary": payer_plan_summary(stage, plan_id),
        "top_codes": top_procedure_codes(stage, plan_id, k),
        "visit_detail": encounter_revenue_detail(stage, plan_id),
    }
    root = out_dir or f"{output_root(spark)}/revenue_report_run"
    return export_results(spark, results, root)


def payer_monthly_totals(t: Tables) -> DataFrame:
    """Monthly line count and amounts per payer, plus an all-payer total row per month."""
    lines = distinct_by_key(t.ledger_line.select(
        "line_id", "service_date", "payer_id", "amount", "insurance_amount", "patient_amount"), "line_id").select(
        month_start("service_date").alias("service_month"), "payer_id",
        "amount", "insurance_amount", "patient_amount")
    out = (lines.groupingSets([["service_month", "payer_id"], ["service_month"]],
                              "service_month", "payer_id")
           .agg(F.count("*").alias("lines"),
                F.sum("amount").alias("amount"),
                F.sum("insurance_amount").alias("insurance_amount"),
                F.sum("patient_amount").alias("patient_amount"),
                (F.grouping("payer_id") == 1).alias("is_total")))
    return out.select("service_month", "payer_id", "is_total", "lines",
                      *[F.col(c).cast("decimal(38,2)").alias(c)
                        for c in ("amount", "insurance_amount", "patient_amount")])


def latest_income_record(t: Tables, account_id: int | None = None) -> DataFrame:
    """Every income row at its account's latest effective date; ties and repeated rows kept."""
    rows = t.income_history
    if account_id is not None:
        rows = rows.filter(F.col("account_id") == F.lit(account_id))
    latest = rows_at_latest(rows, "account_id", "effective_date")
    return latest.select("account_id", "effective_date", "income", "family_size", "poverty_pct")


def payer_mix_share(t: Tables) -> DataFrame:
    """Each payer's collections and visits per department and month, with its share of both.

    Self-pay counts as a payer of its own (NULL or its id).  A visit with two
    payers counts for both, so visit shares can add up to more than 1.  The
    totals of a department's month come from the same aggregate as its payers.
    """
    charges = t.charge.select("transaction_id", "department_id", "encounter_id").dropDuplicates(["transaction_id"])
    lines = (allocated_lines(t.ledger_line).join(charges, "transaction_id", "left")
             .select("department_id", month_start("service_date").alias("service_month"), "payer_id", "encounter_id",
                     (F.col("patient_amount") + F.col("insurance_payment")).alias("collected")))
    month = ["department_id", "service_month"]
    levels = (lines.groupingSets([[*month, "payer_id"], month], *month, "payer_id")
              .agg(F.sum("collected").cast("decimal(38,2)").alias("collections"), F.count_distinct("encounter_id").alias("visits"),
                   F.grouping("payer_id").alias("is_total")))
    whole_month = Window.partitionBy(*month)

    def share(c: str) -> Column:
        total = F.max(F.when(F.col("is_total") == 1, F.col(c))).over(whole_month)
        return F.try_divide(F.col(c).cast("double"), total.cast("double"))

    return (levels.withColumns({"collections_share": share("collections"), "visit_share": share("visits")}).filter("is_total = 0")
            .select(*month, "payer_id", "collections", "collections_share", "visits", "visit_share"))


# ---------------------------------------------------------------------------
# Runners with the default parameters; the plan defaults to the busiest one.

def run_payer_mix_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_mix_share(Tables(spark, tables_dir))


def run_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_lines(Tables(spark, tables_dir))


def run_payer_plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_plan_summary(ledger_lines(Tables(spark, tables_dir)))


def run_top_procedure_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = ledger_lines(Tables(spark, tables_dir))
    return top_procedure_codes(stage, busiest_plan(stage))


def run_encounter_revenue_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = ledger_lines(Tables(spark, tables_dir))
    return encounter_revenue_detail(stage, busiest_plan(stage))


def run_revenue_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_report_run(Tables(spark, tables_dir))


def run_payer_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_monthly_totals(Tables(spark, tables_dir))


def run_latest_income_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_income_record(Tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

LEDGER_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM ledger_line
  WHERE plan_id > 0 AND service_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
),
n AS (
  SELECT *, line_id = min(line_id) OVER (PARTITION BY transaction_id) AS is_first FROM l
),
enc AS (SELECT DISTINCT transaction_id, encounter_id FROM charge)
SELECT n.line_id, n.transaction_id, n.account_id, enc.encounter_id, p.patient_name, n.service_date,
       n.cpt_code, n.plan_id, n.plan_name, n.payer_name, n.detail_type,
       CASE WHEN is_first THEN n.amount ELSE 0 END::DECIMAL(18,2) AS charge_amt,
       CASE WHEN is_first THEN n.charge_amount ELSE 0 END::DECIMAL(18,2) AS charge_amt2,
       n.patient_amount AS co_pay, n.adjustment_amount AS adjustment,
       CASE WHEN is_first THEN n.insurance_paid ELSE 0 END::DECIMAL(18,2) AS insurance_payment,
       CASE WHEN is_first THEN n.self_paid ELSE 0 END::DECIMAL(18,2) AS pre_payment,
       n.payment_amount AS covered
FROM n
LEFT JOIN enc ON enc.transaction_id = n.transaction_id
LEFT JOIN patient p ON p.patient_id = n.patient_id
WHERE coalesce(lower(rtrim(n.detail_type)), '') <> 'voided charge [10]'
"""

PAYER_PLAN_SUMMARY_SQL = f"""
WITH s AS ({LEDGER_LINES_SQL})
SELECT plan_id, plan_name, payer_name,
       count(DISTINCT account_id) AS total_accounts,
       count(DISTINCT encounter_id) AS encounters,
       sum(charge_amt)::DECIMAL(38,2) AS charge_amount,
       sum(adjustment)::DECIMAL(38,2) AS adjustment,
       sum(insurance_payment)::DECIMAL(38,2) AS insurance_payment,
       sum(co_pay)::DECIMAL(38,2) AS co_pay,
       sum(co_pay + insurance_payment)::DECIMAL(38,2) AS total_collections,
       round((sum(insurance_payment) - sum(adjustment))::DOUBLE
             / nullif(count(DISTINCT encounter_id), 0), 6) AS money_per_visit
FROM s
GROUP BY plan_id, plan_name, payer_name
"""

_BUSIEST_PLAN_SQL = """
(SELECT plan_id FROM s GROUP BY plan_id ORDER BY count(*) DESC, plan_id ASC LIMIT 1)
"""

TOP_PROCEDURE_CODES_SQL = f"""
WITH s AS ({LEDGER_LINES_SQL}),
c AS (
  SELECT cpt_code, count(*) AS total FROM s
  WHERE plan_id = {_BUSIEST_PLAN_SQL} AND cpt_code IS NOT NULL
  GROUP BY cpt_code
)
SELECT rank::INTEGER AS rank, cpt_code, total FROM (
  SELECT row_number() OVER (ORDER BY total DESC, cpt_code ASC) AS rank, cpt_code, total FROM c
) WHERE rank <= 25
"""

ENCOUNTER_REVENUE_DETAIL_SQL = f"""
WITH s AS ({LEDGER_LINES_SQL})
SELECT patient_name, account_id, service_date, strftime(service_date, '%m/%d/%Y') AS service_date_text,
       encounter_id, plan_id, payer_name,
       sum(charge_amt)::DECIMAL(38,2) AS charge_amount,
       sum(adjustment)::DECIMAL(38,2) AS adjustment,
       sum(insurance_payment)::DECIMAL(38,2) AS insurance_payment,
       sum(co_pay)::DECIMAL(38,2) AS co_pay
FROM s
WHERE plan_id = {_BUSIEST_PLAN_SQL}
GROUP BY patient_name, account_id, service_date, encounter_id, plan_id, payer_name
"""

PAYER_MONTHLY_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM ledger_line),
m AS (SELECT date_trunc('month', service_date)::DATE AS service_month, * FROM l)
SELECT service_month, payer_id, false AS is_total, count(*) AS lines,
       sum(amount)::DECIMAL(38,2) AS amount, sum(insurance_amount)::DECIMAL(38,2) AS insurance_amount,
       sum(patient_amount)::DECIMAL(38,2) AS patient_amount
FROM m GROUP BY service_month, payer_id
UNION ALL
SELECT service_month, NULL, true, count(*), sum(amount)::DECIMAL(38,2),
       sum(insurance_amount)::DECIMAL(38,2), sum(patient_amount)::DECIMAL(38,2)
FROM m GROUP BY service_month
"""

LATEST_INCOME_RECORD_SQL = """
SELECT account_id, effective_date, income, family_size, poverty_pct
FROM income_history h
WHERE effective_date = (SELECT max(effective_date) FROM income_history i WHERE i.account_id = h.account_id)
"""

PAYER_MIX_SHARE_SQL = """
WITH n AS (SELECT *, line_id = min(line_id) OVER (PARTITION BY transaction_id) AS is_first FROM (SELECT DISTINCT * FROM ledger_line)),
c AS (SELECT DISTINCT transaction_id, department_id, encounter_id FROM charge),
l AS (
  SELECT c.department_id, date_trunc('month', n.service_date)::DATE AS service_month, n.payer_id, c.encounter_id,
         n.patient_amount + CASE WHEN is_first THEN n.insurance_paid ELSE 0 END AS collected
  FROM n LEFT JOIN c ON c.transaction_id = n.transaction_id
  WHERE coalesce(lower(rtrim(n.detail_type)), '') <> 'voided charge [10]'
),
p AS (SELECT department_id, service_month, payer_id, sum(collected) AS collections, count(DISTINCT encounter_id) AS visits FROM l GROUP BY ALL),
m AS (SELECT department_id, service_month, sum(collected) AS collections, count(DISTINCT encounter_id) AS visits FROM l GROUP BY ALL)
SELECT p.department_id, p.service_month, p.payer_id, p.collections, p.collections::DOUBLE / nullif(m.collections::DOUBLE, 0) AS collections_share,
       p.visits, p.visits / nullif(m.visits, 0) AS visit_share
FROM p JOIN m ON p.department_id IS NOT DISTINCT FROM m.department_id AND p.service_month = m.service_month
"""

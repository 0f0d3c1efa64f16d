"""Money still owed and payments that do not match the ledger.

``receivables_aging`` shows what payers and patients owe at a closing day by
the age of the debt; ``payment_reconciliation`` compares the payers' own
remittances with the insurance money that the ledger shows as collected.

Plan notes.  Both reduce the ledger to one row per transaction with a single
aggregate that combines map-side; the facts of a transaction's first line come
from ``min_by`` in the same pass, so no window sorts the lines of a payer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import text_eq
from carepath.operators.versions import distinct_by_key
from carepath.plans.revenue import VOIDED_CHARGE
from carepath.sources.loads import PAYMENT_EXTRACT_LOAD_SQL, valid_payments
from carepath.sources.tables import Tables

DEFAULT_CLOSING_DAY = _dt.date(2024, 12, 31)
# Last day of each age group; older debts are in OLDEST_GROUP.
AGE_GROUPS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120")]
OLDEST_GROUP = "over 120"


def receivables_aging(t: Tables, as_of: _dt.date = DEFAULT_CLOSING_DAY) -> DataFrame:
    """Open transactions per payer and age group: their number, debts, credits and balance.

    A transaction's balance is the sum of its lines posted up to ``as_of``.
    Voided and settled transactions are left out.  Self-pay has no payer and is
    a group of its own.
    """
    columns = ["line_id", "transaction_id", "payer_id", "service_date", "detail_type", "amount"]
    lines = distinct_by_key(t.ledger_line.filter(F.col("post_date") <= F.lit(as_of)).select(*columns), "line_id")
    transactions = lines.groupBy("transaction_id").agg(
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("balance"),
        F.max(F.coalesce(text_eq("detail_type", VOIDED_CHARGE), F.lit(False))).alias("voided"),
        F.min_by(F.struct("payer_id", "service_date"), "line_id").alias("first"))
    age = F.datediff(F.lit(as_of), F.col("first.service_date"))
    group = F.coalesce(*[F.when(age <= last_day, F.lit(label)) for last_day, label in AGE_GROUPS], F.lit(OLDEST_GROUP))
    owed, credit = F.greatest("balance", F.lit(0)), F.least("balance", F.lit(0))
    return (transactions.filter(~F.col("voided") & (F.col("balance") != 0))
            .groupBy(F.col("first.payer_id").alias("payer_id"), group.alias("age_group"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 *[F.sum(c).cast("decimal(38,2)").alias(name) for name, c in (("owed", owed), ("credits", credit), ("balance", F.col("balance")))]))


def payment_reconciliation(t: Tables) -> DataFrame:
    """Per transaction: what payers say they paid, what the ledger collected from insurance, and how they compare.

    The ledger repeats the collected total on each line of a transaction, so the
    first line's counts, even if it is NULL.  ``status`` tells payments not
    posted from postings without a payment and from amounts that differ.
    """
    remitted = (valid_payments(t).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("paid_amount").cast("decimal(38,2)").alias("remitted_amount")))
    posted = (t.ledger_line.groupBy("transaction_id")
              .agg(F.min_by(F.struct("payer_id", "insurance_paid"), "line_id").alias("first"))
              .select("transaction_id", "first.payer_id", F.col("first.insurance_paid").alias("posted_amount")))
    nothing = F.lit(0).cast("decimal(18,2)")
    both = (posted.join(remitted, "transaction_id", "full")
            .filter(F.col("payments").isNotNull() | F.col("posted_amount").isNotNull())
            .withColumn("difference", (F.coalesce("remitted_amount", nothing) - F.coalesce("posted_amount", nothing)).cast("decimal(38,2)")))
    status = (F.when(F.col("difference") == 0, "agrees").when(F.col("posted_amount").isNull(), "not posted")
              .when(F.col("remitted_amount").isNull(), "not remitted").otherwise("differs"))
    return both.select("transaction_id", "payer_id", F.coalesce("payments", F.lit(0)).alias("payments"), "remitted_amount",
                       "posted_amount", "difference", status.alias("status"))


def run_receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables_aging(Tables(spark, tables_dir))


def run_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_reconciliation(Tables(spark, tables_dir))


RECEIVABLES_AGING_SQL = """
WITH l AS (SELECT DISTINCT * FROM ledger_line WHERE post_date <= DATE '2024-12-31'),
x AS (
  SELECT transaction_id, sum(coalesce(amount, 0)) AS balance, arg_min({'p': payer_id, 'd': service_date}, line_id) AS f
  FROM l WHERE transaction_id NOT IN (SELECT transaction_id FROM l WHERE lower(rtrim(detail_type)) = 'voided charge [10]')
  GROUP BY transaction_id
),
a AS (SELECT f.p AS payer_id, DATE '2024-12-31' - f.d AS age, balance FROM x WHERE balance <> 0)
SELECT payer_id, CASE WHEN age > 120 THEN 'over 120' WHEN age > 90 THEN '91-120' WHEN age > 60 THEN '61-90'
                      WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_group,
       count(*) AS transactions, coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS owed,
       coalesce(sum(balance) FILTER (WHERE balance < 0), 0) AS credits, sum(balance) AS balance
FROM a GROUP BY ALL
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT transaction_id, count(*) AS payments, sum(paid_amount) AS remitted FROM ({PAYMENT_EXTRACT_LOAD_SQL}) GROUP BY ALL),
p AS (SELECT DISTINCT transaction_id, payer_id, insurance_paid AS posted FROM ledger_line l
      WHERE line_id = (SELECT min(line_id) FROM ledger_line m WHERE m.transaction_id = l.transaction_id)),
j AS (SELECT transaction_id, payer_id, coalesce(payments, 0) AS payments, remitted, posted,
             coalesce(remitted, 0) - coalesce(posted, 0) AS difference FROM r FULL JOIN p USING (transaction_id))
SELECT *, CASE WHEN difference = 0 THEN 'agrees' WHEN posted IS NULL THEN 'not posted'
               WHEN remitted IS NULL THEN 'not remitted' ELSE 'differs' END AS status
FROM j WHERE payments > 0 OR posted IS NOT NULL
"""

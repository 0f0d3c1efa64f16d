"""Loading raw extracts into clean tables: declared schema, quarantine, de-duplication, idempotent merge.

A load reads a raw table with its declared schema, splits off the rows that
fail a check (each with the reasons it failed), and merges the good rows into a
stored clean table keyed by the table's key.  The merge keeps one row per key:

* for extracts whose rows sharing a key are identical copies, any one of them;
* for versioned tables (``newest`` given), the row with the greatest version.

Either way the result depends only on the set of rows ever loaded, so running
a load again, loading part of it twice, or loading batches in another order
leaves the table unchanged.

Plan notes.  The merged rows are first written to a fresh staging folder and
only then moved into the table, because Spark must not overwrite files it is
still reading.  A table partitioned by month is rewritten only in the months
that the batch touches (dynamic partition overwrite): a late batch of one
month does not rewrite the history.  Unpartitioned tables are rewritten whole.

A job can stop while rows move into the table, when their old files are gone and
the new ones not yet there.  A note beside the table names the staging folder
until the move is done, and the next merge first completes a move that it finds
noted.  So no row is lost, and repeating a move changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.dates import month_start
from carepath.functions.parse import coerce_types, parse_date, parse_id, parse_money, trimmed
from carepath.operators.versions import latest_by
from carepath.session import file_system, output_root, scratch_path
from carepath.sources.schemas import MONEY, SCHEMAS
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import Tables

Check = tuple[str, Callable[[], Column]]


class LoadSpec(NamedTuple):
    """How one raw table becomes a clean table."""
    table: str
    key: Sequence[str]
    checks: Sequence[Check]
    derive: Callable[[DataFrame], DataFrame] | None = None
    derived_fields: Sequence[tuple[str, T.DataType]] = ()
    partition_by: str | None = None
    newest: str | None = None
    #: Columns to read from text before the checks, as ``coerce_types`` takes them.
    parsed: Mapping[str, tuple[str, Callable[[str], Column]]] = {}
    #: Fields of the clean table where they are not those of the raw one.
    clean_fields: Sequence[tuple[str, T.DataType]] = ()


class LoadResult(NamedTuple):
    """The stored clean table, the bad rows of this delivery, and where each delivered row went.

    ``rows`` counts the ``delivered`` rows and, among them, the ``quarantined``,
    the ``clean`` (one for each key) and the ``repeated`` ones.
    """
    clean: DataFrame
    quarantine: DataFrame
    rows: dict[str, int]


def split_bad_rows(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column listing every failed check).

    A check whose condition is NULL does not fail, like a SQL ``WHERE``.
    """
    failed = [F.when(F.coalesce(cond(), F.lit(False)), F.lit(reason)) for reason, cond in checks]
    tagged = df.withColumn("reason", F.concat_ws("; ", *failed)) if failed else df.withColumn("reason", F.lit(""))
    good = tagged.filter(F.col("reason") == F.lit("")).drop("reason")
    bad = tagged.filter(F.col("reason") != F.lit(""))
    return good, bad


def _one_per_key(df: DataFrame, key: Sequence[str], newest: str | None) -> DataFrame:
    if newest is None:
        return df.dropDuplicates(list(key))
    return latest_by(df, list(key), newest, df.columns).select(*df.columns)


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``.

    The folder itself is the test: a dynamic partition overwrite writes no
    ``_SUCCESS`` marker, and reading an existing folder that holds no data
    files under a declared schema gives an empty table, not an error.
    """
    fs, folder = file_system(spark, path)
    return fs.exists(folder)


def merge_into_table(batch: DataFrame, path: str, key: Sequence[str], schema: T.StructType,
                     partition_by: str | None = None, newest: str | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` (created when missing); returns the stored table.

    ``schema`` is the stored table's schema, partition column included.
    """
    spark = batch.sparkSession
    finish_publish(spark, path, schema, partition_by)
    batch = batch.select(*schema.fieldNames())
    if _table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        if partition_by is not None:
            batch = materialize_stage(batch, "batch")
            touched = batch.select(partition_by).distinct()
            stored = stored.join(touched, stored[partition_by].eqNullSafe(touched[partition_by]), "left_semi")
        merged = _one_per_key(stored.unionByName(batch), key, newest)
    else:
        merged = _one_per_key(batch, key, newest)
    return overwrite_partitions(merged, path, schema, partition_by)


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType,
                         partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df``: only the partitions present in ``df`` when partitioned.

    ``df`` may read the table it replaces; it is written to a fresh staging
    folder first and then moved into place.
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "merge-staging")
    df.select(*schema.fieldNames()).write.mode("overwrite").parquet(staging)
    _publish(spark, staging, path, schema, partition_by)
    return spark.read.schema(schema).parquet(path)


def _publish(spark: SparkSession, staging: str, path: str, schema: T.StructType, partition_by: str | None) -> None:
    """Move staged rows into the table, with a note beside it as long as that takes."""
    _note_publish(spark, path, staging)
    staged = spark.read.schema(schema).parquet(staging)
    if partition_by is None:
        staged.write.mode("overwrite").parquet(path)
    else:
        # Rebalanced rows give each partition few files, and a large partition several tasks.
        (staged.hint("rebalance", F.col(partition_by)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))
    _note_publish(spark, path, "")


def _note_publish(spark: SparkSession, path: str, staging: str) -> None:
    fs, note = file_system(spark, f"{path.rstrip('/')}-publishing")
    out = fs.create(note, True)
    out.write(bytearray(staging.encode()))
    out.close()


def finish_publish(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Complete the move of staged rows into the table that a stopped job left unfinished, if there is one."""
    note = f"{path.rstrip('/')}-publishing"
    staging = spark.read.text(note, wholetext=True).first() if _table_exists(spark, note) else None
    if staging is not None and staging.value:
        _publish(spark, staging.value, path, schema, partition_by)


def clean_schema(spec: LoadSpec) -> T.StructType:
    own = [T.StructField(n, d, True) for n, d in spec.clean_fields]
    fields = (own or list(SCHEMAS[spec.table].fields)) + [T.StructField(n, d, True) for n, d in spec.derived_fields]
    return T.StructType(fields)


def store_bad_rows(bad: DataFrame, path: str, load_id: str | None = None) -> DataFrame:
    """Store the bad rows of one load beside those of other loads, and return them.

    ``path`` is a table partitioned by ``load_id``.  A load repeated under its
    id replaces its own rows only; without an id it gets a new one.
    """
    own = f"{path}/load_id={load_id or uuid.uuid4().hex}"
    bad.write.mode("overwrite").parquet(own)
    return bad.sparkSession.read.parquet(own)


def run_load(raw: DataFrame, spec: LoadSpec, out_dir: str, load_id: str | None = None) -> LoadResult:
    """Quarantine, normalise and merge one raw batch into ``out_dir/clean``.

    The bad rows of this batch go to ``out_dir/quarantine`` under its
    ``load_id``; they keep every raw column plus ``reason``.  Rows are counted
    while they are written.
    """
    delivered, quarantined, good_rows, clean_rows = (Observation() for _ in range(4))
    n = F.count(F.lit(1)).alias("n")
    typed = coerce_types(raw, spec.parsed) if spec.parsed else raw
    _, bad = split_bad_rows(typed.observe(delivered, n), spec.checks)
    raw_columns = [c for c in SCHEMAS[spec.table].fieldNames() if c in raw.columns]
    bad = store_bad_rows(bad.select(*raw_columns, "reason").observe(quarantined, n), f"{out_dir.rstrip('/')}/quarantine", load_id)
    good, _ = split_bad_rows(typed, spec.checks)
    if spec.derive is not None:
        good = spec.derive(good)
    schema = clean_schema(spec)
    one_each = _one_per_key(good.select(*schema.fieldNames()).observe(good_rows, n), spec.key, spec.newest).observe(clean_rows, n)
    clean = merge_into_table(one_each, f"{out_dir.rstrip('/')}/clean", spec.key, schema, spec.partition_by, spec.newest)
    rows = {"delivered": delivered.get["n"], "clean": clean_rows.get["n"], "quarantined": quarantined.get["n"]}
    return LoadResult(clean, bad, rows | {"repeated": good_rows.get["n"] - rows["clean"]})


def _is_null(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).isNull()


def _null_checks(*names: str) -> list[Check]:
    return [(f"{name} is null", _is_null(name)) for name in names]


def _with_month(source: str, target: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumn(target, month_start(source))


def _normalise_patient(df: DataFrame) -> DataFrame:
    listed = F.coalesce(F.col("registries"), F.array().cast("array<string>"))
    entries = F.filter(F.transform(listed, lambda r: F.trim(r)), lambda r: r.isNotNull() & (r != F.lit("")))
    return (df.withColumn("patient_name", F.upper(F.trim("patient_name")))
            .withColumn("registries", entries))


CHARGE_LOAD = LoadSpec(
    table="charge", key=["transaction_id"],
    checks=_null_checks("transaction_id", "service_date", "procedure_id", "patient_id", "amount")
    + [("void_date before service_date", lambda: F.col("void_date") < F.col("service_date"))],
    derive=_with_month("service_date", "service_month"), derived_fields=[("service_month", T.DateType())],
    partition_by="service_month")

LAB_LOAD = LoadSpec(
    table="lab_result", key=["order_id"],
    checks=_null_checks("order_id", "patient_id")
    + [("lab_status_code outside 1..5", lambda: ~F.col("lab_status_code").between(1, 5)),
       ("result without result_time", lambda: F.col("result").isNotNull() & F.col("result_time").isNull())],
    derive=_with_month("result_time", "result_month"), derived_fields=[("result_month", T.DateType())])

FLOWSHEET_LOAD = LoadSpec(
    table="flowsheet_value", key=["record_id", "line"],
    checks=_null_checks("inpatient_data_id", "record_id", "line", "measure_id")
    + [("line below 1", lambda: F.col("line") < F.lit(1))],
    derive=_with_month("record_date", "record_month"), derived_fields=[("record_month", T.DateType())],
    partition_by="record_month")

PATIENT_LOAD = LoadSpec(
    table="patient", key=["patient_id"],
    checks=[("patient_id is null", _is_null("patient_id")),
            ("patient_id is not Z and digits", lambda: ~F.col("patient_id").rlike("^Z[0-9]+$")),
            ("mrn is null", _is_null("mrn")),
            ("mrn is not all digits", lambda: ~F.col("mrn").rlike("^[0-9]+$"))],
    derive=_normalise_patient)

LEDGER_LOAD = LoadSpec(
    table="ledger_line", key=["line_id"],
    checks=_null_checks("line_id", "transaction_id", "service_date"),
    derive=_with_month("service_date", "service_month"), derived_fields=[("service_month", T.DateType())],
    partition_by="service_month")

ENCOUNTER_UPSERT = LoadSpec(table="encounter", key=["encounter_id"],
                            checks=[("encounter_id is null", _is_null("encounter_id"))], newest="updated_at")


def _payment_columns(df: DataFrame) -> DataFrame:
    return df.select("row_id", "transaction_id", trimmed("payer_name").alias("payer_name"), F.col("day").alias("paid_date"),
                     F.col("money").alias("paid_amount"), month_start("day").alias("paid_month"))


def _unread(reason: str) -> Callable[[], Column]:
    return lambda: F.array_contains("unread", reason)


# Payments arrive as text: the row id is their only typed column.
PAYMENT_LOAD = LoadSpec(
    table="payment_extract", key=["row_id"],
    parsed={"transaction_id": ("transaction_ref", parse_id), "day": ("paid_date", parse_date), "money": ("paid_amount", parse_money)},
    checks=[(reason, _unread(reason)) for name in ("transaction_ref", "paid_date", "paid_amount")
            for reason in (f"{name} is missing", f"{name} is unreadable")],
    derive=_payment_columns,
    clean_fields=[("row_id", T.LongType()), ("transaction_id", T.LongType()), ("payer_name", T.StringType()), ("paid_date", T.DateType()),
                  ("paid_amount", MONEY), ("paid_month", T.DateType())],
    partition_by="paid_month")


def _charged(raw: DataFrame, t: Tables, transaction: Column, spec: LoadSpec) -> tuple[DataFrame, LoadSpec]:
    """Rows that must each name a charge, and their load with a check for those whose ``transaction`` matches none."""
    charges = t.charge.select(F.col("transaction_id").alias("_charge")).distinct()
    orphan = F.col("_transaction").isNotNull() & F.col("_charge").isNull()
    matched = raw.withColumn("_transaction", transaction).join(charges, F.col("_transaction") == F.col("_charge"), "left")
    return matched, spec._replace(checks=[*spec.checks, ("transaction matches no charge", lambda: orphan)])


def load_ledger(t: Tables, out_dir: str, load_id: str | None = None) -> LoadResult:
    """Ledger load: malformed lines and lines whose transaction matches no charge go to quarantine."""
    return run_load(*_charged(t.ledger_line, t, F.col("transaction_id"), LEDGER_LOAD), out_dir, load_id)


def load_payments(t: Tables, out_dir: str, load_id: str | None = None) -> LoadResult:
    """Payment load: references, days and amounts become typed values.

    Rows in which one of them is missing or unreadable, or whose reference
    matches no charge, go to quarantine as delivered.
    """
    return run_load(*_charged(t.payment_extract, t, parse_id("transaction_ref"), PAYMENT_LOAD), out_dir, load_id)


def valid_payments(t: Tables) -> DataFrame:
    """The payments that ``load_payments`` would store, for reports that need them without a load."""
    payments, spec = _charged(t.payment_extract, t, parse_id("transaction_ref"), PAYMENT_LOAD)
    good, _ = split_bad_rows(coerce_types(payments, spec.parsed), spec.checks)
    return _one_per_key(_payment_columns(good), spec.key, spec.newest)


def _table_load(spec: LoadSpec) -> Callable[[Tables, str, str | None], LoadResult]:
    return lambda t, out_dir, load_id=None: run_load(t.get(spec.table), spec, out_dir, load_id)


NIGHTLY_LOADS: dict[str, Callable[[Tables, str, str | None], LoadResult]] = {
    "charge_load": _table_load(CHARGE_LOAD), "ledger_load": load_ledger, "lab_load": _table_load(LAB_LOAD),
    "flowsheet_load": _table_load(FLOWSHEET_LOAD), "patient_load": _table_load(PATIENT_LOAD), "payment_extract_load": load_payments,
}


def extract_load_run(t: Tables, out_dir: str, load_id: str | None = None) -> DataFrame:
    """Load every raw extract into ``out_dir/<load name>`` and account for each delivered row.

    One row per load: ``delivered_rows = clean_rows + quarantined_rows + repeated_rows``.
    A delivery loaded again under its ``load_id`` replaces its own bad rows and leaves the clean tables as they are.
    """
    columns = ["delivered", "clean", "quarantined", "repeated"]
    counts = []
    for name, load in NIGHTLY_LOADS.items():
        rows = load(t, f"{out_dir.rstrip('/')}/{name}", load_id).rows
        counts.append((name, *[rows[c] for c in columns]))
    return t.spark.createDataFrame(counts, "load_name string, " + ", ".join(f"{c}_rows long" for c in columns))


def upsert_encounters(batch: DataFrame, path: str, load_id: str | None = None) -> DataFrame:
    """Merge encounter versions into the current-state table at ``path``, newest ``updated_at`` winning.

    Rows without an ``encounter_id`` go to the table ``<path>-quarantine``.
    """
    spec = ENCOUNTER_UPSERT
    good, bad = split_bad_rows(batch, spec.checks)
    store_bad_rows(bad, f"{path.rstrip('/')}-quarantine", load_id)
    return merge_into_table(good, path, spec.key, clean_schema(spec), newest=spec.newest)


def _load_runner(spec: LoadSpec) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = Tables(spark, tables_dir)
        return run_load(t.get(spec.table), spec, scratch_path(spark, f"{spec.table}-load")).clean
    run.__doc__ = f"Load the {spec.table} extract into a new clean table and return it."
    return run


run_charge_load = _load_runner(CHARGE_LOAD)
run_lab_load = _load_runner(LAB_LOAD)
run_flowsheet_load = _load_runner(FLOWSHEET_LOAD)
run_patient_load = _load_runner(PATIENT_LOAD)


def run_ledger_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ledger(Tables(spark, tables_dir), scratch_path(spark, "ledger-load")).clean


def run_payment_extract_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_payments(Tables(spark, tables_dir), scratch_path(spark, "payment-load")).clean


def run_extract_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all extracts of ``tables_dir`` into the job's output folder, as one delivery."""
    return extract_load_run(Tables(spark, tables_dir), f"{output_root(spark)}/extracts-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir).hex[:12]}", "nightly")


def run_encounter_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the encounter extract in two batches (older half of versions first) to a new table."""
    t = Tables(spark, tables_dir)
    path = scratch_path(spark, "encounter-current")
    cut = t.encounter.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    if cut is not None:
        upsert_encounters(t.encounter.filter(F.col("updated_at") <= F.lit(cut)), path)
    return upsert_encounters(t.encounter, path)


CHARGE_LOAD_SQL = """
SELECT DISTINCT *, date_trunc('month', service_date)::DATE AS service_month FROM charge
WHERE transaction_id IS NOT NULL AND service_date IS NOT NULL AND procedure_id IS NOT NULL
  AND patient_id IS NOT NULL AND amount IS NOT NULL AND NOT coalesce(void_date < service_date, false)
"""

LAB_LOAD_SQL = """
SELECT DISTINCT *, date_trunc('month', result_time)::DATE AS result_month FROM lab_result
WHERE order_id IS NOT NULL AND patient_id IS NOT NULL AND NOT coalesce(lab_status_code NOT BETWEEN 1 AND 5, false)
  AND NOT (result IS NOT NULL AND result_time IS NULL)
"""

FLOWSHEET_LOAD_SQL = """
SELECT DISTINCT *, date_trunc('month', record_date)::DATE AS record_month FROM flowsheet_value
WHERE inpatient_data_id IS NOT NULL AND record_id IS NOT NULL AND line IS NOT NULL AND measure_id IS NOT NULL
  AND line >= 1
"""

PATIENT_LOAD_SQL = """
SELECT DISTINCT patient_id, mrn, upper(trim(patient_name)) AS patient_name, birth_date, sex, is_valid,
       list_filter(list_transform(coalesce(registries, []::VARCHAR[]), lambda r: trim(r)),
                   lambda r: r IS NOT NULL AND r <> '') AS registries,
       account_id
FROM patient
WHERE regexp_full_match(patient_id, 'Z[0-9]+') AND regexp_full_match(mrn, '[0-9]+')
"""

LEDGER_LOAD_SQL = """
SELECT DISTINCT *, date_trunc('month', service_date)::DATE AS service_month FROM ledger_line
WHERE line_id IS NOT NULL AND transaction_id IS NOT NULL AND service_date IS NOT NULL
  AND transaction_id IN (SELECT transaction_id FROM charge)
"""

ENCOUNTER_UPSERT_SQL = """
SELECT DISTINCT * FROM encounter
WHERE encounter_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1
"""

PAYMENT_EXTRACT_LOAD_SQL = r"""
WITH raw AS (
  SELECT DISTINCT row_id, trim(transaction_ref) AS ref, nullif(trim(payer_name), '') AS payer_name, trim(paid_date) AS day,
         replace(trim(paid_amount), ',', '') AS money
  FROM payment_extract
),
typed AS (
  SELECT row_id, CASE WHEN regexp_full_match(ref, '[0-9]+') THEN try_cast(ref AS BIGINT) END AS transaction_id, payer_name,
         try_cast(CASE WHEN regexp_full_match(day, '[0-9]{4}[-][0-9]{1,2}[-][0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                         THEN replace(day, '/', '-')
                       WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN split_part(day, '/', 3) || '-' || split_part(day, '/', 1) || '-' || split_part(day, '/', 2) END
                  AS DATE) AS paid_date,
         CASE WHEN regexp_full_match(money, '-?[$]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(replace(money, '$', '') AS DECIMAL(18, 2))
              WHEN regexp_full_match(money, '[(][$]?[0-9]+([.][0-9]{1,2})?[)]')
                THEN -try_cast(regexp_replace(money, '[()$]', '', 'g') AS DECIMAL(18, 2)) END AS paid_amount
  FROM raw
)
SELECT *, date_trunc('month', paid_date)::DATE AS paid_month FROM typed
WHERE paid_date IS NOT NULL AND paid_amount IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM charge)
"""

"""Flowsheet reports: contraception method coding and the wide vitals table.

Flowsheet measurements arrive as one row per (record, line).  The reports here
pick, per flowsheet record, the latest accepted entry of a measure and turn the
free-text contraception answers into the family-planning method codes.

Plan notes.  Every "latest entry per key" is a ``max`` over a struct whose
first fields are the ordering (line, recorded time, record id) and whose last
field is the value.  ``max`` is a partial aggregate, so Spark combines on the
map side before the single shuffle on the group key: a record or data id that
holds a third of all rows still sends one row per task, and no group is ever
collected into a list.  The method coding is one ``CASE`` expression of
built-in string functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.dates import month_start
from carepath.functions.text import classify_text, flag_is_yes, text_eq, text_in
from carepath.sources.sinks import publish_view
from carepath.sources.tables import Tables

BEFORE_MEASURE = "9303"
AFTER_MEASURE = "9304"
BEFORE_AFTER_VIEW = "contraception_before_after"

# Family-planning contraception method rules, first match wins; text is compared
# ignoring case.  ``classify_text`` describes the kinds of rule.  A NULL answer is code 0; an answer no rule matches is 29.
METHOD_RULES = [
    (21, "equals", ["abstinence"]),
    (13, "equals", ["cervical cap"]),
    (15, "all", ["condom", "female"]),
    (12, "all", ["condom", " male"]),
    (10, "any", ["patch"]),
    (6, "any", ["depo"]),
    (14, "any", ["diaphragm"]),
    (22, "any", ["emergency"]),
    (4, "any", ["hysterectomy"]),
    (4, "any", ["tubal"]),
    (2, "all_not", (["iud", "hormon"], ["non"])),
    (3, "all", ["iud", "non"]),
    (1, "any", ["nexplanon"]),
    (23, "all", ["non", "fda"]),
    (24, "any", ["none", "no method"]),
    (11, "any", ["ring"]),
    (8, "any", ["oral"]),
    (27, "any", ["pregnant"]),
    (19, "any", ["rhythm", "fam", "awareness"]),
    (20, "any", ["lactation", "lam"]),
    (28, "any", ["seeking"]),
    (17, "any", ["cide", "gel", "jelly", "foam", "cream", "film", "phexxi"]),
    (0, "any", ["unknown"]),
    (5, "any", ["vasectomy"]),
    (16, "any", ["withdrawal"]),
]
NULL_CODE = 0
OTHER_CODE = 29

# Vital-sign measures of the wide vitals table, in output order.
VITAL_MEASURES = [("height", "11"), ("weight", "14"), ("blood_pressure", "5"), ("pulse", "8")]


def contraception_code(value: Column | str, rules: Sequence[tuple] = METHOD_RULES) -> Column:
    """The family-planning method code of a free-text contraception answer (an int column)."""
    return classify_text(value, rules, NULL_CODE, OTHER_CODE).cast("int")


def classify_contraception_text(t: Tables, measures=(BEFORE_MEASURE, AFTER_MEASURE)) -> DataFrame:
    """Each distinct contraception answer (NULL included) with its row count and method code."""
    answers = t.flowsheet_value.filter(text_in("measure_id", list(measures))).select("value")
    return (answers.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
            .select("value", contraception_code("value").alias("code"), "rows"))


def _latest_value(is_candidate: Column, *order: str) -> Column:
    """Value of the candidate row that is greatest in ``order``; NULL when a group has no candidate."""
    ordered = F.struct(*[F.col(c) for c in order], F.col("value").alias("value"))
    return F.max(F.when(is_candidate, ordered))["value"]


def contraception_before_after(t: Tables, before: str = BEFORE_MEASURE, after: str = AFTER_MEASURE,
                               view_name: str | None = BEFORE_AFTER_VIEW) -> DataFrame:
    """Per flowsheet data id: latest accepted before- and after-visit answers and their method codes.

    Also registered as the temporary view ``view_name`` for reports that join on it.
    """
    rows = t.flowsheet_value.select("inpatient_data_id", "measure_id", "is_accepted", "line", "recorded_time",
                                    "record_id", "value")
    accepted = flag_is_yes("is_accepted")
    order = ("line", "recorded_time", "record_id")
    out = (rows.groupBy("inpatient_data_id")
           .agg(_latest_value(accepted & text_eq("measure_id", before), *order).alias("before_value"),
                _latest_value(accepted & text_eq("measure_id", after), *order).alias("after_value"))
           .select("inpatient_data_id", "before_value", contraception_code("before_value").alias("before_code"),
                   "after_value", contraception_code("after_value").alias("after_code")))
    return publish_view(out, view_name) if view_name else out


def contraception_method_changes(t: Tables, before: str = BEFORE_MEASURE, after: str = AFTER_MEASURE) -> DataFrame:
    """Visits per month by method before and after, unchanged methods and missing answers (code 0) included.

    A visit's month is that of its latest entry of either measure, accepted or not.
    """
    entered = (t.flowsheet_value.filter(text_in("measure_id", [before, after]))
               .groupBy("inpatient_data_id").agg(month_start(F.max("record_date")).alias("month")))
    codes = contraception_before_after(t, before, after, view_name=None).select("inpatient_data_id", "before_code", "after_code")
    return (entered.join(codes, "inpatient_data_id").groupBy("month", "before_code", "after_code")
            .agg(F.count(F.lit(1)).alias("visits")))


def flowsheet_wide_vitals(t: Tables, measures=VITAL_MEASURES) -> DataFrame:
    """One row per flowsheet record with the highest-line accepted value of each vital-sign measure."""
    ids = [m for _, m in measures]
    rows = (t.flowsheet_value.filter(flag_is_yes("is_accepted") & text_in("measure_id", ids))
            .select("record_id", "inpatient_data_id", "record_date", "line", "measure_id", "value"))
    vitals = [_latest_value(text_eq("measure_id", m), "line").alias(name) for name, m in measures]
    return (rows.groupBy("record_id")
            .agg(F.min("inpatient_data_id").alias("inpatient_data_id"), F.min("record_date").alias("record_date"),
                 *vitals)
            .select("record_id", "inpatient_data_id", "record_date", *[name for name, _ in measures]))


def run_contraception_method_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contraception_method_changes(Tables(spark, tables_dir))


def run_classify_contraception_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_contraception_text(Tables(spark, tables_dir))


def run_contraception_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contraception_before_after(Tables(spark, tables_dir))


def run_flowsheet_wide_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flowsheet_wide_vitals(Tables(spark, tables_dir))


def _method_code_sql(v: str) -> str:
    """The method rules as a DuckDB CASE expression over column ``v``."""
    lv = f"lower({v})"
    parts = [f"WHEN {v} IS NULL THEN {NULL_CODE}"]
    for code, kind, texts in METHOD_RULES:
        if kind == "equals":
            test = f"lower(rtrim({v})) = '{texts[0]}'"
        elif kind == "any":
            test = " OR ".join(f"contains({lv}, '{s}')" for s in texts)
        elif kind == "all":
            test = " AND ".join(f"contains({lv}, '{s}')" for s in texts)
        else:
            required, excluded = texts
            test = " AND ".join([f"contains({lv}, '{s}')" for s in required]
                                + [f"NOT contains({lv}, '{s}')" for s in excluded])
        parts.append(f"WHEN {test} THEN {code}")
    return "CASE " + " ".join(parts) + f" ELSE {OTHER_CODE} END"


CLASSIFY_CONTRACEPTION_TEXT_SQL = f"""
SELECT value, {_method_code_sql('value')} AS code, count(*) AS rows FROM flowsheet_value
WHERE rtrim(measure_id) IN ('9303', '9304') GROUP BY value
"""

CONTRACEPTION_BEFORE_AFTER_SQL = f"""
WITH acc AS (
  SELECT inpatient_data_id, rtrim(measure_id) AS m, value,
         row_number() OVER (PARTITION BY inpatient_data_id, rtrim(measure_id)
                            ORDER BY line DESC, recorded_time DESC, record_id DESC) AS rn
  FROM flowsheet_value WHERE lower(rtrim(is_accepted)) = 'y' AND rtrim(measure_id) IN ('9303', '9304')
),
ids AS (SELECT DISTINCT inpatient_data_id FROM flowsheet_value),
b AS (SELECT inpatient_data_id, value FROM acc WHERE m = '9303' AND rn = 1),
a AS (SELECT inpatient_data_id, value FROM acc WHERE m = '9304' AND rn = 1)
SELECT ids.inpatient_data_id, b.value AS before_value, {_method_code_sql('b.value')} AS before_code,
       a.value AS after_value, {_method_code_sql('a.value')} AS after_code
FROM ids LEFT JOIN b USING (inpatient_data_id) LEFT JOIN a USING (inpatient_data_id)
"""

FLOWSHEET_WIDE_VITALS_SQL = """
WITH v AS (
  SELECT *, rtrim(measure_id) AS m,
         row_number() OVER (PARTITION BY record_id, rtrim(measure_id) ORDER BY line DESC) AS rn
  FROM flowsheet_value WHERE lower(rtrim(is_accepted)) = 'y' AND rtrim(measure_id) IN ('11', '14', '5', '8')
)
SELECT record_id, min(inpatient_data_id) AS inpatient_data_id, min(record_date) AS record_date,
       max(value) FILTER (WHERE m = '11' AND rn = 1) AS height,
       max(value) FILTER (WHERE m = '14' AND rn = 1) AS weight,
       max(value) FILTER (WHERE m = '5' AND rn = 1) AS blood_pressure,
       max(value) FILTER (WHERE m = '8' AND rn = 1) AS pulse
FROM v GROUP BY record_id
"""

CONTRACEPTION_METHOD_CHANGES_SQL = f"""
WITH m AS (SELECT inpatient_data_id, date_trunc('month', max(record_date))::DATE AS month FROM flowsheet_value
           WHERE rtrim(measure_id) IN ('9303', '9304') GROUP BY ALL)
SELECT month, before_code, after_code, count(*) AS visits FROM m JOIN ({CONTRACEPTION_BEFORE_AFTER_SQL}) USING (inpatient_data_id) GROUP BY ALL
"""

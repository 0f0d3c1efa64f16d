"""Patient data quality and linkage: shared MRNs, linked-record groups, prenatal-to-outcome links.

Plan notes.  MRN conflicts are an aggregate per trimmed MRN joined back to
its patients.  Linked groups are connected components over the bipartite
graph patient — shared key (``connected_components``), so a guarantor account
shared by many family members adds one edge per member, not one per pair.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import text_eq
from carepath.operators.components import connected_components
from carepath.sources.tables import Tables


def mrn_conflicts(t: Tables) -> DataFrame:
    """Patients whose trimmed MRN is held by at least one other patient id."""
    patients = t.patient.select("patient_id", "mrn", "patient_name", "birth_date", F.trim("mrn").alias("_mrn"))
    shared = (patients.filter(F.col("_mrn").isNotNull()).groupBy("_mrn")
              .agg(F.count_distinct("patient_id").alias("shared_by")).filter(F.col("shared_by") >= 2))
    return patients.join(shared, "_mrn", "inner").select("patient_id", "mrn", "patient_name", "birth_date",
                                                          "shared_by")


def patient_link_groups(t: Tables) -> DataFrame:
    """Each patient's group of records linked through a shared account or trimmed MRN, transitively."""
    patients = t.patient.filter(F.col("patient_id").isNotNull())
    links = (patients.select("patient_id", F.concat(F.lit("account:"), F.col("account_id").cast("string"))
                             .alias("link_key"))
             .unionByName(patients.select("patient_id", F.concat(F.lit("mrn:"), F.trim("mrn")).alias("link_key"))))
    groups = connected_components(patients, "patient_id", links, "link_key")
    return groups.select("patient_id", F.col("component").alias("group_id"), F.col("component_size")
                         .alias("group_size"))


class PrenatalOutcomes(NamedTuple):
    """The linked pairs and the prenatal rows that name a hospital."""
    pairs: DataFrame
    prenatal: DataFrame


OUTCOME_REQUIRED = ["person_id", "encounter_ref", "outcome", "fetus_sex", "fetus_weight", "hospital",
                    "labor_induction"]


def prenatal_outcomes(t: Tables) -> PrenatalOutcomes:
    """Pair every prenatal row naming a hospital with every complete outcome row of the same person."""
    records = t.ob_record
    prenatal = records.filter(F.coalesce(text_eq("record_kind", "prenatal"), F.lit(False))
                              & F.col("hospital").isNotNull())
    complete = F.lit(True)
    for c in OUTCOME_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    outcomes = records.filter(F.coalesce(text_eq("record_kind", "outcome"), F.lit(False)) & complete)
    pairs = (prenatal.select("person_id", F.col("encounter_ref").alias("prenatal_encounter"), "pregnancy_number",
                             F.col("hospital").alias("prenatal_hospital"))
             .join(outcomes.select("person_id", F.col("encounter_ref").alias("outcome_encounter"), "outcome",
                                   "fetus_sex", "fetus_weight", F.col("hospital").alias("outcome_hospital"),
                                   "labor_induction"), "person_id", "inner"))
    return PrenatalOutcomes(pairs, prenatal)


def run_mrn_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrn_conflicts(Tables(spark, tables_dir))


def run_patient_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_link_groups(Tables(spark, tables_dir))


def run_prenatal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prenatal_outcomes(Tables(spark, tables_dir)).pairs


MRN_CONFLICTS_SQL = """
WITH s AS (SELECT trim(mrn) AS m, count(DISTINCT patient_id) AS shared_by FROM patient
           WHERE mrn IS NOT NULL GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2)
SELECT p.patient_id, p.mrn, p.patient_name, p.birth_date, s.shared_by FROM patient p JOIN s ON trim(p.mrn) = s.m
"""

PATIENT_LINK_GROUPS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT patient_id FROM patient WHERE patient_id IS NOT NULL),
edge AS (
  SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst FROM patient a JOIN patient b
    ON (a.account_id = b.account_id OR trim(a.mrn) = trim(b.mrn))
  WHERE a.patient_id IS NOT NULL AND b.patient_id IS NOT NULL
),
reach(src, dst) AS (
  SELECT patient_id, patient_id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edge e ON e.src = r.dst
),
g AS (SELECT src AS patient_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT patient_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

PRENATAL_OUTCOMES_SQL = """
SELECT p.person_id, p.encounter_ref AS prenatal_encounter, p.pregnancy_number, p.hospital AS prenatal_hospital,
       o.encounter_ref AS outcome_encounter, o.outcome, o.fetus_sex, o.fetus_weight, o.hospital AS outcome_hospital,
       o.labor_induction
FROM ob_record p JOIN ob_record o ON o.person_id = p.person_id
WHERE lower(rtrim(p.record_kind)) = 'prenatal' AND p.hospital IS NOT NULL
  AND lower(rtrim(o.record_kind)) = 'outcome' AND o.person_id IS NOT NULL AND o.encounter_ref IS NOT NULL
  AND o.outcome IS NOT NULL AND o.fetus_sex IS NOT NULL AND o.fetus_weight IS NOT NULL AND o.hospital IS NOT NULL
  AND o.labor_induction IS NOT NULL
"""

import math

import pytest
from pyspark.sql import functions as F

from carepath.plans import charges
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = ["flag_duplicate_charges", "late_posted_charges", "encounter_diagnoses", "diagnosis_top_codes"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(charges, f"run_{name}")(spark, sf_dir), duck, getattr(charges, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(charges, f"run_{name}")(spark, odd_dir), duck_odd,
                getattr(charges, f"{name.upper()}_SQL"))


def test_duplicate_group_sizes_equal_their_counts(spark, odd_dir):
    df = charges.run_flag_duplicate_charges(spark, odd_dir)
    sizes = df.groupBy("account_id", "batch_number", "amount").agg(F.count("*").alias("n"), F.min("dup_count").alias("lo"),
                                                                    F.max("dup_count").alias("hi"))
    assert sizes.filter("n <> lo or n <> hi").count() == 0
    assert df.filter("(dup_count > 1) <> (duplicate_flag = 1)").count() == 0


def test_amount_quantiles_within_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {r.cpt_code: r for r in charges.charge_amount_quantiles(t).collect()}
    groups = {}
    for r in charges.unique_charges(t).filter("void_date is null and amount is not null and cpt_code is not null") \
            .select("cpt_code", "amount").collect():
        groups.setdefault(r.cpt_code.strip().upper(), []).append(float(r.amount))
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row.n == n and row.p50 <= row.p90
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = values[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= v <= hi


def test_top_codes_are_ranked_without_gaps(spark, sf_dir):
    df = charges.run_diagnosis_top_codes(spark, sf_dir)
    per = df.groupBy("department_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per.filter("n <> top or top > 10").count() == 0

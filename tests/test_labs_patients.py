import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carepath.operators.components import connected_components
from carepath.plans import labs, patients
from carepath.sources.tables import Tables
from tests.oracle import assert_same

CASES = [(labs, "lab_results_rollup"), (labs, "standing_order_results"), (patients, "patient_link_groups"),
         (patients, "prenatal_outcomes")]


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, sf_dir, duck, module, name):
    assert_same(getattr(module, f"run_{name}")(spark, sf_dir), duck, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, module, name):
    assert_same(getattr(module, f"run_{name}")(spark, odd_dir), duck_odd, getattr(module, f"{name.upper()}_SQL"))


def test_rollup_is_published_as_a_view(spark, small_dir):
    labs.lab_results_rollup(Tables(spark, small_dir))
    assert spark.table(labs.ROLLUP_VIEW).count() == labs.run_lab_results_rollup(spark, small_dir).count()


def test_turnaround_ignores_clock_changes_of_the_session_zone(spark):
    rows = spark.sql("""SELECT 1L AS order_id, DATE '2024-03-10' AS specimen_taken_date,
                        TIMESTAMP_NTZ '2024-03-10 12:30:00' AS result_time, 'hiv' AS result_kind""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = labs.lab_turnaround_quantiles(SimpleNamespace(lab_result=rows)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (got.n, got.p50, got.p90) == (1, 12.5, 12.5)


def test_turnaround_quantiles_within_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {(r.result_kind, r.month): r for r in labs.lab_turnaround_quantiles(t).collect()}
    groups = {}
    rows = t.lab_result.dropDuplicates(["order_id"]).filter(
        "specimen_taken_date is not null and result_time is not null and result_kind is not null").collect()
    for r in rows:
        start = dt.datetime.combine(r.specimen_taken_date, dt.time())
        groups.setdefault((r.result_kind, r.specimen_taken_date.replace(day=1)), []).append(
            (r.result_time - start).total_seconds() / 3600)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = values[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo - 1e-9 <= v <= hi + 1e-9


def _made_up_patients(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, mrn string, patient_name string, birth_date date, "
                                       "account_id long")


def test_mrn_conflicts_ignore_padding_and_nulls(spark):
    # Made-up patients: Z1 and Z2 share an MRN up to spaces; Z3 and Z4 have no MRN.
    rows = [("Z1", "0042", "A", None, 1), ("Z2", " 0042 ", "B", None, 2), ("Z3", None, "C", None, 3),
            ("Z4", None, "D", None, 4), ("Z5", "0043", "E", None, 5)]
    t = Tables(spark, None).with_table("patient", _made_up_patients(spark, rows))
    got = {(r.patient_id, r.shared_by) for r in patients.mrn_conflicts(t).collect()}
    assert got == {("Z1", 2), ("Z2", 2)}


def test_link_groups_close_over_chains(spark):
    # Made-up chain: Z5-Z4 share an account, Z4-Z3 an MRN, Z3-Z2 an account; Z9 stands alone.
    rows = [("Z5", "1", "A", None, 100), ("Z4", "2", "B", None, 100), ("Z3", "2 ", "C", None, 200),
            ("Z2", "3", "D", None, 200), ("Z9", None, "E", None, None)]
    t = Tables(spark, None).with_table("patient", _made_up_patients(spark, rows))
    got = {r.patient_id: (r.group_id, r.group_size) for r in patients.patient_link_groups(t).collect()}
    assert got == {"Z5": ("Z2", 4), "Z4": ("Z2", 4), "Z3": ("Z2", 4), "Z2": ("Z2", 4), "Z9": ("Z9", 1)}


def test_components_on_a_long_path_match_brute_force(spark):
    # A path of 30 nodes linked through consecutive keys, in shuffled order.
    n = 30
    order = [(i * 7) % n for i in range(n)]
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in order], "node string")
    links = spark.createDataFrame([(f"n{i:02d}", f"k{i}") for i in order] + [(f"n{i:02d}", f"k{i - 1}")
                                                                            for i in order if i > 0],
                                  "node string, key string")
    got = connected_components(nodes, "node", links, "key").collect()
    assert {r.component for r in got} == {"n00"} and {r.component_size for r in got} == {n}


def _union_find(pairs, nodes):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    by_key = {}
    for v, k in pairs:
        by_key.setdefault(k, []).append(v)
    for members in by_key.values():
        for v in members[1:]:
            a, b = find(members[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_converge_in_few_rounds_on_a_long_chain(spark):
    # A chain of 200 nodes, each linked to the next through its own key, in
    # shuffled order: plain label spreading would need about 200 rounds.
    n = 200
    order = [(i * 73) % n for i in range(n)]
    names = [f"c{i:03d}" for i in order]
    pairs = [(f"c{i:03d}", f"k{i}") for i in order] + [(f"c{i:03d}", f"k{i - 1}") for i in order if i > 0]
    nodes = spark.createDataFrame([(v,) for v in names], "node string")
    links = spark.createDataFrame(pairs, "node string, key string")
    got = connected_components(nodes, "node", links, "key", max_rounds=20).collect()
    assert {r.node: (r.component, r.component_size) for r in got} == _union_find(pairs, names)


def test_components_match_union_find_on_mixed_groups(spark):
    # Made-up links: stars, a cycle, a key shared by many nodes, isolated nodes
    # and NULL keys.
    import random
    rng = random.Random(7)
    names = [f"m{i:03d}" for i in range(120)]
    pairs = [(v, f"k{rng.randrange(60)}") for v in names[:90] for _ in range(rng.randrange(3))]
    pairs += [(v, "hub") for v in names[90:105]]
    pairs += [(names[i], f"ring{i % 5}") for i in range(105, 115)] + [(names[i], f"ring{(i + 1) % 5}")
                                                                       for i in range(105, 115)]
    nodes = spark.createDataFrame([(v,) for v in names], "node string")
    links = spark.createDataFrame(pairs + [(names[0], None), (names[119], None)], "node string, key string")
    got = connected_components(nodes, "node", links, "key").collect()
    assert {r.node: (r.component, r.component_size) for r in got} == _union_find(pairs, names)

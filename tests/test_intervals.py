import datetime as dt
import random

from carepath.operators.intervals import join_periods, join_within_days, period_table, weekly_periods


def test_join_within_days_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2024, 1, 1)
    # Made-up visits: a few patients, one with many rows, plus a NULL patient.
    idx = [(rnd.choice(["a", "b", "hot", None]), base + dt.timedelta(days=rnd.randrange(200)))
           for _ in range(300)]
    ev = [(rnd.choice(["a", "b", "hot", "hot", None]), base + dt.timedelta(days=rnd.randrange(260)), i)
          for i in range(500)]
    for lo, hi in [(1, 30), (0, 0), (1, 1), (-1, 1), (1, 90)]:
        idf = spark.createDataFrame(idx, "pid string, d date")
        edf = spark.createDataFrame(ev, "pid string, e date, eid int")
        got = sorted((r.pid, r.d, r.e, r.eid) for r in
                     join_within_days(idf, edf, "pid", "d", "e", lo, hi).collect())
        want = sorted((p, d, e, i) for p, d in idx for q, e, i in ev
                      if p is not None and p == q and lo <= (e - d).days <= hi)
        assert got == want, (lo, hi)


def test_join_periods_keeps_gaps_out_and_overlaps_twice(spark):
    periods = period_table(spark, [("p1", dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
                                   ("p2", dt.date(2024, 1, 3), dt.date(2024, 1, 4)),
                                   ("p3", dt.date(2024, 1, 10), dt.date(2024, 1, 10))])
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 3, 9)), (2, dt.datetime(2024, 1, 6, 9)),
                                  (3, dt.datetime(2024, 1, 10, 23, 59))], "id int, ts timestamp_ntz")
    got = sorted((r.id, r.period_label) for r in join_periods(rows, "ts", periods).collect())
    assert got == [(1, "p1"), (1, "p2"), (3, "p3")]


def test_weekly_periods():
    weeks = weekly_periods(dt.date(2024, 1, 1), 9)
    assert weeks[0] == ("week_1", dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    assert weeks[8] == ("week_9", dt.date(2024, 2, 26), dt.date(2024, 3, 3))

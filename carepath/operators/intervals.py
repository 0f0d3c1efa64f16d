"""Joins on date ranges without nested loops.

Spark plans a join whose only condition is a range as a nested-loop join.
These operators turn each range condition into an equi-join:

* ``join_within_days`` (follow-up windows such as 1–30 days after a visit)
  joins on the entity key plus a date bucket.  Event dates fall into buckets
  as wide as the window; each index row looks in the (at most two) buckets that
  its window overlaps, and an exact range filter finishes the job.  The work
  per index row is bounded by the events of one entity in two buckets, not by
  all the entity's events, so a patient with a huge history does not produce
  every pair of visits.
* ``join_as_of`` gives each row the entry of a dated history that was valid on
  its day.  It looks each key and day up once, however many rows share them.
* ``join_periods`` puts a row in every closed calendar period that contains
  its day by expanding the (small, parameter-sized) calendar to one row per
  day and joining on the day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _day_number(c: Column) -> Column:
    return F.unix_date(c)


def join_within_days(index: DataFrame, events: DataFrame, key: str, index_date: str,
                     event_date: str, lo: int, hi: int) -> DataFrame:
    """Pairs where ``events.key = index.key`` and ``event_date`` is ``lo``..``hi`` days after ``index_date``.

    ``index`` and ``events`` must not share column names other than ``key``.
    Both bounds are inclusive.  Each matching pair appears once: an event lies
    in exactly one bucket and the two buckets an index row probes differ.
    Callers that need index rows without a match aggregate the pairs and
    left-join the result back.
    """
    if hi < lo:
        raise ValueError("hi must not be below lo")
    width = hi - lo + 1
    ev = (events.withColumnRenamed(key, "_event_key")
          .withColumn("_event_bucket", F.floor(_day_number(F.col(event_date)) / F.lit(width))))
    first = F.floor((_day_number(F.col(index_date)) + F.lit(lo)) / F.lit(width))
    idx = index.withColumn("_index_bucket", F.explode(F.array(first, first + F.lit(1))))
    cond = ((F.col(key) == F.col("_event_key"))
            & (F.col("_index_bucket") == F.col("_event_bucket"))
            & (F.col(event_date) >= F.date_add(F.col(index_date), lo))
            & (F.col(event_date) <= F.date_add(F.col(index_date), hi)))
    out_cols = list(index.columns) + [c for c in events.columns if c != key]
    return idx.join(ev, cond, "inner").select(*out_cols)


def join_as_of(rows: DataFrame, history: DataFrame, key: str, day: str, since: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the latest ``history`` entry of their ``key`` from ``since`` on or before ``day``.

    Rows without such an entry get NULLs.  Of entries that start on one day, the
    greatest counts, compared by ``columns`` from left to right.  The days asked
    for and the days on which an entry starts are sorted together per key, so a
    key never has more rows in that sort than the calendar has days.
    """
    entries = (history.groupBy(F.col(key).alias("_key"), F.col(since).alias("_day"))
               .agg(F.max(F.struct(*columns)).alias("_entry")))
    asked = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day")).distinct().filter("_key IS NOT NULL AND _day IS NOT NULL")
    # The frame reaches to the end of the current day, so an entry of the same day counts.
    so_far = Window.partitionBy("_key").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = (entries.unionByName(asked, allowMissingColumns=True)
             .withColumn("_entry", F.last("_entry", ignorenulls=True).over(so_far))
             .groupBy("_key", "_day").agg(F.first("_entry").alias("_entry")))
    return (rows.join(valid, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
            .select(*rows.columns, *[F.col("_entry")[c].alias(c) for c in columns]))


def period_table(spark: SparkSession, periods: Sequence[tuple[str, _dt.date, _dt.date]]) -> DataFrame:
    """A typed table of labelled closed date ranges (label, start_date, end_date)."""
    schema = T.StructType([T.StructField("period_label", T.StringType(), False),
                           T.StructField("start_date", T.DateType(), False),
                           T.StructField("end_date", T.DateType(), False)])
    return spark.createDataFrame(list(periods), schema)


def weekly_periods(first_day: _dt.date, weeks: int) -> list[tuple[str, _dt.date, _dt.date]]:
    """``weeks`` consecutive seven-day periods labelled ``week_1``, ``week_2``, …"""
    return [(f"week_{i + 1}", first_day + _dt.timedelta(days=7 * i),
             first_day + _dt.timedelta(days=7 * i + 6)) for i in range(weeks)]


def join_periods(df: DataFrame, day: Column | str, periods: DataFrame) -> DataFrame:
    """Rows of ``df`` paired with every period whose closed range holds ``day``.

    Rows in gaps between periods drop out; overlapping periods each get a copy.
    The calendar is expanded to one row per day; Spark broadcasts it if it is
    small enough.
    """
    day_col = F.col(day) if isinstance(day, str) else day
    days = periods.select("*", F.explode(F.sequence("start_date", "end_date")).alias("_period_day"))
    return (df.withColumn("_row_day", F.to_date(day_col))
            .join(days, F.col("_row_day") == F.col("_period_day"), "inner")
            .drop("_row_day", "_period_day"))

"""Multi-level metrics: one aggregate over several grouping sets in one pass.

Spark expands each input row once per grouping set and aggregates all levels
in a single shuffle.  The level of a result row is identified by a bit mask of
the columns that were rolled up, the first column being the highest bit
(``grouping_level_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouping_level_id(level_columns: Sequence[str]) -> Column:
    """Bit mask of rolled-up columns: ``sum(grouping(c_i) << (n - 1 - i))``.

    Spark's ``grouping_id`` must name every grouping column; this mask covers
    only ``level_columns`` so that columns present in every set (a date) do
    not shift it.
    """
    n = len(level_columns)
    mask = F.lit(0)
    for i, c in enumerate(level_columns):
        mask = mask + F.grouping(c).cast("int") * F.lit(1 << (n - 1 - i))
    return mask


def level_metrics(df: DataFrame, level_columns: Sequence[str], levels: Sequence[Sequence[str]],
                  always: Sequence[str], aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate ``df`` at each level (a subset of ``level_columns``) crossed with ``always``.

    Returns ``level_id``, every level column (NULL when rolled up), the
    ``always`` columns and the aggregates.  No grand-total set is added.
    """
    sets = [[*level, *always] for level in levels]
    cols = [*level_columns, *always]
    return (df.groupingSets(sets, *cols)
            .agg(*aggregates, grouping_level_id(level_columns).alias("level_id")))

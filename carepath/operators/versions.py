"""Choosing one row per key: current versions, latest records, de-duplication.

``latest_by`` uses ``max_by`` on a struct of the wanted columns rather than a
``row_number`` window.  ``max_by`` is an ordinary aggregate, so Spark computes a
partial result on the map side before the shuffle: a key that holds a third of
all rows is reduced to one row per input partition instead of being sorted in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_by(df: DataFrame, keys: str | Sequence[str], order: Column | str | Sequence[Column | str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    ``order`` may be several columns; they are compared left to right as a
    struct (NULLs sort lowest).  Rows tied on the whole order must be
    interchangeable, or the order must include a unique tie-break.
    Returns ``keys`` plus ``columns`` (default: every other column).
    """
    keys = _as_list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in orders])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order_struct).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def current_encounters(encounter: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of each encounter: its version with the latest ``updated_at``.

    Versions equal in ``encounter_id`` and ``updated_at`` are exact copies, so the
    choice among them does not matter.  The result is hash-partitioned by
    ``encounter_id``, which later joins on that key reuse without a new shuffle.
    """
    return latest_by(encounter, "encounter_id", "updated_at", columns)


def distinct_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Drop exact re-sends whose key says they are copies.

    Only valid where rows that share the key are known to be identical.  Then a
    whole-row ``distinct`` keeps the same rows as ``dropDuplicates(keys)`` but
    plans as a hash aggregate with a map-side combine; ``dropDuplicates`` on a
    subset keeps the other columns with ``first``, which falls back to a
    sort-based aggregate once a column is a string or decimal.  ``keys`` stays
    in the signature to document which columns make rows copies.
    """
    _as_list(keys)
    return df.distinct()


def rows_at_latest(df: DataFrame, keys: str | Sequence[str], order: str) -> DataFrame:
    """Every row whose ``order`` equals the greatest value of its key, ties and copies kept.

    Computed as an aggregate of the latest value joined back on key and value,
    so no window has to hold a whole key in one task.
    """
    keys = _as_list(keys)
    latest = (df.groupBy(*keys).agg(F.max(order).alias("_latest"))
              .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_latest"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col(order) == F.col("_latest")]
    return df.join(latest, cond, "inner").select(*df.columns)

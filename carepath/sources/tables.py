"""Reading the extract tables.

A ``Tables`` object hands out one lazy DataFrame per extract table, read from
``<tables_dir>/<name>.parquet`` with its declared schema.  Nothing is read until
a report's plan runs; Catalyst then prunes the columns and pushes the filters of
that report into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.sources.schemas import SCHEMAS


def table_scan(spark: SparkSession, source: str | None, name: str) -> DataFrame:
    """Read one table: ``source/name.parquet`` when a folder is given, else the catalog table ``name``.

    A qualified catalog name (``db.schema.table``) is passed to ``spark.table`` as it is.
    """
    if source is None:
        return spark.table(name)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{source.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).charge`` is the charge DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str | None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = table_scan(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "tables_dir"):
            raise AttributeError(name)
        return self.get(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy in which ``name`` is replaced by ``df`` (for derived or cleaned inputs)."""
        other = Tables(self.spark, self.tables_dir)
        other._cache = dict(self._cache)
        other._cache[name] = df
        return other

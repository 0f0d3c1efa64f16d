"""Publishing results: reusable stages, named views and named result sets."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepath.session import file_system, scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_stage(df: DataFrame, name: str, *partition_by: str) -> str:
    """Write an intermediate result to a new folder under the shared working folder, and name that folder.

    The shuffle files of the stage are of no use once it is written, so Spark is
    told to remove them at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"stage-{name}")
    usual = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, usual)
    return path


def materialize_stage(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write an intermediate result once to the shared working folder and read it back.

    Several reports can then read the stage without recomputing it, and its
    lineage is cut: a lost executor re-reads the stage, not the raw tables.
    Each call writes a new folder, so a running report never sees a stage
    replaced under it.  A job that ends before its stages are of no more use
    takes them from ``Stages`` instead, which removes them.  A reader that
    filters on one of the ``partition_by`` columns opens only the files it needs.
    """
    path, reader = write_stage(df, name, *partition_by), df.sparkSession.read
    # A partitioned stage without rows has no files to take a schema from.
    return (reader.schema(df.schema) if partition_by else reader).parquet(path)


class Stages:
    """The stages that several reports of one job share.

    A stage is known by its name and its inputs (a table folder, parameters):
    the first report that asks for it has it computed and written, the others
    read it.  Used in a ``with`` block, whose end removes all its stages::

        with Stages(spark) as stages:
            cohort = stages.get("cohort", lambda: followup_cohort(t), t.tables_dir)
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[tuple[Hashable, ...], str] = {}

    def get(self, name: str, build: Callable[[], DataFrame], *inputs: Hashable) -> DataFrame:
        if (name, *inputs) not in self._paths:
            self._paths[name, *inputs] = write_stage(build(), name)
        return self.spark.read.parquet(self._paths[name, *inputs])

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *error: object) -> None:
        while self._paths:
            _, path = self._paths.popitem()
            fs, folder = file_system(self.spark, path)
            fs.delete(folder, True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so that SQL and other reports can read it by name."""
    df.createOrReplaceTempView(name)
    return df


def export_results(spark: SparkSession, results: dict[str, DataFrame], root: str,
                   fmt: str = "parquet") -> DataFrame:
    """Write each named result set to ``root/<name>`` (replacing an earlier run).

    Returns one row per output with its name and row count, counted from what
    was written.
    """
    counts = []
    for name, df in results.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
            written = spark.read.option("header", "true").csv(path)
        else:
            writer.format(fmt).save(path)
            written = spark.read.format(fmt).load(path)
        counts.append((name, written.count()))
    schema = T.StructType([T.StructField("output", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)

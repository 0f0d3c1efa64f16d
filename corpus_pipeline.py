"""From raw documents to packed training batches.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
writes it as Parquet and hands the stored rows to the next stage, so a lost
executor never sends work back further than one stage.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.llm.exact import drop_exact_copies
from carepath.llm.fertility import keep_good_documents
from carepath.llm.mixing import mix_documents
from carepath.llm.packing import pack_documents
from carepath.llm.similar import keep_one_of_similar
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def exact_copies_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_copies(docs)


def similar_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near copies: five-word shingles, 80 % of them shared."""
    return keep_one_of_similar(docs, size=5, percent=80)


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its place in a padded batch."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("exact copies", exact_copies_stage),
    ("near copies", similar_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = table_scan(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

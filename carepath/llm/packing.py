"""Packing documents into padded batches of a fixed token budget.

All documents of a batch are padded to its bucket's length.  A histogram of the
lengths of the whole corpus goes into a dynamic program that finds the bucket
boundaries with the least padding.  Within a bucket, documents follow one
another in random order, each row with a place of its own, so that the copies of
a repeated document end up in different batches.  Every batch but the bucket's
last holds as many as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.mixing import RANGES_PER_PARTITION, key_range, mix_key
from carepath.llm.text import word_count
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

TOKEN_BUDGET = 65_536
N_BUCKETS = 16
STEPS_PER_OCTAVE = 128


def length_step(length: Column) -> Column:
    """Histogram step of a length: exact up to 256, then 128 steps for each doubling, so a few thousand in all."""
    octave = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 7, F.lit(0)).cast("int")
    return F.call_function("shiftleft", F.call_function("shiftright", length, octave), octave)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Bucket lengths, ascending, that pad ``counts`` documents of the given ascending ``lengths`` the least.

    ``cost[j]`` is the padded size of the shortest ``j`` steps in at most k
    buckets; each round lets one more bucket end at every step.
    """
    if len(lengths) == 0:
        return []
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost = np.concatenate([[0.0], lengths * before[1:]])
    starts = [np.zeros(len(lengths) + 1, int)]
    for _ in range(1, min(n_buckets, len(lengths))):
        start = np.zeros(len(lengths) + 1, int)
        new = cost.copy()
        for j in range(1, len(lengths) + 1):
            options = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            start[j] = np.argmin(options)
            new[j] = options[start[j]]
        cost = new
        starts.append(start)
    bounds, end = [], len(lengths)
    for start in reversed(starts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = start[end]
    return sorted(bounds)


def pack_documents(docs: DataFrame, length: Column | None = None, token_budget: int = TOKEN_BUDGET,
                   n_buckets: int = N_BUCKETS, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, length, padded_length, batch_id, slot``.

    ``length`` is the documents' number of tokens; by default, words.  Every
    document is packed whole.  Documents in a batch share ``padded_length`` and
    together stay within ``token_budget``; a longer document has a batch of its
    own.  Null and empty texts have length 0 and join the shortest bucket.
    ``batch_id`` is unique over all buckets; ``slot`` counts from 0 in a batch.
    The same files read with the same settings give the same batches.
    """
    spark = docs.sparkSession
    length = word_count(F.col("text")) if length is None else F.coalesce(length.cast("long"), F.lit(0).cast("long"))
    key = mix_key(F.concat_ws(" ", "doc_id", F.monotonically_increasing_id()), seed)
    lengths = materialize_stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.alias("length"), key.alias("key")), "lengths")
    steps = (lengths.groupBy(length_step(F.col("length")).alias("step"))
             .agg(F.max("length").alias("length"), F.count("*").alias("n")).orderBy("length").collect())
    bounds = best_boundaries(np.array([r.length for r in steps], float), np.array([r.n for r in steps], float), n_buckets) or [0]

    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = sum((F.when(F.col("length") > b, 1).otherwise(0) for b in bounds[:-1]), F.lit(0))
    keyed = lengths.select("doc_id", "length", "key", key_range(F.col("key"), ranges).alias("key_range"), bucket.alias("bucket"))
    counts = materialize_stage(keyed.groupBy("bucket", "key_range").agg(F.count("*").alias("n")), "pack-ranges")
    before = F.sum("n").over(Window.partitionBy("bucket").orderBy("key_range")) - F.col("n")
    starts = materialize_stage(counts.select(F.col("bucket").alias("b"), F.col("key_range").alias("r"), before.alias("before")),
                               "pack-starts")

    in_range = F.row_number().over(Window.partitionBy("bucket", "key_range").orderBy("key", "doc_id", "length"))
    padded = F.array(*[F.lit(b).cast("long") for b in bounds])[F.col("bucket")]
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest(padded, F.lit(1))), F.lit(1)).cast("long")
    place = F.col("before") + F.col("in_range") - 1
    ranked = keyed.withColumn("in_range", in_range).join(starts, (F.col("bucket") == F.col("b")) & (F.col("key_range") == F.col("r")))
    return ranked.select("doc_id", "length", padded.alias("padded_length"),
                         (F.floor(place / per_batch) * len(bounds) + F.col("bucket")).cast("long").alias("batch_id"),
                         (place % per_batch).cast("int").alias("slot"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(table_scan(spark, tables_dir, "documents"))

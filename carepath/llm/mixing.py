"""Mixing document sources to target shares of the training budget.

Documents get a hash-random key.  Word counts are summed per source and key
range, the range sums are accumulated in key order, and the range in which a
source reaches its budget is sorted row by row to find the exact cut.  The
result is one threshold per source: whether a document is taken, and how often,
follows from its own key, so applying a mix neither shuffles nor joins texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.text import unused_name, word_count
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
RANGES_PER_PARTITION = 16


def mix_key(doc_id: Column, seed: int) -> Column:
    """Random but repeatable 63-bit position of a document in its source's order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id.cast("string")), 1)


def key_range(key: Column, ranges: int) -> Column:
    """Which of ``ranges`` equal parts of the key space holds a key."""
    return F.shiftright(F.shiftright(key, 31) * ranges, 32)


def source_targets(totals: DataFrame, budget_share: float, max_repeats: int,
                   weights: DataFrame | None = None) -> DataFrame:
    """``source, source_size, target``: the budget shared by weight, none above ``max_repeats`` times its source.

    ``totals`` has one row (source, source_size) per source, ``weights`` one
    (source, weight); a source it does not list weighs 0.  Without ``weights``,
    sources in code point order, null last, weigh 3, 1, 2, repeating.  What a
    capped source cannot take goes to the others by weight: going through the
    sources in the order in which they fill up, the words and weights still
    left give the level to which all others are filled.
    """
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last())) - 1
        weighted = totals.withColumn("weight", F.array(*[F.lit(w) for w in WEIGHT_CYCLE])[place % len(WEIGHT_CYCLE)])
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        weighted = totals.join(given, F.col("source").eqNullSafe(F.col("named")), "left").fillna(0.0, ["weight"])
    weighted = (weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))))
    whole = Window.partitionBy(F.lit(0))
    before = whole.orderBy(F.col("full_at").asc_nulls_last(), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(whole) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", F.when(F.col("weight") > 0, words_left / weight_left))
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(whole)
    target = F.when(F.col("weight") > 0, F.least("cap", F.coalesce(level * F.col("weight"), "cap"))).otherwise(0.0)
    return levelled.select("source", "source_size", target.alias("target"))


def plan_mix(sizes: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, weights: DataFrame | None = None,
             seed: int = 0) -> DataFrame:
    """How to take each source: ``source, source_size, target, epochs, cut_range, last, ranges, seed``.

    ``sizes`` is a stored table (doc_id, source, size).  A source is taken
    ``epochs`` times as a whole, then once more up to the document boundary
    nearest to what is left of its target.
    """
    ranges = RANGES_PER_PARTITION * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = mix_key(F.col("doc_id"), seed)
    keyed = sizes.select("source", "doc_id", "size", key.alias("key"), key_range(key, ranges).alias("key_range"))
    sums = materialize_stage(keyed.groupBy("source", "key_range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), budget_share, max_repeats, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize_stage(targets.withColumn("epochs", whole)
                                .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    # The key range in which each source's last epoch ends, then the row within that range.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("key_range")) - F.col("words")
    rests = targets.select(F.col("source").alias("named"), "rest")
    ends = (sums.withColumn("before", before).join(rests, F.col("source").eqNullSafe(F.col("named")))
            .filter("rest > 0 AND before <= rest")
            .groupBy("source").agg(F.max(F.struct("key_range", "before", "rest")).alias("end")))
    ends = materialize_stage(ends.select(F.col("source").alias("ending"), F.col("end.key_range").alias("cut_range"),
                                         "end.before", "end.rest"), "mix-ends")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    last = (keyed.join(ends, F.col("source").eqNullSafe(F.col("ending")) & (F.col("key_range") == F.col("cut_range")))
            .withColumn("middle", F.col("before") + running - F.col("size") / 2)
            .filter("middle <= rest")
            .groupBy(F.col("source").alias("cut")).agg(F.max(F.struct("key", "doc_id")).alias("last")))
    plan = (targets.join(ends.select("ending", "cut_range"), F.col("source").eqNullSafe(F.col("ending")), "left")
            .join(last, F.col("source").eqNullSafe(F.col("cut")), "left"))
    return materialize_stage(plan.select("source", "source_size", "target", "epochs", "cut_range", "last",
                                         F.lit(ranges).alias("ranges"), F.lit(seed).alias("seed")), "mix-plan")


def _times_taken(doc_id: Column, plan: DataFrame) -> Column:
    key = mix_key(doc_id, plan["seed"])
    in_last_epoch = ((key_range(key, plan["ranges"]) < plan["cut_range"])
                     | (F.struct(key.alias("key"), doc_id.alias("doc_id")) <= plan["last"]))
    return (plan["epochs"] + F.coalesce(in_last_epoch, F.lit(False)).cast("int")).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Stored table (doc_id, source, size) with each whole text's number of words; null has none."""
    return materialize_stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                         word_count(F.col("text")).alias("size")), "sizes")


def mix_report(docs: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, weights: DataFrame | None = None,
               seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, source, times``.

    ``taken`` is the number of words that the mix takes from the document, with
    repeats.  Documents without words take none.  Rows that share a ``doc_id``
    and source are taken together.  An empty table gives an empty result.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, budget_share, max_repeats, weights, seed)
    return (sizes.join(plan, sizes["source"].eqNullSafe(plan["source"]))
            .select(sizes["doc_id"], "size", "source_size", "target",
                    (F.col("size") * _times_taken(sizes["doc_id"], plan)).alias("taken"),
                    sizes["source"], _times_taken(sizes["doc_id"], plan).alias("times")))


def mix_documents(docs: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, weights: DataFrame | None = None,
                  seed: int = 0) -> DataFrame:
    """``docs`` in the target mix: each row as often as the mix takes it, with the columns of ``docs``."""
    plan = plan_mix(document_sizes(docs), budget_share, max_repeats, weights, seed)
    copy = unused_name(docs, "copy")
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["source"]))
    times = _times_taken(docs["doc_id"].cast("long"), plan)
    return (taken.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times)).alias(copy)).drop(copy))


def run_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_report(table_scan(spark, tables_dir, "documents"))

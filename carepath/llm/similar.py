"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Two sets that are similar enough differ in few members.  Each set is cut by
hash range into more blocks than that, so any two linked sets agree in a known
number of whole blocks.  Index lists hold the sets that share a block at one
position.  As long as linked sets still share a block, each set leaves its
longest lists, so a passage that many texts quote brings none of them together;
sets that share no list are skipped without being looked at.  The sets that meet
under one leader of such lists are compared together, and there each set's
answers are derived from those of the group's majority set: only the few
members in which a set differs from it are looked up.  Every link is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.bloom import bits_for, may_contain, seen_filters
from carepath.llm.text import materialize_texts, mixed, prefix_hash, raw_texts, span_hashes, unused_name, window_hashes, word_spans
from carepath.operators.components import connected_components
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

SHINGLE_WORDS = 3
PERCENT = 90
#: Sets below this similarity can be more than one size level apart and would not meet.
LEAST_PERCENT = 67
#: Members of the sets compared in one task; larger groups are split into pairs of blocks of half that size.
GROUP_MEMBERS = 8_000_000
#: How often a group's leader is replaced by the leader it has itself.
LEADER_STEPS = 1
#: Blocks added for each member in which linked sets may differ; more blocks let a set leave more of its long lists.
SPARE_SHARE = 0.15


def _size_levels() -> np.ndarray:
    """First set size of each size level; linked sets are in the same or in neighbouring levels."""
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(max(levels[-1] + 1, levels[-1] * 3 // 2))
    return np.array(levels)


LEVELS = _size_levels()


def shingles(raw: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending distinct hashes of a text's ``size``-word shingles; a shorter text is one shingle.  A-Z count as a-z."""
    starts, ends = word_spans(raw)
    words = span_hashes(prefix_hash(raw, fold_case=True), starts, ends)
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))


def block_keys(found: np.ndarray, percent: int = PERCENT) -> list[tuple[np.ndarray, int]]:
    """Index keys of a set, one for each block, and how many of them it can do without; at each size level where it can meet a linked set.

    Sets linked at ``percent`` whose sizes stay below ``top`` differ in at most
    (100 - percent) / (100 + percent) * 2 * top members, and in no more blocks.
    There are ``spare`` blocks and one more than that, so linked sets agree in
    more than ``spare`` blocks.  Blocks without members say nothing and are left
    out, unless a set has more than ``spare`` of them.  What remains of the
    spare ones is the number of keys that the set can do without: if each set
    leaves out its first ones in an order that all sets use, the last key that
    two linked sets share is still there in both.
    """
    if len(found) == 0:
        return []
    level = int(np.searchsorted(LEVELS, len(found), "right")) - 1
    levels = [level] + [level + 1] * bool(100 * len(found) >= percent * LEVELS[level + 1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found), dtype=np.uint64)])
    keys = []
    for level in levels:
        differences = int((100 - percent) * 2 * (LEVELS[level + 1] - 1) // (100 + percent))
        likely = 1.3 * differences  # blocks, to judge how many of a set of this level are empty
        usual = likely * np.exp(-LEVELS[level] / max(likely, 1))
        spare = int(np.ceil(usual + 3 * np.sqrt(usual) + SPARE_SHARE * differences))
        blocks = differences + spare + 1
        place = np.arange(blocks, dtype=np.uint64)
        cuts = np.append(np.searchsorted(found, place * np.uint64((2**64 - 1) // blocks)), len(found))
        signs = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + mixed(place * np.uint64(1 << 20) + np.uint64(level))).view(np.int64)
        filled = cuts[1:] > cuts[:-1]
        left = spare - int(blocks - filled.sum())
        keys.append((signs[filled], left) if left >= 0 else (signs, 0))
    return keys


_SKETCH = "doc_id long, n_shingles long, set_id binary, set_no long, keys array<long>, n_keys array<int>, n_spare array<int>"


def _sketched(size: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, keys = [], [], []
            for raw in raw_texts(batch["text"]):
                found = shingles(raw, size)
                n.append(len(found))
                ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(block_keys(found, percent))
            numbers = pa.array(np.frombuffer(b"".join(ids), np.int64)[::2])
            columns = {
                "doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "set_id": pa.array(ids, pa.binary()), "set_no": numbers,
                "keys": pa.array([np.concatenate([k for k, _ in own]) if own else [] for own in keys], pa.list_(pa.int64())),
                "n_keys": pa.array([[len(k) for k, _ in own] for own in keys], pa.list_(pa.int32())),
                "n_spare": pa.array([[spare for _, spare in own] for own in keys], pa.list_(pa.int32()))}
            yield pa.record_batch(columns)
    return sketch


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        # With nulls in it, a column would turn into floats, which cannot tell large ids apart.
        yield mixed(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))


def _sets_of(wanted, size: int):
    """Sets of the documents whose id may be among the ``wanted``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = may_contain(wanted.value, next(_id_hashes([batch]))) if len(batch) else np.zeros(0, bool)
            batch = batch.filter(pa.array(hit))
            sets = [shingles(raw, size).tobytes() for raw in raw_texts(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "members"])
    return build


def linked_labels(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of the first set that it reaches through links, itself included.

    A set's distance to every other one follows from how both differ from the
    majority set: the two differences, less twice what they share.  Sets that
    already belong with the most typical set are not looked up again, as any
    link of theirs is found from its other end.
    """
    sizes, half = np.array([len(s) for s in sets]), len(sets) // 2
    ordered = np.sort(np.concatenate(sets))
    majority = np.unique(ordered[half:][ordered[half:] == ordered[:len(ordered) - half]])
    del ordered
    differences = [np.setxor1d(s, majority, assume_unique=True) for s in sets]
    apart = np.array([len(d) for d in differences])

    values = np.concatenate(differences)
    by_member = np.argsort(values, kind="stable")
    lists, values = np.repeat(np.arange(len(sets), dtype=np.int32), apart)[by_member], values[by_member]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    starts = np.append(np.flatnonzero(new), len(values))
    what = np.empty(len(values), np.int64)
    what[by_member] = np.cumsum(new) - 1
    differences = np.split(what, np.cumsum(apart)[:-1])
    del values, by_member, new

    labels = np.arange(len(sets))
    order = np.argsort(apart, kind="stable")
    for x in order:
        if x != order[0] and labels[x] == labels[order[0]]:
            continue
        begin, length = starts[differences[x]], starts[differences[x] + 1] - starts[differences[x]]
        offset = np.repeat(begin - np.concatenate([[0], np.cumsum(length)[:-1]]).astype(int), length)
        shared = np.bincount(lists[np.arange(len(offset)) + offset], minlength=len(sets))
        distance, total = apart + apart[x] - 2 * shared, sizes + sizes[x]
        linked = 100 * (total - distance) >= percent * (total + distance)
        linked[x] = True
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def _compared(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        ids, sets = group["doc_id"].to_numpy(), [np.frombuffer(m.as_buffer(), np.uint64) for m in group["members"]]
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        labels = linked_labels([sets[k] for k in order], percent)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"doc_id": ids[moved], "other_id": ids[labels[moved]]})
    return compare


def _key_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)


def _keys_among(wanted):
    """The ``key, set_no, level, n_spare`` rows whose key may be among the ``wanted``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy(zero_copy_only=False)
            n_levels = np.diff(batch["n_keys"].offsets.to_numpy())
            level = np.arange(n_levels.sum()) - np.repeat(np.cumsum(n_levels) - n_levels, n_levels)
            of_key = np.repeat(np.arange(len(level)), batch["n_keys"].flatten().to_numpy(zero_copy_only=False))
            hit = np.flatnonzero(may_contain(wanted.value, keys.view(np.uint64)))
            of_key = of_key[hit]
            yield pa.record_batch({
                "key": keys[hit], "set_no": np.repeat(batch["set_no"].to_numpy(), n_levels)[of_key],
                "level": level[of_key].astype(np.int32), "n_spare": batch["n_spare"].flatten().to_numpy(zero_copy_only=False)[of_key]})
    return find


def meeting_groups(sketches: DataFrame) -> DataFrame:
    """``leader, set_no``: groups of sets such that any two linked sets share a group.

    The sets of an index list meet under the list's most connected set, or
    rather under the most connected one that this set meets itself: without
    that step, lists of the same sets would have many different leaders.
    Each set first leaves as many of its longest lists as it can do without.
    """
    placed = sketches.select(F.explode("keys").alias("key"), "set_no")
    lists = materialize_stage(placed.groupBy("key").agg(F.min("set_no").alias("first"), F.max("set_no").alias("last"), F.count("*").alias("n"))
                              .filter("first < last").select("key", "n"), "index-lists")
    # Most keys have one set only; a filter of the others keeps them out of the next shuffle.
    wanted = sketches.sparkSession.sparkContext.broadcast(seen_filters(lists.select("key"), _key_numbers, bits_for(lists.count())).once)
    placed = sketches.select("set_no", "keys", "n_keys", "n_spare").mapInArrow(_keys_among(wanted), "key long, set_no long, level int, n_spare int")
    longest = Window.partitionBy("set_no", "level").orderBy(F.desc("n"), "key")
    shared = materialize_texts(placed.join(lists, "key").distinct().withColumn("place", F.row_number().over(longest))
                               .filter("place > n_spare").select("key", "set_no", "n"), "shared-keys")
    weights = materialize_stage(shared.groupBy("set_no").agg(F.sum("n").alias("weight")), "set-weights")
    leaders = materialize_stage(shared.join(weights, "set_no").groupBy("key")
                                .agg(F.max(F.struct("weight", "set_no")).alias("top")), "list-leaders")
    for _ in range(LEADER_STEPS):
        above = (shared.join(leaders, "key").groupBy("set_no").agg(F.max("top").alias("above"))
                 .withColumnRenamed("set_no", "led"))
        leaders = materialize_stage(leaders.join(above, F.col("top.set_no") == F.col("led")).select("key", F.col("above").alias("top")),
                                    "list-leaders")
    return shared.join(leaders, "key").select(F.col("top.set_no").alias("leader"), "set_no").distinct()


def similar_links(docs: DataFrame, sketches: DataFrame, firsts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (doc_id, other_id) that connect exactly the sets that are connected by similarity.

    ``firsts`` names one document for each different set of the ``sketches``, and the set's size.
    """
    spark = docs.sparkSession
    groups = materialize_stage(meeting_groups(sketches).join(firsts, "set_no").select("leader", F.col("first_id").alias("doc_id"), "n_members"),
                               "similar-groups")
    ids = groups.select("doc_id").distinct()
    wanted = spark.sparkContext.broadcast(seen_filters(ids, _id_hashes, bits_for(ids.count())).once)
    sets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sets_of(wanted, size), "doc_id long, members binary")

    # A large group is compared as all pairs of its blocks, each pair a task of its own.
    blocks = groups.groupBy("leader").agg(F.ceil(F.sum("n_members") * 2 / GROUP_MEMBERS).cast("int").alias("blocks"))
    blocks = materialize_stage(blocks.select(F.col("leader").alias("led"), F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1).alias("blocks")),
                               "group-blocks")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, F.col("block")).alias("a"), F.greatest(b, F.col("block")).alias("b")))
    tasks = (groups.join(blocks, F.col("leader") == F.col("led")).withColumn("block", block)
             .select("leader", "doc_id", F.explode(pairs).alias("pair")))
    return (tasks.join(sets, "doc_id").groupBy("leader", "pair")
            .applyInArrow(_compared(percent), "doc_id long, other_id long"))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Two documents link when at least ``percent`` per cent of the different
    ``size``-word shingles found in either are found in both.  ``component_id``
    is the smallest ``doc_id`` that links lead to.  A text with fewer words is
    one shingle; null and empty texts have none and link with nothing.  Equal
    sets are joined first and compared once.  Rows repeated under one ``doc_id``
    are compared each with its own text; one without a ``doc_id`` is in no group.
    ``percent`` must be at least ``LEAST_PERCENT``.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}")
    sketches = materialize_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                                 .mapInArrow(_sketched(size, percent), _SKETCH),
                                 "sketches")
    firsts = materialize_stage(sketches.filter("n_shingles > 0").groupBy("set_id", "set_no")
                               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_members")), "sets")
    links = materialize_texts(similar_links(docs, sketches, firsts, size, percent), "similar-links")
    ends = links.select("doc_id", F.col("other_id").alias("link")).union(links.select("other_id", "other_id"))
    nodes = ends.select("doc_id").distinct()
    components = connected_components(nodes, "doc_id", ends, "link")
    classes = materialize_stage(firsts.join(components.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left")
                                .select(F.col("set_id").alias("of_set"), F.coalesce("component", "first_id").alias("component_id")), "classes")
    return (sketches.join(classes, F.col("set_id") == F.col("of_set"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group connected by similarity, the one with the smallest ``doc_id``."""
    key = unused_name(docs, "dropped_id")
    dropped = similar_documents(docs, size, percent).filter("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return docs.join(dropped, docs["doc_id"] == dropped[key], "left_anti")


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_documents(table_scan(spark, tables_dir, "documents"))

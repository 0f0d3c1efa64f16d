"""Passages that repeat across documents, found with a sparse suffix array.

Of every text only the suffixes at content-selected positions are kept: where
the hash of the next few words is the smallest of its surroundings.  Equal
passages of the minimum length select an equal position, wherever they stand.
Suffixes that start like no other are left out by a Bloom filter; the rest are
sorted by the words that follow, so that equal ones become neighbours, and each
match is extended to the left and to the right.  As a passage may end soon after
its selected position, they are also sorted by the words before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.bloom import bits_for, may_contain, seen_filters
from carepath.llm.text import materialize_texts, mixed, prefix_hash, raw_texts, span_hashes, window_hashes, word_spans
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

MIN_WORDS = 50
#: Words that are hashed to select a position; the rest of the minimum length is searched for the smallest hash.
ANCHOR_WORDS = 16
#: Selected positions for which the filters have room, for each document.
ANCHORS_PER_DOCUMENT = 32

_SUFFIX = "anchor long, following binary, doc_id long, at long, preceding binary"
_MATCH = "start long, end long, other_id long"
_SUFFIX_COLUMNS, _FOUND_COLUMNS = ([c.split()[0] for c in ddl.split(",")] for ddl in (_SUFFIX, f"{_SUFFIX}, {_MATCH}"))


def text_words(raw: np.ndarray) -> np.ndarray:
    """Hashes of a text's words; A-Z count as a-z."""
    return span_hashes(prefix_hash(raw, fold_case=True), *word_spans(raw))


def selected_positions(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (word numbers) whose suffixes are kept, and the hash of the words that start there."""
    if len(words) < min_words:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    anchors = window_hashes(words, ANCHOR_WORDS)
    reach = min_words - ANCHOR_WORDS + 1
    at = np.unique(np.lib.stride_tricks.sliding_window_view(anchors, reach).argmin(axis=1) + np.arange(len(anchors) - reach + 1))
    return at, anchors[at]


def _anchors_of(min_words: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            found = [np.unique(selected_positions(text_words(raw), min_words)[1]) for raw in raw_texts(batch["text"])]
            yield np.concatenate(found) if found else np.zeros(0, np.uint64)
    return anchors


def _suffixes(twice, min_words: int):
    """The suffixes that may start like one of another document, with the words around them as two-byte hashes."""
    side = min_words - ANCHOR_WORDS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, places, ids, before, after = [], [], [], [], []
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"])):
                words = text_words(raw)
                at, anchor = selected_positions(words, min_words)
                hit = may_contain(twice.value, anchor)
                at, anchor = at[hit], anchor[hit]
                if len(at) == 0:
                    continue
                short = np.zeros(len(words) + 2 * side, ">u2")  # 0: no word there
                short[side:side + len(words)] = mixed(words) % np.uint64(65535) + np.uint64(1)
                near = np.lib.stride_tricks.sliding_window_view(short, side)
                anchors.append(anchor)
                places.append(at)
                ids.append(np.full(len(at), doc_id))
                before += [row.tobytes() for row in near[at][:, ::-1]]
                after += [row.tobytes() for row in near[at + side + ANCHOR_WORDS]]
            if ids:
                yield pa.record_batch([pa.array(np.concatenate(anchors).view(np.int64)), pa.array(after, pa.binary()),
                                       pa.array(np.concatenate(ids)), pa.array(np.concatenate(places)), pa.array(before, pa.binary())],
                                      names=["anchor", "following", "doc_id", "at", "preceding"])
    return build


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows of contexts have in common from the anchor outwards."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


def neighbour_matches(rows: pa.Table) -> pa.Table:
    """Matches of sorted suffixes with the nearest suffix of another document before and after them.

    A context holds as many words as the minimum length has beyond the anchor.
    """
    anchor, doc, at = (rows[c].to_numpy() for c in ("anchor", "doc_id", "at"))
    after, before = (np.frombuffer(b"".join(rows[c].to_pylist()), ">u2").reshape(len(rows), -1) for c in ("following", "preceding"))
    min_words = ANCHOR_WORDS + after.shape[1]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
    run = np.searchsorted(new, np.arange(len(rows)), "right") - 1
    out = []
    for other in (np.append(new, len(rows))[run + 1], new[run] - 1):
        mine = np.flatnonzero((other >= 0) & (other < len(rows)))
        mine = mine[anchor[mine] == anchor[other[mine]]]
        theirs = other[mine]
        left, right = _equal_words(before[mine], before[theirs]), _equal_words(after[mine], after[theirs])
        good = left + ANCHOR_WORDS + right >= min_words
        mine, theirs, left, right = mine[good], theirs[good], left[good], right[good]
        for x, y in ((mine, theirs), (theirs, mine)):
            out.append((doc[x], at[x] - left, at[x] + ANCHOR_WORDS + right, doc[y]))
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*out)], names=["doc_id", "start", "end", "other_id"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a partition of sorted suffixes, then its first and last suffix, whose neighbours are elsewhere."""
    batches = [b for b in batches if len(b)]
    if batches:
        rows = pa.Table.from_batches(batches).select(_SUFFIX_COLUMNS)
        ends = pa.concat_tables([rows.slice(0, 1), rows.slice(len(rows) - 1)])
        found = pa.concat_tables([neighbour_matches(rows), ends], promote_options="default")
        yield from found.select(_FOUND_COLUMNS).combine_chunks().to_batches()


def sorted_matches(suffixes: DataFrame, by: str) -> DataFrame:
    """Matches (doc_id, start, end, other_id) of neighbours when suffixes with equal anchors are sorted by one context."""
    order = ["anchor", by, "doc_id", "at"]
    found = materialize_stage(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                              .mapInArrow(_matched, f"{_SUFFIX}, {_MATCH}"), f"matches-{by}")
    ends = found.filter("at IS NOT NULL").coalesce(1).sortWithinPartitions(*order).mapInArrow(_matched, f"{_SUFFIX}, {_MATCH}")
    return found.unionByName(ends).filter("at IS NULL").select("doc_id", "start", "end", "other_id")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start_word, end_word, other_id``: the passages of each document that another document has too.

    Passages have at least ``min_words`` words; overlapping ones of a document
    are one row.  Words are numbered from 0, the end is exclusive, white space
    and the case of A-Z do not count.  ``other_id`` is the smallest document
    that was matched.  Documents without such passages, null and short texts
    have no row.  Rows repeated under one ``doc_id`` count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    filters = seen_filters(texts, _anchors_of(min_words), bits_for(docs.count() * ANCHORS_PER_DOCUMENT))
    twice = docs.sparkSession.sparkContext.broadcast(filters.twice)
    suffixes = materialize_texts(texts.mapInArrow(_suffixes(twice, min_words), _SUFFIX), "suffixes")
    matches = (sorted_matches(suffixes, "following").unionByName(sorted_matches(suffixes, "preceding"))
               .groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id")))
    so_far = Window.partitionBy("doc_id").orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (matches.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(so_far))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other_id").alias("other_id"))
            .drop("passage"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_passages(table_scan(spark, tables_dir, "documents"))

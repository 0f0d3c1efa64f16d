"""Collocations: word pairs and triples that occur together far more often than apart.

Each task turns its texts into stripes.  A stripe belongs to a first word and is an
associative counter of what follows it: nothing (the word itself), one word or two.
Stripes of the same word are merged entry by entry, and the merged counters hold
everything that the scores need: the word's own total, the frequencies of its
extensions, and the longer phrases that may subsume a shorter one.

What follows a word is dealt over several slots by the hash of the second word, so
that the stripe of a very common word is merged by several tasks and none holds it
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.text import materialize_texts, prefix_hash, span_hashes
from carepath.sources.tables import table_scan

MIN_COUNT = 10
SUBSUMED_PERCENT = 50
TOP = 2_000
#: Parts of each word's stripe.
SLOTS = 16
#: Bytes of text, or of stripes, that a task merges at a time.
TEXT_BYTES = 1 << 24
#: Parts in which the best phrases of a language are found before they are ranked together.
RANKING_PARTS = 32

_STRIPES = "lang string, word string, slot int, followers string, counts array<long>"
_PHRASES = "lang string, phrase string, words int, n long"
#: A-Z in lower case, tabs as spaces, and every character that ends a piece as a line feed.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def folded_parts(text: bytes) -> Iterator[bytes]:
    """A text in its compared form, cut between pieces where it is longer than ``TEXT_BYTES``."""
    text, start = text.translate(_FOLDED), 0
    while len(text) - start > TEXT_BYTES:
        end = text.find(b"\n", start + TEXT_BYTES // 2)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of folded texts as numbers from 1 on, with 0 between pieces, and the words by number."""
    joined = b"\n".join(texts).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten()
    coded = pa.concat_arrays([pa.array([b"\n", b""], words.type), words]).dictionary_encode()
    codes = coded.indices.to_numpy()[2:]
    return np.maximum(codes[codes != 1].astype(np.int64) - 1, 0), coded.dictionary[1:]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word that is the same in every task."""
    ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
    raw = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return span_hashes(prefix_hash(raw), np.append(0, ends[:-1]), ends)


def stripe_rows(keys: dict[str, pa.Array], starts: np.ndarray, followers: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row per stripe: its keys, its followers as lines of one text, and their counts."""
    offsets = np.append(starts, len(counts))
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), followers)
    lines = pc.binary_join(lists, pa.scalar(b"\n", followers.type)).cast(pa.string())
    return pa.RecordBatch.from_pydict(keys | {
        "followers": lines, "counts": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int64()))})


def stripes(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The stripes of some folded texts of one language; the stripe without a word counts all words."""
    codes, words = word_codes(texts)
    n_words, slots = len(words), (word_hashes(words) % np.uint64(SLOTS)).astype(np.int64)
    single = np.bincount(codes, minlength=n_words)
    single[0] = len(codes) - single[0]
    pair = np.where((codes[:-1] > 0) & (codes[1:] > 0), codes[:-1] * n_words + codes[1:], 0)
    pairs, at, n_pairs = np.unique(np.append(0, pair), return_inverse=True, return_counts=True)
    triple = np.where((at[1:-1] > 0) & (codes[2:] > 0), at[1:-1] * n_words + codes[2:], 0)
    triples, n_triples = np.unique(np.append(0, triple), return_counts=True)
    first, second = np.divmod(pairs, n_words)
    start, third = np.divmod(triples[1:], n_words)

    word = np.concatenate([np.arange(n_words), first[1:], first[start]])
    slot = np.concatenate([np.zeros(n_words, np.int64), slots[second[1:]], slots[second[start]]])
    followers = pa.concat_arrays([
        pa.repeat(pa.scalar(b"", words.type), n_words), words.take(pa.array(second[1:])),
        pc.binary_join_element_wise(words.take(pa.array(second[start])), words.take(pa.array(third)), pa.scalar(b" ", words.type))])
    counts = np.concatenate([single, n_pairs[1:], n_triples[1:]])
    order = np.argsort(word * SLOTS + slot, kind="stable")
    starts = np.flatnonzero(np.diff((word * SLOTS + slot)[order], prepend=-1))
    return stripe_rows({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(starts)),
                        "word": words.take(pa.array(word[order][starts])).cast(pa.string()),
                        "slot": pa.array(slot[order][starts], pa.int32())}, starts, followers.take(pa.array(order)), counts[order])


def _text_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripes of a task's texts, merged over about ``TEXT_BYTES`` at a time."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            for part in folded_parts(text.as_py()):
                waiting.setdefault(lang, []).append(part)
                size += len(part) + 1
                if size >= TEXT_BYTES:
                    yield from (stripes(*item) for item in waiting.items())
                    waiting, size = {}, 0
    yield from (stripes(*item) for item in waiting.items())


def merged_entries(rows: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Stripes in key order, merged: the row of each entry's stripe, its follower and its count."""
    keys = [rows[name].combine_chunks() for name in ("lang", "word", "slot")]
    changed = np.any([pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys], axis=0)
    stripe = np.append(0, np.cumsum(changed))
    lists = pc.split_pattern(rows["followers"].combine_chunks().cast(pa.large_binary()), b"\n")
    of_row = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
    coded = lists.flatten().dictionary_encode()
    entry = pa.array(stripe[of_row] * len(coded.dictionary) + coded.indices.to_numpy()).dictionary_encode()
    place = entry.indices.to_numpy()
    n = np.zeros(len(entry.dictionary), np.int64)
    np.add.at(n, place, rows["counts"].combine_chunks().flatten().to_numpy())
    row = np.zeros(len(n), np.int64)
    row[place] = of_row
    return row, coded.dictionary.take(pa.array(entry.dictionary.to_numpy() % len(coded.dictionary))), n


def _frequent(rows: pa.Table, row: np.ndarray, followers: pa.Array, n: np.ndarray, min_count: int) -> pa.RecordBatch:
    """The phrases of merged entries that are frequent enough, and the totals."""
    word = rows["word"].combine_chunks().cast(pa.large_binary())
    keep = np.flatnonzero((n >= min_count) | (pc.binary_length(word).to_numpy() == 0)[row])
    word, followers = word.take(pa.array(row[keep])), followers.take(pa.array(keep))
    phrase = pc.binary_join_element_wise(word, followers, pa.scalar(b" ", word.type))
    phrase = pc.ascii_rtrim(phrase.cast(pa.string()), " ")
    size = np.where(pc.binary_length(phrase).to_numpy() > 0, pc.count_substring(phrase, " ").to_numpy() + 1, 0)
    return pa.RecordBatch.from_pydict({"lang": rows["lang"].combine_chunks().take(pa.array(row[keep])), "phrase": phrase,
                                       "words": pa.array(size, pa.int32()), "n": pa.array(n[keep])})


def merge_stripes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of stripes that come in key order, merged over about ``TEXT_BYTES`` at a time.

    The last stripe of each run may go on in the next one; its merged entries wait for that.
    """
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            rows = pa.Table.from_batches(held)
            row, followers, n = merged_entries(rows)
            last = rows.slice(len(rows) - 1)
            same = np.all([pc.equal(rows[k], last[k][0]).to_numpy() for k in ("lang", "word", "slot")], axis=0)[row]
            done, waits = np.flatnonzero(~same), np.flatnonzero(same)
            yield _frequent(rows, row[done], followers.take(pa.array(done)), n[done], min_count)
            keys = {k: last[k].combine_chunks() for k in ("lang", "word", "slot")}
            held, size = [stripe_rows(keys, np.array([0]), followers.take(pa.array(waits)), n[waits]).cast(batch.schema)], 0
    if held:
        rows = pa.Table.from_batches(held)
        yield _frequent(rows, *merged_entries(rows), min_count)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of one to three words found at least ``min_count`` times.

    The empty phrase, of no words, counts all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    key = ["lang", "word", "slot"]
    dealt = texts.mapInArrow(_text_stripes, _STRIPES).repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(lambda batches: merge_stripes(batches, min_count), _PHRASES)


def _part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of two or three words, at its weakest cut.

    ``score`` is a million times ``a * a / (l * r)``, rounded down: ``a`` counts
    the phrase, ``l`` and ``r`` its parts before and after the cut.
    """
    cuts = [F.struct(F.lit(k).alias("cut"), _part(1, k).alias("left"), _part(k + 1, 3).alias("right")) for k in (1, 2)]
    cut = (phrases.filter("words > 1")
           .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.when(F.col("words") == 2, F.array(cuts[0])).otherwise(F.array(*cuts))).alias("at"))
           .select("lang", "phrase", "a", "at.*"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    a, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in "alr")
    score = F.expr(f"({a} * {a} * 1000000) DIV ({l} * {r})")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    return weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are compared with A-Z in lower case.  Phrases do not reach over
    punctuation or line ends.  A pair is left out if a frequent triple around it
    makes up ``subsumed_percent`` of its occurrences.  Documents without a
    language count as ``und``; null and empty texts have no words.  Repeated rows
    count as often as they stand there, and other columns play no part.
    """
    phrases = materialize_texts(frequent_phrases(docs, min_count), "phrases")
    triples = phrases.filter("words = 3")
    around = (triples.select("lang", F.explode(F.array(_part(1, 2), _part(2, 3))).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored_phrases(phrases).join(around, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = phrases.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(table_scan(spark, tables_dir, "documents"))

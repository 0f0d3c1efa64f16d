"""Quality rules from how a public tokenizer takes to a text.

A vocabulary trained on ordinary text needs few tokens for it.  Markup debris,
encoded data and mangled characters need many, fall back to single bytes, or
repeat a handful of tokens.  Each document gets its characters per token, its
share of byte-fallback tokens (pieces of a character that the vocabulary has no
token for) and the entropy of its tokens; a document outside the usual band of
its language is rejected.  The bands are medians and spreads over the different
texts of the language (of the script where no language is given) of about the same
length, as longer texts use more different tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text import IS_CHAR_START, IS_SPACE, materialize_texts, prefix_hash, raw_texts, sequence_hash, span_hashes, unused_name, window_hashes, word_spans
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BAND_WIDTH = 4.0
#: Side on which a measure is rejected (-1 too low, 1 too high) and the least distance from the median that can be.
LIMITS = {"chars_per_token": (-1, 0.4), "byte_share": (1, 0.05), "token_entropy": (-1, 0.5)}
#: Parts in which a long text is tokenized, so that one text never fills a task's memory with tokens.
PART_CHARS = 1_000_000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: First and last character of each script that is told from latin.
SCRIPTS = {"cyrillic": "\u0400\u052f", "greek": "\u0370\u03ff", "arabic": "\u0600\u06ff", "hebrew": "\u0590\u05ff", "devanagari": "\u0900\u097f",
           "hangul": "\uac00\ud7af", "kana": "\u3040\u30ff", "han": "\u4e00\u9fff", "armenian": "\u0530\u058f",
           "indic": "\u0980\u0dff", "thai": "\u0e00\u0eff", "tibetan": "\u0f00\u0fff", "burmese": "\u1000\u109f",
           "georgian": "\u10a0\u10ff", "ethiopic": "\u1200\u139f", "khmer": "\u1780\u17ff"}
#: A band leans on those of similar texts as if they were this many texts of its own.
LEANING = 20

_SCHEMA = """row_id long, doc_id long, null_key long, band string, script string, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, text_key long, chars_per_token double, byte_share double, token_entropy double"""


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and which of its tokens are not whole characters."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        partial[rank] = token.decode("utf-8", "ignore").encode() != token
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), partial


def repeated_window_words(words: np.ndarray, size: int = 3) -> int:
    """Number of words inside windows of ``size`` words that occur at least twice in the text."""
    windows = window_hashes(words, size)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated) == 0:
        return 0
    covered = np.zeros(len(words) + 1, int)
    at = np.flatnonzero(np.isin(windows, repeated))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def base_counts(raw: np.ndarray) -> tuple[int, int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, text_key`` of a text's bytes."""
    if len(raw) == 0:
        return 0, 0, 0, 0, 0, 0
    starts, ends = word_spans(raw)
    prefix = prefix_hash(raw)
    breaks = np.flatnonzero(raw == 10)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(raw)]])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(prefix, line_starts[worded], line_ends[worded])
    words = span_hashes(prefix, starts, ends)
    return (len(starts), int((IS_CHAR_START[raw] & ~IS_SPACE[raw]).sum()), int(_SYMBOLS[raw].sum()),
            len(lines) - len(np.unique(lines)), repeated_window_words(words), sequence_hash(words))


def token_measures(text: str, path: str) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens and entropy in bits of the tokens of a whole text."""
    encoding, partial = _tokenizer(path)
    counts = np.zeros(len(partial), np.int64)
    for at in range(0, len(text), PART_CHARS):
        ids = encoding.encode_to_numpy(text[at:at + PART_CHARS], disallowed_special=())
        counts += np.bincount(ids, minlength=len(partial))
    seen = np.flatnonzero(counts)
    total = int(counts[seen].sum())
    if total == 0:
        return 0.0, 0.0, 0.0
    share = counts[seen] / total
    return len(text) / total, float(share[partial[seen]].sum()), float(-(share * np.log2(share)).sum())


def script_of(text: str) -> str:
    """The first listed script of which a text has at least ten characters, else latin."""
    counts = np.zeros(len(SCRIPTS), np.int64)
    for at in range(0, 0 if text.isascii() else len(text), PART_CHARS):
        codes = np.frombuffer(text[at:at + PART_CHARS].encode("utf-32-le"), np.uint32)
        codes = codes[codes >= min(map(ord, "".join(SCRIPTS.values())))]
        if len(codes):
            counts += [int(((codes >= ord(first)) & (codes <= ord(last))).sum()) for first, last in SCRIPTS.values()]
    return next((name for name, n in zip(SCRIPTS, counts) if n >= 10), "latin")


def _measured(path: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scripts, counts, measures = [], [], []
            for raw in raw_texts(batch["text"]):
                text = raw.tobytes().decode("utf-8", "replace")
                scripts.append(script_of(text))
                counts.append(base_counts(raw))
                measures.append(token_measures(text, path))
            bands = [f"script:{script}" if lang is None else lang for lang, script in zip(batch["lang"].to_pylist(), scripts)]
            columns = [batch["row_id"], batch["doc_id"], batch["null_key"], pa.array(bands, pa.string()), pa.array(scripts, pa.string())]
            columns += [pa.array(c, pa.int64()) for c in zip(*counts)] + [pa.array(c, pa.float64()) for c in zip(*measures)]
            yield pa.record_batch(columns, names=[c.split()[0] for c in _SCHEMA.split(",")])
    return measure


def null_key(docs: DataFrame) -> Column:
    """What tells rows without a ``doc_id`` apart: a hash of all that their verdict depends on; null for other rows."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"], docs["lang"]))


def measure_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Base counts and token measures of every whole text, with its ``band``: language, or script where that is null."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
                       null_key(docs).alias("null_key"), "lang", "text")
    return rows.mapInArrow(_measured(path), _SCHEMA)


def _joint_bands(parts: DataFrame, key: str, weight: Column) -> DataFrame:
    """One band for each ``key`` from the bands of its parts, as much wider as these differ from each other."""
    middles = parts.groupBy(key).agg(*[(F.sum(weight * F.col(f"{name}_middle")) / F.sum(weight)).alias(f"{name}_joint") for name in LIMITS])
    return parts.join(middles, key).groupBy(key).agg(
        F.sum("n_texts").alias("n_texts"), F.max_by("script", "n_texts").alias("main_script"),
        *[F.first(f"{name}_joint").alias(f"{name}_middle") for name in LIMITS],
        *[(F.sum(weight * (F.col(f"{name}_reach") + F.abs(F.col(f"{name}_middle") - F.col(f"{name}_joint")))) / F.sum(weight)).alias(
            f"{name}_reach") for name in LIMITS])


def _leaning(bands: DataFrame, wider: DataFrame, key: str) -> DataFrame:
    """``bands`` drawn towards the wider band of their ``key``, the more the fewer texts they have."""
    values = [f"{name}_{part}" for name in LIMITS for part in ("middle", "reach")]
    wider = wider.select(key, *[F.col(v).alias(f"wider_{v}") for v in values])
    own = F.col("n_texts") / (F.col("n_texts") + LEANING)
    return bands.join(wider, key).withColumns({v: own * F.col(v) + (1 - own) * F.col(f"wider_{v}") for v in values}).select(bands.columns)


def usual_bands(texts: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Middle and reach of each measure for every language and octave of ``texts``.

    The reach is ``band_width`` median deviations, at least the distance in
    ``LIMITS``.  A band of few texts says little, and one of a single text only
    repeats it, so each leans on the band of its whole language, and that on the
    band of its script, in which all well-known languages count about the same.
    """
    cell = ["of_band", "of_octave"]
    middles = materialize_stage(texts.groupBy(*cell).agg(
        *[F.percentile_approx(name, 0.5, 1000).alias(f"{name}_middle") for name in LIMITS]), "band-middles")
    octaves = materialize_stage(texts.join(middles, cell).groupBy(*cell).agg(
        F.count("*").alias("n_texts"), F.mode("script", True).alias("script"),
        *[F.first(f"{name}_middle").alias(f"{name}_middle") for name in LIMITS],
        *[F.greatest(band_width * F.percentile_approx(F.abs(F.col(name) - F.col(f"{name}_middle")), 0.5, 1000), F.lit(least)).alias(
            f"{name}_reach") for name, (_, least) in LIMITS.items()]), "octave-bands")
    languages = materialize_stage(_joint_bands(octaves, "of_band", F.col("n_texts")).withColumnRenamed("main_script", "script"), "language-bands")
    scripts = _joint_bands(languages, "script", F.col("n_texts") / (F.col("n_texts") + LEANING))
    return materialize_stage(_leaning(octaves, _leaning(languages, scripts, "script"), "of_band"), "bands")


def with_verdicts(measured: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """A stored table of measures with ``base_failed`` and ``kept``.

    A document is compared with those that pass the base rules, have its
    language and its number of words up to a factor of two; copies of a text
    count once, so that they cannot set their own band.  It is rejected if it
    has too few characters per token, too many byte-fallback tokens or too
    little entropy: further from the middle than ``usual_bands`` reach.  Only a
    text whose script no other text has is compared with nothing.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = measured.withColumns({"base_failed": base_failed, "octave": F.floor(F.log2(F.col("n_words") + F.lit(0.5)))})
    texts = materialize_stage(rows.filter(~F.col("base_failed")).groupBy(
        F.col("band").alias("of_band"), F.col("octave").alias("of_octave"), "text_key").agg(
        *[F.min(name).alias(name) for name in ("script", *LIMITS)]), "different-texts")
    outside = F.lit(False)
    for name, (side, _) in LIMITS.items():
        outside = outside | ((F.col(name) - F.col(f"{name}_middle")) * side > F.col(f"{name}_reach"))
    same_band = [F.col("band") == F.col("of_band"), F.col("octave") == F.col("of_octave")]
    return rows.join(usual_bands(texts, band_width).drop("script"), same_band, "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))


def quality_rules(docs: DataFrame, tokenizer_dir: str | None = None, band_width: float = BAND_WIDTH) -> DataFrame:
    """One row per row of ``docs``: the base counts, ``base_failed``, ``kept`` and the token measures.

    Null and empty texts have no words and fail the base rules.  An empty table
    gives an empty result.
    """
    measured = materialize_texts(measure_documents(docs, tokenizer_dir), "measures")
    return with_verdicts(measured, band_width).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "band", *LIMITS)


def keep_good_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` without the documents that ``quality_rules`` rejects, all columns kept.

    Rows that share a ``doc_id`` stay if one of them passes; each row without
    one is judged by itself.
    """
    key, other = unused_name(docs, "good_id"), unused_name(docs, "good_null_key")
    measured = materialize_texts(measure_documents(docs, tokenizer_dir), "measures")
    good = with_verdicts(measured).filter("kept").select(F.col("doc_id").alias(key), F.col("null_key").alias(other))
    return docs.join(good, docs["doc_id"].eqNullSafe(good[key]) & null_key(docs).eqNullSafe(good[other]), "left_semi")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_rules(table_scan(spark, tables_dir, "documents"))

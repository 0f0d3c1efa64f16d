"""Removing lines that repeat across documents.

Each text gives the short keys of its lines.  They fill two Bloom filters, one
with the keys seen in any document and one with those seen in at least two.
Only keys that the second filter holds are shuffled, counted exactly and given
the one document that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.bloom import BITS_PER_VALUE, bits_for, may_contain, seen_filters
from carepath.llm.text import materialize_texts, mixed, unused_name
from carepath.sources.sinks import materialize_stage, write_stage
from carepath.sources.tables import table_scan

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Largest filter: 8 MB, with room for four million lines.
PART_BITS = 1 << 26


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None if it is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(text: bytes | None, min_chars: int) -> list[bytes]:
    return list({key for line in (text or b"").split(b"\n") if (key := line_key(line, min_chars))})


def _key_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _keys_of_texts(min_chars: int, n_parts: int):
    """A row for each line key of each document; equal keys are in the same of ``n_parts`` parts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_keys(text, min_chars) for text in batch["text"].to_pylist()]
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(keys)), [len(own) for own in keys])))
            found = [key for own in keys for key in own]
            part = np.frombuffer(b"".join(found), np.uint64)[1::2] % np.uint64(n_parts)
            yield pa.record_batch([ids, pa.array(found, pa.binary()), pa.array(part.astype(np.int32))], names=["doc_id", "key", "part"])
    return split


def _line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield _key_numbers(batch["key"].to_pylist())


def _suspects(twice):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(twice.value, _key_numbers(batch["key"].to_pylist()))))
    return find


def _longest_count(min_chars: int) -> Column:
    """At most how many lines of ``min_chars`` characters the texts have together."""
    size = F.octet_length("text")
    return F.sum(F.least(size - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.floor(size / min_chars)))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                   part_bits: int = PART_BITS) -> DataFrame:
    """``doc_id, keys``: the line keys that each document loses to the largest ``doc_id`` that has them.

    Filters have room for every line.  When two of ``part_bits`` bits are too
    small for all, the keys are stored in parts by their hash, and each part has
    filters of its own: twice the lines then take twice the parts, and no key is
    read more than twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_parts = -(-(texts.agg(_longest_count(min_chars)).first()[0] or 1) * BITS_PER_VALUE // part_bits)
    binary = texts.withColumn("text", F.col("text").cast("binary"))
    keys = materialize_texts(binary.mapInArrow(_keys_of_texts(min_chars, n_parts), "doc_id long, key binary, part int"), "line-keys", "part")
    found = []
    for part, n in sorted(tuple(row) for row in keys.groupBy("part").count().collect()):
        own = keys.filter(F.col("part") == part).select("doc_id", "key")
        twice = spark.sparkContext.broadcast(seen_filters(own, _line_numbers, bits_for(n, part_bits)).twice)
        found.append(write_stage(own.mapInArrow(_suspects(twice), own.schema), "suspect-lines"))
        twice.unpersist()
    suspects = spark.read.schema("doc_id long, key binary").parquet(*found) if found else keys.select("doc_id", "key")
    repeated = materialize_stage(suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                                 .filter(F.col("n") >= min_documents).drop("n"), "repeated-lines")
    return materialize_stage(suspects.join(repeated, "key").filter("doc_id <> keeper")
                             .groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "lost-lines")


def _may_lose(ids):
    @F.pandas_udf("boolean")
    def listed(doc_id: pd.Series) -> pd.Series:
        return pd.Series(may_contain(ids.value, mixed(doc_id.to_numpy(np.int64).view(np.uint64))))
    return listed


def _id_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield mixed(batch["doc_id"].to_numpy(zero_copy_only=False).view(np.uint64))


def _kept_lines(min_chars: int) -> Column:
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lost in zip(texts, keys):
            lines = (text or b"").split(b"\n")
            kept = lines
            if lost is not None:
                lost = {bytes(key) for key in lost}
                kept = [line for line in lines if line_key(line, min_chars) not in lost]
            rows.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
    return keep


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        report: str = "lines") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and a struct ``report`` (n_lines, n_dropped).

    Lines end at line feeds.  A line of at least ``min_chars`` characters that
    at least ``min_documents`` rows contain stays only in the row with the
    largest ``doc_id``, with all its repeats there; outer white space and the
    case of A-Z do not count.  All other lines stay as they are.  A null or
    empty text is one empty line and comes back empty.  A column of ``docs``
    that has the name ``report`` is replaced.
    """
    key, result = unused_name(docs, "of_doc"), unused_name(docs, "kept_lines")
    lost_keys = unused_name(docs, "lost_keys")
    lost = repeated_lines(docs, min_chars, min_documents).select(F.col("doc_id").alias(key), F.col("keys").alias(lost_keys))
    losers = lost.select(F.col(key).alias("doc_id"))
    ids = docs.sparkSession.sparkContext.broadcast(seen_filters(losers, _id_numbers, bits_for(losers.count(), PART_BITS)).once)
    # Only texts that lose lines have to meet their keys; the others stay where they are.
    may_lose = _may_lose(ids)(F.coalesce(docs["doc_id"].cast("long"), F.lit(0)))
    joined = docs.filter(may_lose).join(lost.hint("merge"), docs["doc_id"] == lost[key], "left").drop(key)
    whole = docs.filter(~may_lose).withColumn(lost_keys, F.lit(None).cast("array<binary>"))
    return (joined.unionByName(whole)
            .withColumn(result, _kept_lines(min_chars)(F.col("text").cast("binary"), F.col(lost_keys)))
            .withColumns({"text": F.col(f"{result}.text"), report: F.struct(f"{result}.n_lines", f"{result}.n_dropped")})
            .drop(lost_keys, result))


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, kept_sha256``, the digest of the text that remains."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_report(table_scan(spark, tables_dir, "documents"))

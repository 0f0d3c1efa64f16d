"""Exact de-duplication through an exchange of compressed fingerprints.

Every text is hashed once, where it is read.  Each partition then sends its
fingerprints to their owners (ranges of the fingerprint space) as sorted,
Golomb-coded gaps, which takes far fewer bytes than the fingerprints
themselves.  An owner finds the fingerprints that occur more than once and
returns one bit for each one it was sent.  Only rows whose bit is set are
shuffled; they are compared by the length and SHA-256 digest of their whole
normalised text, so that a fingerprint shared by chance merges nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text import unused_name
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

#: Digest rows that are coded, sent and marked together.
BLOCK_ROWS = 500_000

_ROWS = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()), ("n_bytes", pa.int64()),
                   ("text_hash", pa.int64()), ("suspect", pa.bool_())])
_ROWS_DDL = "row_id long, doc_id long, digest binary, n_bytes long, text_hash long, suspect boolean"


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Code ascending distinct 64-bit values as (count, remainder bits, unary quotients, remainders) of their gaps."""
    if len(values) == 0:
        return 0, 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values) * 0.69))))
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    places = np.arange(bits, dtype=np.uint64)[::-1]
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return len(values), bits, np.packbits(unary).tobytes(), np.packbits(remainders.ravel()).tobytes()


def golomb_decode(count: int, bits: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    if count == 0:
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    parts = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * bits).reshape(count, bits)
    for k in range(bits):
        gaps |= parts[:, k].astype(np.uint64) << np.uint64(bits - 1 - k)
    return np.cumsum(gaps, dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest rows of a partition as Arrow blocks of about ``BLOCK_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if held and (batch is None or sum(map(len, held)) >= BLOCK_ROWS):
            yield pa.record_batch({"block": pa.array([_stream(pa.Table.from_batches(held))], pa.binary())})
            held = []
        held.append(batch)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _fingerprints(block: pa.Table) -> np.ndarray:
    """First eight digest bytes of each row, as an integer that sorts like them."""
    _, _, data = pa.concat_arrays(block["digest"].cast(pa.large_binary()).chunks).buffers()
    return np.frombuffer(data, np.uint8)[:32 * len(block)].reshape(-1, 32)[:, :8].copy().view(">u8").ravel().astype(np.uint64)


def _sent(part: int, rows: list, owners: int) -> Iterator[tuple]:
    """(owner, (partition, block, coded fingerprints, which of them repeat in this block)) for each block and owner."""
    for place, row in enumerate(rows):
        values, counts = np.unique(_fingerprints(pa.ipc.open_stream(row.block).read_all()), return_counts=True)
        owner = (values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[k], cuts[k + 1])
            yield int(k), (part, place, golomb_encode(values[own]), np.packbits(counts[own] > 1).tobytes())


def _answered(messages: Iterator[tuple]) -> Iterator[tuple]:
    """(partition, (block, owner, one bit for each fingerprint it sent, set where the fingerprint repeats anywhere))."""
    by_owner: dict[int, list] = {}
    for owner, message in messages:
        by_owner.setdefault(owner, []).append(message)
    for owner, sent in by_owner.items():
        values = [golomb_decode(*coded) for _, _, coded, _ in sent]
        local = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(v)).astype(bool) for v, (*_, bits) in zip(values, sent)]
        ordered = np.sort(np.concatenate(values + [v[again] for v, again in zip(values, local)]))
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        for (part, place, _, _), own in zip(sent, values):
            yield part, (place, owner, len(own), np.packbits(np.isin(own, repeated)).tobytes())


def _marked(pair: tuple[list, list]) -> Iterator[tuple[bytes]]:
    """A partition's blocks with the answers of all owners written to their ``suspect`` column."""
    rows, answers = pair
    for place, row in enumerate(rows):
        block = pa.ipc.open_stream(row.block).read_all()
        values, where = np.unique(_fingerprints(block), return_inverse=True)
        own = sorted(answer[1:] for _, answer in answers if answer[0] == place)
        bits = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for _, n, bits in own]
        block = block.append_column("suspect", pa.array(np.concatenate(bits).astype(bool)[where]))
        yield (_stream(block),)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from pa.ipc.open_stream(block.as_buffer()).read_all().cast(_ROWS).to_batches(max_chunksize=50_000)


def text_digests(docs: DataFrame) -> DataFrame:
    """``row_id, doc_id, digest, n_bytes`` of each text with its white space runs made one space, and the raw text's hash."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return (docs.select("doc_id", plain.alias("plain"), F.xxhash64("text").alias("text_hash"))
            .select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
                    F.unhex(F.sha2("plain", 256)).alias("digest"), F.octet_length("plain").cast("long").alias("n_bytes"), "text_hash"))


def mark_suspects(blocks: DataFrame) -> DataFrame:
    """The digest rows of stored ``blocks`` with ``suspect``: false only where no other row has the same digest.

    Blocks stay in their partition; what travels is coded fingerprints and bits.
    ``blocks`` must read alike each time, as a written table does.  The marked
    blocks are stored before they are unpacked, which keeps down the number of
    Python workers that a task holds at once.
    """
    spark = blocks.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(blocks.rdd.getNumPartitions(), owners)
    spare = parts - blocks.rdd.getNumPartitions()
    if spare:  # a small table: partitions without blocks, so that answers spread as widely as questions
        blocks = blocks.union(spark.range(0, spare, 1, spare).select(F.lit(None).cast("binary")))
    held = blocks.rdd.mapPartitions(lambda rows: [[row for row in rows if row.block is not None]])
    sent = held.mapPartitionsWithIndex(lambda part, lists: (x for rows in lists for x in _sent(part, rows, owners)))
    answers = (sent.partitionBy(owners, int).mapPartitions(_answered)
               .partitionBy(parts, int).mapPartitions(lambda rows: [list(rows)]))
    marked = materialize_stage(spark.createDataFrame(held.zip(answers).flatMap(_marked), "block binary"), "marked-blocks")
    return marked.mapInArrow(_unpacked, _ROWS_DDL)


def copy_groups(docs: DataFrame) -> DataFrame:
    """The digest rows of ``docs``, each with the ``first`` row of its group of equal texts and the ``group_size``."""
    blocks = materialize_stage(text_digests(docs).mapInArrow(_blocks, "block binary"), "digest-blocks")
    itself = F.struct("doc_id", "row_id", "text_hash")
    if blocks.isEmpty():
        return text_digests(docs).withColumns({"first": itself, "group_size": F.lit(1).cast("long")})
    marked = materialize_stage(mark_suspects(blocks), "suspects")
    alone, suspects = marked.filter(~F.col("suspect")), marked.filter("suspect")
    groups = materialize_stage(suspects.groupBy("digest", "n_bytes")
                               .agg(F.min(itself).alias("first"), F.count("*").alias("group_size")), "copy-groups")
    return (alone.withColumns({"first": itself, "group_size": F.lit(1).cast("long")})
            .unionByName(suspects.join(groups, ["digest", "n_bytes"])))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of white space is made one
    space; null counts as empty.  Of equal texts the row with the smallest
    ``doc_id`` is kept, and of rows repeated under that id exactly one.  Other
    columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    return copy_groups(docs).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("first.row_id") == F.col("row_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one ``exact_copies`` keeps; all columns stay."""
    copies = copy_groups(docs).filter(F.col("first.row_id") != F.col("row_id"))
    same_row = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    key, text_hash = unused_name(docs, "dropped_id"), unused_name(docs, "dropped_hash")
    dropped = copies.filter(~same_row).select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash))
    rest = docs.join(dropped, (docs["doc_id"] == dropped[key]) & (F.xxhash64(docs["text"]) == dropped[text_hash]), "left_anti")
    repeated_rows = not copies.filter(same_row).isEmpty()
    return rest.dropDuplicates(["doc_id", "text"]) if repeated_rows else rest


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_copies(table_scan(spark, tables_dir, "documents"))

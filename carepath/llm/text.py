"""Word and line arithmetic on whole texts, shared by the corpus operators.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return, the same everywhere.  The numpy helpers
work on a text's UTF-8 bytes: one cumulative polynomial hash gives the hash of
any word or line of the text as a difference of two of its values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.sources.sinks import materialize_stage

TEXTS_PER_BATCH = 1_000
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in SPACES]] = True
IS_CHAR_START = np.ones(256, bool)
IS_CHAR_START[0x80:0xC0] = False

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, base, np.uint64))])


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_INVERSE, 1 << 16)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def prefix_hash(raw: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Cumulative hash of a text's bytes, for ``span_hashes``; ``fold_case`` lower-cases A-Z."""
    up, _ = _Powers.upto(len(raw))
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw] * up[:len(raw)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal spans hash alike wherever they stand."""
    _, down = _Powers.upto(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[raw]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, in text order."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mixed(total)


def sequence_hash(words: np.ndarray) -> int:
    """Signed 64-bit hash of a whole text's word hashes; texts that differ in white space only hash alike."""
    up, _ = _Powers.upto(len(words))
    return int(mixed((words * up[:len(words)]).sum(keepdims=True)).view(np.int64)[0])


def raw_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null reads as empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield data[at[k]:at[k + 1]] if valid[k] else data[:0]


def word_count(text: Column) -> Column:
    """Number of words of a text, as a JVM-side expression; null counts 0."""
    tight = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(tight, f"{WORD_CLASS}+{SPACE_CLASS}*", "x")).cast("long")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialize_texts(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``materialize_stage`` for a stage that hands whole texts, or as long lists, to Python: fewer rows to a batch, so less memory."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(key)
    conf.set(key, str(TEXTS_PER_BATCH))
    try:
        return materialize_stage(df, name, *partition_by)
    finally:
        conf.set(key, usual)

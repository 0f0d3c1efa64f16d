"""A document quality score that can be read: an additive model with pair terms.

Every text gets a few measures of its whole content.  The model is a lookup
table for each measure and for the pairs of measures that add most, learned by
boosting shallow trees on one measure after the other, round after round.  A
score is the sum of the looked-up values, so any score can be taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.fertility import repeated_window_words
from carepath.llm.text import IS_CHAR_START, materialize_texts, prefix_hash, raw_texts, span_hashes, word_spans
from carepath.sources.tables import table_scan

MEASURES = ("words", "word_length", "long_words", "words_per_line", "repeated_lines", "repeated_words", "different_words",
            "capitals", "digits", "commas_stops", "symbols", "other_marks", "top_word")
#: Labelled rows that the model is fitted on at most, taken in the order of a hash of their id.
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.7

_CLASSES = {"capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "commas_stops": ".,", "symbols": "#*$%&|<>"}
_CLASS_BYTES = {name: [ord(c) for c in chars] for name, chars in _CLASSES.items()}
_OTHER_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,#*$%&|<>"]


def text_measures(raw: np.ndarray) -> list[float]:
    """The ``MEASURES`` of a text's bytes; shares are of all characters, words or lines."""
    starts, ends = word_spans(raw)
    n = len(starts)
    if n == 0:
        return [0.0] * len(MEASURES)
    counts = np.bincount(raw, minlength=256)
    chars = counts[IS_CHAR_START].sum()
    prefix = prefix_hash(raw)
    words, word_counts = np.unique(hashes := span_hashes(prefix, starts, ends), return_counts=True)
    breaks = np.flatnonzero(raw == 10)
    lines = span_hashes(prefix, np.append(0, breaks + 1), np.append(breaks, len(raw)))
    lengths = ends - starts
    return [np.log2(n), lengths.mean(), (lengths > 12).mean(), np.log2(n / len(lines)), 1 - len(np.unique(lines)) / len(lines),
            repeated_window_words(hashes) / n, len(words) / n ** 0.8,
            *[counts[_CLASS_BYTES[name]].sum() / chars for name in _CLASSES], counts[_OTHER_MARKS].sum() / chars,
            word_counts.max() / n]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([text_measures(raw) for raw in raw_texts(batch["text"])], float).ravel()
        yield pa.record_batch([batch["doc_id"], pa.FixedSizeListArray.from_arrays(pa.array(values), len(MEASURES)).cast(pa.list_(pa.float64()))],
                              names=["doc_id", "measures"])


def _tree(slopes: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow regression tree over the bins of one measure."""
    total, weight = slopes.sum(), weights.sum()
    out = np.full(len(slopes), total / (weight + 1.0))
    if depth and len(slopes) > 1:
        left, left_weight = np.cumsum(slopes)[:-1], np.cumsum(weights)[:-1]
        gain = left**2 / (left_weight + 1.0) + (total - left)**2 / (weight - left_weight + 1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (weight + 1.0) + 1e-9:
            out[:cut], out[cut:] = _tree(slopes[:cut], weights[:cut], depth - 1), _tree(slopes[cut:], weights[cut:], depth - 1)
    return out


class AdditiveModel:
    """Lookup tables over binned measures and pairs of measures; ``score`` adds them up to a probability."""

    def __init__(self, measures: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48,
                 pair_bins: int = 6, n_pairs: int = 6):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in measures.T]
        self.pair_edges = [np.unique(np.quantile(column, np.linspace(0, 1, pair_bins + 1)[1:-1])) for column in measures.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        binned = self._binned(measures, self.edges)
        total = np.full(len(labels), self.start)
        for _ in range(rounds):
            for table, places in zip(self.tables, binned):
                total += self._step(table, places, total, labels, rate, 2)

        coarse = self._binned(measures, self.pair_edges)
        cells = {(a, b): coarse[a] * (len(self.pair_edges[b]) + 1) + coarse[b] for a in range(len(coarse)) for b in range(a)}
        chance = 1 / (1 + np.exp(-total))

        def gain(pair: tuple[int, int]) -> float:
            slope, weight = np.bincount(cells[pair], labels - chance), np.bincount(cells[pair], chance * (1 - chance))
            return float((slope**2 / (weight + 1.0)).sum())
        for pair in sorted(cells, key=gain, reverse=True)[:n_pairs]:
            self.pairs[pair] = np.zeros((len(self.pair_edges[pair[0]]) + 1) * (len(self.pair_edges[pair[1]]) + 1))
        for _ in range(rounds // 3):
            for pair, table in self.pairs.items():
                total += self._step(table, cells[pair], total, labels, rate, 2)

    @staticmethod
    def _step(table: np.ndarray, places: np.ndarray, total: np.ndarray, labels: np.ndarray, rate: float, depth: int) -> np.ndarray:
        """Add one tree to a table; returns what each row gains by it."""
        chance = 1 / (1 + np.exp(-total))
        change = rate * _tree(np.bincount(places, labels - chance, len(table)),
                              np.bincount(places, chance * (1 - chance), len(table)), depth)
        table += change
        return change[places]

    @staticmethod
    def _binned(measures: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, "left") for e, column in zip(edges, measures.T)]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(measures), self.start)
        for table, places in zip(self.tables, self._binned(measures, self.edges)):
            total += table[places]
        coarse = self._binned(measures, self.pair_edges)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a] * (len(self.pair_edges[b]) + 1) + coarse[b]]
        return 1 / (1 + np.exp(-total))


def is_held_out(doc_id: Column) -> Column:
    """A repeatable quarter of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).  The
    model learns from at most ``max_rows`` labelled documents outside the held-out
    quarter and scores every whole text, null and empty ones as texts without
    words.  Without any label, every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = materialize_texts(texts.mapInArrow(_measured, "doc_id long, measures array<double>"), "text-measures")
    marked = labels.filter("quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    rows = (measured.filter(~is_held_out(F.col("doc_id"))).join(marked, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "measures").limit(max_rows).toPandas())
    known = len(rows) > 0
    model = AdditiveModel(np.vstack(rows["measures"]) if known else np.zeros((1, len(MEASURES))),
                          rows["quality"].to_numpy(float) if known else np.array([0.5]), rounds=150 if known else 0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["measures"].flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.score(values))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_scores(table_scan(spark, tables_dir, "documents"), table_scan(spark, tables_dir, "labels"))

"""Finding personal data: patterns, and a sequence model for what they miss.

Fixed patterns find e-mail and IP addresses, payment cards and international
phone numbers.  A linear-chain conditional random field over word shapes adds
other ways of writing them, such as national phone numbers or addresses with
accented letters.  It reads runs of words that hold a digit or an at sign; all
other words are never personal data to it, so the runs are independent chains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text import SPACES
from carepath.sources.tables import table_scan

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

#: Labelled examples, made up for training.  Each 9 stands for a random digit; the spans before "=" are of the kind
#: after it, "none" marks look-alikes.  "card" examples get a valid check digit, "none" examples never have one.
EXAMPLES = """
a.99@a9.example.com=email | ána.9@example.org=email | first.last@example.net=email | a99@mail.example.com=email
josé@example.com=email | x_9@example.co=email | @handle9=none | 9@9=none | a@b=none | @=none
999.99.99.999=ip | 99.9.99.9=ip | 99.99.99.99=ip | 999.9.9.99=ip | 9.9.9=none | 9.99=none | 9.9.9.9.9=none
9999999999999999=card | 9999 9999 9999 9999=card | 9999-9999-9999-9999=card | 9999.9999.9999.9999=card
999999999999999=card | 9999 999999 99999=card | 9999999999999999=none | 9999 9999 9999 9999=none | 99999999999999=none
+9 (999) 999-9999=phone | (999) 999-9999=phone | 999-999-9999=phone | +99 99 9999 9999=phone | +99 999 999999=phone
999.999.9999=phone | (999) 9999-9999=phone | +9-999-999-9999=phone
9=none | 99=none | 999=none | 9999=none | 99999=none | 999999=none | 9999999=none | 9.9=none | 99,999.99=none
$9,999.99=none | 9999-99-99=none | 99/99/9999=none | 99:99=none | 99%=none | v9.9.9=none | 9a=none | a9=none
9a99b9c999d9e99=none | 99 99=none | 9 9 9=none | 999 999=none | 9999 9999=none | 9999-9999=none | 9999 999=none
99-99=none | 9-9=none | 99999999999999999999999=none | 9999999999=none | 99999999=none | 999999999=none | 9x9=none
"""


def luhn(digits: str) -> bool:
    """Whether a digit string ends in its valid check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, found: str) -> bool:
    """The checks that a match of each kind must pass beyond its pattern."""
    digits = _digits(found)
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``name@host.domain``, found from each at sign outwards in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all personal data that the fixed patterns find, in order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m.group())]
    return sorted(spans)


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an at sign, as the words' spans without outer punctuation."""
    runs, last = [], -2
    mark = _MARK.search(text)
    while mark:
        start = mark.start()
        while start > max(last, 0) and text[start - 1] not in SPACES:
            start -= 1
        end = mark.end()
        while end < len(text) and text[end] not in SPACES:
            end += 1
        if last < 0 or text[last:start].strip(SPACES):
            runs.append([])
        last, a, b = end, start, end
        while not (text[a].isalnum() or text[a] in "+(@"):
            a += 1
        while not (text[b - 1].isalnum() or text[b - 1] in ")@"):
            b -= 1
        runs[-1].append((a, b))
        mark = _MARK.search(text, end)
    return runs


def word_features(words: list[str]) -> list[list[str]]:
    """Features of each word: its shape, its number of digits, and the shapes beside it."""
    shapes = [re.sub(r"a+", "a", re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]", "a", w)))[:64] for w in words]
    counts = [min(20, len(_digits(w))) for w in words]
    sides = ["edge", *shapes, "edge"]
    checked = [12 <= n <= 19 and luhn(_digits(w)) for w, n in zip(words, counts)]
    return [[f"shape {s}", f"digits {n}", f"both {s} {n}", f"before {sides[k]}", f"after {sides[k + 2]}", f"checked {c}"]
            for k, (s, n, c) in enumerate(zip(shapes, counts, checked))]


class ChainModel:
    """Linear-chain conditional random field; labels are "none" and, for each kind, its first and its further words."""

    labels = ["none", *[f"{part} {kind}" for kind in KINDS for part in ("first", "next")]]

    def __init__(self, chains: list[tuple[list[list[str]], list[int]]], rounds: int = 300, rate: float = 0.1, decay: float = 1e-4):
        """Fit to (features, labels) of word runs by the gradient of their likelihood."""
        self.index = {name: k + 1 for k, name in enumerate(sorted({f for words, _ in chains for word in words for f in word}))}
        n = len(self.labels)
        self.weights, self.steps = np.zeros((len(self.index) + 1, n)), np.zeros((n + 1, n))
        for k in range(0, n, 2):  # a further word follows a word of its own kind only
            if k:
                self.steps[[j for j in range(n + 1) if j not in (k, k - 1)], k] = -1e4
        free = self.steps == 0
        groups = [(self._numbers([c[0] for c in group]), np.array([c[1] for c in group])) for group in _by_length(chains).values()]
        moments = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            slopes = [-decay * self.weights, np.where(free, -decay * self.steps, 0)]
            for features, labels in groups:
                self._add_slopes(features, labels, slopes)
            for value, slope, moment in zip((self.weights, self.steps), slopes, moments):
                moment += slope**2
                value += rate * slope / np.sqrt(moment + 1e-8)
            self.weights[0] = 0

    def _numbers(self, runs: list[list[list[str]]]) -> np.ndarray:
        return np.array([[[self.index.get(f, 0) for f in word] for word in run] for run in runs])

    def _add_slopes(self, features: np.ndarray, labels: np.ndarray, slopes: list[np.ndarray]) -> None:
        """Add observed less expected counts of chains of one length: the slope of their log likelihood."""
        scores = self.weights[features].sum(2)
        inner, size = self.steps[:-1], features.shape[1]
        ahead, back = [scores[:, 0] + self.steps[-1]], [np.zeros_like(scores[:, 0])]
        for t in range(1, size):
            ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + inner, axis=1) + scores[:, t])
            back.append(np.logaddexp.reduce(inner + (scores[:, size - t] + back[-1])[:, None, :], axis=2))
        back.reverse()
        whole = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        for t in range(size):
            rest = np.eye(len(self.labels))[labels[:, t]] - np.exp(ahead[t] + back[t] - whole)
            np.add.at(slopes[0], features[:, t], rest[:, None, :])
            if t == 0:
                slopes[1][-1] += rest.sum(0)
            else:
                pairs = np.exp(ahead[t - 1][:, :, None] + inner + (scores[:, t] + back[t])[:, None, :] - whole[:, :, None])
                np.add.at(slopes[1], (labels[:, t - 1], labels[:, t]), 1)
                slopes[1][:-1] -= pairs.sum(0)

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest labels of each run (Viterbi), all runs of a length at once."""
        out: list = [None] * len(runs)
        for group in _by_length(list(zip(runs, range(len(runs))))).values():
            scores = self.weights[self._numbers([run for run, _ in group])].sum(2)
            best, came = scores[:, 0] + self.steps[-1], []
            for t in range(1, scores.shape[1]):
                options = best[:, :, None] + self.steps[:-1]
                came.append(options.argmax(1))
                best = options.max(1) + scores[:, t]
            path = [best.argmax(1)]
            for step in reversed(came):
                path.append(step[np.arange(len(group)), path[-1]])
            for (_, k), labels in zip(group, np.array(path[::-1]).T):
                out[k] = labels
        return out


def _by_length(items: list[tuple]) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for item in items:
        groups[len(item[0])].append(item)
    return groups


def example_chains(examples: str = EXAMPLES, copies: int = 20, seed: int = 0) -> list[tuple[list[list[str]], list[int]]]:
    """Training chains from a table of labelled examples, each filled with random digits ``copies`` times.

    Every filled example is a chain of its own; every fourth also stands in a
    longer one, as items do in lists and tables.  Half of these repeat one
    example, half mix them.
    """
    rng, chains = np.random.default_rng(seed), []
    patterns = [example.rsplit("=", 1) for example in re.split(r"\s*[|\n]\s*", examples.strip())]

    def filled(pattern: str, kind: str) -> tuple[list[str], list[int]]:
        text = re.sub("9", lambda _: str(rng.integers(10)), pattern)
        if len(_digits(text)) >= 12:
            while luhn(_digits(text)) != (kind == "card"):
                text = text[:-1] + str((int(text[-1]) + 1) % 10) if text[-1].isdigit() else text + "0"
        words = text.split(" ")
        first = 0 if kind == "none" else 2 * KINDS.index(kind) + 1
        return words, [first] + [first + 1 if first else 0] * (len(words) - 1)

    for pattern in patterns:
        for copy in range(copies):
            items = [filled(*pattern)]
            chains.append((word_features(items[0][0]), items[0][1]))
            if copy % 4:
                continue
            for _ in range(rng.integers(1, 5)):
                items.append(filled(*(pattern if copy % 8 else patterns[rng.integers(len(patterns))])))
            items = [items[k] for k in rng.permutation(len(items))]
            chains.append((word_features([w for words, _ in items for w in words]), [x for _, labels in items for x in labels]))
    return chains


def find_spans(texts: Iterable[str], model: ChainModel) -> Iterator[tuple[list, list]]:
    """For each text the spans of the patterns, and these with what the model adds, as (start, index of the kind, end)."""
    texts = list(texts)
    based = [pattern_spans(text) for text in texts]
    runs = [(k, run) for k, text in enumerate(texts) for run in marked_runs(text)]
    labels = model.decode([word_features([texts[k][a:b] for a, b in run]) for k, run in runs])
    added = defaultdict(list)
    for (k, run), marks in zip(runs, labels):
        found = []
        for (a, b), label in zip(run, marks):
            if label % 2:
                found.append([a, int(label) // 2, b])
            elif label and found:
                found[-1][2] = b
        added[k] += [tuple(s) for s in found if valid(KINDS[s[1]], texts[k][s[0]:s[2]])]
    for k, spans in enumerate(based):
        extra, at = [], 0
        for span in sorted(added[k]):
            while at < len(spans) and max(s[2] for s in spans[at:at + 1]) <= span[0]:
                at += 1
            if all(s[2] <= span[0] or s[0] >= span[2] for s in spans[max(0, at - len(KINDS)):at + len(KINDS)]):
                extra.append(span)
        yield spans, sorted(spans + extra)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the digest are of the spans that the fixed patterns find in
    the whole text.  ``spans`` lists these and the ones the model adds where no
    pattern matched, as ``kind:start:end`` in characters, the end exclusive.
    Null and empty texts have none.
    """
    model = docs.sparkSession.sparkContext.broadcast(ChainModel(example_chains(examples)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*[sum(s[1] == k for s in base) for k in range(len(KINDS))], _written(base), _written(spans))
                    for base, spans in find_spans((text or "" for text in batch["text"].to_pylist()), model.value)]
            columns = [pa.array(c, pa.int64() if k < len(KINDS) else pa.string()) for k, c in enumerate(zip(*rows))]
            if rows:
                yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", *[f"n_{k}" for k in KINDS], "base", "spans"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string")
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personal_data(table_scan(spark, tables_dir, "documents"))

"""Token counts, collocations and hard negatives against brute-force versions."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm import collocations, language, negatives, tokens

DOCS = "doc_id long, text string, lang string, n string, word string, slot string"


def test_token_counts(spark):
    rng = random.Random(3)
    bits = ["'s", "'ll", " ", "  ", "\n", "\t", "a", "é", "1", "½", "!", "'", "֋", " ", "\x85", "<|endoftext|>", "<|endof", "中", "👍🏽",
            "‍", "the", " of", "\r\n", "́", "\U00020000", "\U000323b0", "Straße", "<html>"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["", None, "word " * 50_000, "x" * 30_000, " " * 3000, "a b c " * 300]
    texts += texts[:5]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(None if k == 7 else k, t, "en", "clash", "clash", "clash") for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_report(docs).collect()}
    assert got == {None if k == 7 else k: (len((t or "").encode()), n, n > 512) for k, (t, n) in enumerate(zip(texts, want))}
    assert tokens.token_report(docs.limit(0)).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        tokens.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts[lang or "und"][()] += 0
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            counts[lang or "und"].update(tuple(words[j:j + k]) for k in (1, 2, 3) for j in range(len(words) - k + 1))
    return counts


def plain_collocations(rows, min_count, top):
    out = []
    for lang, counts in plain_counts(rows).items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in found.items():
            if any(100 * b >= 50 * a for longer, b in found.items() if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, counts[()], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def talk():
    rng = random.Random(4)
    words = ["new", "York", "CITY", "of", "the", "é", " x", "a-b", "river", "bank"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for _ in range(60))) for _ in range(80)]
    return [*rows, ("en", None), ("en", ""), ("fr", " ,"), ("en", "new york city " * 2000), ("en", "the " * 5000)]


def test_collocations(spark, talk):
    docs = spark.createDataFrame([(k, text, lang, "clash", "clash", "clash") for k, (lang, text) in enumerate(talk)], DOCS).repartition(5)
    for top in (2000, 7):
        got = sorted(map(tuple, collocations.collocations(docs, top=top).collect()))
        assert got == sorted(plain_collocations(talk, 10, top)) and got
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_stripes_merged_in_runs(talk, monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_BYTES", 4000)
    texts = pa.record_batch({"lang": [lang or "und" for lang, _ in talk], "text": [text or "" for _, text in talk]})
    rows = pa.Table.from_batches(collocations._text_stripes(iter([texts]))).sort_by([(k, "ascending") for k in ("lang", "word", "slot")])
    got = Counter()
    for batch in collocations.merge_stripes(iter(rows.to_batches(10)), 10):
        for row in batch.to_pylist():
            got[row["lang"], tuple(row["phrase"].split(" ")) if row["phrase"] else ()] += row["n"]
    want = {(lang, p): n for lang, counts in plain_counts(talk).items() for p, n in counts.items() if n >= 10 or not p}
    assert {k: n for k, n in got.items() if n} == {k: n for k, n in want.items() if n}


def plain_negatives(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in rows)
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    vectors = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    for a in np.flatnonzero(ids % 5 == 0):
        score = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -score)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            close = [k for k in order if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            yield from ((ids[a], ids[p], rank, ids[k], score[p], score[k]) for rank, k in enumerate(close, 1))


def test_hard_negatives(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.7) for x in centres[k % 4]], k % 3) for k in range(300)]
    rows += [(300 + k, rows[7][1], k % 2) for k in range(60)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [1.0, None], 1), (404, rows[1][1], None), (405, [2.0, 1.0], 0),
             (None, rows[1][1], 1), (410, [float("inf")] * 8, 0), (415, [], 1), (420, [30.0] * 8, 2)]
    table = spark.createDataFrame([*rows, *rows[:20]], "vec_id long, embedding array<double>, label int")
    got = negatives.hard_negatives(table, F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows)) and got
    assert negatives.hard_negatives(table.limit(0), F.col("id") % 5 == 0).count() == 0


def test_shared_lists_end_early():
    """In well-separated directions a walk stops before the end of its list and still finds the best rows."""
    rng = np.random.default_rng(8)
    vectors = np.round(np.repeat(np.eye(10) * 1000, 600, 0) + rng.normal(0, 10, (6000, 10)))
    rows = {"id": np.arange(6000), "label": np.zeros(6000, int), "vector": vectors}
    anchors = {k: v[::60] for k, v in rows.items()}
    centres = negatives.cluster_centres(vectors, 10)
    anchors["cluster"] = (anchors["vector"] @ centres.T).argmax(1)
    scored = []
    exact = negatives.exact_scores
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(negatives, "exact_scores", lambda a, r: scored.append(len(a) * len(r)) or exact(a, r))
        best, ids = negatives.walk_lists(anchors, rows, centres, True, np.full((100, 1), np.inf), np.full(100, -np.inf), 5)
    for k, a in enumerate(anchors["id"]):
        score = vectors @ vectors[a]
        assert ids[k, 0].tolist() == [j for j in np.lexsort((rows["id"], -score)) if j != a][:5]
    assert sum(scored) < 100 * 6000 / 2


def test_broken_pages_take_no_longer(spark):
    """Openings without an end, a megabyte of each, and pages that close what they open."""
    openings = ["<", "<!--", "<script>", "<style ", "<html lang", "<p "]
    pages = [(k, None, "text " + opening * (1_000_000 // len(opening))) for k, opening in enumerate(openings)]
    pages += [(10, None, "a<b>c</b><!-- x > y -->d<script>if (a<b) {}</script >e<style>f</style>g"), (11, None, None)]
    start = time.monotonic()
    got = {r.page_id: r.text for r in language.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert time.monotonic() - start < 60
    assert got[10].split() == list("acdeg") and got[11] == "" and [got[k].split() for k in (1, 2, 3)] == [["text"]] * 3

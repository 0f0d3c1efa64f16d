"""The corpus operators on small tables made up here, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from carepath.llm import additive, exact, fertility, language, lines, mixing, packing, passages, personal, similar

SCHEMA = "doc_id long, text string, lang string, source string, size string, component_id string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau ypsilon".split()


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(7)
    out: dict[int, str | None] = {k: " ".join(prose(rng, 80 + 5 * k)) for k in range(1, 25)}
    out |= {30 + k: out[k].replace(" ", "  \n" if k % 2 else "\t") for k in range(1, 5)}
    for k in range(5, 15):
        words = out[k].split()
        words[10] = "changed"
        out[40 + k] = " ".join(words)
    line = "A line that many of these documents share, word for word."
    out |= {60 + k: f"{' '.join(prose(rng, 60))}\n  {line.upper() if k % 2 else line}\nshort line\nshort line" for k in range(7)}
    passage = " ".join(prose(rng, 60))
    out |= {70 + k: f"{' '.join(prose(rng, 30 + k))} {passage} {' '.join(prose(rng, 40))}" for k in range(4)}
    return out | {80: None, 81: "", 82: " \n\t ", 83: "one", 84: "One", 85: "two words", 86: "é" * 50, 87: " ".join(prose(rng, 9000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 500):
        values = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        assert (exact.golomb_decode(*exact.golomb_encode(values)) == values).all()


def test_exact_copies(docs, texts, nothing):
    plain = {k: re.sub("[\x20\x09-\x0D]+", " ", t or "") for k, t in texts.items()}
    groups = {p: sorted(k for k in plain if plain[k] == p) for p in plain.values()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.exact_copies(docs).collect()}
    assert got == {k: (groups[p][0], len(groups[p]), k == groups[p][0], hashlib.sha256(p.encode()).hexdigest()) for k, p in plain.items()}
    assert {r.doc_id for r in exact.drop_exact_copies(docs.union(docs)).collect()} == {g[0] for g in groups.values()}
    assert exact.drop_exact_copies(docs.union(docs)).count() == len(groups)
    assert exact.exact_copies(nothing).count() == 0 and exact.drop_exact_copies(docs).columns == docs.columns


def test_source_mix(docs, texts, nothing):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(texts) and all(r["size"] == len(words_of(texts[r.doc_id])) for r in rows)
    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6 and own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= longest / 2 + 1 and all(r.taken <= 2 * r["size"] for r in own)
    assert sorted(mixing.mix_report(docs).collect()) == sorted(rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: r.times for r in rows if r.times}
    assert mixing.mix_report(nothing).count() == 0


def test_packing(docs, texts, nothing):
    rows = packing.pack_documents(docs, token_budget=1000, n_buckets=4).collect()
    assert len(rows) == len(texts) and all(r.length == len(words_of(texts[r.doc_id])) <= r.padded_length for r in rows)
    for batch in {r.batch_id for r in rows}:
        own = [r for r in rows if r.batch_id == batch]
        assert len({r.padded_length for r in own}) == 1 and sorted(r.slot for r in own) == list(range(len(own)))
        assert len(own) == 1 or len(own) * own[0].padded_length <= 1000
    assert packing.pack_documents(nothing).count() == 0


def test_copies_of_a_document_are_in_different_batches(spark):
    # Made-up rows: 400 documents of 100 words, each three times, and rows without an id.
    rows = [(k % 400, "word " * 100) for k in range(1200)] + [(None, "word " * 100)] * 300
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), token_budget=1000).collect()
    together = Counter((r.doc_id, r.batch_id) for r in packed if r.doc_id is not None)
    assert len(packed) == 1500 and sum(n > 1 for n in together.values()) < 40


def test_bucket_boundaries_pad_least():
    from itertools import combinations
    lengths, counts = np.array([1.0, 2, 5, 9, 10, 30]), np.array([5.0, 1, 7, 2, 2, 1])

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
    best = min(padded((*c, 30)) for c in combinations(lengths[:-1], 2))
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_quality_counts(docs, texts, nothing):
    for r in fertility.quality_rules(docs).collect():
        words = words_of(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        with_words = [x for x in (texts[r.doc_id] or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(with_words) - len(set(with_words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert fertility.quality_rules(nothing).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Verdicts of the quality rules on (doc_id, text, lang) rows."""
    def judge(rows):
        return {r.doc_id: r.kept for r in fertility.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    return judge


def junk(rng: random.Random, n: int) -> str:
    """Markup debris made up for the tests."""
    return " ".join(w + rng.choice(["$$$", "###"]) for w in prose(rng, n))


def test_copies_do_not_set_their_own_band(judged):
    rng = random.Random(11)
    rows = [(k, " ".join(rng.choices(WORDS[:8 + k % 12], k=60)), "en") for k in range(60)] + [(60, junk(rng, 60), "en")]
    alone = judged(rows)
    assert not alone[60] and sum(alone.values()) == 60
    for copied in (60, 11):
        copies = [(100 + k, rows[copied][1].replace(" ", "\n", k % 2), "en") for k in range(200)]
        assert judged(rows + copies) == alone | {k: alone[copied] for k, _, _ in copies}


def test_lone_documents_are_judged(judged):
    rng = random.Random(12)
    rows = [(k, " ".join(prose(rng, 60 + k)), ["en", "de"][k % 2]) for k in range(80)]
    lone = [("en", 3000), ("fi", 100), (None, 100), ("sv", 3000)]
    rows += [(100 + k, junk(rng, n), lang) for k, (lang, n) in enumerate(lone)]
    assert [k for k, kept in judged(rows).items() if not kept] == [100, 101, 102, 103]
    rows[80:] = [(100 + k, " ".join(prose(rng, n)), lang) for k, (lang, n) in enumerate(lone)]
    rows.append((104, "".join(rng.choices("กขคงจฉชซญฐ    ", k=900)), "th"))
    assert all(judged(rows).values())


def test_good_documents_without_an_id_stay(spark):
    rng = random.Random(13)
    good = [(k if k < 28 else None, " ".join(prose(rng, 70)), "en") for k in range(30)]
    docs = spark.createDataFrame([*good, (None, junk(rng, 70), "en"), (40, junk(rng, 70), "en")], "doc_id long, text string, lang string")
    assert Counter(map(tuple, fertility.keep_good_documents(docs).collect())) == Counter(good)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, nothing, size, percent):
    sets = {}
    for k, text in texts.items():
        words = [w.lower() if w.isascii() else w for w in words_of(text)]
        sets[k] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in sets}
    assert similar.similar_documents(nothing).count() == 0


def test_large_ids_beside_missing_ones(spark):
    rng = random.Random(5)
    words, first = prose(rng, 300), 2**60 + 1
    texts = [" ".join([*words[:at], "changed", *words[at + 1:]]) for at in (10, 100, 200)]
    rows = [(first, texts[0]), (first + 1, texts[1]), (None, texts[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similar.similar_documents(docs).collect() if r.doc_id}
    assert got == {first: first, first + 1: first}
    with pytest.raises(ValueError):
        similar.similar_documents(docs, percent=50)


def test_links_within_a_group():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    sets = [np.union1d(rng.permutation(base)[rng.integers(0, 40):], rng.integers(0, 2**63, rng.integers(0, 30), dtype=np.uint64)) for _ in range(60)]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if v == high else v for v in label]
    assert similar.linked_labels(sets).tolist() == label


def test_repeated_lines(docs, texts, nothing):
    rows = {r.doc_id: r for r in lines.line_report(docs).collect()}
    shared = range(60, 67)
    for k, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if not (k in shared and k != 66 and "MANY OF THESE" in x.upper())]
        assert (rows[k].n_lines, rows[k].n_dropped) == (len(all_lines), len(all_lines) - len(kept))
        assert rows[k].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert lines.line_report(nothing).count() == 0 and set(docs.columns) < set(lines.drop_repeated_lines(docs).columns)


def test_line_filters_grow_with_the_lines(spark, monkeypatch):
    rng = random.Random(3)
    shared = [" ".join(prose(rng, 12)) for _ in range(40)]
    # Filters of 65,536 bits have room for 4,096 lines; these texts have 24,000, nearly all of them different.
    texts = {k: "\n".join([" ".join(prose(rng, 12)) for _ in range(80)] + [shared[k % 40]]) for k in range(300)}
    docs = spark.createDataFrame([*texts.items(), (None, shared[0]), (2**60 + 1, shared[1])], "doc_id long, text string")
    suspects, write = [], lines.write_stage
    monkeypatch.setattr(lines, "write_stage", lambda df, name: suspects.append(write(df, name)) or suspects[-1])
    lost = {r.doc_id: len(r["keys"]) for r in lines.repeated_lines(docs, part_bits=1 << 16).collect()}
    keeper = {line: max(k for k in texts if k % 40 == at) for at, line in enumerate(shared)} | {shared[1]: 2**60 + 1}
    assert lost == {k: 1 for k in texts if keeper[shared[k % 40]] != k}
    assert len(suspects) > 4 and spark.read.parquet(*suspects).count() < 302 + 0.02 * 24_000


def test_repeated_passages(docs, texts, nothing):
    found = {r.doc_id: (r.start_word, r.end_word) for r in passages.repeated_passages(docs).collect()}
    assert {k: found[k] for k in range(70, 74)} == {70 + k: (30 + k, 90 + k) for k in range(4)}
    assert not set(found) & set(range(80, 88)) and not set(found) & set(range(15, 25))
    assert passages.repeated_passages(nothing).count() == 0


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(w + "###" * (k % 4 == 0) for w in prose(rng, 60))) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)], "doc_id long, quality int")
    scored = additive.quality_scores(docs, labels).collect()
    assert len(scored) == 402 and all(r.predicted == int(r.doc_id % 4 > 0) for r in scored if r.held_out and r.doc_id < 400)
    assert {r.score for r in additive.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_personal_data(spark, nothing):
    # Made-up contact data: reserved domains, documentation addresses and test card numbers.
    text = "Write é to jo.9@mail.example.com or ring +1 (017) 555-7713, else (017) 555-1234; 192.0.2.17, 300.1.1.1; 4111 1111 1111 1111, then 4111111111111112 in 2024"
    rows = {r.doc_id: r for r in personal.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    assert [rows[1][f"n_{k}"] for k in personal.KINDS] == [1, 1, 1, 1]
    spans = [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in rows[1].spans.split(",")]
    assert ("phone", "(017) 555-1234") in spans and ("email", "jo.9@mail.example.com") in spans and len(spans) == 5
    assert rows[2].spans == rows[3].spans == "" and personal.personal_data(nothing).count() == 0


def test_personal_data_in_lists():
    # Made-up phone numbers.
    model = personal.ChainModel(personal.example_chains())
    for form in ("(017) 555-{}", "017-555-{}", "017.555.{}"):
        numbers = [form.format(1000 + 37 * k) for k in range(30)]
        for text in ("\n".join(numbers), "\n".join(f"{n}, 192.0.2.17" for n in numbers)):
            _, spans = next(personal.find_spans([text], model))
            assert [text[a:b] for a, kind, b in spans if personal.KINDS[kind] == "phone"] == numbers


def test_personal_data_late_in_a_word():
    text = "Write to " + "josé" * 20 + "@example.com"
    _, spans = next(personal.find_spans([text], personal.ChainModel(personal.example_chains())))
    assert [(personal.KINDS[kind], text[a:b]) for a, kind, b in spans] == [("email", text[9:])]


def test_page_language(spark):
    rng = random.Random(2)
    taught = {"de": "der die und nicht ein schön", "en": "the and with that of this"}
    docs = spark.createDataFrame([(lang, " ".join(rng.choices(words.split(), k=80))) for lang, words in taught.items() for _ in range(5)], "lang string, text string")
    pages = [(k, f"http://{lang}{k % 3}.example.com/a", f'<html lang="{lang}"><p>{" ".join(rng.choices(taught[lang].split(), k=30))}</p></html>')
             for k, lang in enumerate(["de", "en"] * 10)]
    pages += [(20, "http://de0.example.com/b", None), (21, None, None), (22, "http://de0.example.com/c", '<html lang="en"><p>der und nicht die schön ein der und</p>')]
    got = {r.page_id: r.lang for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert all(got[k] == ["de", "en"][k % 2] for k in range(20)) and got[20] == got[22] == "de" and got[21] in taught

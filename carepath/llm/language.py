"""Language of web pages, from everything a page says about itself.

For each language, the likelihood of the page's text is combined with that of
the language its markup declares and with the prior of its host.  How far
declarations can be trusted, and which languages a host writes in, is counted
over all pages.  A host with few pages leans on the pages of its address
suffix, and these on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text import raw_texts
from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

#: Hash buckets of the letter triples that the text model counts.
TRIPLES = 1 << 14
#: Letter triples that count as independent evidence at most; a text's neighbouring triples are not independent.
MOST_EVIDENCE = 40.0
#: Pages that the level above counts for in a host's or an address suffix's prior.
PRIOR_PAGES = 5.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def letter_triples(raw: np.ndarray) -> np.ndarray:
    """Bucket of each run of three bytes of a text, all marks, digits and spaces taken as one character."""
    r = _FOLD[raw]
    if len(r) < 3:
        return np.zeros(0, np.int64)
    codes = (r[:-2] << np.uint32(16)) | (r[1:-1] << np.uint32(8)) | r[2:]
    return ((codes * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each letter triple for each language of a task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, raw in zip(batch["lang"].to_pylist(), raw_texts(batch["text"])):
            totals.setdefault(lang, np.zeros(TRIPLES, np.int64))
            totals[lang] += np.bincount(letter_triples(raw), minlength=TRIPLES)
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], names=["lang", "triple", "n"])


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, ascending, and the log probability of each letter triple in each, counted over all ``docs`` with a ``lang``."""
    counts = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInArrow(_counted, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), TRIPLES), 0.5)
    table[np.searchsorted(langs, counts["lang"]), counts["triple"]] += counts["n"]
    return langs, np.log(table / table.sum(1, keepdims=True))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags.

    As in a browser, a script, style or comment that is never closed reaches to
    the end of the page.  So no character is searched over and over again, however
    many openings a broken page has.
    """
    bare = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", " ")
    return F.regexp_replace(bare, r"<[^<>]*>", " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, host, suffix``; what a page does not say is an empty string."""
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), visible_text(F.col("html")).alias("text"),
                        F.lower(declared).alias("declared"), host.alias("host"), F.element_at(F.split(host, r"\."), -1).alias("suffix"))


def _normalised(logs: np.ndarray) -> np.ndarray:
    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def _sums(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Summed text probabilities of each language over the rows of a key."""
    sums = F.array(*[F.sum(F.col("by_text")[k]) for k in range(n)])
    return rows.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(sums.alias("_".join(["pages", *keys])))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id, lang, probability, declared, host``.

    ``docs`` (text, lang) teaches what each language looks like; its languages
    are the possible answers, and without any there is none (null).  A page
    without text, declaration or host is judged by what else is known.  Of
    equally likely languages the first by name is given.
    """
    spark = pages.sparkSession
    langs, table = text_model(docs)
    if not langs:
        return page_evidence(pages).select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), "declared", "host")
    model = spark.sparkContext.broadcast(table)

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.zeros((len(batch), len(langs)))
            for k, raw in enumerate(raw_texts(batch["text"])):
                triples = letter_triples(raw)
                if len(triples):
                    logs[k] = model.value[:, triples].mean(axis=1) * min(len(triples), MOST_EVIDENCE)
            chances = _normalised(logs) if len(batch) else logs
            values = pa.FixedSizeListArray.from_arrays(pa.array(chances.ravel()), len(langs)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch["page_id"], batch["declared"], batch["host"], batch["suffix"], values],
                                  names=["page_id", "declared", "host", "suffix", "by_text"])

    rows = materialize_stage(page_evidence(pages).mapInArrow(
        by_text, "page_id long, declared string, host string, suffix string, by_text array<double>"), "page-texts")
    n = len(langs)
    hosts, suffixes, declared = (materialize_stage(_sums(rows, n, key), f"pages-by-{key}") for key in ("host", "suffix", "declared"))
    totals = suffixes.agg(*[F.sum(F.col("pages_suffix")[k]) for k in range(n)]).first()
    pages_all = F.array(*[F.lit(float(total or 0)) for total in totals])
    kinds = declared.count()

    def leaning(counts: Column, above: Column) -> Column:
        """Shares of the languages at one level, without the page itself, filled up with those of the level above."""
        others = F.zip_with(counts, F.col("by_text"), lambda c, own: F.greatest(c - own, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda total, x: total + x)
        return F.zip_with(others, above, lambda c, p: (c + PRIOR_PAGES * p) / (size + PRIOR_PAGES))

    every = leaning(pages_all, F.array(*[F.lit(1.0 / n)] * n))
    prior = leaning(F.col("pages_host"), leaning(F.col("pages_suffix"), every))
    said = F.zip_with("pages_declared", pages_all, lambda c, total: (c + 0.5) / (total + 0.5 * kinds))
    joint = F.zip_with(F.zip_with(prior, said, lambda p, s: p * s), F.col("by_text"), lambda p, t: p * F.greatest(t, F.lit(1e-12)))
    known = (rows.join(hosts, F.col("host") == F.col("of_host")).join(suffixes, F.col("suffix") == F.col("of_suffix"))
             .join(declared, F.col("declared") == F.col("of_declared")).withColumn("joint", joint))
    place = F.array_position("joint", F.array_max("joint"))
    return known.select("page_id", F.element_at(F.array(*[F.lit(x) for x in langs]), place.cast("int")).alias("lang"),
                        (F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda total, x: total + x)).alias("probability"),
                        "declared", "host")


def run_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_languages(table_scan(spark, tables_dir, "pages"), table_scan(spark, tables_dir, "documents"))

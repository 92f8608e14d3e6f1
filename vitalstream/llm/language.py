"""The language of web pages, from their text and from what surrounds it.

A page's text gives each language a likelihood.  That is combined, by Bayes'
rule, with the language that the markup declares and with a prior for the page's
host.  Hosts with few pages lean on their address suffix, and suffixes on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, sampled, ship_package, stored

_BUCKETS = 1 << 14
_HIDDEN = re.compile(r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")
_DECLARED = r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)"


def _trigrams(text: str) -> np.ndarray:
    """How often each bucket of three bytes in a row occurs in the text, in lower case."""
    b = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    code = (b[:-2] * 65_599 + b[1:-1]) * 65_599 + b[2:]
    return np.bincount((code ^ code >> 15) % _BUCKETS, minlength=_BUCKETS)


def fit_text_model(texts: DataFrame, most_rows: int = 50_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of every trigram bucket in each.

    ``texts`` has ``doc_id, text, lang``.  About ``most_rows`` rows at most
    take part, chosen by a hash of their id.
    """
    ship_package(texts.sparkSession)
    known = texts.where("lang is not null and text is not null")
    share = min(1.0, most_rows / max(1, known.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + _trigrams(text)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    sample = known.where(sampled("doc_id", share)).select("lang", "text")
    rows = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    counts = np.full((len(languages), _BUCKETS), 0.5)
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] += n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][\w+.-]*://)?([^/?#:]*)", 1))


def identify_languages(pages: DataFrame, texts: DataFrame, weight: float = 0.2, lean: float = 5.0) -> DataFrame:
    """``page_id, lang, probability, declared, host`` for every row of ``pages`` (``page_id, url, html``).

    ``texts`` are documents of known language to learn from.  Trigrams overlap and
    so say less than independent evidence would: their log likelihood counts
    ``weight`` times.  A host's prior has the strength of its own pages plus
    ``lean`` pages of its suffix.  Null or empty pages are judged by their
    surroundings alone.  Without any known text the language is null.
    """
    languages, model = fit_text_model(texts)
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("declared"), _host(F.col("url")).alias("host"))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [weight * (model @ _trigrams(_HIDDEN.sub(" ", html or ""))) for html in batch.column(3).to_pylist()]
            shares = [np.exp(x - x.max()) / np.exp(x - x.max()).sum() for x in logs]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shares, pa.list_(pa.float64()))],
                                             ["page_id", "host", "declared", "text"])

    declared = F.nullif(F.lower(F.regexp_extract("html", _DECLARED, 1)), F.lit(""))
    rows = pages.select("page_id", _host(F.col("url")).alias("host"), declared.alias("declared"), "html")
    id_type = rows.schema["page_id"].dataType.simpleString()
    seen = stored(rows.mapInArrow(likelihoods, f"page_id {id_type}, host string, declared string, text array<double>").withColumn(
        "suffix", F.regexp_extract("host", r"([^.]*)$", 1)), "page-languages")

    size = len(languages)
    summed = lambda: F.array(*[F.sum(F.col("text")[i]) for i in range(size)])
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    smoothed = lambda counts, above: F.transform(counts, lambda x, i: (x + lean * F.get(above, i)) / (total(counts) + lean))
    even = F.array(*[F.lit(1 / size)] * size)
    n_pages = seen.count()
    everywhere = seen.agg(smoothed(summed(), even)).first()[0] if n_pages else [1 / size] * size
    overall = F.array(*map(F.lit, everywhere))
    suffixes = seen.groupBy("suffix").agg(summed().alias("n")).select("suffix", smoothed(F.col("n"), overall).alias("of_suffix"))
    hosts = seen.groupBy("host", "suffix").agg(summed().alias("n")).join(suffixes, "suffix").select(
        "host", smoothed(F.col("n"), F.col("of_suffix")).alias("prior"))
    # P(declared | language), from the languages that the texts show
    claims = seen.where("declared is not null").groupBy("declared").agg(summed().alias("claimed"))
    joined = seen.join(hosts, "host").join(claims, "declared", "left")
    claim = F.when(F.col("claimed").isNull(), 1.0)
    fused = F.transform("text", lambda p, i: p * F.get("prior", i) * claim.otherwise(
        (F.get("claimed", i) + 0.5) / (F.get(overall, i) * n_pages + 1.0)))
    best = F.array_max(F.transform("fused", lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
    return joined.withColumn("fused", fused).select("page_id", F.get(F.array(*map(F.lit, languages)), -best["i"]).alias("lang"),
                                                    (best["p"] / total(F.col("fused"))).alias("probability"), "declared", "host")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, learned from the documents' languages."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))

"""Language of web pages, by fusing what text, markup and address say.

Byte n-grams of the visible text give a likelihood for each language.  How far the
declared markup language can be trusted, and which languages a host, its domain and its address
suffix publish, is counted over all pages.  Each of these priors is smoothed towards the
next wider one, so a host with few pages follows its domain.  A page's own text is left out of
these counts, as it is evidence already.  Bayes' rule joins all evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import broadcast_if_small, store

#: Distinct texts of each language that the n-gram model is fitted on, about, and the part of each that is read.
TRAINING_TEXTS, TRAINING_CHARS = 1000, 5000
BUCKETS = 1 << 15
#: The text counts as at most so many independent n-grams, since neighbours depend on each other.
INDEPENDENT = 40
#: Pages of a wider group that weigh as much as a narrower one's own, and least trust in a declaration.
SMOOTHING, DOUBT = 5.0, 0.02

_OPENING = re.compile(rb"<(!--|(?:script|style|nav|footer)\b|)", re.I)
#: What ends a comment, an element that holds no text of the page, and any other tag.
_CLOSING = {b"!--": re.compile(rb"-->"), b"": re.compile(rb">")} | {name: re.compile(rb"</%s\s*>" % name, re.I) for name in (b"script", b"style", b"nav", b"footer")}
_ENTITY = re.compile(rb"&#?\w+;")


def visible_text(html: bytes) -> bytes:
    """A page without its markup, in one pass: what is missing once is not looked for again."""
    kept, done, at, missing = [], 0, 0, set()
    while b"" not in missing and (opening := _OPENING.search(html, at)):
        at = opening.end()
        # An element that is never closed counts as a tag.
        for kind in (opening[1].lower(), b""):
            closing = None if kind in missing else _CLOSING[kind].search(html, at)
            if closing:
                kept.append(html[done : opening.start()])
                done = at = closing.end()
                break
            missing.add(kind)
    return _ENTITY.sub(b" ", b" ".join([*kept, html[done:]]))


def ngram_buckets(text: bytes) -> np.ndarray:
    """Hashed runs of three bytes, A-Z lower-cased."""
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    packed = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


def fit_ngrams(texts: Iterable[tuple[str, str]], names: list[str]) -> np.ndarray:
    """Log-probability of each bucket in each language, from texts with their language."""
    place = {name: i for i, name in enumerate(names)}
    counts = np.full((len(names), BUCKETS), 0.1)
    for text, language in texts:
        counts[place[language]] += np.bincount(ngram_buckets(text.encode()), minlength=BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _text_scores(model: np.ndarray):
    def score(html: pa.Array) -> pa.Array:
        rows = []
        for page in html:
            buckets = ngram_buckets(visible_text((page.as_py() or "").encode()))
            n = len(buckets)
            rows.append(model[:, buckets].sum(axis=1, dtype=np.float64) * min(n, INDEPENDENT) / n if n else np.zeros(len(model)))
        return pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))

    return F.arrow_udf(score, "array<double>")


def _shares(counts: Column, wider: Column) -> Column:
    """Counts by language as shares, smoothed towards the shares of a wider group."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, w: (n + SMOOTHING * w) / (total + SMOOTHING))


def _others(counts: Column) -> Column:
    """Counts by language without the page at hand."""
    return F.transform(counts, lambda n, i: F.when(i == F.col("guess"), n - 1).otherwise(n))


def identify_languages(
    pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(id, host, declared, language, probability) for every row of ``pages``.

    ``labelled`` has texts with their language; a bounded sample of each language fits the
    n-gram model, all pages give the priors.  Without text, declaration and priors decide; without
    any labelled text, ``language`` is null.  Of equally likely languages the first by name counts.
    Repeated rows are each returned.
    """
    known = labelled.select(F.substring(text_col, 1, TRAINING_CHARS).alias("text"), F.col(lang_col).alias("lang")).where("text <> '' and lang is not null")
    keyed = known.withColumn("key", F.xxhash64("text"))
    sizes = store(keyed.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("texts")))
    names = sorted(r["lang"] for r in sizes.collect())
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1))
    read = pages.select(F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"), F.col(html_col).alias("html"))
    if not names:
        return read.select(F.col("id").alias(id_col), "host", "declared", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))

    # The hash of a text decides whether it is in the sample, so copies do not crowd out others.
    sample = keyed.join(F.broadcast(sizes), "lang").where(F.pmod("key", "texts") < TRAINING_TEXTS).select("text", "lang").distinct()
    model = fit_ngrams(store(sample).toLocalIterator(), names)
    scored = store(
        read.select("id", "host", "declared", _text_scores(model)("html").alias("scores"))
        .withColumn("guess", F.when(F.array_max("scores") > F.array_min("scores"), F.array_position("scores", F.array_max("scores")).cast("int") - 1))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    counts = F.array(*(F.count_if(F.col("guess") == i).cast("double") for i in range(len(names))))
    even = F.array(*[F.lit(1.0 / len(names))] * len(names))

    def grouped(name: str, *by: str) -> DataFrame:
        return scored.groupBy(*by).agg(counts.alias(name))

    # Hosts and declarations, each with the counts of the groups around them, the widest first.
    whole = F.broadcast(scored.agg(counts.alias("all")))
    wider = grouped("of_domain", "domain", "suffix").join(grouped("of_suffix", "suffix"), "suffix").crossJoin(whole)
    hosts = grouped("of_host", "host", "domain").join(wider, "domain").select("host", F.array("all", "of_suffix", "of_domain", "of_host").alias("groups"))
    declarations = grouped("of_declared", "declared")

    weight = F.lit(1 + len(names) // 2)
    joined = scored.join(broadcast_if_small(store(hosts), weight=weight), "host").join(broadcast_if_small(store(declarations), weight=weight), "declared")
    prior = F.aggregate("groups", even, lambda shares, group: _shares(_others(group), shares))
    # How often pages of each language declare this one.
    trust = F.zip_with(_others(F.col("of_declared")), _others(F.col("groups")[0]), lambda n, a: (n + DOUBT) / (a + 1))
    fused = F.zip_with(F.zip_with("scores", prior, lambda s, p: s + F.log(p)), trust, lambda s, t: s + F.log(t))
    best = joined.select("id", "host", "declared", fused.alias("fused")).withColumn("most", F.array_max("fused"))
    return best.select(
        F.col("id").alias(id_col),
        "host",
        "declared",
        F.get(F.array(*map(F.lit, names)), F.array_position("fused", F.col("most")).cast("int") - 1).alias("language"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("most")))).alias("probability"),
    )

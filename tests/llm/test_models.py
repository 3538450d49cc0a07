"""Vectors, toxicity and page languages."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from forecast_panel.llm.embedding_dedup import near_duplicate_vectors
from forecast_panel.llm.language_id import identify_languages, visible_text
from forecast_panel.llm.toxicity import fit_toxicity


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(40, 16))
    vectors = [(c + draw.normal(scale=0.15, size=16)).tolist() for c in np.repeat(centers, 6, axis=0)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], vectors[0], vectors[0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")).collect()}
    same = {i: v for i, v, _ in rows if i < len(vectors) or i >= len(rows) - 2}
    units = np.array(list(same.values()))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    assert [found[i]["n_links"] for i in same] == (near.sum(axis=1) - 1).tolist()
    for i in range(len(vectors), len(rows) - 2):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_close_vectors_meet_in_small_tables_with_many_partitions(spark):
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(25, 16)), 2, axis=0) + draw.normal(scale=0.02, size=(50, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = {r["vec_id"]: r["component_id"] for r in near_duplicate_vectors(rows).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: i - i % 2 for i in range(50)}


def test_toxicity_is_learnt_from_labelled_texts(spark):
    # Invented texts: "grobly" and its forms stand for abuse.
    draw = np.random.default_rng(4)
    text = lambda bad: " ".join([*(f"w{i}" for i in draw.integers(0, 300, 30)), *[f"grobly{draw.integers(9)}"] * bad])
    rows = [(i, text(i % 2)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    score = fit_toxicity(docs, labels)
    found = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(400, 600)]) > 0.95
    assert found[600] == found[601] == 0
    assert docs.select(fit_toxicity(docs, labels.where("toxic = 0"))("text").alias("s")).where("s <> 0").count() == 0


def test_page_languages_join_all_evidence(spark):
    texts = spark.createDataFrame([("the cat and the dog with this", "en"), ("der hund und die katze mit dem", "de")] * 20, "text string, lang string")
    page = lambda lang, body: f'<html lang="{lang}"><script>und der die</script><p>{body}</p></html>'
    rows = [(i, f"http://a.de/{i}", page("de", "der hund mit der katze")) for i in range(20)]
    rows += [(20, "http://b.com/", page("de", "the dog and the cat with the dog")), (21, "http://a.de/x", "<html></html>"), (22, None, None)]
    found = {r["page_id"]: r for r in identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), texts).collect()}
    assert [found[i]["language"] for i in (0, 20, 21)] == ["de", "en", "de"]
    assert len(found) == 23 and 0 <= found[22]["probability"] <= 1


def test_rare_languages_are_known(spark):
    # Invented languages: each has one text of a word of its own, among many English ones.
    words = {f"x{c}": f"{c}{c}o{c}u " * 20 for c in "bcdfghjklmnp"}
    texts = spark.range(40000).selectExpr("concat('the cat and the dog number ', id) AS text", "'en' AS lang")
    texts = texts.union(spark.createDataFrame([(text, lang) for lang, text in words.items()], "text string, lang string"))
    pages = spark.createDataFrame([(lang, f"http://{lang}.org/", text) for lang, text in words.items()], "page_id string, url string, html string")
    assert {r["page_id"]: r["language"] for r in identify_languages(pages, texts).collect()} == {lang: lang for lang in words}


def test_visible_text_takes_one_pass():
    page = b"a<!-- x > -->b<SCRIPT src=1>if (a < b)</script >c<nav>d<b>e</b>&amp;f<i"
    assert visible_text(page).split() == [b"a", b"b", b"c", b"d", b"e", b"f<i"]
    start = time.perf_counter()
    for piece in (b"<", b"<!-- ", b"<script ", b"<nav>x", b"<b", b"</script"):
        visible_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 10


def test_page_languages_of_odd_tables(spark):
    texts = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string")
    schema = "page_id long, url string, html string, host string, guess int, lang string"
    assert identify_languages(spark.createDataFrame([], schema), texts).count() == 0
    row = (1, "http://a.de/", "<p>der hund und die katze</p>", "x", 1, "en")
    found = identify_languages(spark.createDataFrame([row, row, (None, None, "", None, None, None)], schema), texts).collect()
    assert sorted((r["page_id"] or 0, r["language"]) for r in found)[1:] == [(1, "de"), (1, "de")]


def test_close_pairs_are_found_within_a_crowded_topic(spark):
    draw = np.random.default_rng(5)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # A third of the vectors have a cosine of about 0.85 with each other; 800 of them have a partner closer than that.
    own = unit(draw.normal(size=(15_000, 48)))
    partner = unit(0.72 * own[:800] + np.sqrt(1 - 0.72**2) * unit(draw.normal(size=(800, 48))))
    topic = unit(np.sqrt(0.85) * unit(draw.normal(size=(1, 48))) + np.sqrt(0.15) * np.concatenate([own, partner]))
    vectors = np.concatenate([topic, unit(draw.normal(size=(30_000, 48)))])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    found = {r["vec_id"]: r["component_id"] for r in near_duplicate_vectors(spark.createDataFrame(table)).collect()}
    linked = [i for i in range(800) if vectors[i] @ vectors[15_000 + i] >= 0.95]
    assert len(linked) > 300
    assert np.mean([found[i] == found[15_000 + i] for i in linked]) >= 0.99


def test_no_vectors_give_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []

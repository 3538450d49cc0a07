"""The corpus operations over the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.llm.bpe import decode_ids, encode_texts
from forecast_panel.llm.embedding_dedup import near_duplicate_vectors
from forecast_panel.llm.fill_in_middle import fill_in_middle, frame_texts, text_digests
from forecast_panel.llm.frames import store
from forecast_panel.llm.language_id import identify_languages
from forecast_panel.llm.masked_lm import masked_likelihood
from forecast_panel.llm.ngram_join import near_duplicate_sets
from forecast_panel.llm.packing import pack_documents
from forecast_panel.llm.quality_classifier import fit_quality
from forecast_panel.llm.quality_outliers import quality_verdicts
from forecast_panel.llm.secret_scan import KINDS, scan_secrets
from forecast_panel.llm.substring_dedup import remove_repeated_passages
from forecast_panel.llm.toxicity import fit_toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity 0.75 or more."""
    return near_duplicate_sets(_table(spark, sf_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    found = remove_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode_ids(encode_texts(_table(spark, sf_dir, "documents"), tokenizer), tokenizer)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's links and group at a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out from training."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = fit_toxicity(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document; a third of the ids is held out from training."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = fit_quality(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def middle_filling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document rearranged to have its middle filled in, and of the text rebuilt from that."""
    cut = fill_in_middle(store(frame_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"))))
    found = cut.withColumn("digest", text_digests("cut.output", "cut.form"))
    return found.select(
        "doc_id",
        *(f"cut.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
        F.col("digest.output").alias("output_sha256"),
        F.col("digest.restored").alias("restored_sha256"),
    )


def _place(start: Column, rank: Column, end: Column, kind: Column) -> Column:
    return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind"))


def _listed(places: Column) -> Column:
    """Places as kind:start:end, joined by commas."""
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"].cast("string"), p["end"].cast("string"))), ",")


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document; a source is an owner, and each of its languages a repository."""
    docs = _table(spark, sf_dir, "documents")
    found = scan_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    live = F.transform("live", lambda s: _place(s["value_start"], F.lit(len(KINDS)), s["end"], F.lit("live")))
    base = F.transform("spans", lambda s: _place(s["start"], s["rank"], s["end"], s["kind"]))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans.kind", lambda kind: kind == name)).cast("long").alias(f"n_{name}") for name, *_ in KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.sort_array(F.array_distinct(F.concat(base, live)))).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )


def quality_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality_verdicts(_table(spark, sf_dir, "documents"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well each word of a document follows from those around it."""
    return masked_likelihood(_table(spark, sf_dir, "documents"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each web page, with documents of known language as examples."""
    return identify_languages(_table(spark, sf_dir, "pages"), _table(spark, sf_dir, "documents"))

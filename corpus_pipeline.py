"""A corpus made ready for training, in five stages that each work on what the one before kept.

Toxic documents go; of near copies one stays; repeated passages and live
credentials are taken out of the texts; the rest is packed into training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.llm.frames import broadcast_if_small, store
from forecast_panel.llm.ngram_join import near_duplicate_sets
from forecast_panel.llm.packing import pack_documents
from forecast_panel.llm.secret_scan import redact_secrets
from forecast_panel.llm.substring_dedup import remove_repeated_passages
from forecast_panel.llm.toxicity import fit_toxicity

#: Whole texts are long, so few of them are in memory at once: bytes that go to a Python worker together, and rows read together.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.parquet.columnarReaderBatchSize": "512"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _unset_sizes(spark: SparkSession) -> list[str]:
    return [name for name in SMALL_BATCHES if spark.conf.get(name, None) is None]


def few_texts_at_once(stage: Stage) -> Stage:
    """``stage``, with small batches in its session from then on, as rows are computed after it returns.

    Sizes that the session has set itself stay.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for name in _unset_sizes(spark):
            spark.conf.set(name, SMALL_BATCHES[name])
        return stage(spark, docs, sf_dir)

    return run_stage


@few_texts_at_once
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network accepts."""
    score = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < 0.5)


@few_texts_at_once
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, since ids can be repeated or missing.
    """
    numbered = store(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_sets(numbered.select("_row", "text"), id_col="_row").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = store(groups.groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return numbered.join(broadcast_if_small(kept), "_row", "left_semi").select(docs.columns)


@few_texts_at_once
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once; other texts stay as they are."""
    found = remove_repeated_passages(docs, result_col="_passages")
    text = F.when(F.col("_passages.n_removed") > 0, F.col("_passages.kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    found = redact_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@few_texts_at_once
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    unset = _unset_sizes(spark)
    try:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    finally:
        for name in unset:
            spark.conf.unset(name)
    return docs

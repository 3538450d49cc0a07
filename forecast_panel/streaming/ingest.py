"""Continuous cleaning of landed rows into the typed panel and a quarantine.

Two file-sink queries read the same landing stream: one appends the rows
loading keeps to the typed panel table, the other appends the rows it drops,
with their reasons, to the quarantine.  The file sink records every committed
micro-batch in its metadata log and readers see only committed files, so
each row lands exactly once per table, however the stream is triggered,
stopped and restarted.  Loading is stateless per row, so late rows (years
after their vintage) are never discarded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecast_panel.schema import PANEL_SCHEMA, REJECTED_SCHEMA
from forecast_panel.sources.panel import panel_load, rejected_rows
from forecast_panel.streaming.landing import path_exists


def start_panel_ingest(
    landed: DataFrame,
    panel_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the panel and quarantine queries over the landing stream ``landed``."""

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(path)

    panel_q = start(panel_load(landed), panel_path, "panel")
    quarantine_q = start(rejected_rows(landed), quarantine_path, "quarantine")
    return panel_q, quarantine_q


def read_panel_table(spark: SparkSession, panel_path: str) -> DataFrame:
    """The committed rows of a streamed panel table (empty when nothing landed yet)."""
    if not path_exists(spark, panel_path):
        return spark.createDataFrame([], PANEL_SCHEMA)
    return spark.read.schema(PANEL_SCHEMA).parquet(panel_path)


def read_quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return spark.read.schema(REJECTED_SCHEMA).parquet(quarantine_path)

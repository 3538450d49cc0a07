"""Streaming and incremental jobs, run to completion over one data folder.

Each job reads the folder's ``forecast_rows`` table, drains it with an available-now
trigger and returns the resulting table.  State and output tables are in
``work``.  A later run with the same folder goes on from there and picks
up what has landed since; without one, a new folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forecast_panel.plans import inputs
from forecast_panel.sources import incremental, tables
from forecast_panel.streaming import current as stream_current
from forecast_panel.streaming import ingest, overdue
from forecast_panel.streaming.landing import is_folder, landing_stream, run_until_drained


def _landing(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = tables.table_path(data_dir, tables.FORECAST_ROWS)
    if is_folder(spark, path):
        return landing_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return landing_stream(spark, data_dir, os.path.basename(path), max_files_per_trigger=max_files_per_trigger)


def panel_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream-clean the landed rows into the typed panel (and a quarantine); return the panel."""
    work = work or inputs.work_folder(spark, "panel_stream_ingest")
    panel_path, quarantine_path = os.path.join(work, "panel"), os.path.join(work, "quarantine")
    queries = ingest.start_panel_ingest(
        _landing(spark, data_dir), panel_path, quarantine_path, os.path.join(work, "checkpoints")
    )
    run_until_drained(queries)
    return ingest.read_panel_table(spark, panel_path)


def latest_vintage_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upsert the current forecast per series from the landing stream; return the table."""
    work = work or inputs.work_folder(spark, "latest_vintage_stream")
    current_path = os.path.join(work, "current")
    query = stream_current.start_latest_stream(
        _landing(spark, data_dir), current_path, os.path.join(work, "checkpoints")
    )
    run_until_drained([query])
    return stream_current.read_latest_table(spark, current_path)


def consensus_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Keep the monthly consensus current from the landing stream; return the result table."""
    work = work or inputs.work_folder(spark, "consensus_stream")
    result_path = os.path.join(work, "consensus")
    query = stream_current.start_consensus_stream(
        _landing(spark, data_dir),
        os.path.join(work, "state"),
        result_path,
        os.path.join(work, "checkpoints"),
    )
    run_until_drained([query])
    return stream_current.read_consensus_table(spark, result_path)


def overdue_rounds(spark: SparkSession, data_dir: str, work: str | None = None, grace_days: int = 30) -> DataFrame:
    """Watch the landing stream for forecasters whose next round is late; return the reports."""
    work = work or inputs.work_folder(spark, "overdue_rounds")
    reports_path = os.path.join(work, "reports")
    run_until_drained([overdue.start_overdue_watch(_landing(spark, data_dir), reports_path, os.path.join(work, "checkpoints"), grace_days)])
    return overdue.read_overdue(spark, reports_path)


def panel_incremental_merge(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Append the landed rows batch by batch in arrival order; return the merged panel."""
    work = work or inputs.work_folder(spark, "panel_incremental_merge")
    table, quarantine, progress = (os.path.join(work, p) for p in ("panel", "quarantine", "progress"))
    incremental.append_batches(inputs.raw_rows(spark, data_dir), table, quarantine, progress)
    return incremental.read_merged_panel(spark, table, progress)

"""Streaming and incremental jobs end equal to the batch jobs, however the input is split or restarted.

The landed rows of the smallest scale are cut, in arrival order, into many
files written by the test; streams read them one file per micro-batch, are
drained, receive the remaining files and resume from their checkpoints.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from forecast_panel.operators.latest import latest_vintage
from forecast_panel.sources import incremental
from forecast_panel.sources.panel import panel_load, rejected_rows
from forecast_panel.streaming import current, ingest
from forecast_panel.streaming.landing import landing_stream, run_until_drained
from tests.conftest import assert_same_rows, data_root

PARTS = 6


def source_table(folder="sf0.001"):
    path = os.path.join(data_root(), folder, "forecast_rows.parquet")
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


def land(table, landing, parts):
    os.makedirs(landing, exist_ok=True)
    n = table.num_rows
    step = (n + PARTS - 1) // PARTS
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))


@pytest.fixture()
def landed_source(spark, tmp_path):
    path = source_table()
    table = pq.read_table(path)
    landing = str(tmp_path / "landing")
    land(table, landing, range(PARTS // 2))
    return spark.read.parquet(path), table, landing


def test_ingest_equals_batch_load_after_restart(spark, tmp_path, landed_source):
    raw, table, landing = landed_source
    panel_path, quarantine_path, ck = (str(tmp_path / p) for p in ("panel", "quarantine", "ck"))
    run_until_drained(ingest.start_panel_ingest(landing_stream(spark, landing, max_files_per_trigger=1), panel_path, quarantine_path, ck))
    land(table, landing, range(PARTS // 2, PARTS))
    run_until_drained(ingest.start_panel_ingest(landing_stream(spark, landing, max_files_per_trigger=1), panel_path, quarantine_path, ck))
    assert_same_rows(ingest.read_panel_table(spark, panel_path).collect(), panel_load(raw).collect(), "panel")
    assert_same_rows(
        ingest.read_quarantine_table(spark, quarantine_path).collect(), rejected_rows(raw).collect(), "quarantine"
    )


def test_latest_stream_equals_latest_vintage(spark, tmp_path, landed_source):
    raw, table, landing = landed_source
    path, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    run_until_drained([current.start_latest_stream(landing_stream(spark, landing, max_files_per_trigger=1), path, ck)])
    land(table, landing, range(PARTS // 2, PARTS))
    run_until_drained([current.start_latest_stream(landing_stream(spark, landing, max_files_per_trigger=2), path, ck)])
    assert_same_rows(current.read_latest_table(spark, path).collect(), latest_vintage(panel_load(raw)).collect(), "latest")


def test_incremental_merge_resumes_without_loss_or_repeats(spark, tmp_path):
    raw = spark.read.parquet(source_table("odd"))
    table, quarantine, progress = (str(tmp_path / p) for p in ("panel", "quarantine", "progress"))
    first = incremental.append_batches(raw, table, quarantine, progress, interval_days=365, max_batches=3)
    assert len(first) == 3
    # A run that stopped after writing the next batch's rows but before committing it:
    # its rows are written under an attempt no marker names.
    (nxt,) = incremental.append_batches(raw, table, quarantine, progress, interval_days=365, max_batches=1)
    markers = spark.read.parquet(progress)
    kept_markers = markers.filter(markers["batch"] != nxt)
    staged = str(tmp_path / "progress_without_last")
    kept_markers.write.parquet(staged)
    resumed = incremental.append_batches(raw, table, quarantine, staged, interval_days=365)
    assert resumed[0] == nxt
    merged = incremental.read_merged_panel(spark, table, staged)
    assert_same_rows(merged.collect(), panel_load(raw).collect(), "merged")
    again = incremental.append_batches(raw, table, quarantine, staged, interval_days=365)
    assert again == []


def test_empty_landing_gives_empty_tables(spark, tmp_path):
    from forecast_panel.schema import RAW_PANEL_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    ck = str(tmp_path / "ck")
    panel_path, quarantine_path = str(tmp_path / "panel"), str(tmp_path / "quarantine")
    run_until_drained(ingest.start_panel_ingest(landing_stream(spark, str(landing)), panel_path, quarantine_path, ck))
    assert ingest.read_panel_table(spark, panel_path).count() == 0
    latest_path = str(tmp_path / "current")
    run_until_drained([current.start_latest_stream(landing_stream(spark, str(landing)), latest_path, str(tmp_path / "ck2"))])
    assert current.read_latest_table(spark, latest_path).count() == 0
    empty = spark.createDataFrame([], RAW_PANEL_SCHEMA)
    table, quarantine, progress = (str(tmp_path / p) for p in ("t", "q", "p"))
    assert incremental.append_batches(empty, table, quarantine, progress) == []
    assert incremental.read_merged_panel(spark, table, progress).count() == 0


def test_incremental_merge_takes_late_rows_of_old_periods(spark, tmp_path):
    raw = spark.read.parquet(source_table())
    table, quarantine, progress = (str(tmp_path / p) for p in ("panel", "quarantine", "progress"))
    incremental.append_batches(raw.filter("received_at < '2025-06-01'"), table, quarantine, progress)
    assert incremental.append_batches(raw, table, quarantine, progress)
    assert_same_rows(incremental.read_merged_panel(spark, table, progress).collect(), panel_load(raw).collect(), "merged")
    assert_same_rows(incremental.read_rejected(spark, quarantine, progress).collect(), rejected_rows(raw).collect(), "rejected")
    # One more copy of a row that the table has causes one more row and no other.
    stored = spark.read.parquet(table).count()
    assert stored == panel_load(raw).count()
    one_more = raw.unionByName(one_usable_row(raw))
    assert len(incremental.append_batches(one_more, table, quarantine, progress)) == 1
    assert spark.read.parquet(table).count() == stored + 1
    assert_same_rows(incremental.read_merged_panel(spark, table, progress).collect(), panel_load(one_more).collect(), "one more")


def one_usable_row(raw):
    """One usable row, as landed."""
    return raw.sparkSession.createDataFrame([raw.filter("institution <> '' and indicator <> '' and vintage like '20__-__-1_' and target_year like '20__'").first()], raw.schema)


def test_overdue_watch_goes_on_after_a_restart(spark, tmp_path):
    from forecast_panel.plans import streams

    raw, folder, work = spark.read.parquet(source_table()), str(tmp_path / "data"), str(tmp_path / "work")
    path, reports = f"{folder}/forecast_rows.parquet", str(tmp_path / "work" / "reports")
    raw.write.parquet(f"{tmp_path}/whole/forecast_rows.parquet")
    whole = streams.overdue_rounds(spark, f"{tmp_path}/whole").collect()
    # The first run ends just before a late round arrives.
    late = max((r for r in whole if r["next_received"]), key=lambda r: r["next_received"] - dt.datetime.combine(r["due"], dt.time()))
    before = F.col("received_at") < F.lit(late["next_received"])
    raw.filter(before).write.parquet(path)
    alerts = streams.overdue_rounds(spark, folder, work).filter("next_received is null").collect()
    assert (late["institution"], late["vintage"]) in {(r["institution"], r["vintage"]) for r in alerts}
    raw.filter(~before).write.mode("append").parquet(path)
    resumed = streams.overdue_rounds(spark, folder, work).collect()
    assert_same_rows(resumed, whole, "resumed")
    written = spark.read.parquet(reports).count()
    assert len(resumed) < written <= len(resumed) + len(alerts)
    assert_same_rows(streams.overdue_rounds(spark, folder, work).collect(), resumed, "nothing new")
    assert spark.read.parquet(reports).count() == written

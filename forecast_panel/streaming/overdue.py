"""Forecasters whose next round is late by their own rhythm, watched on the landing stream.

Each forecaster has a small state: its newest vintage, the gaps between its rounds so
far and the day its next round is due.  A timer on arrival time raises an alert when that day
has passed everywhere in the stream; a late round that comes after all adds when it did.
The file sink commits each micro-batch once, so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from bisect import insort
from collections.abc import Iterator
from functools import partial
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forecast_panel.sources.panel import coerce_rows
from forecast_panel.streaming.landing import path_exists

OVERDUE_SCHEMA = "institution string, vintage date, due date, next_received timestamp"
_STATE_SCHEMA = "vintage date, due date, alerted boolean, gaps array<int>"
_LANDING_SCHEMA = "institution string, received_at timestamp, vintage date"

#: Days by which files may land out of order.
DISORDER_DAYS = 1


def _newest_by_landing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per forecaster and arrival, so that few rows are shuffled."""
    for batch in batches:
        newest = pa.Table.from_batches([batch]).group_by(["institution", "received_at"]).aggregate([("vintage", "max")])
        yield from newest.select(["institution", "received_at", "vintage_max"]).rename_columns(["institution", "received_at", "vintage"]).to_batches()


def _watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, grace_days: int, zone: str) -> Iterator[pd.DataFrame]:
    """Reports of one forecaster from the rounds that landed since, or from its timer."""
    if key[0] is None:
        return
    landed: dict[pd.Timestamp, dt.date] = {}
    if not state.hasTimedOut:
        for chunk in chunks:
            for at, vintage in zip(chunk["received_at"], chunk["vintage"], strict=True):
                landed[at] = max(vintage, landed.get(at, vintage))
    newest, due, alerted, gaps = state.get if state.exists else (None, None, False, [])
    gaps, reports = list(gaps), []
    for at in sorted(landed):
        vintage = landed[at]
        if newest is not None:
            if vintage <= newest:
                continue
            if due is not None and at.date() > due:
                reports.append((key[0], newest, due, at))
            insort(gaps, (vintage - newest).days)
            due, alerted = at.date() + dt.timedelta(days=math.ceil(statistics.median(gaps) + grace_days)), False
        newest = vintage
    timer = None
    if due is not None and not alerted:
        over = dt.datetime.combine(due + dt.timedelta(days=1 - DISORDER_DAYS), dt.time(), ZoneInfo(zone))
        timer = int(over.timestamp() * 1000)
        if state.hasTimedOut or timer <= state.getCurrentWatermarkMs():
            reports.append((key[0], newest, due, None))
            timer, alerted = None, True
    state.update((newest, due, alerted, gaps))
    if timer is not None:
        # A timer goes off once the stream has passed it, not when it reaches it.
        state.setTimeoutTimestamp(max(timer - 1, state.getCurrentWatermarkMs() + 1))
    if reports:
        found = pd.DataFrame(reports, columns=["institution", "vintage", "due", "next_received"])
        yield found.assign(next_received=pd.to_datetime(found["next_received"]))


def start_overdue_watch(landed: DataFrame, reports_path: str, checkpoint_dir: str, grace_days: int = 30) -> StreamingQuery:
    """Start watching the landing stream ``landed`` with all that is available now.

    A round is a vintage newer than all that its forecaster had landed before.  The next one is
    due after the median gap between its rounds so far, and ``grace_days`` more.
    Rows that are no usable forecast count for the time only.
    """
    typed = coerce_rows(landed, keep_landing=True)
    usable = F.col("kind") == "forecast"
    for needed in ("vintage", "target_year", "indicator", "received_at"):
        usable &= F.col(needed).isNotNull()
    rounds = typed.select(F.when(usable, F.col("institution")).alias("institution"), "received_at", "vintage")
    zone = landed.sparkSession.conf.get("spark.sql.session.timeZone")
    return (
        rounds.mapInArrow(_newest_by_landing, _LANDING_SCHEMA)
        .withWatermark("received_at", f"{DISORDER_DAYS} days")
        .groupBy("institution")
        .applyInPandasWithState(
            partial(_watch, grace_days=grace_days, zone=zone), OVERDUE_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(reports_path)
    )


def read_overdue(spark: SparkSession, reports_path: str) -> DataFrame:
    """One row per late round: an alert and the round that came after all are one report."""
    if not path_exists(spark, reports_path):
        return spark.createDataFrame([], OVERDUE_SCHEMA)
    reports = spark.read.schema(OVERDUE_SCHEMA).parquet(reports_path)
    return reports.groupBy("institution", "vintage", "due").agg(F.max("next_received").alias("next_received"))

"""Streaming upkeep of the current forecasts and of the monthly consensus.

Both jobs process each micro-batch with ``foreachBatch`` and keep their results
in versioned tables, so a stop at any point leaves the last complete state:

* ``start_latest_stream`` merges the stored current rows of the indicators a batch
  carries with the batch's newest rows per series.  The merge keeps the newest
  vintage (larger value, NULL last, on a tie), so a late round never
  overrides a newer one, and replaying a batch changes nothing.
* ``start_consensus_stream`` writes the batch's forecast rows to a new state
  folder for the batch and attempt, then appends a marker naming that
  attempt; state readers keep only each batch's latest marked attempt.  It then
  recomputes the consensus of the slices the batch touches.  Late rounds
  therefore revise the months they affect.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forecast_panel.operators.consensus import CONSENSUS_COLUMNS, consensus_monthly
from forecast_panel.operators.latest import LATEST_COLUMNS, forecasts_only, latest_vintage
from forecast_panel.schema import PANEL_SCHEMA
from forecast_panel.sources.panel import panel_load
from forecast_panel.streaming.versioned import VersionedTable

LATEST_SCHEMA = T.StructType([PANEL_SCHEMA[c] for c in LATEST_COLUMNS])
STATE_COLUMNS = ("institution", "indicator", "target_year", "vintage", "kind", "value")
STATE_SCHEMA = T.StructType(
    [PANEL_SCHEMA[c] for c in STATE_COLUMNS]
    + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
)
MARKER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
CONSENSUS_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("target_year", T.IntegerType()),
        T.StructField("month", T.DateType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def _indicators_of(batch: DataFrame) -> list[str]:
    """The indicators a batch touches (bounded by the catalogue and a few unknown keys)."""
    return sorted(r["indicator"] for r in batch.select("indicator").distinct().collect())


def _restrict(table: DataFrame, indicators: list[str]) -> DataFrame:
    """Rows of ``table`` for the touched indicators; the filter prunes partition folders."""
    return table.filter(F.col("indicator").isin(indicators))


def _latest_table(path: str) -> VersionedTable:
    return VersionedTable(path, LATEST_SCHEMA, ("indicator",))


def _consensus_table(path: str) -> VersionedTable:
    return VersionedTable(path, CONSENSUS_SCHEMA, ("indicator", "target_year"))


def _writer(df: DataFrame, checkpoint_dir: str, available_now: bool, processing_time: str | None):
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_latest_stream(
    landed: DataFrame,
    current_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``current_path`` equal to the latest forecast per series of everything landed so far."""
    spark = landed.sparkSession
    typed = panel_load(landed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        candidates = latest_vintage(batch)
        indicators = _indicators_of(candidates)
        if indicators:
            table = _latest_table(current_path)
            rows = candidates.unionByName(_restrict(table.read(spark), indicators))
            merged = latest_vintage(rows.withColumn("kind", F.lit("forecast")))
            table.replace(merged, candidates, batch_id, spread_by="institution")

    return _writer(typed, checkpoint_dir, available_now, processing_time).foreachBatch(upsert).start()


def start_consensus_stream(
    landed: DataFrame,
    state_path: str,
    result_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``result_path`` equal to the monthly consensus of everything landed so far."""
    spark = landed.sparkSession
    typed = forecasts_only(panel_load(landed)).select(*STATE_COLUMNS)

    rows_path = os.path.join(state_path, "rows")
    markers_path = os.path.join(state_path, "markers")

    def recompute(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        # Each task writes the rows that it read, so its memory is bounded by the size of an input split.
        batch.write.mode("errorifexists").partitionBy("indicator").parquet(os.path.join(rows_path, f"batch={batch_id}", f"attempt={attempt}"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = spark.createDataFrame([(int(batch_id), attempt, now)], MARKER_SCHEMA)
        marker.write.mode("append").parquet(markers_path)
        indicators = _indicators_of(batch)
        if indicators:
            markers = spark.read.schema(MARKER_SCHEMA).parquet(markers_path)
            current_attempts = F.broadcast(
                markers.groupBy("batch").agg(F.max_by("attempt", "written_at").alias("attempt"))
            )
            state = spark.read.schema(STATE_SCHEMA).option("basePath", rows_path).parquet(rows_path)
            state = state.join(current_attempts, on=["batch", "attempt"], how="left_semi")
            slices = batch.select("indicator", "target_year").distinct()
            touched = _restrict(state, indicators).join(F.broadcast(slices), on=["indicator", "target_year"], how="left_semi")
            _consensus_table(result_path).replace(consensus_monthly(touched), slices, batch_id, spread_by="target_year")

    return _writer(typed, checkpoint_dir, available_now, processing_time).foreachBatch(recompute).start()


def read_latest_table(spark: SparkSession, current_path: str) -> DataFrame:
    return _latest_table(current_path).read(spark).select(*LATEST_COLUMNS)


def read_consensus_table(spark: SparkSession, result_path: str) -> DataFrame:
    return _consensus_table(result_path).read(spark).select(*CONSENSUS_COLUMNS)

"""Typed inputs of the jobs, read from one data folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forecast_panel.functions.checkpoints import require_checkpoint_dir
from forecast_panel.operators.latest import LATEST_PAYLOAD, latest_vintage
from forecast_panel.schema import OUTTURN_SCHEMA, RAW_PANEL_SCHEMA, SHARE_MEASURES
from forecast_panel.operators.scoring import annual_growth
from forecast_panel.sources import tables
from forecast_panel.sources.outturns import outturn_load, read_outturns_csv, read_shares_csv
from forecast_panel.sources.panel import conform_raw, panel_load, read_landed_csv


def _csv_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.csv")


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed forecast rows, as text: those of the Parquet table and those of the CSV files."""
    table = tables.read_table_or_empty(spark, data_dir, tables.FORECAST_ROWS, RAW_PANEL_SCHEMA)
    csv_path = _csv_path(data_dir, tables.FORECAST_ROWS)
    if not tables.exists(spark, csv_path):
        return table
    return conform_raw(table).unionByName(read_landed_csv(spark, csv_path))


def _side_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, read_csv: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """A table that users replace as a whole, from Parquet or CSV; empty when it has not landed."""
    csv_path = _csv_path(data_dir, name)
    if not tables.exists(spark, csv_path):
        return tables.read_table_or_empty(spark, data_dir, name, schema)
    if tables.exists(spark, tables.table_path(data_dir, name)):
        raise ValueError(f"{name} lies in {data_dir} both as Parquet and as CSV; keep the one that is up to date")
    return read_csv(spark, csv_path)


def panel(spark: SparkSession, data_dir: str, keep_landing: bool = False) -> DataFrame:
    """The typed panel of all rows landed so far."""
    return panel_load(raw_rows(spark, data_dir), keep_landing=keep_landing)


def latest(spark: SparkSession, data_dir: str, payload: tuple[str, ...] = LATEST_PAYLOAD) -> DataFrame:
    """Each series' current forecast row, with the ``payload`` columns the caller needs."""
    return latest_vintage(panel(spark, data_dir), payload)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.INDICATOR_CATALOG)


def catalog_keys(spark: SparkSession, data_dir: str) -> list[str]:
    """Catalogue keys in catalogue order (a fixed, small list)."""
    rows = catalog(spark, data_dir).select("indicator", "pos").orderBy("pos").collect()
    return [r["indicator"] for r in rows]


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.FORECASTER_ROSTER)


def outturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly outturns with parsed periods; no rows when the series has not landed."""
    return outturn_load(_side_table(spark, data_dir, tables.OUTTURN_QUARTERS, OUTTURN_SCHEMA, read_outturns_csv))


def growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised annual growth of every outturn series."""
    return annual_growth(outturns(spark, data_dir))


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of output by year; none when the table has not landed."""
    fields = [T.StructField("year", T.IntegerType()), *(T.StructField(m, T.DoubleType()) for m in SHARE_MEASURES)]
    return _side_table(spark, data_dir, tables.EXPENDITURE_SHARES, T.StructType(fields), read_shares_csv)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    return spark.conf.get("spark.checkpoint.dir", None) or require_checkpoint_dir(spark)


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "forecast_panel", job, uuid.uuid4().hex)

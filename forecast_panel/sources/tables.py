"""Locate and read the input tables of one data folder.

A data folder holds one Parquet table per name: ``forecast_rows`` (the landed
panel rows), ``indicator_catalog``, ``forecaster_roster``, ``outturn_quarters``
and ``expenditure_shares``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORECAST_ROWS = "forecast_rows"
INDICATOR_CATALOG = "indicator_catalog"
FORECASTER_ROSTER = "forecaster_roster"
OUTTURN_QUARTERS = "outturn_quarters"
EXPENDITURE_SHARES = "expenditure_shares"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one named table, or an empty table of ``schema`` when it has not landed."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)

"""Small hand-built panels shared by the tests.

The forecasters, values and dates below are made up for the tests.  Roster
``A, B, C``: C is listed but never publishes, Z publishes but is unlisted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from forecast_panel.schema import RAW_PANEL_SCHEMA
from forecast_panel.sources.panel import panel_load

CLEAN_ROWS = [
    # institution, type, vintage, approx, year, kind, indicator, value, low, high, unit
    ("A", "official", "2024-01-15", "false", "2024", "forecast", "gdp_growth", "3.0", "2.5", "3.5", "%"),
    ("A", "official", "2024-04-20", "false", "2024", "forecast", "gdp_growth", "2.0", "1.5", "2.5", "%"),
    ("A", "official", "2024-04-20", "false", "2025", "forecast", "gdp_growth", "3.0", None, None, "%"),
    ("A", "official", "2024-01-15", "false", "2024", "forecast", "policy_rate", "2.25", None, None, "%"),
    ("A", "official", "2024-01-15", "false", "2023", "actual", "gdp_growth", "1.75", None, None, "%"),
    ("A", "official", "2024-04-20", "false", "2023", "actual", "gdp_growth", "2.0", None, None, "%"),
    ("B", "bank", "2024-02-01", "true", "2024", "forecast", "gdp_growth", "4.0", None, None, "%"),
    ("B", "bank", "2024-02-25", "true", "2024", "forecast", "gdp_growth", "3.5", None, None, "%"),
    ("B", "bank", "2024-02-25", "true", "2025", "forecast", "gdp_growth", "1.5", None, None, "%"),
    ("B", "bank", "2024-01-05", "true", "2023", "actual", "gdp_growth", "1.5", None, None, "%"),
    ("Z", "other", "2024-02-10", "false", "2024", "forecast", "gdp_growth", "1.0", None, None, None),
    ("Z", "other", "2024-05-05", "false", "2024", "forecast", "gdp_growth", None, None, None, None),
    ("Z", "other", "2024-02-10", "false", "2023", "actual", "policy_rate", "2.5", None, None, "%"),
]

# Arrival time of every made-up row.
LANDED_AT = dt.datetime(2024, 6, 1, 12, 0, 0)


def raw_frame(spark: SparkSession, rows, landed_at=LANDED_AT, source_file="round.csv"):
    full = [tuple(r) + (None, None, source_file, landed_at) for r in rows]
    return spark.createDataFrame(full, RAW_PANEL_SCHEMA)


def clean_panel(spark: SparkSession):
    return panel_load(raw_frame(spark, CLEAN_ROWS))


def catalog(spark: SparkSession, extra=()):
    rows = [
        ("gdp_growth", 0, "Output growth", "%", 1, True, None),
        ("policy_rate", 1, "Policy rate", "%", 2, False, None),
        *extra,
    ]
    return spark.createDataFrame(
        rows, "indicator string, pos int, label string, unit string, decimals int, is_main boolean, share_column string"
    )


def roster(spark: SparkSession):
    return spark.createDataFrame(
        [("A", "official", 0), ("B", "bank", 1), ("C", "international", 2)],
        "institution string, institution_type string, pos int",
    )

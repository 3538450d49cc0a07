"""Column names, key tuples, value domains and schemas of the panel tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the typed panel, in their published order.
PANEL_COLUMNS = (
    "institution",
    "institution_type",
    "vintage",
    "vintage_approx",
    "target_year",
    "kind",
    "indicator",
    "value",
    "low",
    "high",
    "unit",
    "source_url",
    "note",
)

# Landing metadata that travels with every raw row.
LANDING_COLUMNS = ("source_file", "received_at")

# A slice is one indicator for one target year.
SLICE = ("indicator", "target_year")
# A series is one forecaster's history for one slice.
SERIES = ("institution", "indicator", "target_year")
# A key identifies one published number: a series at one vintage.
KEY = ("institution", "vintage", "target_year", "indicator")

# Allowed values of the kind column.
KINDS = ("forecast", "actual")
# Allowed values of the institution_type column.
INSTITUTION_TYPES = ("official", "international", "bank", "other")
# Texts that mark an approximate vintage, after trimming and lower-casing.
TRUE_FLAGS = ("true", "1", "yes", "y")

# Cells of hand-kept CSV files that stand for a missing value.
MISSING_TEXTS = (
    None, "", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Share-of-output measures of the yearly expenditure table, in column order.
SHARE_MEASURES = (
    "pce",
    "gce",
    "gfcf_total",
    "gfcf_private",
    "gfcf_public",
    "exports_gs",
    "exports_goods",
    "exports_services",
    "imports_gs",
    "imports_goods",
    "imports_services",
)

RAW_PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PANEL_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("institution", T.StringType()),
        T.StructField("institution_type", T.StringType()),
        T.StructField("vintage", T.DateType()),
        T.StructField("vintage_approx", T.BooleanType(), False),
        T.StructField("target_year", T.IntegerType()),
        T.StructField("kind", T.StringType(), False),
        T.StructField("indicator", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("institution", T.StringType()),
        T.StructField("vintage", T.StringType()),
        T.StructField("target_year", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

OUTTURN_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

"""Loading the landed forecast rows into the typed thirteen-column panel.

Rows land as typed by hand: every panel column is text.  ``coerce_rows``
parses each column leniently (see ``functions.coerce``) in one narrow
projection; ``panel_load`` keeps rows whose key columns are usable and
``rejected_rows`` lists the others with the reason, so that together they
account for every landed row exactly once.  Neither shuffles: loading is a
single scan-filter-project stage that Spark fuses into generated code, and a
filter on a pass-through column such as ``indicator`` still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.functions import coerce
from forecast_panel.schema import (
    LANDING_COLUMNS,
    PANEL_COLUMNS,
    RAW_PANEL_SCHEMA,
)
from forecast_panel.sources.csv_files import read_csv_text

_KEY_CHECKS = ("institution", "vintage", "target_year", "indicator")


def conform_raw(raw: DataFrame) -> DataFrame:
    """Bind raw columns by name: add missing ones as NULL text, drop extras, fix the order."""
    present = set(raw.columns)
    cols = []
    for field in RAW_PANEL_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _key_usable() -> dict[str, Column]:
    """Per key column, whether the landed text is usable.

    Institution and indicator are checked on the raw column (present and not
    empty), so they pass through unchanged and later filters on them still
    reach the Parquet scan; vintage and target year must parse.
    """
    return {
        "institution": F.col("institution").isNotNull() & (F.col("institution") != ""),
        "vintage": coerce.parse_iso_date(coerce.blank_to_null(F.col("vintage"))).isNotNull(),
        "target_year": coerce.parse_whole_year(coerce.blank_to_null(F.col("target_year"))).isNotNull(),
        "indicator": F.col("indicator").isNotNull() & (F.col("indicator") != ""),
    }


def _typed_columns(keep_landing: bool, keys_checked: bool = False) -> list[Column]:
    text = {c: coerce.blank_to_null(F.col(c)) for c in PANEL_COLUMNS}
    if keys_checked:
        # Usable institution and indicator texts are never empty, so they pass
        # through as they are and a filter on them still reaches the scan.
        text["institution"] = F.col("institution")
        text["indicator"] = F.col("indicator")
    cols = [
        text["institution"].alias("institution"),
        text["institution_type"].alias("institution_type"),
        coerce.parse_iso_date(text["vintage"]).alias("vintage"),
        coerce.parse_flag(text["vintage_approx"]).alias("vintage_approx"),
        coerce.parse_whole_year(text["target_year"]).alias("target_year"),
        coerce.clean_kind(text["kind"]).alias("kind"),
        text["indicator"].alias("indicator"),
        coerce.parse_plain_number(text["value"]).alias("value"),
        coerce.parse_plain_number(text["low"]).alias("low"),
        coerce.parse_plain_number(text["high"]).alias("high"),
        text["unit"].alias("unit"),
        text["source_url"].alias("source_url"),
        text["note"].alias("note"),
    ]
    if keep_landing:
        cols += [F.col(c) for c in LANDING_COLUMNS]
    return cols


def coerce_rows(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Type every landed row; unusable cells become NULL and no row is dropped."""
    return conform_raw(raw).select(*_typed_columns(keep_landing))


def _usable() -> Column:
    # Cheap tests on raw text first: the conjunction stops before the date and
    # year patterns are evaluated for rows that already fail.
    checks = _key_usable()
    return checks["institution"] & checks["indicator"] & checks["target_year"] & checks["vintage"]


def panel_load(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """The typed panel: every landed row whose key columns are all usable.

    Repeated rows and repeated keys stay; a NULL value does not drop a row.
    With ``keep_landing`` the ``source_file`` and ``received_at`` columns are
    carried along for arrival-order analyses.
    """
    rows = conform_raw(raw).filter(_usable())
    return rows.select(*_typed_columns(keep_landing, keys_checked=True))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that ``panel_load`` drops, with the unusable key columns as the reason."""
    checks = _key_usable()
    reason = F.concat_ws(",", *[F.when(~checks[c], F.lit(c)) for c in _KEY_CHECKS])
    return (
        conform_raw(raw)
        .filter(~_usable())
        .select(*_KEY_CHECKS, "source_file", "received_at", reason.alias("reason"))
    )


def file_counts(raw: DataFrame) -> DataFrame:
    """Per landed file, its rows and how many of them ``panel_load`` drops."""
    return conform_raw(raw).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~_usable()).alias("rejected"))


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files as raw rows (see ``csv_files.read_csv_text``).

    Rows without a source file get the file's name.  A missing path gives no rows.
    """
    return conform_raw(read_csv_text(spark, path, RAW_PANEL_SCHEMA.names))

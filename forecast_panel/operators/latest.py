"""Current views: the newest forecast per series, as of today or a given date.

All of these are one hash/sort aggregate keyed by the series, so the map side
pre-reduces each forecaster's repeated rounds before the shuffle, and a
forecaster that holds a large share of all rows is spread over its many
(indicator, target_year) series instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.functions.ordering import newest_row
from forecast_panel.schema import KEY, SERIES

LATEST_COLUMNS = (
    "institution",
    "indicator",
    "target_year",
    "vintage",
    "vintage_approx",
    "value",
    "low",
    "high",
    "unit",
)


def forecasts_only(panel: DataFrame) -> DataFrame:
    """Forecast rows; actuals and unknown kinds are excluded alike."""
    return panel.filter(F.col("kind") == "forecast")


def _newest_per_series(rows: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    best = newest_row("vintage", "value", *[F.col(c) for c in payload])
    return rows.groupBy(*SERIES).agg(F.max(best).alias("_best")).select(
        *SERIES,
        F.col("_best.vintage").alias("vintage"),
        F.col("_best.value").alias("value"),
        *[F.col(f"_best.{c}").alias(c) for c in payload],
    )


# Columns a latest row can carry besides its series, vintage and value.
LATEST_PAYLOAD = ("vintage_approx", "low", "high", "unit")


def latest_vintage(panel: DataFrame, payload: tuple[str, ...] = LATEST_PAYLOAD) -> DataFrame:
    """Each series' forecast row with the newest vintage, kept even when its value is NULL.

    Among rows sharing that vintage the larger value wins, NULL last.  The
    operator is idempotent: applied to its own output it changes nothing.
    ``payload`` names the extra columns a caller needs; columns left out are
    not read from the scan, since an aggregate keeps every field it carries.
    """
    out = _newest_per_series(forecasts_only(panel), tuple(payload))
    wanted = {*SERIES, "vintage", "value", *payload}
    return out.select(*[c for c in LATEST_COLUMNS if c in wanted])


def pick_slice(df: DataFrame, indicator: str | None = None, target_year: int | None = None) -> DataFrame:
    """Optionally restrict rows to one indicator and/or one target year.

    Every slice-oriented operator accepts these pickers; without them it
    computes all slices in one job.  The filters reach the Parquet scan.
    """
    if indicator is not None:
        df = df.filter(F.col("indicator") == indicator)
    if target_year is not None:
        df = df.filter(F.col("target_year") == target_year)
    return df


def snapshot_slice(latest: DataFrame, years, indicator: str | None = None) -> DataFrame:
    """Restrict current rows to some target years and, optionally, one indicator.

    The filter is on pass-through columns, so it reaches the Parquet scan.
    """
    rows = latest.filter(F.col("target_year").isin(list(years)))
    if indicator is not None:
        rows = rows.filter(F.col("indicator") == indicator)
    return rows


def latest_as_of(panel: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What each forecaster expected on ``as_of``: its newest forecast published by then."""
    day = F.lit(as_of).cast("date")
    rows = forecasts_only(panel).filter(F.col("vintage") <= day)
    return _newest_per_series(rows, ()).select(*SERIES, "vintage", "value")


def panel_dedup(panel: DataFrame) -> DataFrame:
    """One row per key, all kinds; the row with the larger value wins, NULL last.

    ``dup_rows`` counts the panel rows that held the key.
    """
    best = F.struct(
        F.col("value").alias("value"),
        F.col("kind").alias("kind"),
        F.col("low").alias("low"),
        F.col("high").alias("high"),
    )
    return panel.groupBy(*KEY).agg(
        F.max(best).alias("_best"), F.count(F.lit(1)).alias("dup_rows")
    ).select(
        "institution",
        "vintage",
        "target_year",
        "indicator",
        F.col("_best.kind").alias("kind"),
        F.col("_best.value").alias("value"),
        F.col("_best.low").alias("low"),
        F.col("_best.high").alias("high"),
        "dup_rows",
    )

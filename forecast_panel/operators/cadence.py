"""Publication cadence per forecaster and the period labels a chart axis would use.

Each forecaster's distinct vintage dates are bounded by the calendar, so the
window that takes gaps between consecutive dates stays small per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.operators.latest import forecasts_only

# A median gap in this inclusive range of days means quarterly publication.
QUARTERLY_GAP_DAYS = (80, 100)
# Reporting step in months by span: up to 400 days, up to 1,100 days, longer.
STEP_LIMITS = ((400, 3), (1100, 6))
LONG_STEP = 12


def cadence_profile(
    panel: DataFrame, keys: tuple[str, ...] = ("institution",), date_col: str = "vintage"
) -> DataFrame:
    """Per group of ``keys``: rounds, span, median gap between rounds, quarterly flag and step.

    By default one row per forecaster over its forecast vintages; other keys
    (for example a whole slice) or another date column give the cadence of
    any dated series.
    """
    dates = forecasts_only(panel).select(*keys, F.col(date_col).alias("_d")).distinct()
    order = Window.partitionBy(*keys).orderBy("_d")
    gaps = dates.withColumn("_gap", F.datediff("_d", F.lag("_d").over(order)))
    prof = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.datediff(F.max("_d"), F.min("_d")).alias("span_days"),
        F.median("_gap").alias("median_gap_days"),
    )
    lo, hi = QUARTERLY_GAP_DAYS
    step = F.when(F.col("span_days") <= STEP_LIMITS[0][0], STEP_LIMITS[0][1])
    step = step.when(F.col("span_days") <= STEP_LIMITS[1][0], STEP_LIMITS[1][1]).otherwise(LONG_STEP)
    return prof.select(
        *keys,
        "rounds",
        F.col("span_days").cast("int").alias("span_days"),
        F.col("median_gap_days").cast("double").alias("median_gap_days"),
        F.coalesce(F.col("median_gap_days").between(lo, hi), F.lit(False)).alias("is_quarterly"),
        step.cast("int").alias("step_months"),
    )


def period_labels(
    panel: DataFrame,
    profile: DataFrame,
    keys: tuple[str, ...] = ("institution",),
    date_col: str = "vintage",
) -> DataFrame:
    """Axis periods per group of ``keys``, from its dates and cadence (see ``cadence_profile``).

    Quarterly series get quarter starts thinned to the reporting step (every
    quarter for 3 months, the first and third for 6, the first for 12)
    labelled like ``Q1-25``; others get month starts labelled like ``Jan-24``.
    """
    dates = forecasts_only(panel).select(*keys, F.col(date_col).alias("_d")).distinct()
    joined = dates.join(profile.select(*keys, "is_quarterly", "step_months"), list(keys))
    quarter = F.quarter("_d")
    keep_quarter = (
        (F.col("step_months") == 3)
        | ((F.col("step_months") == 6) & quarter.isin(1, 3))
        | ((F.col("step_months") == 12) & (quarter == 1))
    )
    quarterly = joined.filter(F.col("is_quarterly") & keep_quarter).select(
        *keys,
        F.trunc("_d", "quarter").alias("period"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit("-"), F.date_format("_d", "yy")).alias("label"),
    )
    monthly = joined.filter(~F.col("is_quarterly")).select(
        *keys,
        F.trunc("_d", "month").alias("period"),
        F.date_format("_d", "MMM-yy").alias("label"),
    )
    return quarterly.unionByName(monthly).distinct()

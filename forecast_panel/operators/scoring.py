"""Scoring forecasts against realised outturns.

Realised annual growth comes from quarterly levels: a year counts only with
exactly four quarterly rows, and growth compares it with the previous
complete year.  The outturn tables are calendar-bounded (one row per
indicator and quarter), so their windows are small; the joins against the
panel are equi-joins on (indicator, year) that Spark broadcasts at run time
when the outturn side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.operators.latest import forecasts_only

# Severity reaches its cap at an error of this many points.
SEVERITY_FULL_ERROR = 2.0
# Largest severity shade.
SEVERITY_CAP = 0.55
# Errors graded below this severity count as on target.
SEVERITY_FLOOR = 0.02


def annual_totals(outturns: DataFrame) -> DataFrame:
    """Yearly sums of each quarterly series, kept only for years with exactly four rows.

    ``quarters`` counts rows, NULL and repeated ones included; NULL values sum as 0.
    """
    totals = outturns.groupBy("indicator", F.year("period").alias("year")).agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total"),
        F.count(F.lit(1)).alias("quarters"),
    )
    return totals.filter(F.col("quarters") == 4).select(
        "indicator", F.col("year").cast("int").alias("year"), "total", "quarters"
    )


def annual_growth(outturns: DataFrame) -> DataFrame:
    """Growth in percent of each complete year over the previous complete year.

    Gaps are bridged (``prev_year`` names the year compared with); rows whose
    previous total is 0 are dropped.
    """
    by_year = Window.partitionBy("indicator").orderBy("year")
    totals = annual_totals(outturns).select(
        "indicator",
        "year",
        "total",
        F.lag("year").over(by_year).alias("prev_year"),
        F.lag("total").over(by_year).alias("_prev_total"),
    )
    kept = totals.filter(F.col("prev_year").isNotNull() & (F.col("_prev_total") != 0))
    return kept.select(
        "indicator",
        "year",
        F.col("prev_year").cast("int").alias("prev_year"),
        ((F.col("total") / F.col("_prev_total") - 1) * 100).alias("growth"),
    )


def severity(error: Column) -> Column:
    """min(|error| / 2, 1) * 0.55; NULL for a NULL error."""
    return F.when(
        error.isNotNull(),
        F.least(F.abs(error) / SEVERITY_FULL_ERROR, F.lit(1.0)) * SEVERITY_CAP,
    )


def grade(error: Column) -> Column:
    """'optimistic' for a positive error, 'pessimistic' for a negative one; NULL when small or unknown."""
    graded = error.isNotNull() & (severity(error) >= SEVERITY_FLOOR)
    return F.when(graded & (error > 0), F.lit("optimistic")).when(
        graded & (error < 0), F.lit("pessimistic")
    )


def outturn_scoring(latest: DataFrame, growth: DataFrame, indicator: str = "gdp_growth") -> DataFrame:
    """Final forecasts of ``indicator`` against realised growth for the same year.

    Uses each forecaster's latest row, with no publication cutoff.  ``error`` is
    value minus growth: positive means too optimistic.
    """
    finals = latest.filter(F.col("indicator") == indicator).select(
        "institution", "target_year", "value"
    )
    realised = growth.filter(F.col("indicator") == indicator).select(
        F.col("year").alias("target_year"), "growth"
    )
    scored = finals.join(realised, on="target_year", how="inner")
    error = F.col("value") - F.col("growth")
    return scored.select(
        "institution",
        "target_year",
        "value",
        "growth",
        error.alias("error"),
        severity(error).alias("severity"),
        grade(error).alias("grade"),
    )


def error_grade(scored: DataFrame) -> DataFrame:
    """Severity and grade of every scored error."""
    error = F.col("error")
    return scored.select(
        "institution", "target_year", "error", severity(error).alias("severity"), grade(error).alias("grade")
    )


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Per forecaster: mean error (bias), mean absolute error and the number of scored years."""
    errors = scored.filter(F.col("error").isNotNull())
    return errors.groupBy("institution").agg(
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.count(F.lit(1)).alias("years"),
    )


def accuracy_by_indicator(latest: DataFrame, growth: DataFrame) -> DataFrame:
    """Bias and mean absolute error per forecaster and indicator, for every indicator with outturns.

    Scores each final forecast against realised growth of the same indicator
    and year (inner match), like ``outturn_scoring`` but for all indicators in
    one pass; NULL values are skipped.
    """
    realised = growth.select("indicator", F.col("year").alias("target_year"), "growth")
    scored = latest.filter(F.col("value").isNotNull()).join(
        realised, on=["indicator", "target_year"], how="inner"
    )
    error = F.col("value") - F.col("growth")
    return scored.groupBy("institution", "indicator").agg(
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.count(F.lit(1)).alias("years"),
    )


def scored_outturns(growth: DataFrame, scored: DataFrame, indicator: str = "gdp_growth") -> DataFrame:
    """Realised growth for the years on which at least one forecast was scored."""
    years = scored.select(F.col("target_year").alias("year")).distinct()
    realised = growth.filter(F.col("indicator") == indicator)
    return realised.join(years, on="year", how="left_semi").select("year", "growth")


def recent_outturns(growth: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest realised years of each series; ``rank`` 1 is the newest."""
    newest_first = Window.partitionBy("indicator").orderBy(F.col("year").desc())
    ranked = growth.withColumn("rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("rank") <= k).select("indicator", "year", "growth", "rank")


def error_matrix(scored: DataFrame, years: list[int]) -> DataFrame:
    """One row per forecaster, one error column per scored year, then bias and mean absolute error.

    ``years`` lists the pivot columns explicitly so the schema is known
    without a pass over the data; forecasters whose errors are all NULL are absent.
    """
    errors = scored.filter(F.col("error").isNotNull())
    wide = errors.groupBy("institution").pivot("target_year", years).agg(F.first("error"))
    wide = wide.select("institution", *[F.col(str(y)).alias(str(y)) for y in years])
    return wide.join(forecast_accuracy(scored).drop("years"), on="institution", how="inner")


def consensus_error_by_month(consensus: DataFrame, growth: DataFrame) -> DataFrame:
    """Distance of the monthly consensus mean from the realised outturn, month by month.

    ``months_to_close`` counts months to the end of the target year; it is
    negative after the year closed.
    """
    realised = growth.select("indicator", F.col("year").alias("target_year"), "growth")
    joined = consensus.join(realised, on=["indicator", "target_year"], how="inner")
    to_close = 12 * (F.col("target_year") - F.year("month")) + 12 - F.month("month")
    return joined.select(
        "indicator",
        "target_year",
        "month",
        "mean",
        "growth",
        (F.col("mean") - F.col("growth")).alias("error"),
        to_close.cast("int").alias("months_to_close"),
    )


def accuracy_by_horizon(deduped: DataFrame, growth: DataFrame) -> DataFrame:
    """Accuracy of all published forecasts by months before the target year's close.

    ``deduped`` holds one row per key (see ``latest.panel_dedup``).
    """
    rows = forecasts_only(deduped).filter(F.col("value").isNotNull())
    realised = growth.select("indicator", F.col("year").alias("target_year"), "growth")
    joined = rows.join(realised, on=["indicator", "target_year"], how="inner")
    horizon = 12 * (F.col("target_year") - F.year("vintage")) + 12 - F.month("vintage")
    error = F.col("value") - F.col("growth")
    return joined.groupBy("indicator", horizon.cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    )


def band_coverage(latest: DataFrame, growth: DataFrame) -> DataFrame:
    """How often each forecaster's final published range contained the realised outturn."""
    bands = latest.filter(
        F.col("low").isNotNull() & F.col("high").isNotNull() & (F.col("low") <= F.col("high"))
    )
    realised = growth.select("indicator", F.col("year").alias("target_year"), "growth")
    joined = bands.join(realised, on=["indicator", "target_year"], how="inner")
    inside = (F.col("low") <= F.col("growth")) & (F.col("growth") <= F.col("high"))
    counts = joined.groupBy("institution").agg(
        F.count(F.lit(1)).alias("bands"), F.count_if(inside).alias("covered")
    )
    return counts.withColumn("rate", F.col("covered") / F.col("bands"))

"""Scoring jobs: realised growth, scored forecasts, accuracy and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.operators import latest as latest_ops
from forecast_panel.operators import paths, realised
from forecast_panel.operators import scoring as s
from forecast_panel.plans import inputs

DEFAULT_INDICATOR = "gdp_growth"


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of each outturn series over complete years."""
    return s.annual_totals(inputs.outturns(spark, data_dir))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual growth in percent between complete years."""
    return inputs.growth(spark, data_dir)


def scorable(forecasts: DataFrame, growth: DataFrame) -> DataFrame:
    """Forecasts of the few indicators that have realised growth, so that no others are shuffled."""
    return forecasts.join(F.broadcast(growth.select("indicator").distinct()), on="indicator", how="left_semi")


def _latest(spark: SparkSession, data_dir: str, payload: tuple[str, ...] = ()) -> DataFrame:
    return latest_ops.latest_vintage(scorable(inputs.panel(spark, data_dir), inputs.growth(spark, data_dir)), payload)


def _scored(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    return s.outturn_scoring(inputs.latest(spark, data_dir, ()), inputs.growth(spark, data_dir), indicator)


def outturn_scoring(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each forecaster's final forecast per year scored against realised growth."""
    return _scored(spark, data_dir, indicator)


def error_grade(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Severity and grade of every scored forecast error."""
    return s.error_grade(_scored(spark, data_dir, indicator))


def forecast_accuracy(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Bias and mean absolute error per forecaster over the scored years."""
    return s.forecast_accuracy(_scored(spark, data_dir, indicator))


def scored_outturns(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Realised growth of the years on which a forecast was scored."""
    return s.scored_outturns(inputs.growth(spark, data_dir), _scored(spark, data_dir, indicator), indicator)


def recent_outturns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` newest realised growth years per series."""
    return s.recent_outturns(inputs.growth(spark, data_dir), k)


def error_matrix(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Errors as a wide table: a row per forecaster, a column per scored year, bias and MAE.

    The scored years are collected first (a calendar-bounded list) to fix the columns.
    """
    scored = _scored(spark, data_dir, indicator)
    years = [
        r["target_year"]
        for r in scored.filter(F.col("error").isNotNull())
        .select("target_year")
        .distinct()
        .orderBy("target_year")
        .collect()
    ]
    return s.error_matrix(scored, years)


def accuracy_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and mean absolute error per forecaster and indicator over scorable years."""
    return s.accuracy_by_indicator(_latest(spark, data_dir), inputs.growth(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of all deduplicated forecasts by months before the year's close."""
    growth = inputs.growth(spark, data_dir)
    deduped = latest_ops.panel_dedup(scorable(inputs.panel(spark, data_dir), growth))
    return s.accuracy_by_horizon(deduped, growth)


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often final published ranges contained the realised outturn."""
    return s.band_coverage(_latest(spark, data_dir, ("low", "high")), inputs.growth(spark, data_dir))


def realised_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One realised value per indicator and year, also for indicators without quarterly outturns."""
    return realised.realised_values(inputs.panel(spark, data_dir), inputs.growth(spark, data_dir), inputs.roster(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether forecasters beat the consensus of the month before, per indicator."""
    return realised.forecast_skill(inputs.panel(spark, data_dir), realised_values(spark, data_dir))


def accuracy_weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly consensus weighted by how accurate forecasters had proved by then."""
    return realised.accuracy_weighted_consensus(inputs.panel(spark, data_dir), realised_values(spark, data_dir))


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final forecasts scored together with their published ranges."""
    return realised.band_scores(inputs.panel(spark, data_dir), realised_values(spark, data_dir))


def quarterly_paths(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The quarterly path that each forecaster's annual growth forecasts imply."""
    return paths.quarterly_paths(inputs.panel(spark, data_dir), inputs.outturns(spark, data_dir), indicator)

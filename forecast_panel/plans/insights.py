"""Jobs that explain the panel: arrivals and their effects, herding, contributions, spellings, briefings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forecast_panel.operators import arrivals, distribution
from forecast_panel.operators import insights as i
from forecast_panel.plans import inputs
from forecast_panel.sources.panel import file_counts
from forecast_panel.sources.sinks import write_table


def forecast_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each forecast was the current one of its series, by arrival."""
    return arrivals.forecast_validity(inputs.panel(spark, data_dir, keep_landing=True))


def landing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file adds, repeats, rewrites and loses in loading."""
    return arrivals.landing_review(inputs.panel(spark, data_dir, keep_landing=True), file_counts(inputs.raw_rows(spark, data_dir)))


def monthly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each month for every indicator and target year, as readers learned it."""
    return arrivals.monthly_digest(inputs.panel(spark, data_dir, keep_landing=True))


def consensus_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each late round moved the published monthly consensus."""
    return arrivals.consensus_revision_impact(inputs.panel(spark, data_dir, keep_landing=True))


def forecaster_herding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether revisions move toward the consensus of the month before."""
    return i.forecaster_herding(inputs.panel(spark, data_dir))


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each demand component adds to a round's output growth."""
    return i.growth_contributions(inputs.panel(spark, data_dir), inputs.shares(spark, data_dir))


def forecaster_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasters held under several spellings, and where they count twice."""
    return i.forecaster_name_variants(inputs.panel(spark, data_dir), inputs.roster(spark, data_dir))


def slice_briefing(spark: SparkSession, data_dir: str, indicator: str | None = None, target_year: int | None = None) -> DataFrame:
    """One row per slice to brief a reader, for all slices or picked ones."""
    return i.slice_briefing(inputs.panel(spark, data_dir), inputs.catalog(spark, data_dir), indicator, target_year)


def typing_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with a misplaced decimal point or a wrong unit, and the value probably meant."""
    return distribution.typing_slips(inputs.panel(spark, data_dir))


def store_value_distribution(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write the monthly summaries of all published values, from which any range of months can be answered."""
    write_table(distribution.monthly_summaries(inputs.panel(spark, data_dir)), table)


def value_distribution(spark: SparkSession, table: str, from_month: dt.date | None = None, to_month: dt.date | None = None) -> DataFrame:
    """Quantiles of the values published from one month to another, from stored summaries alone."""
    return distribution.value_quantiles(spark.read.parquet(table), from_month, to_month)


def value_distribution_store(
    spark: SparkSession, data_dir: str, from_month: dt.date | None = None, to_month: dt.date | None = None
) -> DataFrame:
    """Store the summaries in a new folder and answer one range of months from them."""
    table = inputs.work_folder(spark, "value_distribution")
    store_value_distribution(spark, data_dir, table)
    return value_distribution(spark, table, from_month, to_month)

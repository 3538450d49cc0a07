"""Cadence jobs: how often each forecaster publishes, and axis period labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecast_panel.operators import cadence as cad
from forecast_panel.plans import inputs


def cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecaster: rounds, span, median gap, quarterly flag and reporting step."""
    return cad.cadence_profile(inputs.panel(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis period labels per forecaster from its publication dates and cadence."""
    panel = inputs.panel(spark, data_dir)
    return cad.period_labels(panel, cad.cadence_profile(panel))

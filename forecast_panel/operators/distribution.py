"""How published values are spread: mergeable monthly summaries, and values that a slip of the pen explains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.operators.latest import forecasts_only
from forecast_panel.schema import KEY, SLICE

#: Size of a quantile sketch; ranks are then off by less than half a percent.
SKETCH_SIZE = 1000
#: What a value may have been multiplied by when it was typed wrongly.
SLIP_FACTORS = (0.001, 0.01, 0.1, 10.0, 100.0, 1000.0)
#: In median deviations: how far a slip lies from the median, and how near its corrected value.
FAR, NEAR = 10, 3
#: Numbers nearer to each other than this are equal.
SAME = 1e-9


def _published(panel: DataFrame) -> DataFrame:
    """One value per key: the larger one of repeated keys."""
    return forecasts_only(panel).filter(F.col("value").isNotNull()).groupBy(*KEY).agg(F.max("value").alias("value"))


def monthly_summaries(panel: DataFrame) -> DataFrame:
    """Per slice and month of publication: the number of values and a sketch of their quantiles."""
    months = _published(panel).groupBy(*SLICE, F.trunc("vintage", "month").alias("month"))
    return months.agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def value_quantiles(summaries: DataFrame, from_month: dt.date | None = None, to_month: dt.date | None = None) -> DataFrame:
    """Per slice, how many values were published in a range of months, and their 10, 50 and 90 percent quantiles."""
    if from_month is not None:
        summaries = summaries.filter(F.col("month") >= F.trunc(F.lit(from_month), "month"))
    if to_month is not None:
        summaries = summaries.filter(F.col("month") <= F.lit(to_month))
    merged = summaries.groupBy(*SLICE).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100).cast("double")).alias(f"p{p}") for p in (10, 50, 90))
    return merged.select(*SLICE, "n", *quantiles)


def typing_slips(panel: DataFrame) -> DataFrame:
    """Forecasts far from all others of their slice that a power of ten would bring back among them.

    Distances are measured in median absolute deviations, which slips themselves hardly move.
    ``suggested`` is the value probably meant.
    """
    values = _published(panel)
    # One row per slice: their number is bounded by indicators and years, not by forecasters.
    middle = values.groupBy(*SLICE).agg(F.median("value").alias("median"))
    placed = values.join(F.broadcast(middle), list(SLICE)).withColumn("distance", F.abs(F.col("value") - F.col("median")))
    spread = placed.groupBy(*SLICE).agg(F.median("distance").alias("spread")).filter(F.col("spread") >= SAME)
    far = placed.join(F.broadcast(spread), list(SLICE)).filter(F.col("distance") - FAR * F.col("spread") >= SAME)
    tried = F.transform(
        F.array(*map(F.lit, SLIP_FACTORS)),
        lambda factor: F.struct((F.col("value") * factor).alias("value"), F.abs(F.col("value") * factor - F.col("median")).alias("distance")),
    )
    nearest = F.array_min(F.transform("tried", lambda t: t["distance"]))
    best = F.filter("tried", lambda t: t["distance"] - nearest < SAME)[0]
    found = far.withColumn("tried", tried).withColumn("best", best)
    return found.filter(F.col("best.distance") - NEAR * F.col("spread") < SAME).select(
        "institution", "vintage", "target_year", "indicator", "value", "median", F.col("best.value").alias("suggested")
    )

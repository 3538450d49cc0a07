"""Questions across forecasters: herding, growth contributions, name spellings and slice briefings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.functions.numbers import settled
from forecast_panel.operators import consensus as c
from forecast_panel.operators.latest import forecasts_only, latest_vintage, pick_slice
from forecast_panel.operators.revisions import latest_revision, per_vintage, revision_direction
from forecast_panel.operators.snapshot import snapshot_stats
from forecast_panel.schema import SERIES, SLICE

#: Demand components of output growth: result column, indicator, share column and sign.
COMPONENTS = (
    ("consumption", "private_consumption", "pce", 1),
    ("government", "public_consumption", "gce", 1),
    ("investment", "gfcf", "gfcf_total", 1),
    ("exports", "exports_volume", "exports_gs", 1),
    ("imports", "imports_volume", "imports_gs", -1),
)


def forecaster_herding(panel: DataFrame) -> DataFrame:
    """Every revision, with how far it moved toward the consensus of the month before.

    ``toward`` is positive when the new value lies nearer that consensus than the old one did.
    """
    older = Window.partitionBy(*SERIES).orderBy("vintage")
    pairs = per_vintage(panel).select(
        "*",
        F.lag("vintage").over(older).alias("prior_vintage"),
        F.lag("value").over(older).alias("previous"),
        F.add_months(F.trunc("vintage", "month"), -1).alias("month"),
    )
    pairs = pairs.filter(F.col("value").isNotNull() & F.col("previous").isNotNull())
    consensus = c.consensus_monthly(panel).select(*SLICE, "month", F.col("mean").alias("consensus"), "n")
    toward = F.abs(F.col("previous") - F.col("consensus")) - F.abs(F.col("value") - F.col("consensus"))
    return pairs.join(consensus, [*SLICE, "month"], "left").select(
        *SERIES, "vintage", "prior_vintage", "previous", "value", "consensus", "n", settled(toward).alias("toward")
    )


def growth_contributions(panel: DataFrame, shares: DataFrame) -> DataFrame:
    """What each demand component adds to a round's output growth, in percentage points.

    Weights are the shares of output of the newest year before the target year.
    ``gap`` is the part of the round's own growth figure that its components leave open.
    Rounds that lack a component, and years whose shares are incomplete, have no row.
    """
    wanted = {"growth": "gdp_growth"} | {name: indicator for name, indicator, _, _ in COMPONENTS}
    rows = forecasts_only(panel).filter(F.col("indicator").isin(list(wanted.values())))
    rounds = rows.groupBy("institution", "vintage", "target_year").agg(
        *(F.max(F.when(F.col("indicator") == indicator, F.col("value"))).alias(name) for name, indicator in wanted.items())
    )
    rounds = rounds.dropna(subset=list(wanted))

    # One row per calendar year on either side, so one task can order them.
    weights = shares.select(F.col("year").alias("target_year"), F.struct("year", *(s for _, _, s, _ in COMPONENTS)).alias("_shares"))
    years = rounds.select("target_year").distinct().withColumn("_asked", F.lit(True))
    before = Window.orderBy("target_year").rangeBetween(Window.unboundedPreceding, -1)
    weights = years.unionByName(weights, allowMissingColumns=True).withColumn("_shares", F.max("_shares").over(before))
    weights = weights.filter("_asked").select("target_year", "_shares.*").dropna()

    found = rounds.join(weights, "target_year").select(
        "institution", "vintage", "target_year", "growth", *((F.col(share) * F.col(name) / 100 * sign).alias(name) for name, _, share, sign in COMPONENTS)
    )
    return found.withColumn("gap", F.col("growth") - sum(F.col(name) for name, *_ in COMPONENTS))


def _spelled_alike(name: str = "institution") -> Column:
    """A name without regard to letter case and white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def forecaster_name_variants(panel: DataFrame, roster: DataFrame) -> DataFrame:
    """Forecasters that the panel holds under several spellings, with the one to use.

    That is the listed spelling or, for unlisted forecasters, the most frequent.
    ``double_slices`` counts the slices where the forecaster currently counts more than once.
    """
    names = panel.groupBy("institution").agg(F.count(F.lit(1)).alias("rows")).withColumn("_name", _spelled_alike())
    frequent = names.groupBy("_name").agg(
        F.count(F.lit(1)).alias("_spellings"), F.min(F.struct(-F.col("rows"), F.col("institution")))["institution"].alias("_frequent")
    )
    listed = roster.groupBy(_spelled_alike().alias("_name")).agg(F.min(F.struct("pos", "institution"))["institution"].alias("_listed"))
    slices = forecasts_only(panel).groupBy(_spelled_alike().alias("_name"), *SLICE).agg(
        (F.min("institution") != F.max("institution")).alias("_double")
    )
    double = slices.groupBy("_name").agg(F.count_if("_double").alias("_double"))
    several = frequent.filter("_spellings > 1").join(listed, "_name", "left").join(double, "_name", "left")
    return names.join(several, "_name").select(
        "institution",
        F.coalesce("_listed", "_frequent").alias("suggested"),
        "rows",
        F.coalesce("_double", F.lit(0)).alias("double_slices"),
    )


def slice_briefing(panel: DataFrame, catalog: DataFrame, indicator: str | None = None, target_year: int | None = None) -> DataFrame:
    """One row per slice: current statistics, extremes, latest revisions and drift of the consensus."""
    panel = pick_slice(panel, indicator, target_year)
    latest = latest_vintage(panel, ())
    valued = F.col("value").isNotNull()
    extremes = latest.groupBy(*SLICE).agg(
        F.min(F.when(valued, F.struct("value", "institution")))["institution"].alias("lowest"),
        F.min(F.when(valued, F.struct(-F.col("value"), F.col("institution"))))["institution"].alias("highest"),
    )
    direction = revision_direction()
    revised = latest_revision(panel).groupBy(*SLICE).agg(
        F.count_if(direction == "up").alias("revised_up"), F.count_if(direction == "down").alias("revised_down")
    )
    drift = c.consensus_headline(c.consensus_monthly(panel)).select(*SLICE, settled(F.col("drift")).alias("drift"))
    found = snapshot_stats(latest).join(extremes, list(SLICE), "left").join(revised, list(SLICE), "left").join(drift, list(SLICE), "left")
    return found.join(catalog.select("indicator", "label"), "indicator", "left").select(
        *SLICE,
        F.coalesce("label", "indicator").alias("label"),
        "forecasters",
        "mean",
        "median",
        "spread",
        "lowest",
        "highest",
        F.coalesce("revised_up", F.lit(0)).alias("revised_up"),
        F.coalesce("revised_down", F.lit(0)).alias("revised_down"),
        "drift",
    )

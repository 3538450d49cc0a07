"""Cross-sections of current forecasts and panel-wide profiles.

Statistics per slice are partial-then-final aggregates.  Positions within a
slice use ``functions.ranking.positions``, which range-partitions on the full
ordering so that no slice is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.functions.ranking import positions
from forecast_panel.operators.latest import forecasts_only
from forecast_panel.schema import SLICE

# Slices (indicator x target year) are bounded: the catalogue and the fixed
# calendar span limit them, whatever the number of forecasters or rounds.


def _slice_stats(latest: DataFrame) -> DataFrame:
    return latest.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("forecasters"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        (F.max("value") - F.min("value")).alias("spread"),
    )


def snapshot_stats(latest: DataFrame) -> DataFrame:
    """Per slice: latest rows (NULL values counted), and mean, median, spread of the values."""
    return _slice_stats(latest).select(*SLICE, "forecasters", "mean", "median", "spread")


def forecast_comparison(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every current forecast ranked low to high within its slice, with the slice's statistics.

    ``rank`` orders by value ascending with NULL last, then institution.  The
    catalogue label replaces the key when the indicator is catalogued.
    """
    labels = F.broadcast(catalog.select("indicator", F.col("label").alias("_label")))
    ranked = positions(
        latest.select(*SLICE, "institution", "vintage", "value"),
        SLICE,
        [F.col("value").asc_nulls_last(), F.col("institution").asc_nulls_last()],
        name="rank",
        bounded_groups=True,
    )
    # Statistics come from the ranked rows, which are read back from their
    # checkpoint, so the panel is scanned and reduced only once.
    out = ranked.join(_slice_stats(ranked), on=list(SLICE), how="inner").join(
        labels, on="indicator", how="left"
    )
    return out.select(
        *SLICE,
        "institution",
        F.coalesce("_label", "indicator").alias("label"),
        "vintage",
        "value",
        F.col("rank").cast("int").alias("rank"),
        "forecasters",
        "mean",
        "median",
        "spread",
    )


def published_bands(latest: DataFrame) -> DataFrame:
    """Current forecasts that come with both bounds, inverted bands and NULL values included."""
    return latest.filter(F.col("low").isNotNull() & F.col("high").isNotNull()).select(
        "institution", "indicator", "target_year", "low", "value", "high"
    )


def institution_freshness(latest: DataFrame) -> DataFrame:
    """Each forecaster's newest current vintage and whether any row of that vintage is approximate."""
    newest = F.max(F.struct(F.col("vintage").alias("vintage"), F.col("vintage_approx").alias("approx")))
    return latest.groupBy("institution").agg(newest.alias("_n")).select(
        "institution", F.col("_n.vintage").alias("as_of"), F.col("_n.approx").alias("approx")
    )


def available_years(panel: DataFrame) -> DataFrame:
    """Target years present, whether each has forecasts, and the newest and oldest forecast year.

    The window runs over one row per distinct year, a calendar-bounded table.
    """
    years = panel.groupBy("target_year").agg(
        F.bool_or(F.col("kind") == "forecast").alias("has_forecast")
    )
    whole = Window.partitionBy()
    newest = F.max(F.when(F.col("has_forecast"), F.col("target_year"))).over(whole)
    oldest_forecast = F.min(F.when(F.col("has_forecast"), F.col("target_year"))).over(whole)
    oldest_any = F.min("target_year").over(whole)
    return years.select(
        "target_year",
        "has_forecast",
        F.coalesce(F.col("target_year") == newest, F.lit(False)).alias("is_newest"),
        (F.col("target_year") == F.coalesce(oldest_forecast, oldest_any)).alias("is_oldest"),
    )


def default_current_year(panel: DataFrame) -> int | None:
    """The year a detail view opens on: the oldest forecast year, else the oldest year.

    Runs one global aggregate and returns a single scalar to the driver.
    """
    row = panel.agg(
        F.min(F.when(F.col("kind") == "forecast", F.col("target_year"))).alias("f"),
        F.min("target_year").alias("a"),
    ).first()
    if row is None:
        return None
    return row["f"] if row["f"] is not None else row["a"]


def default_newest_year(panel: DataFrame) -> int | None:
    """The year a picker opens on: the newest forecast year."""
    row = forecasts_only(panel).agg(F.max("target_year").alias("y")).first()
    return None if row is None else row["y"]


def resolve_unit(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """The unit to print per slice: the first unit typed on a current forecast, else the catalogue's.

    "First" is the row with the smallest value (NULL last), then the smallest
    institution; an unknown indicator gets the empty string.
    """
    first = F.min(
        F.when(
            F.col("unit").isNotNull(),
            F.struct(
                F.col("value").isNull().alias("m"),
                F.col("value").alias("v"),
                F.col("institution").alias("i"),
                F.col("unit").alias("u"),
            ),
        )
    )
    units = latest.groupBy(*SLICE).agg(first.alias("_first"))
    cat = F.broadcast(catalog.select("indicator", F.col("unit").alias("_cat_unit")))
    return units.join(cat, on="indicator", how="left").select(
        *SLICE, F.coalesce("_first.u", "_cat_unit", F.lit("")).alias("unit")
    )


def resolve_history_unit(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """The unit to print with a slice's revision history.

    The first non-NULL unit typed on its forecast rows, ordering by
    institution then vintage; else the catalogue unit; else the empty string.
    """
    first = F.min(
        F.when(
            F.col("unit").isNotNull(),
            F.struct(F.col("institution").alias("i"), F.col("vintage").alias("d"), F.col("unit").alias("u")),
        )
    )
    units = forecasts_only(panel).groupBy(*SLICE).agg(first.alias("_first"))
    cat = F.broadcast(catalog.select("indicator", F.col("unit").alias("_cat_unit")))
    return units.join(cat, on="indicator", how="left").select(
        *SLICE, F.coalesce("_first.u", "_cat_unit", F.lit("")).alias("unit")
    )


def institution_types(panel: DataFrame) -> DataFrame:
    """One type per forecaster: that of its first row in canonical order (may be NULL)."""
    first = F.min(
        F.struct(
            F.col("target_year").alias("y"),
            F.col("indicator").alias("i"),
            F.col("vintage").alias("d"),
            F.col("value").isNull().alias("m"),
            (-F.col("value")).alias("v"),
            F.col("institution_type").alias("t"),
        )
    )
    return panel.groupBy("institution").agg(first.alias("_first")).select(
        "institution", F.col("_first.t").alias("institution_type")
    )


def canonical_order(panel: DataFrame) -> DataFrame:
    """Number panel rows within each slice by institution, vintage, then value descending."""
    rows = panel.select(*SLICE, "institution", "vintage", "kind", "value")
    numbered = positions(
        rows,
        SLICE,
        [
            F.col("institution").asc_nulls_first(),
            F.col("vintage").asc_nulls_first(),
            F.col("value").desc_nulls_last(),
        ],
        bounded_groups=True,
    )
    return numbered.select(
        *SLICE, "institution", "vintage", "kind", "value", F.col("pos").cast("int").alias("pos")
    )


def institution_activity(panel: DataFrame) -> DataFrame:
    """Per forecaster over all its rows: rows, rounds, indicators, slices, first and last vintage."""
    return panel.groupBy("institution").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vintage").alias("rounds"),
        F.count_distinct("indicator").alias("indicators"),
        F.count_distinct("indicator", "target_year").alias("slices"),
        F.min("vintage").alias("first_vintage"),
        F.max("vintage").alias("last_vintage"),
    )


def forecaster_count_approx(panel: DataFrame) -> DataFrame:
    """Estimated distinct forecasters per slice from a HyperLogLog++ sketch (1% standard error)."""
    return forecasts_only(panel).groupBy(*SLICE).agg(
        F.approx_count_distinct("institution", rsd=0.01).cast("double").alias("forecasters")
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Exactly one row: rows, distinct forecasters, distinct indicators and the newest vintage."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("institution").alias("institutions"),
        F.count_distinct("indicator").alias("indicators"),
        F.max("vintage").alias("latest_vintage"),
    )


def revision_depth(panel: DataFrame) -> DataFrame:
    """Distinct forecast vintages per slice and whether revisions can be compared."""
    return forecasts_only(panel).groupBy(*SLICE).agg(
        F.count_distinct("vintage").alias("vintages")
    ).withColumn("has_revisions", F.col("vintages") >= 2)

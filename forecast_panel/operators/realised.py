"""Realised values of every indicator, and what they say about forecasts and forecasters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.operators import consensus as c
from forecast_panel.operators.latest import forecasts_only, latest_vintage
from forecast_panel.schema import KEY, SERIES, SLICE

#: Month from which the outturn of the year before counts as known.
KNOWN_FROM_MONTH = 4
#: Squares and errors below these count as zero.
NO_SQUARE, NO_ERROR = 1e-12, 1e-9


def realised_values(panel: DataFrame, growth: DataFrame, roster: DataFrame) -> DataFrame:
    """One realised value per indicator and year: quarterly growth where there is any, else a published actual.

    Actuals count once the year is over.  The most trusted forecaster is taken (smallest roster position,
    unlisted last), then its earliest publication, then the smallest name, then the larger value.
    """
    over = panel.filter((F.col("kind") == "actual") & F.col("value").isNotNull() & (F.year("vintage") > F.col("target_year")))
    ranks = F.broadcast(roster.select("institution", "pos"))
    first = F.min(F.struct(F.col("pos").isNull(), "pos", "vintage", "institution", (-F.col("value")).alias("v"))).alias("first")
    published = over.join(ranks, "institution", "left").groupBy("indicator", F.col("target_year").alias("year")).agg(first)
    both = growth.select("indicator", "year", "growth").join(published, ["indicator", "year"], "full_outer")
    quarters = F.col("growth").isNotNull()
    return both.select(
        "indicator",
        "year",
        F.coalesce("growth", -F.col("first.v")).alias("value"),
        F.when(quarters, "quarters").otherwise("panel").alias("source"),
        F.when(~quarters, F.col("first.institution")).alias("institution"),
    )


def _outturns(realised: DataFrame) -> DataFrame:
    return realised.select("indicator", F.col("year").alias("target_year"), F.col("value").alias("outturn"))


def _in_time(panel: DataFrame) -> DataFrame:
    """Forecasts published before their year was over."""
    return forecasts_only(panel).filter(F.year("vintage") <= F.col("target_year"))


def forecast_skill(panel: DataFrame, realised: DataFrame) -> DataFrame:
    """Per forecaster and indicator: its mean absolute error against that of the consensus of the month before each forecast.

    ``skill`` is positive for forecasters that beat the consensus, and NULL if that made no error.
    """
    values = _in_time(panel).filter(F.col("value").isNotNull()).groupBy(*KEY).agg(F.max("value").alias("value"))
    before = F.add_months(F.trunc("vintage", "month"), -1)
    rivals = c.consensus_monthly(panel).select(*SLICE, "month", F.col("mean").alias("rival"))
    scored = values.join(_outturns(realised), list(SLICE)).withColumn("month", before).join(rivals, [*SLICE, "month"])
    errors = scored.groupBy("institution", "indicator").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("value") - F.col("outturn"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("rival") - F.col("outturn"))).alias("rival_error"),
    )
    skill = F.when(F.col("rival_error") >= NO_ERROR, 1 - F.col("mean_abs_error") / F.col("rival_error"))
    return errors.withColumn("skill", skill)


def _last_known(month: str) -> Column:
    """The newest year whose errors are known in ``month``."""
    return F.year(month) - F.when(F.month(month) >= KNOWN_FROM_MONTH, 1).otherwise(2)


def _by_known_year(standing: DataFrame) -> DataFrame:
    """Standing values cut where the errors of another year become known; ``known`` is the newest known year."""
    cut = standing.withColumn("known", F.explode(F.sequence(_last_known("month"), _last_known("until"))))
    first, last = (F.make_date(F.col("known") + year, F.lit(month), F.lit(1)) for year, month in ((1, KNOWN_FROM_MONTH), (2, KNOWN_FROM_MONTH - 1)))
    return cut.withColumns({"month": F.greatest("month", first), "until": F.least("until", last)})


def _known(errors: str, field: str) -> Column:
    """Sum of ``field`` over the yearly errors up to the row's newest known year."""
    return F.aggregate(errors, F.lit(0.0), lambda total, e: total + F.when(e["target_year"] <= F.col("known"), e[field]).otherwise(0.0))


def accuracy_weighted_consensus(panel: DataFrame, realised: DataFrame) -> DataFrame:
    """The monthly consensus with forecasters weighted by the errors known at the time, next to the plain mean.

    A forecaster with k known errors, whose squares sum to s, has the weight (k + 1) / (s + p), where p is
    the average square of all known errors for the indicator: those without a record count as average.
    Errors are listed by year, so their number is bounded by the calendar.  A weight changes once a year, so
    it is worked out for each year in which a value stands, before that is spread over its months.
    """
    final = latest_vintage(_in_time(panel), ()).join(_outturns(realised), list(SLICE))
    errors = final.select(*SERIES, ((F.col("value") - F.col("outturn")) ** 2).alias("square")).filter("square IS NOT NULL")
    listed = F.struct("target_year", F.lit(1.0).alias("number"), "square")
    own = errors.groupBy("institution", "indicator").agg(F.collect_list(listed).alias("own"))
    yearly = errors.groupBy("indicator", "target_year").agg(F.count("*").cast("double").alias("number"), F.sum("square").alias("square"))
    everyone = yearly.groupBy("indicator").agg(F.collect_list(F.struct("target_year", "number", "square")).alias("everyone"))

    standing = _by_known_year(c.standing_values(panel).join(own, ["institution", "indicator"], "left"))
    none = F.array().cast("array<struct<target_year: int, number: double, square: double>>")
    rows = standing.join(F.broadcast(everyone), "indicator", "left").withColumns({name: F.coalesce(name, none) for name in ("own", "everyone")})
    known = rows.select(
        *SLICE, "month", "until", "value", _known("own", "number").alias("k"), _known("own", "square").alias("s"),
        (_known("everyone", "square") / F.nullif(_known("everyone", "number"), F.lit(0.0))).alias("p"),
    )
    weight = F.when(F.col("p") >= NO_SQUARE, (F.col("k") + 1) / (F.col("s") + F.col("p"))).otherwise(1.0)
    weighted = known.select(*SLICE, "month", "until", "value", (F.col("k") > 0).alias("scored"), weight.alias("weight"))
    # Sums of values that stand over the same months are spread over these together.
    together = weighted.groupBy(*SLICE, "month", "until").agg(
        F.count("*").alias("n"),
        F.count_if("scored").alias("scored"),
        F.sum("value").alias("total"),
        F.sum(F.col("weight") * F.col("value")).alias("weighted_total"),
        F.sum("weight").alias("weight"),
    )
    return c.every_month(together).groupBy(*SLICE, "month").agg(
        F.sum("n").alias("n"),
        F.sum("scored").alias("scored"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        (F.sum("weighted_total") / F.sum("weight")).alias("weighted_mean"),
    )


def _piece(start: Column, end: Column, low: float, high: float, outturn: Column) -> Column:
    """Squared distance between a cumulative distribution that rises from low to high and the outturn's step."""
    at = F.least(F.greatest(outturn, start), end)
    there = low + (high - low) * F.coalesce((at - start) / F.nullif(end - start, F.lit(0.0)), F.lit(0.0))
    area = lambda width, a, b: width * (a * a + a * b + b * b) / 3
    return area(at - start, F.lit(low), there) + area(end - at, 1 - there, F.lit(1 - high))


def band_scores(panel: DataFrame, realised: DataFrame) -> DataFrame:
    """The continuous ranked probability score of each final forecast; lower is better.

    A published range that holds the value is read as a distribution with half of its weight on either side of
    the value, spread evenly.  Without one, all weight lies on the value and the score is the absolute error.
    """
    rows = latest_vintage(panel, ("low", "high")).filter(F.col("value").isNotNull()).join(_outturns(realised), list(SLICE))
    value, outturn, low, high = (F.col(name) for name in ("value", "outturn", "low", "high"))
    has_range = F.coalesce((low <= value) & (value <= high), F.lit(False))
    outside = F.greatest(low - outturn, outturn - high, F.lit(0.0))
    spread = outside + _piece(low, value, 0.0, 0.5, outturn) + _piece(value, high, 0.5, 1.0, outturn)
    score = F.when(has_range, spread).otherwise(F.abs(value - outturn))
    return rows.select(*SERIES, "value", "outturn", has_range.alias("has_range"), score.alias("score"))

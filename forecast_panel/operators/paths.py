"""The quarterly path that annual growth forecasts imply, given the quarters already known.

Of all paths whose years add up to the forecast totals, the smoothest is taken: the change
on the year before moves as little as possible from quarter to quarter.  For a
given number of years this path is linear in the totals, so its coefficients are solved once
and every forecaster's path is a sum of products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.operators.latest import latest_vintage

PATH_SCHEMA = "institution string, quarter date, level double, growth double"


def smoothest_path(known: np.ndarray, years: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels of the open quarters as ``base + weights @ totals``, one total per year.

    ``known`` holds the quarters from the last one of two years before the
    first open year on, so at least five.
    """
    done = len(known) - 5  # quarters of the first open year that are known
    unknown = 4 * years - done
    # Change on the year before, then its change on the quarter before, of all quarters by level.
    levels = np.eye(len(known) + unknown)
    changes = np.diff(levels[4:] - levels[:-4], axis=0)[done:]
    given, free = changes[:, : len(known)] @ known, changes[:, len(known) :]
    sums = np.repeat(np.eye(years), 4, axis=1)[:, done:]
    system = np.block([[free.T @ free, sums.T], [sums, np.zeros((years, years))]])
    fixed = np.zeros(years)
    fixed[0] = known[5:].sum()
    base = np.linalg.solve(system, np.r_[-free.T @ given, -fixed])[:unknown]
    weights = np.linalg.solve(system, np.r_[np.zeros((unknown, years)), np.eye(years)])[:unknown]
    return base, weights


def quarterly_paths(panel: DataFrame, outturns: DataFrame, indicator: str = "gdp_growth") -> DataFrame:
    """One row per forecaster and open quarter, up to the end of its unbroken run of forecast years.

    No rows if a quarter needed is not known.  The outturns of one indicator, one row per
    calendar quarter, are read by the driver.
    """
    spark = panel.sparkSession
    number = F.year("period") * 4 + F.quarter("period") - 1
    quarters = outturns.filter((F.col("indicator") == indicator) & F.col("value").isNotNull()).groupBy(number.alias("quarter")).agg(F.max("value").alias("value"))
    levels = {r["quarter"]: r["value"] for r in quarters.collect()}
    last = max(levels, default=0)
    first_year = (last + 1) // 4
    needed = range(4 * first_year - 5, last + 1)
    if not levels or any(q not in levels for q in needed):
        return spark.createDataFrame([], PATH_SCHEMA)
    known = np.array([levels[q] for q in needed])

    current = latest_vintage(panel.filter((F.col("indicator") == indicator) & (F.col("target_year") >= first_year)), ())
    forecasts = current.filter(F.col("value").isNotNull()).groupBy("institution").agg(F.sort_array(F.collect_list(F.struct("target_year", "value"))).alias("_years"))
    # In an unbroken run each year lies as far from the first as its place in the list.
    run = F.filter("_years", lambda y, i: y["target_year"] == first_year + i)
    forecasts = forecasts.select("institution", F.transform(run, lambda y: 1 + y["value"] / 100).alias("_factors")).withColumn("years", F.size("_factors"))
    total = F.lit(float(known[1:5].sum()))
    totals = F.transform("_factors", lambda _, i: F.aggregate(F.slice("_factors", 1, i + 1), total, lambda t, f: t * f))

    lengths = [r["years"] for r in forecasts.select("years").filter("years > 0").distinct().collect()]
    solved = []
    for years in lengths:
        base, weights = smoothest_path(known, years)
        solved.append((years, [(float(b), w.tolist()) for b, w in zip(base, weights, strict=True)]))
    coefficients = spark.createDataFrame(solved, "years int, _path array<struct<base: double, weights: array<double>>>")
    level = F.transform("_path", lambda q: q["base"] + F.aggregate(F.zip_with(q["weights"], "_totals", lambda w, t: w * t), F.lit(0.0), lambda a, b: a + b))
    before = F.array(*(F.lit(float(x)) for x in known[-4:]))
    found = (
        forecasts.withColumn("_totals", totals)
        .join(F.broadcast(coefficients), "years")
        .withColumn("_levels", level)
        .select("institution", F.posexplode("_levels").alias("_step", "level"), F.concat(before, "_levels").alias("_all"))
    )
    start = F.make_date(F.lit((last + 1) // 4), F.lit((last + 1) % 4 * 3 + 1), F.lit(1))
    year_before = F.get("_all", F.col("_step"))
    return found.select(
        "institution",
        F.add_months(start, 3 * F.col("_step")).alias("quarter"),
        "level",
        F.when(year_before != 0, 100 * (F.col("level") / year_before - 1)).alias("growth"),
    )

"""How firm a monthly consensus is: the interval in which its mean could as well have fallen.

The standing values of a month are drawn again and again with replacement, and
the middle 95% of the averages are the interval.  Only each value's count leaves its
partition.  The draws are seeded by the values themselves, so equal months get equal intervals
in every run and order.  Where many values lie close together, the sum of those drawn
among them is drawn at once from its normal limit, so a month's cost does not grow with its forecasters.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.operators.consensus import carry_forward
from forecast_panel.schema import SLICE

#: Averages drawn per month; chance then moves the share beyond a bound by about 0.2 points.
RESAMPLES = 5000
#: Share of averages beyond each bound.
TAIL = 0.025
#: Numbers drawn at once, which bounds a task's memory.
_AT_ONCE = 4_000_000
#: Values needed for the normal limit, times their squared third moment.  To first order, the share beyond a
#: bound is then off by less than 0.6 points.
_MANY = 280


def _close_together(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Marks the values around the median, as many as have a sum that is as good as normal or constant."""
    inner = np.zeros(len(values), bool)
    if counts.sum() < _MANY:
        return inner
    offsets = values - values[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
    order = np.argsort(np.abs(offsets), kind="stable")
    offsets, number = offsets[order], np.cumsum(counts[order])
    average = lambda x: np.cumsum(counts[order] * x) / number
    with np.errstate(all="ignore"):
        mean = average(offsets)
        third = (np.cbrt(average(np.abs(offsets) ** 3)) + np.abs(mean)) ** 3
        good = (number >= _MANY) & (_MANY * third**2 <= number * (average(offsets**2) - mean**2) ** 3)
    good |= (number >= _MANY) & (offsets == 0)
    if good.any():
        inner[order[: np.flatnonzero(good)[-1] + 1]] = True
    return inner


def _resampled(values: np.ndarray, counts: np.ndarray, inner: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Averages in which the ``inner`` values are drawn by their normal limit and the others one by one."""
    n, middle = counts.sum(), np.average(values[inner], weights=counts[inner])
    spread = np.sqrt(np.average((values[inner] - middle) ** 2, weights=counts[inner]))
    shares, outer = np.r_[counts[inner].sum(), counts[~inner]] / n, values[~inner] - middle
    means, block = [], max(1, _AT_ONCE // len(shares))
    for start in range(0, RESAMPLES, block):
        drawn = draw.multinomial(n, shares, size=min(block, RESAMPLES - start))
        noise = spread * np.sqrt(drawn[:, 0]) * draw.standard_normal(len(drawn))
        means.append(middle + (noise + drawn[:, 1:] @ outer) / n)
    return np.concatenate(means)


def mean_interval(values: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Bounds of the average of as many values drawn with replacement."""
    n = int(counts.sum())
    if len(values) == 1:
        return values[0], values[0]
    draw = np.random.default_rng(zlib.crc32(values.tobytes() + counts.tobytes()))
    inner = _close_together(values, counts)
    if inner.any() and 8 * (~inner).sum() < n:
        low, high = np.quantile(_resampled(values, counts, inner, draw), [TAIL, 1 - TAIL], method="inverted_cdf")
        return low, high
    # Few forecasters are drawn one by one, many by how often each distinct value comes up.
    one_by_one = n <= 8 * len(values)
    every = np.repeat(values, counts) if one_by_one else values
    block = max(1, _AT_ONCE // len(every))
    means = []
    for start in range(0, RESAMPLES, block):
        size = min(block, RESAMPLES - start)
        means.append(every[draw.integers(n, size=(size, n))].mean(axis=1) if one_by_one else draw.multinomial(n, counts / n, size=size) @ values / n)
    low, high = np.quantile(np.concatenate(means), [TAIL, 1 - TAIL], method="inverted_cdf")
    return low, high


def _intervals(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
    found = [mean_interval(np.asarray(v, np.float64), np.asarray(c, np.int64)) for v, c in zip(values, counts, strict=True)]
    return pd.DataFrame(found, columns=["low", "high"], dtype="float64")


def consensus_uncertainty(panel: DataFrame) -> DataFrame:
    """The monthly consensus mean with the bounds between which it could as well have fallen."""
    standing = carry_forward(panel).filter(F.col("value").isNotNull())
    counted = standing.groupBy(*SLICE, "month", "value").agg(F.count(F.lit(1)).alias("count"))
    months = counted.groupBy(*SLICE, "month").agg(
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        F.sum("count").alias("n"),
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("_values"),
    )
    intervals = F.pandas_udf(_intervals, "low double, high double")
    return months.withColumn("_interval", intervals("_values.value", "_values.count")).select(
        *SLICE, "month", "mean", "n", "_interval.low", "_interval.high"
    )

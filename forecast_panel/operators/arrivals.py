"""What was known when: the panel seen by arrival time instead of publication date.

All operators take the typed panel with its landing columns.  Rows without an
arrival time count as received before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.functions.numbers import settled
from forecast_panel.functions.ordering import newest_row
from forecast_panel.operators.latest import forecasts_only
from forecast_panel.schema import KEY, SERIES, SLICE

# Stands for "before anything arrived" on the microsecond scale of arrivals.
_BEFORE_ALL = -(2**62)


def _arrival(received_at: str = "received_at") -> Column:
    return F.coalesce(F.unix_micros(received_at), F.lit(_BEFORE_ALL))


def forecast_validity(landed: DataFrame) -> DataFrame:
    """Per series, the periods by arrival in which its current vintage and value stayed the same.

    The current forecast at any moment is the newest vintage received so far,
    the larger value on a tie.  Rows received together collapse on the map side
    before the window over each series' arrivals.
    """
    arrivals = forecasts_only(landed).groupBy(*SERIES, "received_at").agg(F.max(newest_row("vintage", "value")).alias("_best"))
    by_arrival = Window.partitionBy(*SERIES).orderBy("received_at")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = arrivals.withColumn("_current", F.max("_best").over(so_far))
    current = current.withColumn("_before", F.lag("_current").over(by_arrival))
    starts = current.filter(~F.col("_current").eqNullSafe(F.col("_before")))
    return starts.select(
        *SERIES,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
        F.col("_current.vintage").alias("vintage"),
        F.col("_current.value").alias("value"),
    )


def monthly_digest(landed: DataFrame) -> DataFrame:
    """Per slice and month of arrival: who joined, left, raised or lowered, and the mean before and after.

    Only each forecaster's last change in a month is compared with its view before that month.
    Means follow from running sums over the months of a slice, which the calendar bounds.
    """
    views = forecast_validity(landed).groupBy(*SERIES, F.trunc("valid_from", "month").alias("month"))
    views = views.agg(F.max_by("value", _arrival("valid_from")).alias("_after"))
    views = views.withColumn("_before", F.lag("_after").over(Window.partitionBy(*SERIES).orderBy("month")))
    before, after = F.col("_before"), F.col("_after")
    changes = views.filter(~before.eqNullSafe(after)).groupBy(*SLICE, "month").agg(
        F.count_if(before.isNull()).alias("entered"),
        F.count_if(after.isNull()).alias("withdrawn"),
        F.count_if(after > before).alias("raised"),
        F.count_if(after < before).alias("lowered"),
        F.sum(F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))).alias("_moved"),
    )
    by_month = Window.partitionBy(*SLICE).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum(F.col("entered") - F.col("withdrawn")).over(so_far)
    means = changes.withColumn("mean_after", F.when(n > 0, settled(F.sum("_moved").over(so_far) / n)))
    return means.select(
        *SLICE, "month", "entered", "withdrawn", "raised", "lowered", F.lag("mean_after").over(by_month).alias("mean_before"), "mean_after"
    )


def landing_review(landed: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Per landed file: its rows and what its keys add, rewrite or repeat.

    ``file_counts`` gives (source_file, rows, rejected).  A key of a file is
    compared with what had been received before the file's first row of that
    key: nothing (added), another value (rewritten) or the same (repeated).
    """
    seen = landed.withColumn("_at", _arrival()).groupBy(*KEY, "source_file", "_at").agg(F.max("value").alias("value"))
    earlier = Window.partitionBy(*KEY).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("_held", F.max(F.struct("_at", "value")).over(earlier))
    keys = seen.groupBy(*KEY, "source_file").agg(F.min(F.struct("_at", "_held"))["_held"].alias("_held"), F.max("value").alias("value"))
    same = F.col("value").eqNullSafe(F.col("_held.value"))
    found = keys.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_held").isNull()).alias("added"),
        F.count_if(F.col("_held").isNotNull() & ~same).alias("rewritten"),
        F.count_if(F.col("_held").isNotNull() & same).alias("repeated"),
    )
    # A union keeps files without a name together, which a join would not.
    counts = ("rows", "rejected", "keys", "added", "rewritten", "repeated")
    both = file_counts.unionByName(found, allowMissingColumns=True)
    return both.groupBy("source_file").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def _months_reached(rounds: DataFrame) -> DataFrame:
    """Per slice and month, when the first round of that month or a later one arrived."""
    newest = rounds.groupBy(*SLICE, "_month").agg(F.min("_at").alias("_at"))
    by_month = Window.partitionBy(*SLICE).orderBy("_month")
    onwards = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    reached = newest.select(
        *SLICE,
        "_month",
        F.min("_at").over(onwards).alias("_reached"),
        F.coalesce(F.add_months(F.lag("_month").over(by_month), 1), F.col("_month")).alias("_from"),
    )
    return reached.select(*SLICE, "_reached", _months(F.col("_from"), F.col("_month")).alias("month"))


def consensus_revision_impact(landed: DataFrame) -> DataFrame:
    """How much each late round moved the months of the consensus that were already published.

    A month is published once it is over.  Each forecaster's standing value at
    that time is one starting row per month; only rounds that arrive later add
    rows, one for each published month they could change.  Changes are summed
    by arrival, so that the mean before any round takes one pass over the
    arrivals of a month, not a comparison of all forecasters per round.
    """
    rounds = forecasts_only(landed).groupBy(*SERIES, "vintage", "received_at").agg(F.max("value").alias("value"))
    rounds = rounds.select(
        "*",
        _arrival().alias("_at"),
        F.trunc("vintage", "month").alias("_month"),
        F.trunc("received_at", "month").alias("_arrived"),
        newest_row("vintage", "value").alias("_row"),
    )
    reached = _months_reached(rounds)
    last = rounds.groupBy(*SLICE).agg(F.max("_month").alias("_last"))
    rounds = rounds.join(last, list(SLICE))

    in_time = rounds.groupBy(*SERIES, "_last", F.greatest("_month", "_arrived").alias("_from")).agg(F.max("_row").alias("_row"))
    by_start = Window.partitionBy(*SERIES).orderBy("_from")
    in_time = in_time.select(
        *SERIES,
        F.max("_row").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_row"),
        "_from",
        F.least(F.add_months(F.lead("_from").over(by_start), -1), "_last").alias("_until"),
    )
    start = in_time.select(
        *SERIES, _months(F.col("_from"), F.col("_until")).alias("month"), F.lit(_BEFORE_ALL).alias("_at"), F.lit(None).cast("timestamp").alias("received_at"), "_row"
    )
    late = rounds.select(
        *SERIES, _months(F.col("_month"), F.least(F.add_months("_arrived", -1), "_last")).alias("month"), "_at", "received_at", "_row"
    )

    by_arrival = Window.partitionBy(*SERIES, "month").orderBy("_at")
    in_turn = Window.partitionBy(*SERIES, "month").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, -1)
    steps = start.unionByName(late).select(
        "*",
        F.max("_row").over(by_arrival.rangeBetween(Window.unboundedPreceding, -1))["value"].alias("_old"),
        F.greatest(F.max("_row").over(by_arrival.rangeBetween(Window.unboundedPreceding, -1)), "_row")["value"].alias("_new"),
        F.max("_row").over(in_turn)["value"].alias("_left"),
        F.greatest(F.max("_row").over(in_turn), "_row")["value"].alias("_taken"),
    )

    def total(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0.0))

    def number(column: str) -> Column:
        return F.col(column).isNotNull().cast("int")

    moves = steps.groupBy(*SLICE, "month", "_at").agg(
        F.sum(total("_taken") - total("_left")).alias("_sum"), F.sum(number("_taken") - number("_left")).alias("_n")
    )
    earlier = Window.partitionBy(*SLICE, "month").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = moves.select(*SLICE, "month", "_at", F.sum("_sum").over(earlier).alias("_sum"), F.sum("_n").over(earlier).alias("_n"))

    changed = steps.filter(F.col("received_at").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")))
    found = changed.join(before, [*SLICE, "month", "_at"]).join(reached, [*SLICE, "month"])
    found = found.filter((F.col("_n") > 0) & (F.col("_reached") < F.col("_at")))
    n_after = F.col("_n") + number("_new") - number("_old")
    found = found.select(
        *SLICE,
        "institution",
        F.col("_row.vintage").alias("vintage"),
        "received_at",
        "month",
        (F.col("_sum") / F.col("_n")).alias("mean_before"),
        F.when(n_after > 0, (F.col("_sum") + total("_new") - total("_old")) / n_after).alias("mean_after"),
    )
    return found.withColumn("change", settled(F.col("mean_after") - F.col("mean_before")))

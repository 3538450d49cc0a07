"""Quality rules: plain limits, then robust multivariate outliers for each language and source.

Each text becomes a few counts, and those a vector of transformed statistics.  For every
language and source, location and scatter come from the half of the texts that lie
closest together: the minimum covariance determinant, approached by concentration
steps from medians, then estimated again from all texts within its reach.  Texts far away from there in Mahalanobis distance are
rejected.  Groups with few texts share the estimate of their language.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import broadcast_if_small, store

#: Words in which a repeated window is looked for.
WINDOW = 8
#: Texts that a language and source need for an estimate of their own.
LEAST_TEXTS = 200
#: Share of the texts that the estimate is concentrated on, and number of steps.
CORE, STEPS = 0.5, 3
#: Standard deviations that no statistic is taken to fall below.
FLOOR = 0.15
#: Median and 99.9% point of chi-square with as many degrees of freedom as there are statistics; squared distances over the latter are too far.
MEDIAN, FAR = 3.357, 18.467
#: Its 97.5% point, up to which texts count for the last estimate, and how much their scatter falls short of that of all.
NEAR, SHORT = 11.143, 1.0645

_SIZE = 4
_PAIRS = list(combinations_with_replacement(range(_SIZE), 2))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows that a text has twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        places = F.sort_array(_let(placed, twice)["i"])
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        step = lambda s, i: F.struct((i + WINDOW).alias("end"), (s["words"] + i + WINDOW - F.greatest(i, s["end"])).alias("words"))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.aggregate(places, start, step)["words"]).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) > WINDOW, _let(windows, covered)).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    space = r"[\x20\x09-\x0D]+"
    words = F.filter(F.split(text, space), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def _statistics() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words") / 2,
        F.log(F.greatest("word_chars", F.lit(1)) / words) * 2,
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))) * 2,
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(factor: Callable[[int, int], Column], center: Callable[[int], Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i in range(_SIZE):
        known = [factor(i, j) * solved[j] for j in range(i)]
        solved.append((F.col(f"x{i}") - center(i) - reduce(Column.__add__, known, F.lit(0.0))) / factor(i, i))
    return reduce(Column.__add__, [s * s for s in solved])


def _factored(moments: DataFrame) -> DataFrame:
    """Group, means and Cholesky factor of the scatter, from means and mean products."""
    out = moments
    for i, j in _PAIRS:  # i <= j: element (j, i) of the lower factor needs the columns before i
        known = [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(i)]
        rest = F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") - reduce(Column.__add__, known, F.lit(0.0))
        out = out.withColumn(f"l{j}{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOOR**2) if i == j else rest / F.col(f"l{i}{i}"))
    return out.select("group", *(f"m{i}" for i in range(_SIZE)), *(f"l{j}{i}" for i, j in _PAIRS))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(estimates), "group")
    return joined.withColumn("distance", _distance(lambda i, j: F.col(f"l{i}{j}"), lambda i: F.col(f"m{i}"))).select(*rows.columns, "distance")


def _estimated(core: DataFrame) -> DataFrame:
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)]
    products = [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _PAIRS]
    return store(_factored(core.groupBy("group").agg(*means, *products)))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (group, x0, x1, ...) with the squared robust distance from the core of their group."""
    medians = rows.groupBy("group").agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(_SIZE)))
    flat = [F.lit(1.0 if i == j else 0.0).alias(f"l{j}{i}") for i, j in _PAIRS]
    estimates = store(medians.select("*", *flat))
    for _ in range(STEPS):
        near = _with_distance(rows, estimates)
        limits = broadcast_if_small(store(near.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("limit"))))
        estimates = _estimated(near.join(limits, "group").where("distance <= limit"))
    near = _with_distance(rows, estimates)
    # The core understates the scatter: the median distance tells by how much.
    scale = store(near.groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN, F.lit(1.0)).alias("scale")))
    usual = near.join(broadcast_if_small(scale), "group").where(F.col("distance") <= NEAR * F.col("scale"))
    return _with_distance(rows, _estimated(usual)).withColumn("distance", F.col("distance") / SHORT)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts, base_failed, distance and kept for every row of ``docs``.

    A text fails the base rules with fewer than 20 words, or if more than 30 in 100
    are in repeated windows.  ``kept`` is false for those and for outliers.  Null
    texts have no words; null languages and sources are groups like others.
    """
    counted = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        text_counts(F.col(text_col)).alias("counts"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flat = store(counted.select("id", "lang", "source", "counts.words.*", "counts.n_symbols", "counts.n_dup_lines"))
    sizes = store(flat.groupBy("lang", "source").agg(F.count("*").alias("texts")))
    own = F.when(F.col("texts") >= LEAST_TEXTS, F.to_json(F.struct("lang", "source"))).otherwise(F.to_json(F.struct("lang")))
    rows = flat.join(broadcast_if_small(sizes), ["lang", "source"]).select(
        "id", *names, own.alias("group"), *(x.alias(f"x{i}") for i, x in enumerate(_statistics()))
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return robust_distances(rows).select(
        F.col("id").alias(id_col), *names, failed.alias("base_failed"), "distance", (~failed & (F.col("distance") <= FAR)).alias("kept")
    )

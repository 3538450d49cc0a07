"""Credentials in texts, judged by who else has them.

Patterns find candidates.  Then each value is counted over the distinct texts of the corpus: in
how many repositories and with how many owners it occurs.  A value that many of both have put
into texts of their own is a copied example; any other that looks random may be live.
Only DataFrame functions are used, and only hashes of values are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import broadcast_if_small, store

#: Kind, pattern, group with the secret value, least length of that group.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Owners, and repositories, from which on a value is a copied example.
COPIED = 5
#: Distinct characters of a value that looks random, as a share of those expected in as many random digits.
RANDOM_SHARE = 0.7
#: Distinct characters up to which a value may be a plain word, which is masked only where it is assigned.
WORD_CHARACTERS = 8

#: Matches whose positions are summed in one go.
RUN = 256

#: What stands before an assigned value, and the start of a literal.
_ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)\Q"""
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string, value_start: int, value: string>>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs in there."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rank: int) -> Column:
    """Matches of one kind: between two of them lies a piece of the text cut at all matches.

    Lists grow by copying, so positions are summed within short runs of matches first.
    """
    kind, pattern, group, least = KINDS[rank]
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def span(start: Column, end: Column, value_start: Column, value: Column) -> Column:
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value_start.alias("value_start"), value.alias("value")
        )

    def add_match(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        new = span(start, end, end - F.length(item["value"]), item["value"])
        kept = F.length(item["value"]) >= least
        return F.struct(F.coalesce(end, start).alias("at"), F.when(kept, F.concat(state["spans"], F.array(new))).otherwise(state["spans"]).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def moved(run: Column, by: Column) -> Column:
        return F.transform(run["spans"], lambda s: span(s["start"] + by, s["end"] + by, s["value_start"] + by, s["value"]))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    runs = _bind(found, lambda items: F.transform(F.sequence(F.lit(1), F.size(items), F.lit(RUN)), lambda i: F.aggregate(F.slice(items, i, RUN), none, add_match)))
    placed = _bind(runs, lambda r: F.flatten(F.zip_with(r, F.aggregate(r, first, add_run)["starts"], moved)))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_SPAN))


def candidate_spans(text: Column) -> Column:
    """Spans of all kinds by start, then kind; positions count code points, the end excluded."""
    return F.sort_array(F.concat(*(_spans(F.coalesce(text, F.lit("")), rank) for rank in range(len(KINDS)))))


def _characters(value: Column) -> Column:
    return F.size(F.array_distinct(F.split(value, "")))


def _unlike_words(value: Column) -> Column:
    """Whether a value has what plain words lack: a digit, a capital inside, or six consonants in a row."""
    return value.rlike("[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]|(?i:[b-df-hj-np-tv-xz]{6})")


def live_values(found: DataFrame) -> DataFrame:
    """(value_key, repositories, owners) of the values that look live.

    ``found`` has text_key, repository, owner and an array of spans.  Missing owners count as
    one.  A text that several owners have counts for one of them, chosen by hash.
    """
    values = found.select("text_key", "repository", "owner", F.explode("spans.value").alias("value")).select(
        "text_key",
        F.xxhash64("value").alias("value_key"),
        F.coalesce("repository", F.lit("")).alias("repository"),
        F.coalesce("owner", F.lit("")).alias("owner"),
        (_unlike_words(F.col("value")) & (_characters(F.col("value")) >= RANDOM_SHARE * 10 * (1 - F.pow(F.lit(0.9), F.length("value"))))).alias("random"),
    ).where(F.col("random"))
    home = F.min(F.struct(F.xxhash64("text_key", "repository", "owner").alias("order"), "repository", "owner"))
    owned = values.groupBy("value_key", "text_key").agg(home.alias("home"))
    counted = owned.groupBy("value_key").agg(F.count_distinct("home.repository").alias("repositories"), F.count_distinct("home.owner").alias("owners"))
    return counted.where(F.least("repositories", "owners") < COPIED)


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans, live) for every row of ``docs``.

    ``spans`` are all candidates, ``live`` those whose value looks random and is no copied example.
    Null texts are empty; repeated rows are each returned.
    """
    found = store(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"), candidate_spans(F.col(text_col)).alias("spans"),
        )
    )
    marked = found.where(F.size("spans") > 0)
    places = marked.select("text_key", F.posexplode("spans.value").alias("place", "value")).select("text_key", "place", F.xxhash64("value").alias("value_key")).distinct()
    live = store(places.join(live_values(marked), "value_key").groupBy("text_key").agg(F.sort_array(F.collect_set("place")).alias("places")))
    return (
        found.join(broadcast_if_small(live, weight=F.size("places")), "text_key", "left")
        .select(F.col("id").alias(id_col), "spans", F.coalesce(F.transform("places", lambda i: F.col("spans")[i]), F.array().cast(_SPAN)).alias("live"))
    )


def redact_secrets(docs: DataFrame, repository: Column, owner: Column, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mask``; copied examples stay."""
    found = docs.select(F.xxhash64(text_col).alias("text_key"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), candidate_spans(F.col(text_col)).alias("spans"))
    live = broadcast_if_small(store(live_values(store(found.where(F.size("spans") > 0)))))
    values = docs.select(F.col(text_col).alias("text")).select(F.xxhash64("text").alias("text_key"), F.explode(candidate_spans(F.col("text"))["value"]).alias("value"))
    marks = (
        values.withColumn("value_key", F.xxhash64("value"))
        .join(live, "value_key")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(F.struct((-F.length("value")).alias("order"), "value"))).alias("values"))
    )
    characters = F.aggregate("values.value", F.lit(0), lambda n, value: n + F.length(value))
    marks = broadcast_if_small(store(marks), weight=1 + characters / 64).select(F.struct("*").alias("_marks"))

    def masked(text: Column, value: Column) -> Column:
        assigned = F.concat(F.lit(_ASSIGNED), value, F.lit(r"\E(?![A-Za-z0-9+/_.=-])"))
        everywhere = F.replace(text, value, F.lit(mask))
        return F.when(_characters(value) > WORD_CHARACTERS, everywhere).otherwise(F.regexp_replace(text, assigned, F.lit("$1" + mask)))

    clean = F.aggregate(F.col("_marks.values.value"), F.col(text_col), masked)
    return (
        docs.join(marks, F.xxhash64(docs[text_col]) == F.col("_marks.text_key"), "left")
        .withColumn(text_col, F.when(F.col("_marks").isNotNull(), clean).otherwise(F.col(text_col)))
        .drop("_marks")
    )

"""Corrections for landed cells that loading cannot use but whose meaning is clear.

Every correction is an expression over the landed row itself, since the catalogue is a
short fixed list.  The report and the corrected copy use the same expressions, so each is a
single pass over the rows, and only the report's counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.functions.coerce import strip_unicode
from forecast_panel.schema import INSTITUTION_TYPES

# A decimal number, its whole digits plain or parted into threes by commas, and perhaps a percent sign.
_DECORATED_NUMBER = r"^[+-]?([0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(\.[0-9]+)?(\p{IsWhite_Space}*%)?\z"


def plain_number(c: Column) -> Column:
    """The number without its percent sign and thousands commas; NULL for text without either or of another form."""
    text = strip_unicode(c)
    return F.when(c.rlike("[,%]"), F.when(text.rlike(_DECORATED_NUMBER), F.regexp_replace(text, r"[,%\p{IsWhite_Space}]", "")))


def known_type(c: Column) -> Column:
    """The forecaster type that differs from the text only in case or outer white space."""
    text = F.lower(strip_unicode(c))
    return F.when(~c.isin(*INSTITUTION_TYPES), F.when(text.isin(*INSTITUTION_TYPES), text))


def known_indicator(c: Column, keys: list[str]) -> Column:
    """The only catalogue key that the text can stand for.

    That is the key equal to it but for case and outer white space or, if there is none, the key one
    inserted, deleted or replaced character away.  Text that several keys fit stays as it is.
    """
    keys = list(dict.fromkeys(keys))
    if not keys:
        return F.lit(None).cast("string")
    text, known = F.lower(strip_unicode(c)), F.array(*map(F.lit, keys))
    same = F.filter(known, lambda key: F.lower(key) == text)
    near = F.filter(known, lambda key: F.levenshtein(F.lower(key), text, 1) == 1)
    short = F.length(text).between(1, max(map(len, keys)) + 1)
    fit = F.when(F.size(same) == 1, same[0]).when((F.size(same) == 0) & (F.size(near) == 1), near[0])
    # Nested conditions keep Spark from comparing the usable texts of most rows as well.
    return F.when(~c.isin(*keys), F.when(short, fit))


def _corrections(keys: list[str]) -> dict[str, Column]:
    return {
        **{c: plain_number(F.col(c)) for c in ("value", "low", "high")},
        "indicator": known_indicator(F.col("indicator"), keys),
        "institution_type": known_type(F.col("institution_type")),
    }


def landing_repairs(raw: DataFrame, keys: list[str]) -> DataFrame:
    """(column_name, typed, suggested, rows) for each distinct landed text with a clear correction.

    NULL and empty cells and text without exactly one correction give no row.
    """
    cells = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("typed"), suggested.alias("suggested"))
        for name, suggested in _corrections(keys).items()
    ]
    return (
        raw.select(F.inline(F.filter(F.array(*cells), lambda cell: cell["suggested"].isNotNull())))
        .groupBy("column_name", "typed", "suggested")
        .agg(F.count("*").alias("rows"))
    )


def repaired_rows(raw: DataFrame, keys: list[str]) -> DataFrame:
    """All landed rows, in the same columns, with the corrections applied."""
    return raw.withColumns({name: F.coalesce(suggested, F.col(name)) for name, suggested in _corrections(keys).items()})

"""Lenient coercion of hand-typed panel text into typed columns.

Each function maps a string column to a typed column and turns anything it
cannot read into NULL, never into an error or a NaN, so one bad cell never
fails a job over billions of rows.  Patterns are checked with a regular
expression before any cast, which keeps the result independent of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecast_panel.schema import TRUE_FLAGS

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A number as programs print it, exponent included.
PRINTED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number, optionally written with a zero fraction such as 2024.0.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"
# An ISO calendar date, yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# White-space characters removed at both ends of flags and kinds.
WHITESPACE = " \t\n\r\f\u000b"
# All characters that Unicode counts as white space.
UNICODE_WHITESPACE = "".join(
    map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def blank_to_null(c: Column) -> Column:
    """Empty text counts as missing."""
    return F.nullif(c, F.lit(""))


def strip(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_unicode(c: Column) -> Column:
    """Remove white space of any Unicode kind at both ends."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def parse_iso_date(c: Column) -> Column:
    """Text of the exact form yyyy-MM-dd naming a real calendar date, else NULL."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def parse_flag(c: Column) -> Column:
    """True exactly when the trimmed, lower-cased text is a true-like word."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUE_FLAGS), F.lit(False))


def parse_whole_year(c: Column) -> Column:
    """Whole-number text such as 2024 or 2024.0 as an int; fractions and words give NULL."""
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("double").try_cast("int"))


def parse_plain_number(c: Column) -> Column:
    """Plain decimal text as a double; 1.8%, 45,000, NaN or n/a give NULL."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_printed_number(c: Column) -> Column:
    """Numbers written by a program, such as 1.2E7, as doubles; words and NaN give NULL."""
    return F.when(c.rlike(PRINTED_NUMBER), c.try_cast("double"))


def clean_kind(c: Column) -> Column:
    """Trimmed, lower-cased kind; a missing kind means a forecast."""
    return F.coalesce(F.lower(strip(c)), F.lit("forecast"))

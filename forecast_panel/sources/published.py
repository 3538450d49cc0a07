"""Wide projection tables as forecasters print them, read into panel rows.

A text file holds one printed table or many, parted by form feeds::

    Some Institute <tab> 2024-04-20
    Indicator <tab> Unit <tab> 2024 <tab> 2025
    Real output <tab> % <tab> 2.5 (2.0 to 3.0) <tab> 3.0

A cell is a number, a number with its range, or a range.  ``&amp;``, ``&#9;``, ``&#10;``, ``&#12;`` and
``&#13;`` stand for an ampersand and for the tab, line feed, form feed and carriage return inside
a text.  Spark splits files of any size at the form feeds, so a folder may hold any number of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.functions.coerce import parse_iso_date, parse_whole_year
from forecast_panel.sources.tables import exists

#: Character that ends a printed table.
PAGE_END = "\f"
# References that stand for characters the layout needs, in the order in which they are written.
REFERENCES = {"&": "&amp;", "\t": "&#9;", "\n": "&#10;", "\f": "&#12;", "\r": "&#13;"}

_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|Infinity))"
_VALUE = rf"^{_NUMBER}(?: \(.*\))?\z"
_RANGE = rf"^(?:[^ ]+ \()?{_NUMBER} to {_NUMBER}\)?\z"


def escape_text(c: Column) -> Column:
    """Text as it stands in a printed table."""
    for character, reference in REFERENCES.items():
        c = F.replace(c, F.lit(character), F.lit(reference))
    return c


def _unescape_text(c: Column) -> Column:
    for character, reference in reversed(REFERENCES.items()):
        c = F.replace(c, F.lit(reference), F.lit(character))
    return c


def _number(cell: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(cell, pattern, group), F.lit("")).try_cast("double")


def line_heads(catalog: DataFrame) -> DataFrame:
    """(indicator, pos, label, unit) of the catalogue entries whose label and unit no other indicator has."""
    heads = catalog.select("indicator", "pos", *(F.coalesce(c, F.lit("")).alias(c) for c in ("label", "unit")))
    alone = heads.groupBy("label", "unit").agg(F.min_by("indicator", "pos").alias("indicator"), F.min("pos").alias("pos"), F.count_distinct("indicator").alias("n"))
    return alone.where("n = 1").select("indicator", "pos", "label", "unit")


def read_published_tables(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """One panel row for each filled cell of the printed tables in a text file or a folder of them.

    Label and unit of a line name the catalogue's indicator; lines that name none or several give no rows.
    A range without a value gives its midpoint as value.  Years before that of publication hold
    actuals, all others forecasts.  Cells that are no numbers give no rows, and neither does
    a table without a valid date.  A missing path gives no rows.
    """
    pages = spark.read.text(path, lineSep=PAGE_END) if exists(spark, path) else spark.createDataFrame([], "value string")
    lines = F.transform(F.split(F.ltrim("value", F.lit("\r\n")), "\r?\n"), lambda line: F.split(line, "\t"))
    tables = pages.select(lines.alias("lines")).select(
        _unescape_text(F.get("lines", F.lit(0))[0]).alias("institution"),
        parse_iso_date(F.get(F.get("lines", F.lit(0)), F.lit(1))).alias("vintage"),
        F.get("lines", F.lit(1)).alias("years"),
        F.explode(F.slice("lines", 3, F.greatest(F.size("lines"), F.lit(1)))).alias("line"),
    )
    cells = tables.where("vintage is not null and institution <> ''").select(
        "institution",
        "vintage",
        _unescape_text(F.get("line", F.lit(0))).alias("label"),
        _unescape_text(F.get("line", F.lit(1))).alias("unit"),
        F.inline(F.slice(F.arrays_zip(F.col("years").alias("year"), F.col("line").alias("cell")), 3, F.greatest(F.size("years"), F.lit(1)))),
    )
    printed = cells.select(
        "institution",
        "vintage",
        parse_whole_year(F.col("year")).alias("target_year"),
        "label",
        "unit",
        _number(F.col("cell"), _VALUE, 1).alias("value"),
        _number(F.col("cell"), _RANGE, 1).alias("low"),
        _number(F.col("cell"), _RANGE, 2).alias("high"),
    ).where("target_year is not null and coalesce(value, low) is not null")
    return printed.join(F.broadcast(line_heads(catalog)), ["label", "unit"]).select(
        "institution",
        "vintage",
        "target_year",
        "indicator",
        F.when(F.col("target_year") < F.year("vintage"), "actual").otherwise("forecast").alias("kind"),
        F.coalesce("value", (F.col("low") + F.col("high")) / 2).alias("value"),
        "low",
        "high",
    )

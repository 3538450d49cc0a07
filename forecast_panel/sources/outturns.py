"""Realised quarterly outturn series and the yearly expenditure-share table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.functions import coerce
from forecast_panel.schema import OUTTURN_SCHEMA, SHARE_MEASURES
from forecast_panel.sources.csv_files import read_csv_text


def outturn_load(quarters: DataFrame) -> DataFrame:
    """Quarterly outturns with the period typed as a date.

    Rows whose period is not a real date written yyyy-MM-dd (such as
    ``2008-Q4``) are dropped; repeated rows and NULL values stay.
    """
    period = coerce.parse_iso_date(F.col("period").cast("string"))
    return (
        quarters.select(
            F.col("indicator").cast("string").alias("indicator"),
            period.alias("period"),
            F.col("value").cast("double").alias("value"),
        )
        .filter(F.col("period").isNotNull())
    )


def shares_unpivot(shares: DataFrame) -> DataFrame:
    """Long form of the share table: one row per year and non-NULL share measure."""
    stacked = shares.select(
        F.col("year").cast("int").alias("year"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("share"))
                    for m in SHARE_MEASURES
                ]
            )
        ),
    )
    return stacked.filter(F.col("share").isNotNull())


def read_outturns_csv(spark: SparkSession, path: str, indicator: str = "gdp_growth") -> DataFrame:
    """Quarterly outturns from CSV; a file without an indicator column holds ``indicator`` throughout."""
    rows = read_csv_text(spark, path, OUTTURN_SCHEMA.names, {"indicator": indicator})
    return rows.withColumn("value", coerce.parse_printed_number(F.col("value")))


def read_shares_csv(spark: SparkSession, path: str) -> DataFrame:
    """The yearly share table from CSV; measures that the header lacks are NULL."""
    rows = read_csv_text(spark, path, ["year", *SHARE_MEASURES])
    return rows.select(coerce.parse_whole_year(F.col("year")).alias("year"), *(coerce.parse_printed_number(F.col(m)).alias(m) for m in SHARE_MEASURES))


def side_tables(outturns: DataFrame, shares: DataFrame) -> DataFrame:
    """Both side tables as one list of named yearly or quarterly values, the way they are reviewed after a copy."""
    quarters = outturn_load(outturns).select(F.lit("outturns").alias("source"), F.col("indicator").alias("name"), "period", "value")
    years = shares_unpivot(shares).select(F.lit("shares"), "measure", F.make_date("year", F.lit(1), F.lit(1)), "share")
    return quarters.union(years)

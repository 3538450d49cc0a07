"""Batch-by-batch append of landed rows to the typed panel table, resumable after a stop.

The job keeps account of how many landed rows of each arrival day it has taken.
Days that hold more by now are pending, and neighbouring ones are taken together:
batch ``k`` holds those from ``k * interval`` to ``(k + 1) * interval`` days after
1970-01-01.  Dates are taken in the session time zone, which should stay fixed
between runs (UTC is the usual choice).  For each batch, in order:

1. the rows of its pending days are coerced and filtered as in ``panel.panel_load``.
   What the table already holds of these days is subtracted, row by row, so only new
   rows are written, to a new folder ``<table>/batch=k/attempt=<id>``; dropped
   rows, with reasons, go to ``<quarantine>/batch=k/attempt=<id>``;
2. only then is a marker with that attempt and its days appended to ``<progress>``,
   committing the batch.

Readers see committed attempts only, so a batch is visible all at once or not
at all, and nothing already written is deleted, overwritten or written again.  Rows
without an arrival time are a day of their own.  Two landings of the same file are two
sets of rows and both are kept.  The filter on ``received_at`` reaches the Parquet scans,
so a run reads only the row groups around its pending days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecast_panel.schema import LANDING_COLUMNS, PANEL_COLUMNS, PANEL_SCHEMA, RAW_PANEL_SCHEMA, REJECTED_SCHEMA
from forecast_panel.sources.panel import conform_raw, panel_load, rejected_rows

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("landed", T.MapType(T.IntegerType(), T.LongType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
#: The panel as the merge stores it: with the landing of each row, which tells what is new.
STORED_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, *(RAW_PANEL_SCHEMA[c] for c in LANDING_COLUMNS)])

#: The arrival day of rows without an arrival time; it comes first.
UNDATED = -(10**6)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _arrival_day() -> Column:
    """Days from 1970-01-01 to a row's arrival."""
    return F.coalesce(F.datediff(F.to_date("received_at"), F.lit("1970-01-01").cast("date")), F.lit(UNDATED))


def _arrived_on(rows: DataFrame, days: list[int]) -> DataFrame:
    """The rows of some arrival days; the scan skips what lies outside their range."""
    start, end = (F.date_add(F.lit("1970-01-01").cast("date"), day).cast("timestamp") for day in (days[0], days[-1] + 1))
    in_range = F.col("received_at").isNull() if days[0] == UNDATED else (F.col("received_at") >= start) & (F.col("received_at") < end)
    return rows.filter(in_range & _arrival_day().isin(days))


def committed_batches(spark: SparkSession, progress_path: str) -> DataFrame:
    """The committed attempts, each with the landed rows of its days by then."""
    if not _exists(spark, progress_path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)


def _pending_days(landed: DataFrame, progress_path: str) -> dict[int, tuple[int, bool]]:
    """Arrival days with rows not taken yet: their landed rows, and whether some were taken.

    The result has at most one entry per calendar day, however many rows land.
    """
    taken = committed_batches(landed.sparkSession, progress_path).select(F.explode("landed").alias("day", "landed"))
    taken = taken.groupBy("day").agg(F.max("landed").alias("taken"))
    now = landed.groupBy(_arrival_day().alias("day")).agg(F.count("*").alias("now"))
    grown = now.join(taken, on="day", how="left").filter("taken is null or taken < now")
    return {r["day"]: (r["now"], r["taken"] is not None) for r in grown.orderBy("day").collect()}


def append_batches(
    landed: DataFrame,
    table_path: str,
    quarantine_path: str,
    progress_path: str,
    interval_days: int = 1826,
    max_batches: int | None = None,
) -> list[int]:
    """Append what is new in ``landed`` in arrival order; return the batches committed now.

    ``max_batches`` stops after that many batches (a scheduled run may process
    a bounded amount of work); calling again resumes where it stopped.
    """
    spark = landed.sparkSession
    landed = conform_raw(landed)
    pending = _pending_days(landed, progress_path)
    batches: dict[int, list[int]] = {}
    for day in pending:
        batches.setdefault(UNDATED if day == UNDATED else day // interval_days, []).append(day)
    committed = list(batches)[:max_batches]
    for b in committed:
        attempt = uuid.uuid4().hex
        days = batches[b]
        resumed = [day for day in days if pending[day][1]]
        rows = _arrived_on(landed, days)
        outputs = (
            (panel_load(rows, keep_landing=True), table_path, STORED_SCHEMA),
            (rejected_rows(rows), quarantine_path, REJECTED_SCHEMA),
        )
        for new, path, schema in outputs:
            if resumed:
                new = new.exceptAll(_arrived_on(_committed_rows(spark, path, progress_path, schema), resumed))
            new.write.mode("errorifexists").parquet(f"{path}/batch={b}/attempt={attempt}")
        kept = spark.read.schema(STORED_SCHEMA).parquet(f"{table_path}/batch={b}/attempt={attempt}").count()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = spark.createDataFrame([(b, attempt, kept, {day: pending[day][0] for day in days}, now)], PROGRESS_SCHEMA)
        marker.write.mode("append").parquet(progress_path)
    return committed


def _committed_rows(spark: SparkSession, path: str, progress_path: str, schema: T.StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    keys = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
    rows = spark.read.schema(T.StructType([*schema.fields, *keys])).parquet(path)
    done = committed_batches(spark, progress_path).select("batch", "attempt")
    return rows.join(F.broadcast(done), on=["batch", "attempt"], how="left_semi").select(*schema.names)


def read_merged_panel(spark: SparkSession, table_path: str, progress_path: str) -> DataFrame:
    """The typed panel rows of all committed batches."""
    return _committed_rows(spark, table_path, progress_path, STORED_SCHEMA).select(*PANEL_COLUMNS)


def read_rejected(spark: SparkSession, quarantine_path: str, progress_path: str) -> DataFrame:
    """The dropped rows, with reasons, of all committed batches."""
    return _committed_rows(spark, quarantine_path, progress_path, REJECTED_SCHEMA)

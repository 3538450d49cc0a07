"""A table whose groups of rows are replaced as a whole, without ever overwriting files.

Each replacement is written to a folder of its own.  A marker then names that folder for
every group it replaces, and readers take each group from its newest marked folder.
A job that stops before the marker leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecast_panel.streaming.landing import path_exists

#: Write tasks that share the rows of one indicator.
SPREAD = 8


class VersionedTable:
    """Rows of ``schema`` under ``path``, replaced by groups of equal ``keys``."""

    def __init__(self, path: str, schema: T.StructType, keys: tuple[str, ...]):
        self.rows, self.markers, self.keys = f"{path}/rows", f"{path}/markers", list(keys)
        self.schema = schema
        self.stored = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])

    def replace(self, rows: DataFrame, groups: DataFrame, batch: int, spread_by: str) -> None:
        """Replace the groups listed in ``groups`` by ``rows``."""
        attempt = uuid.uuid4().hex
        part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD))
        rows.repartition("indicator", part).write.partitionBy("indicator").parquet(f"{self.rows}/attempt={attempt}")
        now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
        marked = groups.select(*self.keys).distinct().select("*", F.lit(attempt).alias("attempt"), F.lit(batch).cast("long").alias("batch"), now.alias("written_at"))
        marked.coalesce(1).write.mode("append").parquet(self.markers)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows; none before the first replacement."""
        if not path_exists(spark, self.markers):
            return spark.createDataFrame([], self.schema)
        newest = F.max_by("attempt", F.struct("batch", "written_at")).alias("attempt")
        current = spark.read.parquet(self.markers).groupBy(*self.keys).agg(newest)
        rows = spark.read.schema(self.stored).option("basePath", self.rows).parquet(self.rows)
        return rows.join(current, on=[*self.keys, "attempt"], how="left_semi").select(*self.schema.names)

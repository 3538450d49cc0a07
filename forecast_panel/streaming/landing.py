"""The landing stream and the file-system helpers the streaming jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecast_panel.schema import RAW_PANEL_SCHEMA


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw panel rows of the Parquet files landing in ``landing_dir``.

    Files are picked up in modification-time order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = (
        spark.readStream.schema(RAW_PANEL_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, as tables written by several tasks are."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def run_until_drained(queries) -> None:
    """Wait for available-now queries to finish, re-raising the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err

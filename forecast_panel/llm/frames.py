"""Shared steps of the corpus jobs: stored intermediates, size-checked broadcasts, components."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.functions.checkpoints import require_checkpoint_dir

#: Rows of at most 64 bytes up to which a side of a join is broadcast.
BROADCAST_ROWS = 500_000


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the cluster's checkpoint folder and read it back.

    This cuts the lineage: lost executors cost no more than the step that runs.
    The tables may be removed with the checkpoint folder once results are written.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few; else leave it to shuffle.

    Where rows hold lists, ``weight`` says for how many narrow rows each counts.
    """
    total = stored.count() if weight is None else stored.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(stored) if total <= rows else stored


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks.  What one step has freed would else stay with
    them, beside what the next steps and the executor itself need.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:  # other C libraries than glibc have none
        trim(0)


def releasing(function: Callable) -> Callable:
    """``function``, with the memory that it has freed given back after each call."""

    @wraps(function)
    def run(*args, **settings):
        try:
            return function(*args, **settings)
        finally:
            release_memory()

    return run


def on_group(function: Callable[..., pa.Table], **settings) -> Callable[[pa.Table], pa.Table]:
    """``function`` with its settings, in the form that applyInArrow takes."""

    def run(table: pa.Table) -> pa.Table:
        return releasing(function)(table, **settings)

    return run


def on_batches(function: Callable[..., Iterator[pa.RecordBatch]], **settings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` with its settings, in the form that mapInArrow takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches, **settings)
        release_memory()

    return run


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        both.join(least, "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id with a link to another one; component is the smallest id reachable.

    ``edges`` has two columns of ids.  Alternating star contractions move every
    vertex to its smallest neighbour until only stars are left, after a number of
    steps that grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    edges, before = store(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
                edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            )
        before = state
        edges = store(_small_star(_large_star(edges)))

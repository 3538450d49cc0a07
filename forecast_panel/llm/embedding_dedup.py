"""Near-duplicate vectors by sorted projection passes.

Each pass orders all vectors by the concatenated signs of its own random projections and
compares every vector with a bounded window of its neighbours in that order.
Verified pairs are united over all passes.  The number of passes follows from the
number of vectors, so the chance to miss a pair stays the same at every size if vectors
are evenly spread.  The first passes also measure how crowded the order is around each vector;
where very many are alike but not linked, vectors go through as many more passes as that takes.
Links are then counted exactly, between all members of a component, in blocks.
Equal vectors are one class throughout and only counted at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import connected_components, on_group, shuffle_partitions, store

#: Neighbours on either side that each vector is compared with in a pass, at least.
WINDOW = 512
#: Chance that all passes miss a pair that just reaches the similarity.
MISSED = 1e-3
#: Windows that a task's part of a pass holds at least, since neighbours on either side of a border do not meet.
PART = 16
#: Passes that measure how crowded the order is.
MEASURED = 4
#: A vector is crowded if the planned passes miss its pairs with this many times the intended chance.
TOLERANCE = 10
#: Largest error of a cosine in single precision; closer calls are computed in double precision.
SINGLE = 1e-5
#: Members of a component that are compared in one task with as many others.
BLOCK = 1024


def _same_sign(similarity: float) -> float:
    """Chance that a random projection gives both vectors of a pair at the similarity the same sign."""
    return 1 - math.acos(similarity) / math.pi


def passes_for(vectors: int, similarity: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the similarity has been neighbours with chance 1 - MISSED."""
    meet = _same_sign(similarity) ** max(0.0, math.log2(max(1, vectors) / window) + 1) * (1 - 1 / PART)
    return 1 if meet >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-meet))


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's place in the orders of the passes from its ``first`` up to its ``last``."""
    places = 1 << np.arange(62, -1, -1, dtype=np.int64)
    for batch in batches:
        lengths = batch.column("dims").to_numpy()
        for dims in np.unique(lengths):
            part = batch.filter(pa.array(lengths == dims))
            first, last = part.column("first").to_numpy(), part.column("last").to_numpy()
            part = part.select(["vector_key", "vector", "dims"])
            units = _units(part.column("vector"))
            for p in range(first.min(), last.max()):
                taken = (first <= p) & (p < last)
                planes = np.random.default_rng([p, int(dims)]).standard_normal((dims, 63))
                order = (units[taken] @ planes > 0) @ places
                rows = part.filter(pa.array(taken))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), p, np.int32)), pa.array(order), *rows.columns], ["pass", "place", *rows.schema.names])


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _close_pairs(units: np.ndarray, similarity: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at the similarity among those at most ``window`` apart, and some further apart."""
    single = units.astype(np.float32)
    a, b = [], []
    for start in range(0, len(units), window):
        cosines = single[start : start + window] @ single[start : start + 2 * window].T
        x, y = np.nonzero(cosines >= similarity - SINGLE)
        x, y = x[y > x], y[y > x]
        close = cosines[x, y] >= similarity + SINGLE
        unsure = np.flatnonzero(~close)
        close[unsure] = np.einsum("ij,ij->i", units[start + x[unsure]], units[start + y[unsure]]) >= similarity
        a.append(start + x[close])
        b.append(start + y[close])
    return np.concatenate(a), np.concatenate(b)


def _meeting_chance(places: np.ndarray, similarity: float, window: int) -> np.ndarray:
    """For each place, the chance that a vector at the similarity is within the window.

    It is so at least if it shares all signs that set the place apart from those beyond the window.
    """
    depth = np.zeros(len(places), np.int64)
    if len(places) > window:
        shared = 63 - np.frexp((places[window:] ^ places[:-window]).astype(np.float64))[1] + 1
        depth[window:] = shared
        depth[:-window] = np.maximum(depth[:-window], shared)
    return _same_sign(similarity) ** depth


def _neighbour_links(batches: Iterator[pa.RecordBatch], similarity: float, window: int) -> Iterator[pa.RecordBatch]:
    """Stars of linked vectors among neighbours in the order of one pass, and chances to meet in the first passes."""
    last: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        seen = len(last) if last is not None else 0
        table = pa.concat_tables([last, table]).combine_chunks() if last is not None else table
        last = table.slice(max(0, len(table) - window))
        run = np.stack([table.column("pass").to_numpy().astype(np.int64), table.column("dims").to_numpy().astype(np.int64)])
        cuts = np.r_[0, np.flatnonzero((run[:, 1:] != run[:, :-1]).any(axis=0)) + 1, len(table)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(start, end - start)
            if len(part) < 2:
                continue
            keys, units = part.column("vector_key").to_numpy(), _units(part.column("vector").combine_chunks())
            a, b = _close_pairs(units, similarity, window)
            root = _local_roots(a, b, len(part))
            moved = np.flatnonzero(root != np.arange(len(part)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(keys[root[moved]]), pa.nulls(len(moved), pa.float64())], _FOUND_NAMES)
            if run[0, start] < MEASURED:
                chance = _meeting_chance(part.column("place").to_numpy(), similarity, window)
                # Whatever is close to a vector amid its own links is close to many of them, and one link is enough.
                chance[np.bincount(np.r_[a, b], minlength=len(part)) >= window // 2] = 1
                new = slice(max(0, seen - start), None)
                yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.nulls(len(keys[new]), pa.int64()), pa.array(chance[new])], _FOUND_NAMES)


_FOUND_NAMES = ["a", "b", "chance"]


def _compare_neighbours(vectors: DataFrame, rows: int, similarity: float) -> DataFrame:
    """(a, b, chance): links found in the passes that each of the vectors goes through, and measured chances."""
    parts = min(shuffle_partitions(vectors.sparkSession), max(1, rows // (PART * WINDOW)))
    vector = vectors.schema["vector"].dataType.simpleString()
    order = ["pass", "dims", "place", "vector_key"]
    return store(
        vectors.select("vector_key", "vector", "dims", "first", "last")
        .mapInArrow(_order_keys, f"pass int, place long, vector_key long, vector {vector}, dims int")
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(partial(_neighbour_links, similarity=similarity, window=WINDOW), "a long, b long, chance double")
    )


def _count_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links of each vector to copies of others, within one block or between two."""
    names = ("component", "low", "high")
    group = np.stack([table.column(c).to_numpy() for c in names])
    order = np.lexsort(group)
    table, group = table.take(pa.array(order)).combine_chunks(), group[:, order]
    keys, copies, block = (table.column(c).to_numpy() for c in ("vector_key", "copies", "block"))
    links = np.zeros(len(table), np.int64)
    cuts = np.r_[0, np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1, len(order)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        units = _units(table.column("vector").slice(start, end - start).combine_chunks())
        near = units @ units.T >= similarity
        np.fill_diagonal(near, False)
        if group[1, start] != group[2, start]:
            near &= block[start:end, None] != block[None, start:end]
        links[start:end] = near @ copies[start:end]
    return pa.table({"vector_key": keys, "links": links})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Rows are linked when the cosine of their vectors is at least ``similarity``.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the row that has it.  Vectors that are null, empty or zero or hold null or
    non-finite components are linked with nothing, and so are vectors of different lengths.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.xxhash64(vector_col)).alias("vector_key"), F.col(vector_col).alias("vector"))
    classes = store(
        rows.where("vector_key is not null")
        .groupBy("vector_key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dims", F.size("vector"))
    )
    number = classes.count()
    passes = passes_for(number, similarity)
    found = _compare_neighbours(classes.withColumns({"first": F.lit(0), "last": F.lit(passes)}), number * passes, similarity)
    # Vectors in crowded places go on until their pairs are missed no more often than others.
    crowded = store(
        found.where("chance is not null")
        .groupBy(F.col("a").alias("vector_key"))
        .agg(F.log1p(-F.least(F.avg("chance"), F.lit(1 - MISSED))).alias("miss"))
        .where(F.col("miss") * passes > math.log(TOLERANCE * MISSED))
        .select("vector_key", F.lit(passes).alias("first"), F.ceil(math.log(MISSED) / F.col("miss")).cast("int").alias("last"))
    )
    links = found.where("b is not null").select("a", "b")
    more = crowded.agg(F.sum(F.col("last") - F.col("first"))).first()[0]
    if more:
        links = links.union(_compare_neighbours(classes.join(crowded, "vector_key"), more, similarity).where("b is not null").select("a", "b"))
    components = store(connected_components(links))
    members = classes.join(components, F.col("vector_key") == F.col("id"))
    blocks = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    counted = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("vector_key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(4 * shuffle_partitions(vectors.sparkSession))))
        .select("task", "component", "low", "high", "block", "vector_key", "copies", "vector")
        .groupBy("task")
        .applyInArrow(on_group(_count_links, similarity=similarity), "vector_key long, links long")
        .groupBy("vector_key")
        .agg(F.sum("links").alias("links"))
    )
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(first, "component").select("vector_key", "component_id").join(counted, "vector_key")
    known = classes.select("vector_key", "first_id", "copies").join(named, "vector_key", "left")
    return (
        rows.select("id", "vector_key")
        .join(known, "vector_key", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "first_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
    )

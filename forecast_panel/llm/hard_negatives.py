"""Hard negatives: for each anchor, rows of other labels that score nearly as high as its best relatives.

Vectors become integers, so scores (inner products) are exact and the same on every machine.
Candidates lie in blocks of a Parquet table, ordered by label and then along a Hilbert curve through their
principal axes.  Each block carries the smallest and largest value of every dimension.  By interval arithmetic these
give the lowest and highest score that an anchor can have with any row of the block.
Only blocks that can hold a score an anchor asks for are read for it; within them, all rows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.llm.frames import store
from forecast_panel.llm.hilbert import hilbert_keys

#: Rows of a block; rows of a page (blocks that one task reads together); anchors compared at once.
BLOCK_ROWS, PAGE_ROWS, PACK_ROWS = 512, 8192, 8192
#: Pages whose blocks are chosen from together.
CHOICE_PAGES = 1024
#: Anchors whose scores with a block are in memory at one time.
SLICE_ROWS = 1024
#: Vectors sampled to find the principal axes, axes of the curve, and bits of each.
AXES_SAMPLE, AXES, AXIS_BITS = 2000, 8, 4

_BOTTOM, _TOP = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_BLOCKS = "page bigint, block bigint, first_label bigint, last_label bigint, low binary, high binary, ids binary, labels binary, anchors binary, vectors binary"
_ANCHORS = "anchor bigint, label bigint, block bigint, vector binary, floors array<bigint>, ceilings array<bigint>"
_FOUND = "anchor bigint, which int, score bigint, other bigint"


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dims)


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all integer rows of ``left`` and ``right``; those beyond 64 bits become the nearest such number."""
    a, b = left.astype(np.float64), right.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return np.clip(left.astype(object) @ right.astype(object).T, _BOTTOM, _TOP).astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with any vector between low[i] and high[i]."""
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    low, high = low.astype(np.float64), high.astype(np.float64)
    rounding = 1e-12 * ((up - down) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - rounding, up @ high.T + down @ low.T + rounding


def _curve(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes of a sample, and the borders that cut each into equally full cells."""
    centred = sample - sample.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:AXES].T
    return axes, np.quantile(sample @ axes, np.arange(1, 1 << AXIS_BITS) / (1 << AXIS_BITS), axis=0)


def _padded(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of integers as rows of equal length; missing components are 0."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(column), dims), np.int64)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    rows[np.repeat(np.arange(len(column)), size), place] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _write_blocks(batches: Iterator[pa.RecordBatch], dims: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive sorted rows; a page never spans two batches."""
    for page, batch in enumerate(batches):
        vectors = _padded(batch["vector"], dims).astype(kind)
        ids, labels, anchors = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "is_anchor"))
        number = (batch["part"][0].as_py() << 20 | page) if len(batch) else 0
        rows = []
        for first in range(0, len(batch), BLOCK_ROWS):
            part = slice(first, first + BLOCK_ROWS)
            low, high = vectors[part].min(axis=0, initial=np.iinfo(kind).max), vectors[part].max(axis=0, initial=np.iinfo(kind).min)
            held = (c[part].tobytes() for c in (ids, labels, anchors, vectors))
            rows.append((number, number << 20 | first, int(labels[part][0]), int(labels[part][-1]), low.tobytes(), high.tobytes(), *held))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in _BLOCKS.split(", ")])


def _read_anchors(batches: Iterator[pa.RecordBatch], dims: int, kind: str, positives: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each block, asking for scores no worse than the best of their label that the block itself holds."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, labels, flags = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("labels", np.int64), ("anchors", bool)))
            vectors, at = np.frombuffer(row["vectors"], kind).reshape(-1, dims), np.flatnonzero(flags)
            if not len(at):
                continue
            own = np.where((labels == labels[at, None]) & (ids != ids[at, None]), scores(vectors[at], vectors), _BOTTOM)
            floor = np.sort(own, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(at), _BOTTOM)
            columns = [ids[at], labels[at], np.full(len(at), row["block"]), [v.tobytes() for v in vectors[at]], [[x] for x in floor.tolist()], [[_TOP]] * len(at)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "label", "block", "vector", "floors", "ceilings"])


def _asked(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor's windows; missing windows hold no score."""
    number = pc.list_value_length(anchors["floors"]).to_numpy().astype(np.int64)
    low = np.full((len(number), number.max(initial=1)), _TOP)
    high = np.full_like(low, _BOTTOM)
    at = np.repeat(np.arange(len(number)), number), np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    low[at], high[at] = (pc.list_flatten(anchors[c]).to_numpy() for c in ("floors", "ceilings"))
    return low, high


def _needed(vectors: np.ndarray, labels: np.ndarray, windows: tuple[np.ndarray, np.ndarray], zones: dict[str, np.ndarray], same: bool) -> np.ndarray:
    """needed[i, j]: whether block j can hold a row that anchor i asks for."""
    least, greatest = score_bounds(vectors, zones["low"], zones["high"])
    fits = np.zeros(least.shape, bool)
    for low, high in zip(windows[0].T, windows[1].T):
        fits |= (low <= high)[:, None] & (greatest >= low[:, None]) & (least <= high[:, None])
    first, last = zones["first_label"], zones["last_label"]
    known = (first <= labels[:, None]) & (labels[:, None] <= last)
    return fits & (known if same else ~known | (first != last))


def _zones(blocks: pa.Table, dims: int, kind: str) -> dict[str, np.ndarray]:
    return {c: _matrix(blocks[c], dims, kind) for c in ("low", "high")} | {c: blocks[c].to_numpy() for c in ("first_label", "last_label")}


def _choose(anchors: pa.Table, zones: pa.Table, dims: int, kind: str, same: bool) -> pa.Table:
    """The blocks that any anchor of the pack must read."""
    if not len(anchors) or not len(zones):
        return pa.table({"pack": pa.array([], pa.int32()), "block": pa.array([], pa.int64())})
    asked, vectors, labels = _asked(anchors), _matrix(anchors["vector"], dims, kind), anchors["label"].to_numpy()
    bounds, used = _zones(zones, dims, kind), np.zeros(len(zones), bool)
    for first in range(0, len(anchors), SLICE_ROWS):
        part = slice(first, first + SLICE_ROWS)
        used |= _needed(vectors[part], labels[part], (asked[0][part], asked[1][part]), bounds, same).any(axis=0)
    return pa.table({"pack": pa.array([anchors["pack"][0].as_py()] * int(used.sum()), pa.int32()), "block": zones["block"].to_numpy()[used]})


def _first(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """The ``top`` best (anchor, which, score, other) of every anchor and window: higher scores first, then smaller ids."""
    anchor, which, score, other = found
    order = np.lexsort((other, ~score, which, anchor))
    anchor, which = anchor[order], which[order]
    start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (which[1:] != which[:-1])][: len(order)])
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
    return [c[order[rank < top]] for c in found]


def _compare(anchors: pa.Table, blocks: pa.Table, dims: int, kind: str, same: bool, top: int) -> pa.Table:
    """The best rows of these blocks for every window of every anchor."""
    results = [[np.zeros(0, np.int64)] * 4]
    if len(anchors) and len(blocks):
        (low, high), names = _asked(anchors), anchors["anchor"].to_numpy()
        vectors, labels = _matrix(anchors["vector"], dims, kind), anchors["label"].to_numpy()
        bounds = _zones(blocks, dims, kind)
        for first in range(0, len(anchors), SLICE_ROWS):
            part = np.arange(first, min(first + SLICE_ROWS, len(anchors)))
            best = [np.zeros(0, np.int64)] * 4
            for j in range(len(blocks)):
                zone = {c: v[j : j + 1] for c, v in bounds.items()}
                used = part[_needed(vectors[part], labels[part], (low[part], high[part]), zone, same)[:, 0]]
                if not len(used):
                    continue
                ids, kinds = (np.frombuffer(blocks[c][j].as_py(), np.int64) for c in ("ids", "labels"))
                found = scores(vectors[used], np.frombuffer(blocks["vectors"][j].as_py(), kind).reshape(-1, dims))
                allowed = ((kinds == labels[used, None]) == same) & (ids != names[used, None])
                allowed &= (found >= low[used].min(axis=1)[:, None]) & (found <= high[used].max(axis=1)[:, None])
                i, k = np.nonzero(allowed)
                score, i, other = found[i, k], used[i], ids[k]
                fits = (score[:, None] >= low[i]) & (score[:, None] <= high[i])
                pair, which = np.nonzero(fits)
                best = _first([np.r_[a, b] for a, b in zip(best, (i[pair], which, score[pair], other[pair]))], top)
                last = np.arange(top - 1, len(best[0]))
                last = last[(best[0][last] == best[0][last - top + 1]) & (best[1][last] == best[1][last - top + 1])]
                low[best[0][last], best[1][last]] = best[2][last]  # later blocks must do as well
            results.append([names[best[0]], *best[1:]])
    anchor, which, score, other = (np.concatenate(c) for c in zip(*results))
    return pa.table({"anchor": anchor, "which": which.astype(np.int32), "score": score, "other": other})


def _on_groups(function: Callable[..., pa.Table], **settings) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return function(left, right, **settings)

    return run


def _search(anchors: DataFrame, blocks: DataFrame, same: bool, top: int, dims: int, kind: str) -> DataFrame:
    """The ``top`` best rows, of the anchor's label or of any other, in each score window of each anchor.

    Anchors go in packs and blocks in pages, both of bounded size; a task compares one pack with one page.
    """
    packs = -(-anchors.count() // PACK_ROWS)
    borders = anchors.approxQuantile("block", [i / packs for i in range(1, packs)], 0.1 / packs) if packs > 1 else []
    pack = F.size(F.filter(F.lit(borders).cast("array<double>"), lambda b: b <= F.col("block"))) if borders else F.lit(0)
    anchors = anchors.withColumn("pack", pack.cast("int")).drop("block")
    groups = -(-blocks.select("page").distinct().count() // CHOICE_PAGES)
    zones = blocks.select("block", "first_label", "last_label", "low", "high", F.pmod(F.xxhash64("page"), F.lit(groups)).cast("int").alias("part"))
    everywhere = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(groups - 1, 0)))))
    offered = zones.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(max(packs - 1, 0)))))
    settings = {"dims": dims, "kind": kind, "same": same}
    chosen = store(
        everywhere.groupBy("pack", "part").cogroup(offered.groupBy("pack", "part")).applyInArrow(_on_groups(_choose, **settings), "pack int, block bigint")
    )
    read = blocks.drop("anchors").join(chosen, "block")
    asking = anchors.join(chosen.select("pack", F.shiftright("block", 20).alias("page")).distinct(), "pack")
    found = asking.groupBy("pack", "page").cogroup(read.groupBy("pack", "page")).applyInArrow(_on_groups(_compare, top=top, **settings), _FOUND)
    order = Window.partitionBy("anchor", "which").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(rows: DataFrame, count: int, dims: int, kind: str) -> DataFrame:
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(AXES_SAMPLE).toArrow()["vector"].combine_chunks()
    axes, borders = _curve(_padded(sample, dims).astype(np.float64))

    def place(vector: pa.Array) -> pa.Array:
        along = _padded(vector, dims) @ axes
        cells = np.stack([np.searchsorted(edges, x) for edges, x in zip(borders.T, along.T)], axis=1)
        return pa.array(hilbert_keys(cells, AXIS_BITS).astype(np.int64))

    order = ["label", "place", "id"]
    ordered = rows.withColumn("place", F.arrow_udf(place, "bigint")("vector")).repartitionByRange(-(-count // PAGE_ROWS), *order)
    ordered = ordered.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long"))
    return store(ordered.mapInArrow(partial(_write_blocks, dims=dims, kind=kind), _BLOCKS))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """The best rows of other labels that score within a window below each of an anchor's best relatives.

    A component x counts as floor(scale * x), and a score is the inner product of two such vectors.
    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For
    each, the ``negatives`` highest-scoring rows of other labels are returned whose scores are between
    ``window`` percent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label, vector or component, or with a component that is not finite, take no part.
    Missing components of shorter vectors count as 0.  Of rows that share an id, the first by label and vector counts.
    Anchors without relatives, and positives without such negatives, have no rows in the result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(
            F.xxhash64(label_col).alias("label"),
            F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    rows = store(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    sizes = rows.agg(F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    count, dims, least, greatest = (x or 0 for x in sizes)
    kind = next(t for t in ("int16", "int32", "int64") if np.iinfo(t).min <= least and greatest <= np.iinfo(t).max)
    setting = {"dims": max(dims, 1), "kind": kind}
    blocks = _blocks(rows, count, **setting) if count else store(rows.sparkSession.createDataFrame([], _BLOCKS))
    anchors = store(blocks.mapInArrow(partial(_read_anchors, positives=positives, **setting), _ANCHORS))

    related = store(_search(anchors, blocks, True, positives, **setting))
    exact = F.col("score").cast("decimal(20,0)")
    asked = F.struct("rank", F.ceil(exact * window[0] / 100).cast("long").alias("floor"), F.floor(exact * window[1] / 100).cast("long").alias("ceiling"))
    windows = related.groupBy("anchor").agg(F.sort_array(F.collect_list(asked)).alias("asked"))
    asking = anchors.drop("floors", "ceilings").join(windows, "anchor")
    asking = store(asking.select("anchor", "label", "block", "vector", F.col("asked.floor").alias("floors"), F.col("asked.ceiling").alias("ceilings")))
    hard = _search(asking, blocks, False, negatives, **setting)
    pairs = related.select("anchor", (F.col("rank") - 1).alias("which"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "which"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

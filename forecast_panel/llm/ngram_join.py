"""Documents whose sets of word n-grams are nearly equal, found by vertical partitioning.

The n-grams of all documents stand in one global order, cut into fragments.  Each
fragment counts what its own n-grams contribute and the parts are summed, first
per document, then per pair:

1. Documents with equal sets form a class; one key stands for all of them.
2. Of each class, a fixed part of its n-grams, those with the smallest hashes, is looked up:
   linked classes have many of these in common (see ``_deal_texts``).  A fragment answers the
   task that sent them with one short number for each n-gram that some other class has too.
   A class with too few such n-grams is done.
3. In the rest, n-grams are ordered from rare to frequent.  Two linked classes must
   share one of the first few n-grams of either.  Each class is paired with the most
   typical class of each such n-gram; the overlaps of these pairs are counted
   by fragment and summed.
4. Only n-grams whose classes are still in different components are looked at
   again.  There all remaining pairs are bounded by comparing parity sketches, which never
   underrate an overlap, and those that may be links are counted as before.

No step drops a link: the filters are upper bounds.  N-grams are known by 48-bit hashes (32 bits within
a fragment, where n-grams taken for equal can only raise a bound), classes by 64-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.llm.frames import broadcast_if_small, connected_components, on_batches, on_group, shuffle_partitions, store
from forecast_panel.llm.text import FINE_SLICE_BYTES, lower_ascii_table, mix, small_batches, span_hashes, window_hashes, word_slices

#: Parts of the global order in which overlaps of pairs are counted.
PAIR_FRAGMENTS = 8
#: Largest side of a block of classes that one task compares.
BLOCK = 2048
#: Sketches have at least this many bits, and about four for each n-gram.
MIN_SKETCH_BITS = 512


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, set bounds, sorted distinct n-gram hashes, set keys) for slices of a text column."""
    table = lower_ascii_table()
    for first, end, words in word_slices(column, size=FINE_SLICE_BYTES):
        rows, bounds = end - first, words.bounds
        hashes = words.hashes(table)
        grams, at = window_hashes(hashes, bounds, size)
        owner = np.searchsorted(bounds, at, "right") - 1
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
        grams = np.concatenate([grams, span_hashes(hashes, bounds[short], bounds[short + 1])])
        owner = np.concatenate([owner, short])
        # One sort orders by row, then n-gram: 16 bits for the row, 48 for the n-gram.
        tagged = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (grams >> np.uint64(16)))
        if len(tagged):
            tagged = tagged[np.r_[True, tagged[1:] != tagged[:-1]]]
        owner = (tagged >> np.uint64(48)).astype(np.int64)
        grams = tagged & np.uint64((1 << 48) - 1)
        ends = np.searchsorted(owner, np.arange(rows + 1))
        sums = np.r_[np.uint64(0), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)]
        keys = mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64))
        yield first, ends, grams, keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, ends, _, keys in ngram_sets(batch.column(1), size):
            n = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(n)), pa.array(n), pa.array(keys)], ["id", "n", "set_key"]
            )


def _record_batch(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], list(schema))


def _deal(keys: np.ndarray, notes: np.ndarray, bounds: np.ndarray, grams: np.ndarray, fragments: int) -> Iterator[tuple]:
    """For each fragment, the classes that have n-grams there, a note on each, and those n-grams packed."""
    owner = np.repeat(np.arange(len(keys)), np.diff(bounds))
    fragment = (grams % np.uint64(fragments)).astype(np.int32)
    order = np.argsort(fragment, kind="stable")
    owner, grams = owner[order], (grams[order] // np.uint64(fragments)).astype(np.uint32)
    cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
    for f in np.flatnonzero(np.diff(cuts)):
        own = owner[cuts[f] : cuts[f + 1]]
        heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        who = own[heads]
        counts = np.diff(np.r_[heads, len(own)]).astype(np.uint32)
        yield f, keys[who].tobytes(), notes[who].tobytes(), counts.tobytes(), grams[cuts[f] : cuts[f + 1]].tobytes()


_DEALT_SETS = {"fragment": pa.int32(), **dict.fromkeys(["set_keys", "sizes", "counts", "grams"], pa.binary())}
_DEALT_TEXTS = {"fragment": pa.int32(), **dict.fromkeys(["set_keys", "members", "counts", "grams"], pa.binary()), "batch": pa.int64()}


def _deal_texts(batches: Iterator[pa.RecordBatch], size: int, percent: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """The n-grams with the smallest hashes of each class, dealt to fragments, and a list of the classes of each batch.

    With t the required similarity, these are c = 1 - 2t/3 of the set.  Linked classes of a and b n-grams have
    o >= t(a + b)/(1 + t) in common, of which at least ca - (a - o) are dealt for the first and cb - (b - o) for the
    second.  Both take them from the same end, so the smaller number is dealt for both: at least ta/3.
    """
    for batch in small_batches(batches, 0):
        parts, seen = [], np.zeros(0, np.int64)
        for _, ends, grams, keys in ngram_sets(batch.column(0), size):
            n = np.diff(ends)
            _, first = np.unique(keys, return_index=True)
            new = np.zeros(len(keys), bool)
            new[first] = True
            new &= (n > 0) & ~np.isin(keys, seen)
            seen = np.union1d(seen, keys[new])
            dealt = np.where(new, (n * (150 - percent) + 149) // 150, 0)
            place = np.arange(len(grams)) - np.repeat(ends[:-1], n)
            parts.append((keys[new], n[new], dealt[new], grams[place < np.repeat(dealt, n)]))
        if parts and len(seen):
            keys, n, dealt, grams = (np.concatenate(x) for x in zip(*parts, strict=True))
            # The same classes in the same order have the same number, so that a repeated task changes nothing.
            number = int(span_hashes(keys.view(np.uint64), np.array([0]), np.array([len(keys)])).view(np.int64)[0])
            members = np.arange(len(keys)).astype(np.uint16)
            rows = [(*row, number) for row in _deal(keys, members, np.r_[0, np.cumsum(dealt)], grams, fragments)]
            listed = (-1 - number % fragments, keys.tobytes(), None, n.astype(np.uint32).tobytes(), None, number)
            yield _record_batch([*rows, listed], _DEALT_TEXTS)


def _deal_sets(batches: Iterator[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [np.frombuffer(b"".join(parts), np.uint64) for parts in batch.column(2).to_pylist()]
        n = np.array([len(g) for g in grams])
        if len(n):
            rows = _deal(batch.column(0).to_numpy(), n.astype(np.uint32), np.r_[0, np.cumsum(n)], np.concatenate(grams), fragments)
            yield _record_batch(list(rows), _DEALT_SETS)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), kind)


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """The same class may come from several tasks; it counts once."""
    once = np.zeros(len(keys), bool)
    once[np.unique(keys, return_index=True)[1]] = True
    return once


def _frequency(grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs among all of them."""
    order = np.argsort(grams)
    ordered = grams[order]
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(grams)])
    lengths = np.diff(np.r_[heads, len(grams)])
    found = np.empty(len(grams), np.int64)
    found[order] = np.repeat(lengths, lengths)
    return found


def _mark_common(table: pa.Table) -> pa.Table:
    """For each batch, the member that has it for every n-gram here that some other class has too; lists of classes pass."""
    if table.column("fragment")[0].as_py() < 0:
        return table.select(["batch", "set_keys", "counts"]).append_column("common", pa.nulls(len(table), pa.binary()))
    # Of equal classes every fragment counts that of the same batch.
    table = table.sort_by("batch")
    keys, members, counts, grams = (_joined(table, c, t) for c, t in zip(["set_keys", "members", "counts", "grams"], [np.int64, np.uint16, np.uint32, np.uint32], strict=True))
    row = np.repeat(np.arange(len(table)), [len(x) // 2 for x in table.column("members").to_pylist()])
    once = _first_of_each(keys)
    common = _frequency(grams[np.repeat(once, counts)]) > 1
    row, members = (np.repeat(c[once], counts[once])[common] for c in (row, members))
    cuts = np.searchsorted(row, np.arange(len(table) + 1))
    found = np.flatnonzero(np.diff(cuts))
    none = pa.nulls(len(found), pa.binary())
    answers = pa.array([members[cuts[i] : cuts[i + 1]].tobytes() for i in found], pa.binary())
    return pa.table({"batch": table.column("batch").to_numpy()[found], "set_keys": none, "counts": none, "common": answers})


def _open_classes(table: pa.Table, percent: int) -> pa.Table:
    """The classes of a batch that have enough of their dealt n-grams in common with others."""
    listed = table.filter(table.column("set_keys").is_valid()).slice(0, 1)
    keys, sizes = _joined(listed, "set_keys", np.int64), _joined(listed, "counts", np.uint32).astype(np.int64)
    common = np.bincount(_joined(table, "common", np.uint16), minlength=len(keys))
    return pa.table({"set_key": keys[(common > 0) & (300 * common >= percent * sizes)]})


def _list_common(table: pa.Table, fragments: int) -> pa.Table:
    keys, sizes, counts, grams = (_joined(table, c, t) for c, t in zip(["set_keys", "sizes", "counts", "grams"], [np.int64, *[np.uint32] * 3], strict=True))
    once = _first_of_each(keys)
    grams, keys, sizes, counts = grams[np.repeat(once, counts)], keys[once], sizes[once], counts[once]
    frequency, fragment = _frequency(grams), table.column("fragment")[0].as_py()
    shared = frequency > 1
    keys, sizes = (np.repeat(c, counts)[shared] for c in (keys, sizes.astype(np.int64)))
    return pa.table({"set_key": keys, "n": sizes, "gram": grams[shared].astype(np.int64) * fragments + fragment, "frequency": frequency[shared]})


def _parity_sketch(grams: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of n-grams fall on it; a larger sketch folds to a smaller one."""
    bits = max(MIN_SKETCH_BITS, 1 << int(4 * len(grams) - 1).bit_length())
    places = (mix(grams) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _pack_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, ends, grams, keys in ngram_sets(batch.column(0), size):
            wanted = batch.column(1).slice(first, len(keys)).to_numpy()
            part = grams // np.uint64((1 << 48) // PAIR_FRAGMENTS)
            rows = []
            for i in np.flatnonzero(keys == wanted):
                own = grams[ends[i] : ends[i + 1]]
                cuts = np.searchsorted(part[ends[i] : ends[i + 1]], np.arange(PAIR_FRAGMENTS + 1))
                rows.append((keys[i], len(own), [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], _parity_sketch(own)))
            yield _record_batch(rows, {"set_key": pa.int64(), "n": pa.int64(), "parts": pa.list_(pa.binary()), "sketch": pa.binary()})


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            for x, y in zip(batch.column("parts_a").to_pylist(), batch.column("parts_b").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "sizes")), pa.array(found, pa.int64())], ["a", "b", "sizes", "overlap"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that reach the similarity: overlaps counted by fragment, then summed."""
    pairs = store(pairs)
    paired = store(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    sets = sets.join(broadcast_if_small(paired), "set_key", "left_semi")
    parts = sets.select("set_key", F.col("n").alias("size"), F.posexplode("parts").alias("fragment", "grams")).where("length(grams) > 0")
    left = parts.select(F.col("set_key").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("grams").alias("parts_a"))
    right = parts.select(F.col("set_key").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("grams").alias("parts_b"))
    counted = (
        left.join(broadcast_if_small(pairs), "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "parts_a", "parts_b")
        .mapInArrow(on_batches(_overlaps), "a long, b long, sizes long, overlap long")
    )
    summed = counted.groupBy("a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
    return summed.where(F.col("overlap") * 100 >= percent * (F.col("sizes") - F.col("overlap"))).select("a", "b")


def _fold(sketches: list[bytes]) -> np.ndarray:
    """Sketches of several sizes as rows of the smallest size."""
    size = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size // 8), axis=0) for s in sketches])


def _possible_links(table: pa.Table, percent: int) -> pa.Table:
    """Pairs in different components whose sketches allow the similarity, for each n-gram and block."""
    group = np.stack([table.column(c).to_numpy() for c in ("gram", "low", "high")])
    order = np.lexsort(group)
    group = group[:, order]
    keys, sizes, components, blocks = (table.column(c).to_numpy()[order] for c in ("set_key", "n", "component", "block"))
    sketches = table.column("sketch")
    cuts = np.r_[0, np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1, len(order)]
    pairs = [np.zeros((0, 2), np.int64)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end - start < 2 or len(np.unique(components[start:end])) < 2:
            continue
        by_size = start + np.argsort(sizes[start:end], kind="stable")
        for k, x in enumerate(by_size[:-1]):
            # Partners of at least the same size, up to the largest that the similarity allows.
            reach = int(np.searchsorted(sizes[by_size], sizes[x] * 100 // percent, "right"))
            others = by_size[k + 1 : reach]
            others = others[components[others] != components[x]]
            if group[1, start] != group[2, start]:
                others = others[blocks[others] != blocks[x]]
            if not len(others):
                continue
            folded = _fold([sketches[int(order[i])].as_py() for i in (x, *others)])
            apart = np.bitwise_count(folded[1:] ^ folded[0]).sum(axis=1, dtype=np.int64)
            both = sizes[x] + sizes[others]
            most = (both - apart) // 2
            good = others[most * 100 >= percent * (both - most)]
            pairs.append(np.stack([np.minimum(keys[x], keys[good]), np.maximum(keys[x], keys[good])], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicate_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word n-grams, A-Z lower-cased, is at least ``percent`` hundredths.
    A document with fewer words has its whole sequence as its only n-gram.
    ``component_id`` is the smallest id reachable by links, the row's own included.
    Null and empty texts have no n-gram and are linked with nothing.  Repeated
    rows are each returned; rows without an id still connect others.
    """
    spark = docs.sparkSession
    fragments = 2 * shuffle_partitions(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    described = store(texts.mapInArrow(on_batches(_describe, size=size), f"id {id_type}, n long, set_key long"))
    classes = described.where("n > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))

    # Half as many fragments as below, since about half of the n-grams are dealt.
    common = (
        texts.select("text")
        .mapInArrow(
            on_batches(_deal_texts, size=size, percent=percent, fragments=fragments // 2),
            "fragment int, set_keys binary, members binary, counts binary, grams binary, batch long",
        )
        .groupBy("fragment")
        .applyInArrow(on_group(_mark_common), "batch long, set_keys binary, counts binary, common binary")
        .groupBy("batch")
        .applyInArrow(on_group(_open_classes, percent=percent), "set_key long")
    )
    open_classes = store(common.join(classes, "set_key").select("set_key", F.col("first_id").alias("id")))
    sets = store(
        texts.join(broadcast_if_small(open_classes), "id")
        .select("text", "set_key")
        .mapInArrow(on_batches(_pack_sets, size=size), "set_key long, n long, parts array<binary>, sketch binary")
        .dropDuplicates(["set_key"])
    )

    # The first n-grams of each class in the order from rare to frequent; those of one class only come first.
    own = Window.partitionBy("set_key")
    first_grams = store(
        sets.select("set_key", "n", "parts")
        .mapInArrow(on_batches(_deal_sets, fragments=fragments), "fragment int, set_keys binary, sizes binary, counts binary, grams binary")
        .groupBy("fragment")
        .applyInArrow(on_group(_list_common, fragments=fragments), "set_key long, n long, gram long, frequency long")
        .withColumn("alone", F.col("n") - F.count("*").over(own))
        .withColumn("place", F.col("alone") + F.row_number().over(own.orderBy("frequency", "gram")))
        .where(F.col("place") <= F.expr(f"n - (n * {percent} + 99) div 100 + 1"))
        .select("set_key", "n", "gram", "alone")
    )
    typical = first_grams.groupBy("gram").agg(F.min(F.struct(F.col("alone") / F.col("n"), "set_key", "n")).alias("hub"))
    likely = (
        first_grams.join(typical, "gram")
        .where("set_key <> hub.set_key and least(n, hub.n) * 100 >= greatest(n, hub.n) * " + str(percent))
        .select(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b"))
        .distinct()
    )
    links = store(_linked(likely, sets, percent))

    joined = connected_components(links)
    placed = first_grams.join(joined, F.col("set_key") == F.col("id"), "left").select(
        "gram", "set_key", "n", F.coalesce("component", "set_key").alias("component")
    )
    mixed = (
        placed.groupBy("gram")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"))
        .where("least <> most")
        .select("gram", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    )
    # Large groups are cut into blocks, and every two blocks meet in a task of their own.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = (
        placed.join(mixed, "gram")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
        .withColumn("other", others)
        .select("gram", "set_key", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(sets.select("set_key", "n", "sketch"), "set_key")
        .withColumn("task", F.pmod(F.xxhash64("gram", "low", "high"), F.lit(4 * fragments)))
    )
    possible = rest.groupBy("task").applyInArrow(on_group(_possible_links, percent=percent), "a long, b long").distinct()
    components = connected_components(links.union(_linked(possible, sets, percent)))

    members = classes.join(components, F.col("set_key") == F.col("id"), "left").withColumn("component", F.coalesce("component", "set_key"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(first, "component").select("set_key", "component_id")
    return described.join(named, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )

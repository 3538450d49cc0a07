"""Removal of passages that occur more than once in a corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words of one document.  Its minimiser is the smallest
hash among its short n-grams, so equal windows have equal minimisers.
Consecutive windows mostly share theirs: they travel together, as one packed
string of word codes, to the bucket of that minimiser.  There, sorting brings equal
windows together and counts them exactly.  Equal strings of one batch travel once with
their number, so a passage that is everywhere costs each task no more than a rare one.

Words travel as 32-bit codes: two windows that differ in one word only are taken for
equal with a chance of one in four billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import on_batches, on_group, releasing, shuffle_partitions, store
from forecast_panel.llm.text import FINE_SLICE_BYTES, mix, small_batches, span_hashes, window_hashes, word_slices

#: Words of the n-grams among which a window's minimiser is chosen.
MINIMISER_WORDS = 4
#: Marked intervals up to which they are broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_INTERVALS = 4_000_000

#: Bytes of text for each bucket of minimisers, so that a bucket's memory does not grow with the corpus.
BUCKET_BYTES = 8 << 20
#: Words of a bucket that are sorted at once.
SLICE_WORDS = 1 << 18

_PACKED = "bucket int, codes binary, lengths binary, times binary, text_keys binary, starts binary, strings binary"
_NAMES = [field.split()[0] for field in _PACKED.split(", ")]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _super_kmers(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, minimiser) for each run of windows that share a minimiser."""
    short = min(MINIMISER_WORDS, window)
    _, first = window_hashes(hashes, bounds, window)
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    places = np.arange(len(hashes) - short + 1)
    least = _sliding_minimum(span_hashes(hashes, places, places + short), window - short + 1)[first]
    heads = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (first[1:] != first[:-1] + 1)])
    # Two documents may touch without a gap between their windows only if windows have one word.
    windows = np.diff(np.r_[heads, len(first)])
    return first[heads], windows + window - 1, least[heads]


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the slices, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        keys = batch.column(0).to_numpy()
        codes, offset, runs = [], 0, []
        for first, end, words in word_slices(batch.column(1), size=FINE_SLICE_BYTES):
            hashes = words.hashes()
            start, length, least = _super_kmers(hashes, words.bounds, window)
            row = np.searchsorted(words.bounds, start, "right") - 1
            runs.append((start + offset, length, least, keys[first:end][row], start - words.bounds[row], span_hashes(hashes, start, start + length)))
            codes.append((hashes >> np.uint64(32)).astype(np.uint32))
            offset += len(hashes)
        if not runs:
            continue
        codes = np.concatenate(codes)
        start, length, least, key, place, content = (np.concatenate(x) for x in zip(*runs, strict=True))
        _, one, string, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        bucket = (least[one] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        one, times, bucket = one[order], times[order], bucket[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        string = rank[string]
        # Copies of a text mark the same places: one of them is enough.
        seen = np.lexsort((place, key, string))
        string, key, place = string[seen], key[seen], place[seen]
        new = np.r_[True, (string[1:] != string[:-1]) | (key[1:] != key[:-1]) | (place[1:] != place[:-1])][: len(string)]
        string, key, place = string[new], key[new], place[new]
        cuts, rows = np.searchsorted(bucket, np.arange(buckets + 1)), []
        for b in np.flatnonzero(np.diff(cuts)):
            lo, hi = cuts[b], cuts[b + 1]
            own, at = one[lo:hi], slice(*np.searchsorted(string, [lo, hi]))
            packed = codes[_gather(start[own], length[own])].tobytes()
            rows.append((b, packed, *(x.astype(np.uint32).tobytes() for x in (length[own], times[lo:hi])), key[at].tobytes(), *(x.astype(np.uint32).tobytes() for x in (place[at], string[at] - lo))))
        columns = list(zip(*rows, strict=True)) or [()] * len(_NAMES)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)], _NAMES)


def _window_hashes(codes: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the windows of all strings, some strings at a time."""
    ends, found, first = np.cumsum(lengths), [], 0
    while first < len(lengths):
        start = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, start + SLICE_WORDS)))
        size = lengths[first:last]
        at = _gather(np.cumsum(size) - size, size - window + 1)
        found.append(span_hashes(mix(codes[start : ends[last - 1]].astype(np.uint64)), at, at + window))
        first = last
    return np.concatenate(found)


def _occur_again(hashes: np.ndarray, owner: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Whether each window occurs more than once, counting a string's windows as often as the string."""
    often, parts = np.empty(len(hashes), bool), 1 + len(hashes) // SLICE_WORDS
    for part in range(parts):  # equal windows are in the same part
        order = np.flatnonzero(hashes % np.uint64(parts) == part)
        order = order[np.argsort(hashes[order])]
        ordered = hashes[order]
        heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(order)])
        total = np.add.reduceat(times[owner[order]], heads) if len(heads) else heads
        often[order] = np.repeat(total > 1, np.diff(np.r_[heads, len(order)]))
    return often


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """Intervals of words, by text, that repeated windows of this bucket cover."""
    parts = {name: [np.frombuffer(x, np.int64 if name == "text_keys" else np.uint32) for x in table.column(name).to_pylist()] for name in _NAMES[1:]}
    lengths, times = (np.concatenate(parts[n]).astype(np.int64) for n in ("lengths", "times"))
    codes = np.concatenate(parts.pop("codes"))
    before = np.cumsum([0, *map(len, parts["lengths"])])[:-1]
    string = np.concatenate([s.astype(np.int64) + b for s, b in zip(parts["strings"], before, strict=True)])
    keys, starts = np.concatenate(parts["text_keys"]), np.concatenate(parts["starts"]).astype(np.int64)

    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), windows)
    often = _occur_again(_window_hashes(codes, lengths, window), owner, times)

    # Runs of repeated windows within a string, then those runs at each place of the string.
    begins = often & np.r_[True, ~often[:-1] | (owner[1:] != owner[:-1])]
    stops = often & np.r_[~often[1:] | (owner[1:] != owner[:-1]), True]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops)
    first_window = np.cumsum(windows) - windows
    run_owner = owner[begin]
    run_cuts = np.searchsorted(run_owner, np.arange(len(lengths) + 1))
    runs = np.diff(run_cuts)[string]
    which = _gather(run_cuts[string], runs)
    base = np.repeat(starts, runs) - first_window[run_owner[which]]
    return pa.table({"text_key": np.repeat(keys, runs), "start": base + begin[which], "end": base + stop[which] + window})


@releasing
def _without(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Texts as their kept words with one space between them."""
    n_words, n_removed, kept = [], [], []
    for first, end, words in word_slices(text, size=FINE_SLICE_BYTES):
        data = words.data.tobytes()
        marks = zip(starts.slice(first, end - first), ends.slice(first, end - first), strict=True)
        for lo, hi, (begin, stop) in zip(words.bounds[:-1], words.bounds[1:], marks, strict=True):
            own = data[words.starts[lo] : words.ends[hi - 1]].split() if hi > lo else []
            n_words.append(len(own))
            if begin.is_valid:
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, begin.values.to_numpy(), 1)
                np.add.at(change, stop.values.to_numpy(), -1)
                own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(own))
            kept.append(b" ".join(own))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def repeated_passages(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """(text_key, starts, ends): for each text with repeated windows, the intervals of words they cover.

    ``text_key`` is xxhash64 of the text.  Intervals may touch or overlap.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(2 * shuffle_partitions(docs.sparkSession), size // BUCKET_BYTES)
    marks = (
        docs.where(F.col(text_col).isNotNull())
        .select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
        .mapInArrow(on_batches(_pack, window=window, buckets=buckets), _PACKED)
        .groupBy("bucket")
        .applyInArrow(on_group(_repeated, window=window), "text_key long, start long, end long")
    )
    found = F.sort_array(F.collect_set(F.struct("start", "end")))
    return marks.groupBy("text_key").agg(found.alias("found")).select("text_key", F.col("found.start").alias("starts"), F.col("found.end").alias("ends"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = 35, result_col: str = "passages") -> DataFrame:
    """``docs`` with a struct (n_words, n_removed, kept) in ``result_col``, which replaces a column of that name.

    A word is removed if some window of ``window`` consecutive words covers it whose words
    also start anywhere else in the corpus, the same document included.  All
    windows are judged on the input.  ``kept`` has the other words, unchanged,
    with one space between them.  Null and empty texts have no words; rows are
    neither merged nor dropped.
    """
    marks = store(repeated_passages(docs, text_col, window))
    if (marks.agg(F.sum(F.size("starts"))).first()[0] or 0) <= BROADCAST_INTERVALS:
        marks = F.broadcast(marks)
    key = F.xxhash64(docs[text_col])
    joined = docs.join(marks.select(F.struct("*").alias("_marks")), key == F.col("_marks.text_key"), "left")
    without = F.arrow_udf(_without, "struct<n_words: bigint, n_removed: bigint, kept: string>")
    result = without(F.col(text_col), F.col("_marks.starts"), F.col("_marks.ends"))
    return joined.withColumn(result_col, result).drop("_marks")

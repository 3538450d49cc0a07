"""Packing of tokenised documents into sequences of fixed capacity, by linear grouping.

Only the number of documents of each length matters for a good packing, and there are no more lengths than
the capacity.  So the plan is made from that histogram, whatever the size of the corpus:

1. Large lengths are sorted and cut into groups of equal cardinality; each is
   rounded up to the largest of its group.
2. For those few sizes, the best mix of bin configurations is found by column generation.
3. Actual lengths take the places of the rounded ones, which leaves some room.
4. What is left, above all small documents, goes where it fits best.

The plan says where the n-th document of each length goes; documents are numbered
within their length and look up their place.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_panel.llm.bpe import byte_characters
from forecast_panel.llm.frames import on_batches, shuffle_partitions, store

#: Distinct sizes for which configurations are optimised.
GROUPS = 64
#: Lengths above this part of the capacity count as large.
LARGE = 1 / 4
#: Pieces of text whose tokens a worker remembers.
REMEMBERED = 200_000
#: How byte-level BPE splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceEncoder:
    """Token ids of texts, as the tokenizer gives them, with the ids of frequent words remembered.

    Byte-level BPE never joins a word with the text before its single leading space, so the text can be
    cut there.  Words are encoded by the vocabulary's ranks, which is faster.  Texts where a
    cut touches other white space, or that hold a special token, go to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes | None] = {}

    def _word(self, piece: str) -> bytes | None:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        return array("I", self.words.encode_ordinary(" " + piece)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        head, *pieces = text.split(" ")
        if head and not head[-1].isspace() and not any(s in text for s in self.special):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for piece in {p for p in pieces if p not in self.known}:
                self.known[piece] = self._word(piece)
            ids = [self.known[p] for p in pieces]
            if None not in ids:
                return b"".join([array("I", self.words.encode_ordinary(head)).tobytes(), *ids])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    # Loaded for each task: that takes a moment, while a kept one would take memory from all later steps.
    encoder, last = PieceEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for row, text in enumerate(batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + last
            start, total, piece = 0, len(ids) // 4, 0
            while start < total:
                length = (total - start) % capacity or capacity
                rows.append((row, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                start, piece = start + length, piece + 1
        row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(x) for x in rest)], ["id", "piece", "start", "length", "ids_crc32"])


def _best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of sizes that fits one bin."""
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.stack([best, *(np.r_[np.full(s, -1.0), best[: capacity + 1 - s] + v] for s, v in zip(sizes, values, strict=True))])
        choices.append(options.argmax(axis=0))
        best = options.max(axis=0)
    room, counts = capacity, np.zeros(len(sizes))
    for choice in reversed(choices):
        if choice[room]:
            counts[choice[room] - 1] += 1
            room -= int(sizes[choice[room] - 1])
    return float(best[capacity]), counts


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(items of each size, number of bins): whole bins of the optimal fractional mix."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(basis)
        value, column = _best_configuration(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-9:
            break
        amount, change = inverse @ demand, inverse @ column
        ratios = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratios.argmin()] = column
    bins = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [(basis[:, i].round().astype(np.int64), int(n)) for i, n in enumerate(bins) if n > 0]


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first, number, first sequence, offset), ordered by length and first.

    Of the pieces with that length, ``number`` from the ``first`` on go to as many successive
    sequences, each at the offset.
    """
    left, placed = dict(histogram), []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs (first sequence, number)
    opened = 0

    def put(length: int, sequence: int, number: int, room: int) -> None:
        placed.append((length, histogram[length] - left[length], number, sequence, capacity - room))
        left[length] -= number

    large = np.array(sorted((n for n in histogram if n > LARGE * capacity), reverse=True), np.int64)
    if len(large):
        counts = np.array([histogram[int(n)] for n in large])
        group = np.minimum((np.cumsum(counts) - counts) * GROUPS // counts.sum(), GROUPS - 1)
        group = np.unique(group, return_inverse=True)[1]
        sizes = np.array([large[group == g].max() for g in range(group.max() + 1)])
        members = [[int(n) for n in large[group == g]] for g in range(len(sizes))]
        for items, bins in best_configurations(sizes, np.bincount(group, weights=counts), capacity):
            runs = [(opened, bins, capacity)]
            opened += bins
            for size in np.repeat(np.arange(len(sizes)), items):
                filled = []
                for first, number, room in runs:
                    for length in members[size]:
                        taken = min(number, left[length])
                        if taken:
                            put(length, first, taken, room)
                            filled.append((first, taken, room - length))
                            first, number = first + taken, number - taken
                    if number:
                        filled.append((first, number, room))
                runs = filled
            for first, number, room in runs:
                free[room].append((first, number))

    for length in sorted(histogram, reverse=True):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                bins = -(-left[length] // (capacity // length))
                free[capacity].append((opened, bins))
                opened, room = opened + bins, capacity
            first, number = free[room].pop()
            taken = min(number, left[length])
            put(length, first, taken, room)
            free[room - length].append((first, taken))
            if number > taken:
                free[room].append((first + taken, number - taken))
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = (places[:, 0] << 48) + places[:, 1]
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = places[np.searchsorted(order, (batch.column("length").to_numpy() << 48) + rank, "right") - 1] if len(batch) else places[:0]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(at[:, 3] + rank - at[:, 1]), pa.array(at[:, 4].copy())], [*batch.schema.names[:-1], "sequence_id", "offset"]
        )


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row of ``docs``.

    A document is its token ids followed by ``end_id``; a null text is empty.
    Documents longer than ``capacity`` are cut into full pieces, of which the first
    may be shorter.  Pieces fill each sequence from offset 0 without gaps.
    Repeated rows are packed each; ``tokenizer`` is a file that all executors can read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece long, start long, length long, ids_crc32 long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = store(texts.mapInArrow(on_batches(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id), schema))

    # Numbers within a length: by part of the rows, after those of the parts before.
    parts = 4 * shuffle_partitions(docs.sparkSession)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    counts = store(dealt.groupBy("length", "part").agg(F.count("*").alias("number")))
    histogram = {r["length"]: r["number"] for r in counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "start", "ids_crc32")
    ranked = dealt.withColumn("number", F.row_number().over(within)).join(bases, ["length", "part"])
    return (
        ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("number") - 1).alias("rank"))
        .mapInArrow(on_batches(_place, places=plan(histogram, capacity)), f"{schema}, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )

"""Byte-pair encoding of whole corpora by speculation, and decoding.

Words are cut greedily into the longest tokens, which is nearly always what merging would
give.  A cut is right exactly if every two adjacent tokens are: merging the
text of the pair must give the pair.  Those checks are looked up for all
adjacent pairs of a batch at once, and only words that fail one are merged step by step.
Every distinct word of a batch is encoded once.

The tokenizer is one with word ends (``</w>``) over byte characters: text is normalised
to NFC, lower-cased and cut into contractions, runs of letters, single digits
and runs of other signs.  White space is not encoded.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text encoded together; a longer text is encoded alone.
SLICE_BYTES = 4 << 20
#: Rows of ids decoded together.
DECODED_ROWS = 500
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


def byte_characters() -> list[str]:
    """One visible character for every byte: itself if printable, else the next free one from 256 on."""
    others = iter(range(256, 512))
    return [chr(b if b in _PRINTABLE else next(others)) for b in range(256)]


def _firsts(word: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places starts[i] to starts[i] + lengths[i], one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _in_order(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Parts of (ids, word of each) as one, by word; within a word as they come."""
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, word = (np.concatenate(p) for p in zip(*parts, strict=True))
    order = np.argsort(word, kind="stable")
    return ids[order], word[order]


class WordBpe:
    """Encoder for one tokenizer file.

    Words are worked on many at a time, as one array of numbers with the word of each
    beside it.  A word's symbols are the tokens of its single characters, the last with the
    word end.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile(next(s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split") + "|\n")
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters])
        self.last = np.array([vocabulary[c + end] for c in characters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.pair_rank = np.argsort(keys)
        self.pair_keys = keys[self.pair_rank]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self._spell({t: i for t, i in vocabulary.items() if t not in self.special}, end)
        self.pairs: dict[int, bool] = {}

    def _spell(self, tokens: dict[str, int], end: str) -> None:
        """Note the symbols of every token, and a tree of them for the search of the longest one."""
        self.spelled_at, self.spelled_length = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        symbols: list[int] = []
        edges: dict[int, int] = {}
        ends = {}
        for text, token in tokens.items():
            bare = text.removesuffix(end)
            spelled = [tokens[c] for c in bare]
            if bare != text:
                spelled[-1] = tokens[bare[-1] + end]
            self.spelled_at[token], self.spelled_length[token] = len(symbols), len(spelled)
            symbols += spelled
            node = 0
            for symbol in spelled:
                node = edges.setdefault(node * self.size + symbol, len(edges) + 1)
            ends[node] = token
        self.spelled = np.array(symbols)
        self.edge_keys = np.array(sorted(edges))
        self.edge_nodes = np.array([edges[k] for k in self.edge_keys.tolist()])
        self.node_token = np.full(len(edges) + 1, -1)
        self.node_token[list(ends)] = list(ends.values())

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each place in ``at`` with the next one, or the number of merges if there is none."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at] * self.size + ids[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        joins = (self.pair_keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(joins, self.pair_rank[found], len(self.merged))

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding: in each word join the pair of lowest rank wherever it stands, until no pair is left.

        A token is made by one merge, before any that uses it, so joining all
        places of a pair at once gives what joining them one by one would.
        """
        done = []
        rank = self._ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            firsts = _firsts(word)
            least = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.append(firsts, len(ids))))
            open_ = least < len(self.merged)
            if not open_.all():
                done.append((ids[~open_], word[~open_]))
                ids, word, rank, least = ids[open_], word[open_], rank[open_], least[open_]
            at = np.flatnonzero(rank == least)
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
            at = at[(order - run) % 2 == 0]  # in a row of equal symbols, every other pair
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            for changed in (at, np.maximum(at - 1, 0)):
                rank[changed] = self._ranks(ids, word, changed)
        return _in_order(done)

    def _longest(self, symbols: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token from each place on, and where it stops."""
        token, stop = np.zeros(len(at), np.int64), at + 1
        live, node, place = np.arange(len(at)), np.zeros(len(at), np.int64), at
        while len(live):
            keys = node * self.size + symbols[place]
            edge = np.minimum(np.searchsorted(self.edge_keys, keys), len(self.edge_keys) - 1)
            on = self.edge_keys[edge] == keys
            live, node, place = live[on], self.edge_nodes[edge[on]], place[on] + 1
            found = self.node_token[node]
            whole = found >= 0
            token[live[whole]], stop[live[whole]] = found[whole], place[whole]
            on = place < end[live]
            live, node, place = live[on], node[on], place[on]
        return token, stop

    def _greedy(self, symbols: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word cut into the longest tokens from left to right."""
        found, word = [], np.arange(len(at))
        while len(word):
            token, at = self._longest(symbols, at, end)
            found.append((token, word))
            on = at < end
            at, end, word = at[on], end[on], word[on]
        return _in_order(found)

    def _fits(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging the text of two tokens gives these two."""
        both = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
        lengths = self.spelled_length[both]
        symbols = self.spelled[_ranges(self.spelled_at[both].ravel(), lengths.ravel())]
        ids, pair = self.merge(symbols, np.repeat(np.arange(len(pairs)), lengths.sum(axis=1)))
        firsts = _firsts(pair)
        two = np.diff(np.append(firsts, len(ids))) == 2
        return two & (ids[firsts] == both[:, 0]) & (ids[np.minimum(firsts + 1, len(ids) - 1)] == both[:, 1])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, and the number of the word of each."""
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        ids, word = self._greedy(symbols, ends - lengths, ends)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, place = np.unique((ids[inner] << 32) | ids[inner + 1], return_inverse=True)
        new = np.array([p for p in pairs.tolist() if p not in self.pairs], np.int64)
        if len(new):
            self.pairs.update(zip(new.tolist(), self._fits(new).tolist(), strict=True))
        fits = np.fromiter(map(self.pairs.__getitem__, pairs.tolist()), bool, len(pairs))
        wrong = np.zeros(len(words), bool)
        wrong[word[inner[~fits[place]]]] = True
        again = np.flatnonzero(wrong)
        merged = self.merge(symbols[_ranges(ends[again] - lengths[again], lengths[again])], np.repeat(again, lengths[again]))
        right = ~wrong[word]
        return _in_order([(ids[right], word[right]), merged])

    def _split(self, strings: pa.Array) -> pa.Array:
        """The words of all strings, with a line feed after each string and before each special token."""
        text = "\n".join([*strings.to_pylist(), ""])
        words: list[str] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                words.append("\n" + part)
            else:
                # A capital sigma is replaced by hand: lower() minds its place in the word.
                words += self.split.findall(unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower())
        return pa.array(words, pa.string())

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of strings without white space, one after the other, and where each string ends."""
        words = self._split(strings).dictionary_encode()
        marks = pc.starts_with(words.dictionary, "\n").to_numpy(zero_copy_only=False)
        plain = words.dictionary.filter(pa.array(~marks))
        ids, word = self.encode_words(plain) if len(plain) else _in_order([])
        lengths, starts = np.zeros((2, len(marks)), np.int64)
        lengths[~marks] = np.bincount(word, minlength=len(plain))
        starts[~marks] = np.cumsum(lengths[~marks]) - lengths[~marks]
        stop = -1
        for i in np.flatnonzero(marks).tolist():
            special = words.dictionary[i].as_py()[1:]
            if special:
                lengths[i], starts[i] = 1, len(ids)
                ids = np.append(ids, self.special[special])
            else:
                stop = i
        used = words.indices.to_numpy()
        ends = np.cumsum(lengths[used])[used == stop]
        return ids[_ranges(starts[used], lengths[used])], ends

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for null."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        strings = pieces.flatten().dictionary_encode()
        ids, ends = self._encode_strings(strings.dictionary)
        lengths = np.diff(ends, prepend=0)
        used = strings.indices.to_numpy()
        flat = ids[_ranges((ends - lengths)[used], lengths[used])].astype(np.int32)
        until = np.concatenate(([0], np.cumsum(lengths[used])))
        sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        offsets = until[np.concatenate(([0], np.cumsum(sizes)))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


@lru_cache(maxsize=2)
def _bpe(path: str) -> WordBpe:
    return WordBpe(path)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    bpe = _bpe(tokenizer)
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([part.column(0), bpe.encode(part.column(1))], ["id", "ids"])
            start = stop


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for every row of ``docs``: the token ids of the whole text, none for null.

    ``tokenizer`` is a file that all executors can read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(partial(_encode, tokenizer=tokenizer), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _token_strings(path: str) -> pa.Array:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    strings = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())


def _decode(ids: pa.Array, tokenizer: str) -> pa.Array:
    """The tokens with one space between them, as the tokenizer file names no decoder."""
    strings = _token_strings(tokenizer)
    rows = []
    for start in range(0, len(ids), DECODED_ROWS):
        part = ids.slice(start, DECODED_ROWS)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), strings.take(part.flatten()), mask=part.is_null())
        rows.append(pc.binary_join(tokens, " "))
    return pa.concat_arrays(rows) if rows else pa.array([], pa.string())


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", result_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in ``result_col``, special tokens included."""

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, tokenizer)

    return encoded.withColumn(result_col, F.arrow_udf(decode, "string")(ids_col))

"""Texts rearranged so that a model learns to fill in a missing middle, on seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of units and characters up to
its end.  A unit is a word with the space before it; space at the end of a text is
a unit of its own.  To cut a text after a given unit, only the frame that holds this place is
decompressed.  All others move as they are: frames in a row are a valid stream again, so a
rearranged text is a new order of frames, and digests read them one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.text import word_slices

#: Bytes of text after which a frame ends, with the unit that holds the last of them.
FRAME_BYTES = 64 << 10
#: Markers before the parts of a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_FRAME = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])
_UNIT = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def _characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _frames(data: bytes, ends: np.ndarray, pack: zstandard.ZstdCompressor) -> list[dict]:
    """Frames of one text whose units end at ``ends``."""
    found, start, chars = [], 0, 0
    while start < len(data):
        unit = min(int(np.searchsorted(ends, start + FRAME_BYTES)), len(ends) - 1)
        part = data[start : ends[unit]]
        chars += _characters(part)
        found.append({"data": pack.compress(part), "units": unit + 1, "chars": chars})
        start = int(ends[unit])
    return found


def compress_texts(column: pa.Array) -> pa.Array:
    """Frames of each text; a null or empty one has none."""
    pack, found = zstandard.ZstdCompressor(level=1), []
    for first, end, words in word_slices(column):
        start = 0
        for i, text in enumerate(column[first:end].cast(pa.binary()).to_pylist()):
            text = text or b""
            ends = words.ends[words.bounds[i] : words.bounds[i + 1]] - start
            if len(text) > (ends[-1] if len(ends) else 0):
                ends = np.r_[ends, len(text)]
            found.append(_frames(text, ends, pack))
            start += len(text)
    return pa.array(found, pa.list_(_FRAME))


def _cut(frames: list[dict], unit: int) -> tuple[list[dict], list[dict]]:
    """The frames of a text up to the end of a unit, and those after it."""
    whole = [f for f in frames if f["units"] <= unit]
    rest = frames[len(whole) :]
    done, chars = (whole[-1]["units"], whole[-1]["chars"]) if whole else (0, 0)
    if not rest or done == unit:
        return whole, rest
    data = zstandard.ZstdDecompressor().decompress(rest[0]["data"])
    place = next(islice(_UNIT.finditer(data), unit - done - 1, None)).end()
    pack = zstandard.ZstdCompressor(level=1)
    head = {"data": pack.compress(data[:place]), "units": unit, "chars": chars + _characters(data[:place])}
    return [*whole, head], [rest[0] | {"data": pack.compress(data[place:])}, *rest[1:]]


def rearrange(frames: pa.Array, low: pa.Array, high: pa.Array, form: pa.Array) -> pa.Array:
    """The frames of each text in their new order, and the characters of its prefix and middle."""
    mark = {m: zstandard.ZstdCompressor().compress(m) for m in (PREFIX, SUFFIX, MIDDLE)}
    found = []
    for text, a, b, kind in zip(frames.to_pylist(), low.to_pylist(), high.to_pylist(), form.to_pylist()):
        if kind == "plain":
            found.append({"output": [f["data"] for f in text]})
            continue
        rest, suffix = _cut(text, b)
        prefix, middle = _cut(rest, a)
        before = prefix[-1]["chars"] if prefix else 0
        p, s, m = ([mark[name], *(f["data"] for f in part)] for name, part in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)))
        output = [*p, *s, *m] if kind == "psm" else [*s, *p, *m]
        found.append({"output": output, "prefix_chars": before, "middle_chars": (rest[-1]["chars"] if rest else 0) - before})
    return pa.array(found, pa.struct([("output", pa.list_(pa.binary())), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]))


def restored_order(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, from those of a rearranged one."""
    if form == "plain":
        return output
    parts, unpack = {}, zstandard.ZstdDecompressor()
    for frame in output:
        # A text that holds a marker stays plain, so a frame that is one stands before a part.
        text = unpack.decompress(frame) if len(frame) < 32 else None
        if text in (PREFIX, SUFFIX, MIDDLE):
            part = parts[text] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _sha256(frames: Iterable[bytes]) -> str:
    digest, unpack = hashlib.sha256(), zstandard.ZstdDecompressor()
    for frame in frames:
        digest.update(unpack.decompress(frame))
    return digest.hexdigest()


def digests(output: pa.Array, form: pa.Array) -> pa.Array:
    """SHA-256 of each rearranged text and of the original rebuilt from it."""
    rows = zip(output.to_pylist(), form.to_pylist())
    found = [{"output": _sha256(frames), "restored": _sha256(restored_order(frames, kind))} for frames, kind in rows]
    return pa.array(found, pa.struct([("output", pa.string()), ("restored", pa.string())]))


def frame_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with their texts as ``frames``, and ``marked``: whether a text holds one of the markers."""
    framed = F.arrow_udf(compress_texts, "array<struct<data: binary, units: bigint, chars: bigint>>")
    marked = F.coalesce(F.col(text_col).rlike("<[PSM]>"), F.lit(False))
    return docs.withColumns({"frames": framed(text_col), "marked": marked}).drop(text_col)


def fill_in_middle(framed: DataFrame, id_col: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts from :func:`frame_texts`, ``suffix_first`` percent of these with the suffix first.

    Adds ``cut``: the number of units ``n``, the ``form`` (plain, psm or spm), the frames of the
    ``output``, and the characters of prefix and middle (null if plain).  Both
    cuts and the form follow from a hash of seed and id, so repeated rows and reruns agree; a null id
    counts as an empty one.  Null and empty texts and those that hold a marker stay plain.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.coalesce(F.try_element_at("frames", F.lit(-1))["units"], F.lit(0))
    plain = (n == 0) | F.col("marked") | (h3 % 100 >= rate)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    kind = "struct<output: array<binary>, prefix_chars: bigint, middle_chars: bigint>"
    moved = F.arrow_udf(rearrange, kind)("frames", F.least(h1 % (n + 1), h2 % (n + 1)), F.greatest(h1 % (n + 1), h2 % (n + 1)), form)
    cut = F.struct(n.alias("n"), form.alias("form"), F.col("_moved.output").alias("output"), *(F.col(f"_moved.{c}").alias(c) for c in ("prefix_chars", "middle_chars")))
    return framed.withColumn("_moved", moved).withColumn("cut", cut).drop("_moved", "frames", "marked")


def text_digests(output: str, form: str) -> Column:
    """``output`` and ``restored``: digests of a rearranged text and of the text rebuilt from it."""
    return F.arrow_udf(digests, "struct<output: string, restored: string>")(output, form)

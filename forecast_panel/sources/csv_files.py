"""Hand-kept CSV files as text, every column bound by each file's own header."""

from __future__ import annotations

import csv
import io
import itertools
import os
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.schema import MISSING_TEXTS
from forecast_panel.sources.tables import exists


#: Splits files into records and leaves the text of each as it is.
_RECORDS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record",
}


def _parse_records(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...], defaults: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """The named columns of records that come file by file, each file's header first."""
    csv.field_size_limit(2**31 - 1)
    current, places, known = None, {}, {}
    for batch in batches:
        for path, records in itertools.groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), itemgetter(0)):
            text = "\n".join(record for _, record in records)
            rows = csv.reader(io.StringIO(text if path == current else text.removeprefix("\ufeff"), newline=""))
            if path != current:
                current, places = path, {name: i for i, name in enumerate(next(rows, []))}
                known = {"source_file": unquote(os.path.basename(path)), **defaults}
            part = [row for row in rows if row]
            cells = [
                [None if places[c] >= len(row) or row[places[c]] in MISSING_TEXTS else row[places[c]] for row in part]
                if c in places
                else [known.get(c)] * len(part)
                for c in columns
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in cells], list(columns))


def read_csv_text(spark: SparkSession, path: str, columns: list[str], defaults: dict[str, str] | None = None) -> DataFrame:
    """The named text columns of a CSV file or of a folder of them.

    Column order may differ between files and unknown columns are ignored.  A column
    that a file's header lacks holds its entry in ``defaults`` there, ``source_file`` the file's name,
    and any other NULL.  Cells that spell out a missing value are NULL; all other text
    stays as it is, line breaks and outer spaces included.  A file is read by one task, since
    quoted line breaks forbid splitting it, but only some records at a time.  A missing path, an empty file or a lone header gives no rows.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    # A record with more fields than the one column asked for is handed over as text; one with a single field is quoted again.
    records = spark.read.schema("field string, record string").options(**_RECORDS).csv(path)
    single = F.concat(F.lit('"'), F.replace(F.coalesce("field", F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
    texts = records.select("_metadata.file_path", F.coalesce("record", single).alias("record"))
    return texts.mapInArrow(partial(_parse_records, columns=tuple(columns), defaults=defaults or {}), schema)

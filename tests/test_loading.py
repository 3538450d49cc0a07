"""Lenient loading: every odd cell becomes NULL or a default, and loaded plus rejected rows account for every landed row."""

from __future__ import annotations

import csv
from forecast_panel.sources.panel import panel_load, read_landed_csv, rejected_rows
from forecast_panel.schema import PANEL_SCHEMA
from tests.panel_cases import catalog, raw_frame

BASE = ("A", "official", "2024-01-15", "false", "2024", "forecast", "gdp_growth", "2", None, None, "%")


def variant(**changes):
    names = ["institution", "institution_type", "vintage", "vintage_approx", "target_year", "kind", "indicator", "value", "low", "high", "unit"]
    row = dict(zip(names, BASE))
    row.update(changes)
    return tuple(row[n] for n in names)


def load_one(spark, **changes):
    rows = panel_load(raw_frame(spark, [variant(**changes)])).collect()
    return rows[0] if rows else None


def test_coercions(spark):
    assert load_one(spark, value="1.8%")["value"] is None
    assert load_one(spark, value="NaN")["value"] is None
    assert load_one(spark, value="45,000")["value"] is None
    assert load_one(spark, value="-0.25")["value"] == -0.25
    assert load_one(spark, target_year="2024.0")["target_year"] == 2024
    assert load_one(spark, target_year="2024.5") is None
    assert load_one(spark, vintage="2024-02-30") is None
    assert load_one(spark, vintage="2024-2-3") is None
    assert load_one(spark, institution="") is None
    assert load_one(spark, vintage_approx=" Yes ")["vintage_approx"] is True
    assert load_one(spark, vintage_approx="t")["vintage_approx"] is False
    assert load_one(spark, vintage_approx=None)["vintage_approx"] is False
    assert load_one(spark, kind=" Forecast ")["kind"] == "forecast"
    assert load_one(spark, kind="")["kind"] == "forecast"
    assert load_one(spark, kind="estimate")["kind"] == "estimate"
    assert load_one(spark, institution="A ")["institution"] == "A "


def test_loaded_and_rejected_partition_the_input(spark):
    rows = [variant(), variant(vintage="soon"), variant(target_year="next", indicator=None), variant(), variant(institution="")]
    raw = raw_frame(spark, rows)
    assert panel_load(raw).count() == 2
    rejected = sorted(r["reason"] for r in rejected_rows(raw).collect())
    assert rejected == ["institution", "target_year,indicator", "vintage"]


def test_header_only_and_empty_csv_files(spark, tmp_path):
    header_only = tmp_path / "header_only.csv"
    header_only.write_text("institution,vintage,target_year,indicator,value\n")
    zero_bytes = tmp_path / "zero.csv"
    zero_bytes.write_text("")
    for path in (header_only, zero_bytes):
        raw = read_landed_csv(spark, str(path))
        typed = panel_load(raw)
        assert typed.count() == 0
        assert typed.schema == PANEL_SCHEMA or [f.name for f in typed.schema] == [f.name for f in PANEL_SCHEMA]


def test_csv_columns_bind_by_name(spark, tmp_path):
    # Made-up landed file: columns reordered, one missing, one extra.
    path = tmp_path / "round.csv"
    path.write_text(
        "indicator,value,institution,extra,vintage,target_year,kind\n"
        "gdp_growth,2.5,A,ignored,2024-01-15,2024.0, Forecast \n"
    )
    row = panel_load(read_landed_csv(spark, str(path))).first()
    assert (row["institution"], row["target_year"], row["kind"], row["value"], row["note"]) == (
        "A", 2024, "forecast", 2.5, None
    )


def test_csv_files_with_their_own_headers(spark, tmp_path):
    # Made-up rounds: other column order, an unknown column, spelt-out gaps, a line break and outer spaces.
    (tmp_path / "a.csv").write_text('institution,vintage,target_year,indicator,value,note\n" A ",2024-01-05,2024,gdp,1.5,"two\nlines, ""quoted"""\n')
    (tmp_path / "b.csv").write_text("extra,indicator,target_year,vintage,institution,unit\nx,gdp,2025,2024-02-05,B,N/A\nx,gdp,2025,2024-02-05,NULL,%\n")
    (tmp_path / "empty.csv").write_text("")
    rows = sorted(panel_load(read_landed_csv(spark, str(tmp_path)), keep_landing=True).collect(), key=lambda r: r["source_file"])
    assert [(r["institution"], r["target_year"], r["value"], r["unit"], r["note"], r["source_file"]) for r in rows] == [
        (" A ", 2024, 1.5, None, 'two\nlines, "quoted"', "a.csv"),
        ("B", 2025, None, None, None, "b.csv"),
    ]


def test_csv_records_are_read_in_batches(spark, tmp_path):
    # Made-up notes, with line breaks, quotes and a header in the middle of the file's records.
    notes = [f'note {i},\r\n"{i}"\n' for i in range(50)]
    with open(tmp_path / "a b.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["note", "indicator"], *([note, 'five" pipe'] for note in notes), ["note", "indicator"]])
    (tmp_path / "single.csv").write_text('note\n"a ""b"""\n')
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        read = read_landed_csv(spark, str(tmp_path))
        assert "binaryFile" not in read._jdf.queryExecution().toString()
        found = [(r["note"], r["indicator"], r["source_file"]) for r in read.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = [*((note, 'five" pipe', "a b.csv") for note in notes), ("note", "indicator", "a b.csv"), ('a "b"', None, "single.csv")]
    assert sorted(found, key=str) == sorted(expected, key=str)

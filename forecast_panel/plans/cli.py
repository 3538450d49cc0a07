"""Command-line runner for the jobs that write tables, exports and gate verdicts.

    python -m forecast_panel.plans.cli load   --data-dir D --out OUT
    python -m forecast_panel.plans.cli check  --data-dir D [--out OUT]
    python -m forecast_panel.plans.cli export JOB --data-dir D --out OUT
    python -m forecast_panel.plans.cli run    JOB --data-dir D --out OUT [--csv]
    python -m forecast_panel.plans.cli publish --data-dir D --out OUT
    python -m forecast_panel.plans.cli repair --data-dir D --out OUT
    python -m forecast_panel.plans.cli detail --data-dir D --out OUT [--year Y] [--hide-empty] [--institution NAME ...]

``load`` writes the typed panel (partitioned by target_year, so later jobs
prune whole years) and the quarantine of dropped rows.  ``check`` runs the
validation gate: it writes the report and the rows loading dropped when
``--out`` is given, exits 1 listing the problems when any exist, and prints
the one-row panel profile and exits 0 otherwise.  ``export`` writes one job's
result as a CSV folder with a header; scoring falls back to the recent
outturns when nothing can be scored yet.  ``run`` writes any job's result as
a Parquet table (or CSV with ``--csv``).  ``publish`` writes all reports as one
new set of CSV folders under ``--out`` and prints that set's folder.  ``run`` and
``publish`` take ``--indicator`` and ``--target-year`` to pick one slice.  ``detail``
writes the wide comparison table as one CSV folder, for the given or the default current year.
``repair`` writes a corrected copy of the landed rows and the list of corrections into ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_panel.operators import quality as q
from forecast_panel.operators import snapshot
from forecast_panel.plans import cadence, consensus, current, inputs, insights, loading, publishing, quality, reports, revisions, scoring, streams
from forecast_panel.sources import panel as panel_src
from forecast_panel.sources import tables
from forecast_panel.sources.sinks import write_csv, write_table

EXPORTS = {
    "consensus_monthly": consensus.consensus_monthly,
    "forecast_comparison": current.forecast_comparison,
    "revision_report": revisions.revision_report,
    "outturn_scoring": scoring.outturn_scoring,
    "panel_data_export": loading.panel_data_export,
}


#: Tasks, and so files, that share one year of the typed panel.
WRITERS_PER_YEAR = 16
JOB_MODULES = (loading, quality, consensus, current, revisions, scoring, reports, cadence, insights, streams)


def job_names() -> list[str]:
    """Every job that takes (spark, data_dir) and returns a DataFrame."""
    names = []
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
                if needed == ["spark", "data_dir"]:
                    names.append(name)
    return sorted(names)


def run_job(
    spark: SparkSession, job: str, data_dir: str, out: str, csv: bool = False, picks: dict | None = None, work: str | None = None
) -> None:
    """Write one job's result to ``out`` as Parquet, or as CSV with a header.

    ``picks`` keeps the rows with the given column values; the filter reaches the scan where
    the job treats those values separately.  ``work`` is the folder a streaming job goes on in.
    """
    for module in JOB_MODULES:
        fn = getattr(module, job, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            result = fn(spark, data_dir, work=work) if module is streams else fn(spark, data_dir)
            for column, value in (picks or {}).items():
                result = result.filter(F.col(column) == value)
            if csv:
                write_csv(result, out, mode="overwrite")
            else:
                write_table(result, out, mode="overwrite")
            return
    raise KeyError(f"unknown job {job!r}")


def load(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the typed panel (with its landing columns) and the quarantine into ``out``.

    The typed panel is a snapshot for other tools; jobs always read the landed rows.
    """
    raw = inputs.raw_rows(spark, data_dir)
    typed = panel_src.panel_load(raw, keep_landing=True)
    typed = typed.repartition("target_year", F.pmod(F.xxhash64("institution"), F.lit(WRITERS_PER_YEAR)))
    write_table(typed, tables.table_path(out, "typed_panel"), mode="overwrite", partition_by=("target_year",))
    write_table(panel_src.rejected_rows(raw), tables.table_path(out, "rejected_rows"), mode="overwrite")


def check(spark: SparkSession, data_dir: str, out: str | None) -> int:
    raw = inputs.raw_rows(spark, data_dir)
    panel = panel_src.panel_load(raw)
    report = q.validation_report(panel, inputs.catalog(spark, data_dir))
    if out:
        write_table(report.orderBy(*report.columns), os.path.join(out, "report"), mode="overwrite")
        write_table(panel_src.rejected_rows(raw), os.path.join(out, "dropped"), mode="overwrite")
    try:
        profile = q.run_gate(report, snapshot.panel_profile(panel))
    except q.PanelCheckFailed as failed:
        print(str(failed), file=sys.stderr)
        return 1
    print(json.dumps({k: str(v) for k, v in profile.asDict().items()}))
    return 0


def export(spark: SparkSession, job: str, data_dir: str, out: str) -> str:
    """Write ``job``'s result as CSV; returns the name of what was written."""
    result: DataFrame = EXPORTS[job](spark, data_dir)
    written = job
    if job == "outturn_scoring" and result.isEmpty():
        result, written = scoring.recent_outturns(spark, data_dir), "recent_outturns"
    write_csv(result, out, mode="overwrite")
    return written


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forecast_panel.plans.cli")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load")
    p_check = sub.add_parser("check")
    p_export = sub.add_parser("export")
    p_export.add_argument("job", choices=sorted(EXPORTS))
    p_run = sub.add_parser("run")
    p_run.add_argument("job", choices=job_names())
    p_run.add_argument("--csv", action="store_true")
    p_run.add_argument("--work")
    p_publish = sub.add_parser("publish")
    p_repair = sub.add_parser("repair")
    p_detail = sub.add_parser("detail")
    p_detail.add_argument("--year", type=int)
    p_detail.add_argument("--hide-empty", action="store_true")
    p_detail.add_argument("--institution", action="append", dest="institutions")
    for p in (p_run, p_publish):
        p.add_argument("--indicator")
        p.add_argument("--target-year", type=int)
    for p in (p_load, p_check, p_export, p_run, p_publish, p_repair, p_detail):
        p.add_argument("--data-dir", required=True)
        p.add_argument("--out", required=p is not p_check)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"forecast-panel-{args.command}").getOrCreate()
    if args.command == "load":
        load(spark, args.data_dir, args.out)
        return 0
    if args.command == "check":
        return check(spark, args.data_dir, args.out)
    if args.command == "run":
        picks = {c: v for c, v in (("indicator", args.indicator), ("target_year", args.target_year)) if v is not None}
        run_job(spark, args.job, args.data_dir, args.out, csv=args.csv, picks=picks, work=args.work)
        return 0
    if args.command == "publish":
        publishing.publish_reports(spark, args.data_dir, args.out, args.indicator, args.target_year)
        print(publishing.published_reports(spark, args.out))
        return 0
    if args.command == "repair":
        write_table(quality.landing_repair(spark, args.data_dir, args.out), tables.table_path(args.out, "repairs"))
        return 0
    if args.command == "detail":
        table = reports.publication_table(spark, args.data_dir, args.year, args.hide_empty, args.institutions)
        write_csv(table.coalesce(1).sortWithinPartitions("pos"), args.out, mode="overwrite")
        return 0
    print(export(spark, args.job, args.data_dir, args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())

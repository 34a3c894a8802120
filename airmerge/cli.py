"""Align, merge and summarise research-flight data on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airmerge import jobs
from airmerge.functions.size_bins import SizeGrid
from airmerge.operators.intervals import DaySegment
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.instruments import INSTRUMENT_STAGES
from airmerge.plans.merge.release import publish_release
from airmerge.plans.merge.stages import STAGES, CampaignRun, stages_up_to
from airmerge.plans.merge.update import update_merge, update_stages
from airmerge.plans.nox.detection import QUALITY_LEVELS
from airmerge.plans.nox.excerpts import requested_periods
from airmerge.plans.particles.intake import ingest_exports
from airmerge.plans.report.extract import (
    SERVED_REPORTS,
    ChannelRequest,
    extract_saved_data,
)
from airmerge.plans.report.periods import AIR_CHANNELS, compare_periods
from airmerge.plans.report.products import PRODUCTS, save_products
from airmerge.plans.report.run import REPORTS, build_report_from_saved
from airmerge.session import build_session
from airmerge.sources.archive import InputError
from airmerge.sources.output import OutputFolder
from airmerge.sources.storage import Location
from airmerge.streaming.follow import LIVE_JOBS, follow
from airmerge.streaming.live_table import Inbox

_JOB_OPTIONS = (
    "particle_dir lab_dir flight period quality worst_flag bounds_nm channels segments series field"
    " steps instruments piece_fixes"
).split()


def _create_campaign_run(
    spark: SparkSession, options: argparse.Namespace
) -> CampaignRun:
    campaign = Campaign(spark, options.data_dir, options.particle_dir, options.lab_dir)
    return CampaignRun(campaign, OutputFolder(spark, options.output_dir))


def _call_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Call a job with the options in its signature, exiting on an unsupported job option."""
    job_params = inspect.signature(job).parameters
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    for name in _JOB_OPTIONS:
        if name in provided and name not in job_params:
            raise SystemExit(f"{job.__name__} does not take --{name.replace('_', '-')}")
    return job(
        spark, **{name: value for name, value in provided.items() if name in job_params}
    )


def _build_report_from_saved(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.name not in REPORTS or not options.output_dir:
        raise SystemExit(
            f"--from-saved needs an output folder and one of {', '.join(REPORTS)}"
        )
    return build_report_from_saved(_create_campaign_run(spark, options), options.name)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    stages = stages_up_to(options.stop_after)
    built = _create_campaign_run(spark, options).run(
        stages, redo=stages if options.rebuild else ()
    )
    print(f"built {', '.join(built)}" if built else "everything is up to date")


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    run = _create_campaign_run(spark, options)
    print(f"updated {update_merge(run).count()} flights")
    update_stages(run)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    log_df = publish_release(_create_campaign_run(spark, options))
    log_df.groupBy("product", "republished").count().orderBy(
        "product", "republished"
    ).show()


def _intake(spark: SparkSession, options: argparse.Namespace) -> None:
    if not (options.particle_dir or options.lab_dir):
        raise SystemExit("intake needs --particle-dir, --lab-dir or both")
    dirs = options.output_dir, options.particle_dir, options.lab_dir
    files_df = ingest_exports(spark, *dirs, options.rebuild)
    files_df.groupBy("instrument", "status").count().orderBy(
        "instrument", "status"
    ).show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    counts_df = _call_job(jobs.report_run, spark, options)
    totals_df = counts_df.groupBy("report").sum("n_rows").toDF("report", "rows")
    totals_df.orderBy("report").show(truncate=False)


def _save_result(df: DataFrame, name: str, options: argparse.Namespace) -> None:
    output = OutputFolder(df.sparkSession, options.output_dir)
    name = f"results/{name}"
    if options.csv:
        print(f"saved {output.csv(name).publish(df)}")
    else:
        output.table(name).replace(df)
        print(f"saved {output.table(name).versions.require().path}")


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = getattr(jobs, options.name)
    if options.segment_table:
        options.segments = spark.read.parquet(options.segment_table)
    result_df = (
        _build_report_from_saved(spark, options)
        if options.from_saved
        else _call_job(job, spark, options)
    )
    if options.output_dir:
        _save_result(result_df, options.name, options)
    else:
        result_df.show()


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    filters = (
        options.columns,
        options.containing,
        options.without,
        options.not_containing,
    )
    filters += options.flight, options.period
    if options.report and any(filters):
        raise SystemExit("ask for either a report, or columns and rows")
    request = options.report or ChannelRequest(*filters)
    result_df = extract_saved_data(spark, options.data_dir, options.output_dir, request)
    _save_or_show(result_df, options.report or "extract", options)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    periods = requested_periods(
        Campaign(spark, options.data_dir), options.flight, options.period
    )
    output = OutputFolder(spark, options.output_dir)
    channels = options.channels or AIR_CHANNELS
    _save_or_show(compare_periods(output, periods, channels), "periods", options)


def _save_or_show(df: DataFrame, name: str, options: argparse.Namespace) -> None:
    if options.save_as or options.csv:
        _save_result(df, options.save_as or name, options)
    else:
        df.show()


def _products(spark: SparkSession, options: argparse.Namespace) -> None:
    diameters = options.centres or options.bounds
    grid = (
        SizeGrid(diameters, bool(options.centres), options.log10) if diameters else None
    )
    dirs = options.data_dir, options.output_dir, options.particle_dir, options.lab_dir
    for name, df in save_products(spark, *dirs, grid, options.only).items():
        print(f"saved {df.count()} rows of {name}")


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    inbox = Inbox(Location(spark, options.inbox_dir))
    output = OutputFolder(spark, options.output_dir)
    while True:
        follow(options.name, Campaign(spark, options.data_dir), inbox, output)
        if not options.every:
            return
        time.sleep(options.every)


def _day_segment(text: str) -> DaySegment:
    name, start, end = text.rsplit(":", 2)
    return DaySegment(name, float(start), float(end), include_end=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airmerge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    def add_command(name: str, handler, summary: str, job_names: Sequence[str] = ()):
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=handler)
        if job_names:
            sub.add_argument(
                "name", choices=job_names, metavar="name", help="see the list command"
            )
        sub.add_argument("data_dir", help="folder of the raw Parquet tables")
        return sub

    merge = add_command(
        "merge", _merge, "build and publish the merged tables, resuming earlier work"
    )
    update = add_command(
        "update", _update, "update the merge for newly landed files only"
    )
    release = add_command(
        "release", _release, "publish what changed in both merges, with a log"
    )
    report = add_command(
        "report", _report, "save the tables behind the campaign report"
    )
    extract = add_command(
        "extract", _extract, "give channels or a report table of the saved merge"
    )
    compare = add_command(
        "compare", _compare, "compare periods of the saved merge with their margins"
    )
    products = add_command(
        "products", _products, "save the particle, size and canister tables"
    )
    job = add_command(
        "job", _job, "run one job, and show or save its result", jobs.__all__
    )
    live = add_command(
        "follow", _follow, "keep a live table up to date", list(LIVE_JOBS)
    )
    intake = subparsers.add_parser(
        "intake", help="read export folders, and account for every file"
    )
    intake.set_defaults(action=_intake)
    intake.add_argument(
        "--rebuild", action="store_true", help="read unchanged files again too"
    )

    live.add_argument(
        "inbox_dir", help="folder in which raw files land, a subfolder per table"
    )
    for sub in (
        merge,
        update,
        release,
        report,
        extract,
        compare,
        products,
        live,
        intake,
    ):
        sub.add_argument("output_dir")
    job.add_argument("output_dir", nargs="?")
    for sub in (merge, update, release, report, products, job, intake):
        sub.add_argument(
            "--particle-dir", help="read the particle exports from this folder tree"
        )
        sub.add_argument(
            "--lab-dir", help="read the laboratory's CSV files from this folder tree"
        )
    stage_names = [stage.name for stage in STAGES]
    merge.add_argument("--stop-after", choices=stage_names, default=stage_names[-1])
    merge.add_argument(
        "--rebuild", action="store_true", help="redo finished stages too"
    )
    for sub in (job, extract, compare):
        sub.add_argument(
            "--csv", action="store_true", help="save CSV instead of Parquet"
        )
        sub.add_argument("--flight", help="only this flight")
        sub.add_argument(
            "--period", type=datetime.fromisoformat, nargs=2, help="and only from, to"
        )
    for sub in (job, compare):
        sub.add_argument(
            "--channels", nargs="+", help="the channels to compare periods by"
        )
    for sub in (extract, compare):
        sub.add_argument(
            "--save-as", metavar="NAME", help="save the answer as results/NAME"
        )
    job.add_argument(
        "--from-saved", action="store_true", help="start from the saved merges"
    )
    job.add_argument(
        "--bounds-nm", type=float, nargs="+", help="size_distributions: the grid"
    )
    segment_group = job.add_mutually_exclusive_group()
    segments_help = (
        "lod_comparison, lod_segment_agreement: NAME:FROM:TO, in seconds of the day"
    )
    segment_group.add_argument(
        "--segments", type=_day_segment, nargs="+", help=segments_help
    )
    segment_group.add_argument(
        "--segment-table", help="or Parquet: flight_id, segment, start_ts, end_ts"
    )
    job.add_argument(
        "--series",
        action="store_const",
        const=True,
        help="and measurements, not counts",
    )
    job.add_argument(
        "--field", help="model_track_evaluation: Parquet with lat, lon, alt, value"
    )
    job.add_argument(
        "--steps", type=float, nargs=3, help="and its steps in degrees and metres"
    )
    job.add_argument(
        "--instruments", nargs="+", choices=INSTRUMENT_STAGES, help="those to merge"
    )
    job.add_argument(
        "--piece-fixes", type=int, help="track_simplify: fixes thinned together"
    )
    job.add_argument(
        "--quality", choices=QUALITY_LEVELS, help="nox_excerpts: the worst admitted"
    )
    job.add_argument(
        "--worst-flag", type=int, help="nox_ticks: 0 good, 1 reduced, 2 suspect"
    )
    for flag, help_text in {
        "--columns": "keep these columns",
        "--containing": "keep the columns whose names contain one of these texts",
        "--without": "drop these columns where present",
        "--not-containing": "drop the columns whose names contain one of these texts",
    }.items():
        extract.add_argument(flag, nargs="+", default=(), help=help_text)
    extract.add_argument(
        "--report", choices=SERVED_REPORTS, help="give this table instead"
    )
    grid_group = products.add_mutually_exclusive_group()
    grid_group.add_argument(
        "--centres", type=float, nargs="+", help="the size grid's bin centres"
    )
    grid_group.add_argument(
        "--bounds", type=float, nargs="+", help="the size grid's lower bounds"
    )
    products.add_argument(
        "--log10", action="store_true", help="the grid is in log10 nm, not nm"
    )
    products.add_argument("--only", nargs="+", choices=PRODUCTS, default=list(PRODUCTS))
    live.add_argument("--every", type=int, metavar="SECONDS", help="keep running")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        live_jobs = [job for job, _ in LIVE_JOBS.values()]
        for job in [*(getattr(jobs, name) for name in jobs.__all__), *live_jobs]:
            print(f"{job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airmerge").setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except (InputError, FileNotFoundError) as error:
        print(f"airmerge: {error}", file=sys.stderr)
        return 1
    return 0

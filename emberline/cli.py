"""Command-line interface: run a job, run the pipeline, generate test data, or query the pipeline's tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from emberline.functions.clock import SECOND
from emberline.operators.cleansing import parse_event_time
from emberline.operators.reports import build_dashboard, register_views
from emberline.operators.synthetic import synthetic_readings
from emberline.plans.catalog import JOBS
from emberline.schemas import FeedSchema
from emberline.session import build_session
from emberline.sources import folders
from emberline.sources.landing import FRAMINGS, stream_landed_files, write_landing
from emberline.sources.layers import Lake
from emberline.sources.tables import read_table
from emberline.streaming.monitor import LiveMonitor
from emberline.streaming.pipeline import (
    LAYERS,
    GoldConfig,
    run_pipeline,
    running_pipeline,
)
from emberline.streaming.runner import await_termination


def _show_table(title: str, df: DataFrame, options: argparse.Namespace) -> None:
    print(title)
    df.show(options.rows, truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job over a data folder."""
    job = JOBS[options.job]
    if options.out and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables, so it takes no --out; use --save to store its result"
        )
    result = job(
        build_session(options.master),
        options.data,
        **({"out_dir": options.out} if options.out else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        _show_table(options.job, result, options)


def _run_feed(options: argparse.Namespace) -> None:
    """Write synthetic readings for the roster's devices to the landing zone: one per second, ending now."""
    roster = read_table(build_session(options.master), options.data, "device_roster")
    start = datetime.now(UTC) - options.readings * SECOND
    readings = synthetic_readings(
        roster, options.readings, seed=options.seed, start=start, step=SECOND
    )
    print(
        write_landing(
            parse_event_time(readings), Lake(options.base).landing, options.per_file
        )
    )


def _run_pipeline(options: argparse.Namespace) -> None:
    """Process landed files through the Bronze, Silver and Gold layers."""
    spark = build_session(options.master)
    feed_schema = FeedSchema(dict(options.field), options.time_pattern)
    lake = Lake(
        options.base, options.framing, feed=feed_schema, archiving=options.archive
    )
    layers = options.layer or LAYERS
    gold_config = GoldConfig(options.threshold, options.lateness, options.max_ahead)
    if options.every is None:
        run_pipeline(spark, lake, layers, gold_config)
    else:
        with running_pipeline(spark, lake, options.every, layers, gold_config):
            spark.streams.awaitAnyTermination()


def _run_monitor(options: argparse.Namespace) -> None:
    """Update the live counters and device cards from landed files, and show them."""
    spark = build_session(options.master)
    lake = Lake(options.base)
    monitor = LiveMonitor(spark, lake.table("monitor"))
    files = stream_landed_files(spark, lake.landing).withColumnRenamed(
        "_input_file_name", "file_name"
    )
    await_termination(monitor.start(files, options.every))
    _show_table("counters", monitor.read_counters(), options)
    _show_table(
        "cards",
        monitor.read_cards(read_table(spark, options.data, "device_roster")),
        options,
    )


def _run_dashboard(options: argparse.Namespace) -> None:
    """Show the reports and widgets, or run a SQL query against the layer views."""
    spark = build_session(options.master)
    lake = Lake(options.base)
    if not folders.exists(spark, lake.table("gold")):
        raise SystemExit(
            f"{options.base} has no Gold layer yet; run the pipeline first"
        )
    register_views(**lake.snapshot(spark)._asdict())
    panels = (
        {"result": spark.sql(options.sql)}
        if options.sql
        else build_dashboard(spark, as_of=datetime.now(UTC))
    )
    for title, df in panels.items():
        _show_table(title, df, options)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_field(text: str) -> tuple[str, str]:
    name, data_type = text.split(":")
    return name, data_type


def _build_parser() -> argparse.ArgumentParser:
    spark, data, base, display, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    spark.add_argument("--master", help="Spark master; leave it out under spark-submit")
    data.add_argument("--data", required=True, help="folder with the input tables")
    base.add_argument(
        "base", help="folder with landing_zone, the layers and their checkpoints"
    )
    display.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    stream.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running instead of ending when done",
    )

    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job, spark, data, display)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--out", help="folder for the tables and checkpoints that the job keeps"
    )
    run.add_argument(
        "--save",
        help="new folder to write the result to, as Parquet, instead of showing it",
    )
    feed = add_command("feed", _run_feed, spark, base, data)
    feed.add_argument(
        "--readings",
        type=int,
        default=3600,
        help="readings to land (default: %(default)s)",
    )
    feed.add_argument(
        "--per-file",
        type=int,
        default=5,
        help="readings per file (default: %(default)s)",
    )
    feed.add_argument("--seed", type=int, default=0)
    pipeline = add_command("pipeline", _run_pipeline, spark, base, stream)
    pipeline.add_argument(
        "--layer", choices=LAYERS, action="append", help="run only this layer's stream"
    )
    pipeline.add_argument(
        "--threshold",
        type=float,
        default=GoldConfig.threshold,
        help="degrees above which to alert",
    )
    pipeline.add_argument(
        "--lateness",
        type=_parse_seconds,
        default=GoldConfig.lateness,
        help="seconds to keep windows open",
    )
    pipeline.add_argument(
        "--max-ahead",
        type=_parse_seconds,
        help="keep clocks further ahead, in seconds, out of Gold",
    )
    pipeline.add_argument(
        "--framing",
        choices=FRAMINGS,
        default="array",
        help="one JSON array per file, or JSON Lines",
    )
    pipeline.add_argument(
        "--field",
        type=_parse_field,
        action="append",
        default=[],
        help="a further field, as NAME:double",
    )
    pipeline.add_argument(
        "--time-pattern",
        default=FeedSchema.time_pattern,
        help="regular expression for valid ISO times",
    )
    pipeline.add_argument(
        "--archive",
        action="store_true",
        help="move ingested files out of the landing folder",
    )
    add_command("monitor", _run_monitor, spark, base, data, stream, display)
    add_command("dashboard", _run_dashboard, spark, base, display).add_argument(
        "--sql", help="query over the iot_*_view views"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    options.action(options)

"""Load, analyse and publish world-news event feeds with Spark."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newstide.files import read_text
from newstide.jobs.analytics import RESULT_SPECS, publication_report, publish_results
from newstide.jobs.chain import load_and_publish
from newstide.jobs.compaction import raw_history_compaction
from newstide.jobs.heatmap import add_increment, read_increment_actions, heatmap_table
from newstide.jobs.load import join_index_to_downloads, load_files, load_report
from newstide.jobs.ranked_report import sort_for_display, fetch_top_rows, format_report
from newstide.jobs.reach import add_mentions, daily_reach_table, reach_by_period
from newstide.jobs.report import REPORT_FILE, exploration_report_job
from newstide.jobs.retention import RAW_RETENTION, enforce_retention
from newstide.jobs.serving import country_summary, describe_database
from newstide.jobs.verify import (
    COUNTRY_CODES_TABLE,
    UnreadableTableError,
    verify_tables_job,
)
from newstide.models.classifier import open_events
from newstide.models.forecast import conflicts_tomorrow
from newstide.plans.quality import audit_regions
from newstide.queries import QUERIES
from newstide.scratch import create_scratch_folder
from newstide.session import build_session
from newstide.sinks.catalog import FAILED, register_tables
from newstide.sinks.feed_store import FeedStore
from newstide.sinks.merge import UnfinishedMergeError
from newstide.sinks.results import ResultSink
from newstide.sources.layouts import BY_DAY, BY_SLICE
from newstide.sources.regions import DuplicateCodesError, read_region_csv
from newstide.sources.staged import read_archive_files, read_index_files
from newstide.sources.tables import (
    read_downloads,
    read_events,
    read_index,
    read_mentions,
    read_regions,
)
from newstide.streaming.cycle import summarize_live_slices, run_cycle
from newstide.streaming.mentions import read_sliding_windows
from newstide.streaming.runner import EVERY_SLICE, Schedule
from newstide.text import format_table

log = logging.getLogger("newstide")

Arguments = argparse.Namespace

SCORERS = {scorer.__name__: scorer for scorer in (conflicts_tomorrow, open_events)}

# The exit status of a command that did its work but left expired rows of an earlier run on disk.
EXIT_EXPIRED_ON_DISK = 3


def _show(rows: DataFrame, args: Arguments) -> None:
    first = rows.take(args.rows + 1)
    print(format_table(rows.columns, first[: args.rows]), end="\n\n")
    if len(first) > args.rows:
        print(f"Only the first {args.rows} rows are shown.")


def _save_and_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        sink = ResultSink(args.output)
        sink.write(args.name, rows)
        rows = sink.read(rows.sparkSession, args.name, rows.schema)
    _show(sort_for_display(rows, args.name), args)


def _show_retention_status(store: FeedStore) -> int:
    """Print what became of each folder with expired rows, and return the exit status."""
    expiry = store.last_expiry
    outcomes = [
        (folder, outcome)
        for outcome, folders in asdict(expiry).items()
        for folder in folders
    ]
    print(format_table(["expired_folder", "outcome"], sorted(outcomes)))
    return EXIT_EXPIRED_ON_DISK if expiry.left_on_disk or expiry.left_untrimmed else 0


def _read_input_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.saved_from:
        index = read_index_files(spark, f"{args.input}/index")
        return join_index_to_downloads(
            index, read_archive_files(spark, f"{args.input}/archives", args.saved_from)
        )
    return join_index_to_downloads(
        read_index(spark, args.input), read_downloads(spark, args.input)
    )


def _load_regions(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.regions_csv:
        return read_region_csv(
            spark, args.regions_csv, args.keep_duplicate_regions, dict(args.region)
        )
    return read_regions(spark, args.input)


def _build_sink(args: Arguments) -> ResultSink:
    return ResultSink(
        args.results, args.format, dict(args.option + args.secret), args.table_option
    )


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.every, args.files_per_batch, args.max_file_age)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the listed downloads into the three raw tables."""
    store = FeedStore(spark, args.output)
    _show(
        load_report(store, load_files(_read_input_files(spark, args), store)).orderBy(
            "batch_ts", "feed"
        ),
        args,
    )


def cycle(spark: SparkSession, args: Arguments) -> int:
    """Load downloads as they arrive, keep their last hour and, given a place for results, republish those."""
    store = FeedStore(spark, args.output)

    def republish() -> None:
        if args.results or args.table_option:
            publish_results(
                spark, store.root, _build_sink(args), regions=_load_regions(spark, args)
            )

    run_cycle(
        args.input,
        store,
        _build_schedule(args),
        args.horizon,
        republish,
        args.saved_from,
    )
    _show(summarize_live_slices(store).orderBy("batch_ts", "feed"), args)
    return _show_retention_status(store)


def analytics(spark: SparkSession, args: Arguments) -> None:
    """Publish the twenty result tables."""
    published = publish_results(
        spark,
        args.input,
        _build_sink(args),
        regions=_load_regions(spark, args),
        since=args.since,
        before=args.before,
    )
    _show(publication_report(published), args)


def chain(spark: SparkSession, args: Arguments) -> int:
    """Load, expire, analyse and publish in one run."""
    store = FeedStore(spark, args.output)
    _show(
        load_and_publish(
            _read_input_files(spark, args),
            _load_regions(spark, args),
            store,
            _build_sink(args),
            args.horizon,
        ),
        args,
    )
    return _show_retention_status(store)


def explore(spark: SparkSession, args: Arguments) -> None:
    """Print the exploration report."""
    output = args.output or create_scratch_folder(spark, "report")
    totals = exploration_report_job(spark, args.input, output)
    print(read_text(spark, f"{output}/{REPORT_FILE}"))
    _show(totals.orderBy("section"), args)


def verify(spark: SparkSession, args: Arguments) -> None:
    """Check that the feeds can be read, and print their columns and country codes."""
    output = args.output or create_scratch_folder(spark, "verify")
    _show(
        verify_tables_job(spark, args.input, output).orderBy("table_name", "position"),
        args,
    )
    _show(
        ResultSink(output)
        .read(spark, COUNTRY_CODES_TABLE)
        .orderBy("actiongeo_countrycode"),
        args,
    )


def regions(spark: SparkSession, args: Arguments) -> None:
    """Audit the region list, and print its faulty codes with the events that they affect."""
    audit = audit_regions(_load_regions(spark, args), read_events(spark, args.input))
    _show(
        audit.filter("status != 'ok'").orderBy(
            audit.event_count.desc(), "country_code"
        ),
        args,
    )


def register(spark: SparkSession, args: Arguments) -> int:
    """Register the published results as SQL tables and describe them."""
    outcomes = register_tables(spark, _build_sink(args), RESULT_SPECS, args.database)
    print(
        format_table(["result_table", "registration"], list(outcomes.items())),
        end="\n\n",
    )
    if set(outcomes.values()) != {FAILED}:
        _show(
            describe_database(spark, args.database).orderBy("result_table", "position"),
            args,
        )
    return int(FAILED in outcomes.values())


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print one line per country from the published results."""
    register_tables(spark, _build_sink(args), RESULT_SPECS, args.database)
    _show(country_summary(spark, args.database).orderBy("pais"), args)


def report(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of each published table, the largest first where it has a leading measure."""
    print(format_report(fetch_top_rows(spark, _build_sink(args))))


def retain(spark: SparkSession, args: Arguments) -> int:
    """Expire the raw rows of a store that are older than the horizon."""
    store = FeedStore(spark, args.store, BY_DAY if args.by_day else BY_SLICE)
    _show(enforce_retention(store, args.as_of, args.horizon), args)
    return _show_retention_status(store)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the raw history as daily folders without exact copies."""
    _show(
        raw_history_compaction(spark, args.input, args.output, args.day).orderBy(
            "batch_date", "table_name"
        ),
        args,
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Add a named delivery to the heat map and the daily reach, which outlive the raw data."""
    heatmap = heatmap_table(spark, args.output)
    reach = daily_reach_table(spark, args.output)
    add_increment(heatmap, args.delivery, read_events(spark, args.input))
    add_mentions(reach, args.delivery, read_mentions(spark, args.input))
    _show(
        read_increment_actions(heatmap, args.delivery).groupBy("action").count(), args
    )
    _show(reach_by_period(reach.read()).orderBy("level", "period"), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, or resume the one that wrote to the same output."""
    _show(
        QUERIES[args.name](spark, args.input, args.output, _build_schedule(args)), args
    )


def windows(spark: SparkSession, args: Arguments) -> None:
    """Print the busiest 24-hour windows of a stream of mention counts, which may still be running."""
    _show(
        read_sliding_windows(spark, args.counts, args.since).orderBy(
            "menciones_24h", ascending=False
        ),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run any named query; with an output, its whole result is saved there beside what it writes itself."""
    writes = (
        {"output": args.output} if _has_parameter(QUERIES[args.name], "output") else {}
    )
    _save_and_show(QUERIES[args.name](spark, args.input, **writes), args)


def score(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model: forecast tomorrow's conflicts, or rate the events that may still escalate."""
    _save_and_show(SCORERS[args.name](spark, args.input, args.models), args)


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _assignment(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _secret(text: str) -> tuple[str, str]:
    key, variable = _assignment(text)
    if variable not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable for {key} is not set"
        )
    return key, os.environ[variable]


def _minutes(text: str) -> timedelta:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a whole number of minutes")
    return timedelta(minutes=int(text))


def _utc_time(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant


def _input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="data folder to read")


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write the tables to")


def _optional_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="folder to keep the outcome in")


def _period_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--since",
        type=_utc_time,
        help="only deliveries from this ISO time on, UTC unless stated",
    )
    parser.add_argument(
        "--before", type=_utc_time, help="only deliveries before this time"
    )


def _download_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--saved-from",
        metavar="URL",
        help="read plain files from index/ and archives/, saved from this base url",
    )


def _region_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("region list")
    group.add_argument(
        "--regions-csv", help="CSV file to use instead of the table country_regions"
    )
    group.add_argument(
        "--keep-duplicate-regions",
        action="store_true",
        help="count a code once per listing in it",
    )
    group.add_argument(
        "--region",
        type=_assignment,
        action="append",
        default=[],
        metavar="CODE=REGION",
        help="override a code in it",
    )


def _sink_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("result tables")
    place = group.add_mutually_exclusive_group(required=required)
    place.add_argument("--results", help="folder of the result tables")
    place.add_argument(
        "--table-option", help="option by which a database connector is told the table"
    )
    group.add_argument(
        "--format", default="parquet", help="Spark data source (default: parquet)"
    )
    group.add_argument(
        "--option", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    group.add_argument(
        "--secret",
        type=_secret,
        action="append",
        default=[],
        metavar="NAME=VAR",
        help="option from the environment",
    )


def _database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", default="news_results", help="database of Spark's catalog"
    )


def _horizon_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--horizon",
        type=_minutes,
        default=RAW_RETENTION,
        help="minutes of raw data (default: 60)",
    )


def _schedule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        nargs="?",
        const=EVERY_SLICE.interval,
        help="keep running, every 15 minutes unless given",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="cut a backlog into batches of this many files",
    )
    parser.add_argument(
        "--max-file-age",
        default=Schedule.max_file_age,
        help="forget and skip files this much older, such as 30d",
    )


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    parser = argparse.ArgumentParser(prog="newstide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        for add_options in option_groups:
            add_options(command)
        command.add_argument(
            "--rows",
            type=int,
            default=300,
            help="how many rows to print (default: 300)",
        )
        command.set_defaults(run=run)
        return command

    in_and_out = (_input_options, _output_options)
    optional_sink = partial(_sink_options, required=False)
    add(load, *in_and_out, _download_options)
    add(
        cycle,
        *in_and_out,
        _download_options,
        _schedule_options,
        _horizon_options,
        optional_sink,
        _region_options,
    )
    add(analytics, _input_options, _period_options, _sink_options, _region_options)
    add(
        chain,
        *in_and_out,
        _download_options,
        _horizon_options,
        _sink_options,
        _region_options,
    )
    add(explore, _input_options, _optional_output)
    add(verify, _input_options, _optional_output)
    add(regions, _input_options, _region_options).set_defaults(
        keep_duplicate_regions=True
    )
    add(register, _sink_options, _database_options)
    add(dashboard, _sink_options, _database_options)
    add(report, _sink_options)

    command = add(retain, _horizon_options)
    command.add_argument("--store", required=True, help="folder of raw tables")
    command.add_argument(
        "--by-day",
        action="store_true",
        help="the store has daily folders and not slices",
    )
    command.add_argument(
        "--as-of",
        type=_utc_time,
        help="ISO time, UTC unless stated (default: newest delivery)",
    )

    command = add(compact, *in_and_out)
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="only this delivery day",
    )

    command = add(refresh, *in_and_out)
    command.add_argument(
        "--delivery",
        required=True,
        help="name of the input; each name is added only once",
    )

    command = add(stream, *in_and_out, _schedule_options)
    command.add_argument(
        "name",
        choices=[
            name for name, job in QUERIES.items() if _has_parameter(job, "schedule")
        ],
    )

    command = add(windows)
    command.add_argument(
        "--counts",
        required=True,
        help="output of stream_hourly_mentions or stream_sliding_24h",
    )
    command.add_argument(
        "--since", type=_utc_time, help="only windows that end after this ISO time"
    )

    command = add(score, _input_options, _optional_output)
    command.add_argument("name", choices=SCORERS)
    command.add_argument(
        "--models",
        required=True,
        help="output folder of the query that fitted the model",
    )

    command = add(query, _input_options, _optional_output)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    purposes = [
        (name, function.__doc__.splitlines()[0]) for name, function in QUERIES.items()
    ]
    command.epilog = format_table(["query", "purpose"], purposes)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(f"newstide {args.run.__name__}"), args) or 0
    except (DuplicateCodesError, UnfinishedMergeError, UnreadableTableError) as error:
        log.error("%s", error)
        return 1

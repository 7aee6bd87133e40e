"""The command line. Topics, the dimension and the windows are set through the environment."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import jobs
from fleetgauge.operators import dashboard
from fleetgauge.operators.archive import TARGET_FILE_BYTES, EventArchive
from fleetgauge.operators.encoding import encode_request_messages
from fleetgauge.operators.validation import filter_valid, parse_valid_events
from fleetgauge.plans.catalog import discover_queries
from fleetgauge.schemas import (
    AGENT_TYPES,
    ARRIVAL_ORDER,
    LATENCY_AND_CALLS,
    REQUEST_SCHEMA,
    TYPE_UPDATE_SCHEMA,
)
from fleetgauge.settings import Settings
from fleetgauge.sources.dataset import (
    Dataset,
    read_file,
    stream_parquet,
    with_file_position,
)
from fleetgauge.sources.stored import Delivery
from fleetgauge.sources.topics import with_topic_position
from fleetgauge.sources.workspace import clear_work_folders, new_work_folder
from fleetgauge.streaming import correcting, progress, routing, serving, windows
from fleetgauge.streaming.metrics_job import snapshot_types, start_metrics_job
from fleetgauge.streaming.runner import Runner

_WINDOW_JOBS = {
    "sliding": windows.start_sliding_metrics,
    "approximate": windows.start_approximate_metrics,
    "hourly": windows.start_hourly_rollup,
    "sessions": windows.start_activity_sessions,
    "alerts": windows.start_slow_type_alerts,
}
_OTHER_STREAMING_JOBS = ("updating", "renaming", "archive", "late-events", "progress")
_DASHBOARD_JOBS = ("history", "current-values")
_FIXED_PAIR_COMMANDS = ("stream", "redrive", "dashboard")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        settings = Settings.from_env()
    except ValueError as error:
        parser.error(str(error))
    if options.command in _FIXED_PAIR_COMMANDS and settings.pair != LATENCY_AND_CALLS:
        parser.error(
            f"{options.command} works only with the default AVERAGED_FIELD and MEDIAN_FIELD"
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = _build_spark_session(settings)
    options.run(spark, settings, options)
    clear_work_folders(spark)


def _metrics(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Run the main job: from TOPIC_IN to a record per agent type and window in TOPIC_OUT."""
    start_metrics_job(spark, settings).awaitTermination()


def _stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Run one of the other streaming jobs into a folder."""
    job = options.job
    output_path = options.output
    watermark_seconds = settings.watermark_seconds
    reads_metrics = job in _DASHBOARD_JOBS
    topic = (
        settings.metrics_topic(spark) if reads_metrics else settings.event_topic(spark)
    )
    consumer_group = (
        settings.dashboard_group if reads_metrics else settings.consumer_group
    )
    inputs = (
        settings.topic_in,
        settings.topic_out,
        consumer_group,
        options.requests,
        options.updates,
    )
    sink_args = output_path, Runner.for_job(spark, settings, job, *inputs, output_path)

    def read_events(streaming: bool = True) -> DataFrame:
        if options.requests:
            read = stream_parquet if streaming else read_file
            return filter_valid(
                with_file_position(read(spark, options.requests, REQUEST_SCHEMA))
            )
        decoded = parse_valid_events(
            with_topic_position(topic.read_stream() if streaming else topic.read())
        )
        return decoded.withColumnRenamed("broker_ts", "received_ts")

    def read_types() -> DataFrame:
        return snapshot_types(settings.dimension(spark))

    match job:
        case "updating":
            query = correcting.start_updating_metrics(
                read_events(), read_types(), *sink_args
            )
        case "renaming":
            if not options.updates:
                raise SystemExit("the renaming job needs --updates")
            updates = stream_parquet(spark, options.updates, TYPE_UPDATE_SCHEMA)
            reread_events = partial(read_events, streaming=False)
            query = correcting.start_renaming_metrics(
                read_events(), reread_events, updates, read_types(), *sink_args
            )
        case "archive":
            query = routing.start_event_archive(
                topic.read_stream(), read_types(), *sink_args
            )
        case "late-events":
            query = routing.start_late_event_output(
                topic.read_stream(), *sink_args, watermark_seconds
            )
        case "progress":
            query = progress.start_progress_log(
                topic.read_stream(), *sink_args, consumer_group
            )
        case "history":
            max_records = settings.dashboard_maxlen
            query = serving.start_recent_history(
                topic.read_stream(), *sink_args, max_records
            )
        case "current-values":
            query = serving.start_current_values(
                topic.read_stream(), *sink_args, settings.label_zone
            )
        case _:
            query = _WINDOW_JOBS[job](
                read_events(), read_types(), *sink_args, watermark_seconds
            )
    query.awaitTermination()


def _maintain(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Expire an archive's old dates, compact the others, and print the folders that are now unused."""
    archive = EventArchive(spark, options.archive)
    archive.maintain(options.cut_off, options.file_bytes)
    for path in archive.table.superseded():
        print(json.dumps({"unused": path}))


def _redrive(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Move the dead letters that pass under today's dimension into their archive."""
    EventArchive(spark, options.archive).redrive(
        snapshot_types(settings.dimension(spark))
    )


def _seed(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Upsert a file of id and type_name into the dimension, creating it if it is absent."""
    jobs.seed_dimension(
        settings.dimension(spark), read_file(spark, options.file, AGENT_TYPES)
    )


def _update(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Apply a log of updates to the dimension, and print those that are rejected."""
    updates = read_file(spark, options.file, TYPE_UPDATE_SCHEMA)
    _print_json_lines(
        jobs.update_dimension(settings.dimension(spark), updates), settings
    )


def _publish(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish a file of collected requests to TOPIC_IN."""
    sink = settings.console() if options.dry_run else settings.event_topic(spark)
    sink.publish(
        encode_request_messages(
            read_file(spark, options.file, REQUEST_SCHEMA), settings.pair
        )
    )


def _consume(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Follow TOPIC_OUT from its beginning, or from where DASHBOARD_GROUP left off."""

    def print_batch(messages: DataFrame, batch: Delivery) -> None:
        settings.console().publish(messages.orderBy(*ARRIVAL_ORDER))

    if consumer_group := settings.dashboard_group:
        runner = Runner.for_job(
            spark, settings, "consume", settings.topic_out, consumer_group
        )
    else:
        runner = Runner(new_work_folder(spark, "consume"), settings.trigger_seconds)
    runner.for_each_delivery(
        settings.metrics_topic(spark).read_stream(), print_batch
    ).awaitTermination()


def _dashboard(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Print one dashboard refresh from TOPIC_OUT: its chart points, or only the latest values."""
    if options.history:
        history = serving.history_table(spark, options.history).read()
    else:
        messages = settings.metrics_topic(spark).read()
        history = dashboard.recent_history(messages, settings.dashboard_maxlen)
    view = replace(dashboard.View.from_link(options.link), hidden=options.hide)
    points = dashboard.build_refresh(history, view)
    if options.latest:
        points = points.filter("is_latest")
    _print_json_lines(
        points.orderBy(*dashboard.dictionary_order(), "time_label"), settings
    )


def _backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Rebuild the metrics of all of TOPIC_IN, late events included, as a table by date."""
    messages = settings.event_topic(spark).read()
    agent_types = snapshot_types(settings.dimension(spark))
    jobs.backfill(
        messages,
        agent_types,
        options.output,
        settings.window_minutes,
        settings.label_zone,
        settings.pair,
    )


def _run(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run all stages on a dataset: dimension, publishing, metrics and latest values."""
    latest_values = jobs.run_pipeline(Dataset(spark, options.data), settings)
    _print_json_lines(latest_values.orderBy(*dashboard.dictionary_order()), settings)


def _query(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Run a named query on a dataset, and print or save its rows."""
    query = discover_queries()[options.name]
    result = query(
        spark,
        options.data,
        **dict(_parse_query_argument(query, arg) for arg in options.set),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        _print_json_lines(result, settings)


def _parse_query_argument(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` by the parameter's annotation: string, ISO date or datetime, else JSON."""
    name, _, raw_value = assignment.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} takes: {', '.join(parameters) or 'no parameters'}"
        )
    if parameters[name].annotation is str:
        return name, raw_value
    if parameters[name].annotation is date:
        return name, date.fromisoformat(raw_value)
    if parameters[name].annotation is datetime:
        timestamp = datetime.fromisoformat(raw_value)
        return name, timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return name, json.loads(raw_value)


def _print_json_lines(df: DataFrame, settings: Settings) -> None:
    """Print each row as a JSON object on its own line."""
    row_json = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    settings.console().publish(df.select(row_json.alias("msg_value")))


def _build_spark_session(settings: Settings) -> SparkSession:
    builder = SparkSession.builder.appName("fleetgauge")
    if settings.parallelism:
        builder = builder.config("spark.sql.shuffle.partitions", settings.parallelism)
    return builder.getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("metrics", _metrics)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=[*_WINDOW_JOBS, *_OTHER_STREAMING_JOBS, *_DASHBOARD_JOBS]
    )
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--requests", help="a folder of typed requests to read instead of TOPIC_IN"
    )
    stream_parser.add_argument(
        "--updates", help="the folder of dimension updates, for the renaming job"
    )

    maintain_parser = add_command("maintain", _maintain)
    maintain_parser.add_argument("archive")
    maintain_parser.add_argument(
        "cut_off", type=date.fromisoformat, help="the first date to keep"
    )
    maintain_parser.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    add_command("redrive", _redrive).add_argument("archive")

    add_command("seed", _seed).add_argument("file")
    add_command("update", _update).add_argument("file")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("file")
    publish_parser.add_argument(
        "--dry-run", action="store_true", help="print the messages instead"
    )

    add_command("consume", _consume)

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--link", default="", help="filters, such as '?window=15&show=A,B'"
    )
    dashboard_parser.add_argument("--hide", action="append", default=[], metavar="NAME")
    dashboard_parser.add_argument(
        "--latest", action="store_true", help="print only the latest values"
    )
    dashboard_parser.add_argument(
        "--history", metavar="FOLDER", help="read what 'stream history' keeps"
    )

    add_command("backfill", _backfill).add_argument("output")
    add_command("run", _run).add_argument("data")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write Parquet instead of printing"
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser

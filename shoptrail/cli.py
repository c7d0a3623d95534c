"""Run the library's jobs from a shell or a scheduler."""

import argparse
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import MINUTE_MS, SECOND_MS
from shoptrail.jobs import maintenance
from shoptrail.jobs.batch_layer import (
    get_batch_table,
    register_recent_activity_view,
    run_batch_layer,
)
from shoptrail.jobs.erasure import erase_visitors
from shoptrail.jobs.serving import VisitorSketches
from shoptrail.jobs.text_logs import LogBackfill, export_lines
from shoptrail.operators.ingest import BATCH_INTERVAL_MS, encode_messages
from shoptrail.operators.metrics import LOOK_BACK_HOURS
from shoptrail.schemas import CLICK_SCHEMA, LOG_LINE_SCHEMA, SENT_CLICK_SCHEMA
from shoptrail.sources.archive import Archive
from shoptrail.sources.topics import (
    MAX_OFFSETS_OPTION,
    GROUP_ID_OPTION,
    FolderTopic,
    KafkaTopic,
    StartingOffsets,
    Topic,
)
from shoptrail.sources.workspace import scratch_scope
from shoptrail.streaming.archiving import quarantine_table
from shoptrail.streaming.runtime import AVAILABLE_NOW_TRIGGER, processing_time_trigger
from shoptrail.streaming.speed_layer import start_speed_layer, totals_checkpoint
from shoptrail.streaming.totals import IDLE_MS, running_total_views

_KAFKA_PREFIX = "kafka://"
_TOPIC_LOCATION_HELP = (
    f"a folder of message files, or {_KAFKA_PREFIX}HOST:PORT[,HOST:PORT...]"
)
_ARCHIVE_HELP = "the folder of the archive"
_HOUR_HELP = "the start of an hour, in epoch milliseconds"

Command = Callable[[SparkSession, Namespace], None]


def open_topic(
    spark: SparkSession,
    location: str,
    names: Sequence[str] = (),
    start_at: StartingOffsets = "latest",
    options: Iterable[tuple[str, str]] = (),
) -> Topic:
    """The named topics of the Kafka cluster or the folder at ``location``."""
    subscription = {"names": names, "start_at": start_at, "options": dict(options)}
    if location.startswith(_KAFKA_PREFIX):
        return KafkaTopic(spark, location.removeprefix(_KAFKA_PREFIX), **subscription)
    return FolderTopic(spark, location, **subscription)


def _leave_to_owner(folder: str) -> None:
    print(f"you may delete {folder}")


def _show(frame: DataFrame, args: Namespace) -> None:
    frame.show(args.show_rows, truncate=False)


def speed_layer(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's clicks and keep running counts and visitors per product and hour."""
    with start_speed_layer(
        open_topic(spark, args.source, args.topic, args.start_at, args.option),
        Archive(spark, args.archive),
        args.checkpoint,
        trigger=(
            AVAILABLE_NOW_TRIGGER
            if args.once
            else processing_time_trigger(args.batch_seconds * SECOND_MS)
        ),
        idle_ms=args.idle_minutes * MINUTE_MS,
        quarantine=(
            quarantine_table(spark, args.quarantine) if args.quarantine else None
        ),
    ) as running:
        running.await_termination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Answer SQL on ActivityByProduct and VisitorsByProduct, while the speed layer runs or not."""
    for name, frame in running_total_views(
        spark, totals_checkpoint(args.checkpoint)
    ).items():
        frame.createOrReplaceTempView(name)
    _show(spark.sql(args.sql), args)


def batch_layer(spark: SparkSession, args: Namespace) -> None:
    """Count the archive's last hours exactly, store the action counts and print both results."""
    archive = Archive(spark, args.archive)
    output = get_batch_table(spark, args.output)
    result = run_batch_layer(
        archive, output, args.as_of, args.look_back_hours, args.mode
    )
    _show(result.visitors, args)
    _show(result.activity, args)


def query_archive(spark: SparkSession, args: Namespace) -> None:
    """Answer SQL on the view activity, which holds the archive's last hours."""
    register_recent_activity_view(
        Archive(spark, args.archive), args.as_of, args.look_back_hours
    )
    _show(spark.sql(args.sql), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored clicks as messages that the speed layer can read."""
    clicks = spark.read.schema(SENT_CLICK_SCHEMA).parquet(args.clicks)
    topic = open_topic(spark, args.destination, options=args.option)
    topic.publish(encode_messages(clicks, args.topic))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write stored clicks as tab-separated text."""
    export_lines(spark.read.schema(CLICK_SCHEMA).parquet(args.clicks), args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the lines of text logs into an hourly table, and set the bad ones aside."""
    lines = spark.read.schema(LOG_LINE_SCHEMA).parquet(args.lines)
    LogBackfill(spark, args.output, args.quarantine).load(lines)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the archive's small files into few large ones."""
    archive = Archive(spark, args.archive, _leave_to_owner)
    folders = maintenance.compact(archive, args.target_file_bytes, args.before_hour)
    print(f"compacted {folders} folders")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Take the batches that were read again out of the archive."""
    maintenance.drop_reread_batches(Archive(spark, args.archive, _leave_to_owner))


def refill(spark: SparkSession, args: Namespace) -> None:
    """Append the clicks that the archive skipped, as far as the topic still holds them."""
    messages = open_topic(spark, args.source, args.topic, options=args.option).read()
    archive = Archive(spark, args.archive, _leave_to_owner)
    print(
        f"recovered {maintenance.backfill_gaps(archive, messages, args.from_hour).count()} clicks"
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Save the figures of old hours, and take those hours out of the archive."""
    archive = Archive(spark, args.archive, _leave_to_owner)
    summary = maintenance.ExpiredHours(spark, args.summary)
    maintenance.expire_hours(archive, args.before_hour, summary)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase visitors from the archive and its hourly tables. Delete the printed folders after."""
    erase_visitors(
        spark.read.schema("visitor string").parquet(args.requests),
        Archive(spark, args.archive, _leave_to_owner),
        get_batch_table(spark, args.counts, _leave_to_owner),
        VisitorSketches(spark, args.sketches, _leave_to_owner).table,
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report or job over a dataset folder."""
    result = pkgutil.resolve_name(f"shoptrail.plans.{args.name}")(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. It stores the chosen one in ``run``."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--show-rows", type=int, default=20, help="rows to print of each result"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, **required: str) -> Callable[..., argparse.Action]:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option, meaning in required.items():
            options.add_argument(f"--{option}", required=True, help=meaning)
        return options.add_argument

    repeated = {"action": "append", "default": []}
    topics = repeated | {"metavar": "NAME", "help": "a topic to read; may be repeated"}
    client_settings = repeated | {
        "type": _setting,
        "metavar": "NAME=VALUE",
        "help": f"for the Kafka connector, such as {GROUP_ID_OPTION} or {MAX_OFFSETS_OPTION}; may be repeated",
    }

    def look_back(add: Callable[..., argparse.Action]) -> None:
        add("--as-of", type=int, help="epoch seconds; the default is now")
        add("--look-back-hours", type=int, default=LOOK_BACK_HOURS)

    add = command(
        speed_layer,
        source=_TOPIC_LOCATION_HELP,
        archive=_ARCHIVE_HELP,
        checkpoint="a folder",
    )
    add("--topic", **topics)
    add("--option", **client_settings)
    add(
        "--start-at",
        choices=["earliest", "latest"],
        default="latest",
        help="if not archived yet",
    )
    add("--quarantine", help="a folder for the messages that hold no click")
    add("--batch-seconds", type=int, default=BATCH_INTERVAL_MS // SECOND_MS)
    add("--idle-minutes", type=int, default=IDLE_MS // MINUTE_MS)
    add(
        "--once",
        action="store_true",
        help="stop when all waiting messages are processed",
    )

    command(
        query,
        checkpoint="the checkpoint of a speed layer",
        sql="the statement to answer",
    )

    add = command(
        batch_layer, archive=_ARCHIVE_HELP, output="the folder of the batch table"
    )
    look_back(add)
    add("--mode", choices=["append", "replace"], default="append")

    look_back(
        command(query_archive, archive=_ARCHIVE_HELP, sql="the statement to answer")
    )

    add = command(
        publish,
        clicks="Parquet clicks",
        topic="its name",
        destination=_TOPIC_LOCATION_HELP,
    )
    add("--option", **client_settings)

    command(export, clicks="Parquet clicks", output="a new folder")
    command(
        backfill, lines="Parquet log lines", output="a folder", quarantine="a folder"
    )

    add = command(compact, archive=_ARCHIVE_HELP)
    add("--before-hour", type=int, help=_HOUR_HELP)
    add("--target-file-bytes", type=int, default=maintenance.TARGET_FILE_BYTES)

    command(repair, archive=_ARCHIVE_HELP)

    add = command(refill, archive=_ARCHIVE_HELP, source=_TOPIC_LOCATION_HELP)
    add("--topic", **topics)
    add("--option", **client_settings)
    add("--from-hour", type=int, help=f"leave out clicks before this: {_HOUR_HELP}")

    add = command(
        expire,
        archive=_ARCHIVE_HELP,
        summary="the folder for the expired hours' figures",
    )
    add("--before-hour", type=int, required=True, help=_HOUR_HELP)

    tables = {
        "counts": "the folder of the batch table",
        "sketches": "that of the visitor sketches",
    }
    command(
        erase,
        requests="Parquet with the column visitor",
        archive=_ARCHIVE_HELP,
        **tables,
    )

    add = command(plan, data="a dataset folder")
    add("name", help="a function in shoptrail.plans, such as products.product_funnel")
    add(
        "--output",
        help="a new folder for the result; without it, the result is printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("shoptrail")
        .config("spark.ui.enabled", args.ui)
        .getOrCreate()
    )
    with scratch_scope():
        args.run(spark, args)

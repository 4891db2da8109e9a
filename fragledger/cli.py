"""Run the kill feed's jobs and queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fragledger.feed import FeedPipeline
from fragledger.functions.grammar import Grammar
from fragledger.functions.ids import NO_STOP
from fragledger.jobs import producer, reports, serving
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.plans.catalog import QUERIES
from fragledger.reporting import LOGGER, report
from fragledger.schemas import LOG_SCHEMA
from fragledger.session import build_session
from fragledger.sources import pages
from fragledger.sources.archive import TopicArchive
from fragledger.sources.database import Database
from fragledger.sources.store import Store
from fragledger.sources.topics import BATCH_RECORDS, FolderTopic, KafkaTopic, Topic
from fragledger.streaming import event_views, log_views, player_views
from fragledger.streaming.base import DEFAULT_TRIGGER, StreamJob
from fragledger.streaming.database_processor import DatabaseProcessor
from fragledger.streaming.processor import Processor
from fragledger.workspace import temporary_tables

_VIEWS = {
    "events": event_views.UniqueEvents,
    "late-events": event_views.LateEvents,
    "minutes": event_views.MinuteTimeline,
    "revenges": event_views.RevengeKills,
    "players": player_views.PlayerStats,
    "clans": player_views.ClanLeaderboard,
    "streak-alerts": player_views.StreakAlerts,
    "play-sessions": player_views.PlaySessions,
}

_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": _VIEWS},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--archive": {"required": True, "help": "folder of JSON pages"},
    "--file-per-page": {
        "action": "store_true",
        "help": "pages are whole files, not lines",
    },
    "--messages": {"required": True, "help": "Parquet table of chat messages"},
    "--kills": {"required": True, "help": "Parquet table of parsed kill lines"},
    "--logs": {"help": "Parquet table of service logs"},
    "--log-folder": {
        "required": True,
        "help": "folder in which Parquet files of logs arrive",
    },
    "--tables": {"required": True, "help": "folder of the serving tables"},
    "--state": {
        "required": True,
        "help": "folder for the producer's cursor and rejected messages",
    },
    "--target": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder for the result as Parquet; without it, a preview is printed"
    },
    "--topic": {"required": True, "help": "topic folder or, with --kafka, topic name"},
    "--kafka": {"help": "Kafka bootstrap servers"},
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "partitions of the Kafka topic",
    },
    "--unordered": {
        "action": "store_true",
        "help": "let Kafka receive messages in any order",
    },
    "--batch-records": {
        "type": int,
        "default": BATCH_RECORDS,
        "help": "most records in a batch",
    },
    "--records": {"required": True, "help": "folder of the topic's daily archive"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "read only these UTC days",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--strict": {"action": "store_true", "help": "accept only the strict grammar"},
    "--trigger": {
        "default": DEFAULT_TRIGGER,
        "help": "time between batches (%(default)s)",
    },
    "--once": {"action": "store_true", "help": "stop when the stream has caught up"},
    "--start-id": {
        "type": int,
        "required": True,
        "help": "read messages above this id",
    },
    "--stop-id": {
        "type": int,
        "default": NO_STOP,
        "help": "and below this one, unless it is 0",
    },
    "--poll-interval": {
        "type": int,
        "help": "seconds between syncs, as shown on the control page",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time of the report, in ISO form",
    },
    "--left": {"required": True, "help": "clan on the left side"},
    "--right": {"required": True, "help": "clan on the right side"},
    "--jdbc-url": {"required": True, "help": "database that receives the tables"},
    "--text-length": {
        "type": int,
        "help": "create text columns as VARCHAR of this length",
    },
}
_TOPIC_OPTIONS = ("--topic", "--kafka", "--partitions")
_SOURCE_OPTIONS = (*_TOPIC_OPTIONS, "--batch-records")
_ID_RANGE_OPTIONS = ("--start-id", "--stop-id")
_TRIGGER_OPTIONS = ("--trigger", "--once")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    with temporary_tables(spark):
        result = QUERIES[args.name](spark, args.data)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=False)


def load_pages(spark: SparkSession, args: Namespace) -> None:
    """Load an archive of JSON pages into a new message table."""
    pages.load_pages(spark, args.archive, args.target, args.file_per_page)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the messages after the saved cursor to a topic."""
    topic = _build_topic(spark, args, args.unordered)
    store = Store(spark, args.state)
    producer.publish_channel(
        _read_messages(spark, args), topic, store, args.start_id, args.stop_id
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the event and stats tables."""
    grammar = Grammar.STRICT if args.strict else Grammar.DEFAULT
    records = _read_topic_stream(spark, args)
    store = Store(spark, args.tables)
    _run_stream(Processor(records, store, args.checkpoint, grammar), args)


def consume_to_database(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the live_events and live_stats database tables."""
    database = Database(spark, args.jdbc_url)
    _run_stream(
        DatabaseProcessor(_read_topic_stream(spark, args), database, args.checkpoint),
        args,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's raw records by day."""
    topic_archive = TopicArchive(spark, args.records)
    trigger = None if args.once else args.trigger
    topic_archive.keep(
        _read_topic_stream(spark, args), args.checkpoint, trigger
    ).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay archived records into the event and stats tables, skipping existing events."""
    records = TopicArchive(spark, args.records).stream(args.days or ())
    Processor(records, Store(spark, args.tables), args.checkpoint).catch_up()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of a topic."""
    _run_stream(_VIEWS[args.view](_read_topic_stream(spark, args), args.target), args)


def watch_logs(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of error bursts in the service logs."""
    logs = spark.readStream.schema(LOG_SCHEMA).parquet(args.log_folder)
    _run_stream(log_views.ErrorBursts(logs, args.target), args)


def configure(spark: SparkSession, args: Namespace) -> None:
    """Save a feed's id range without moving its cursor."""
    FeedPipeline(spark, args.tables).configure(
        args.start_id, args.stop_id, args.poll_interval
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Publish and process a feed's new messages in a single run."""
    FeedPipeline(spark, args.tables).sync(_read_messages(spark, args))


def rewind(spark: SparkSession, args: Namespace) -> None:
    """Reprocess an id range, preserving existing data."""
    FeedPipeline(spark, args.tables).rewind(
        _read_messages(spark, args), args.start_id, args.stop_id
    )


def reset(spark: SparkSession, args: Namespace) -> None:
    """Truncate a feed's tables and rebuild them from the start of its id range."""
    FeedPipeline(spark, args.tables).reset(_read_messages(spark, args))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge parsed or recovered kill lines into the serving tables."""
    inserted_count = serving.merge_kills(
        Store(spark, args.tables), spark.read.parquet(args.kills)
    )
    report("kills_merged", kills_new=inserted_count)


def retract(spark: SparkSession, args: Namespace) -> None:
    """Remove kills from the serving tables if their messages were deleted from the channel."""
    with temporary_tables(spark):
        players = serving.retract_deleted(
            Store(spark, args.tables), _read_messages(spark, args)
        )
        report("kills_retracted", players=players.count())


def control_page(spark: SparkSession, args: Namespace) -> None:
    """Refresh the control page's tables and print its summary."""
    feed = FeedPipeline(spark, args.tables)
    snapshot = feed.store.snapshot()
    tables = reports.refresh_control_page(
        snapshot.read(EVENTS),
        snapshot.read(STATS),
        feed.session(),
        spark.read.schema(LOG_SCHEMA).parquet(args.logs) if args.logs else None,
        args.now or datetime.now(timezone.utc),
        Store(spark, args.target),
    )
    tables["summary"].show(truncate=False, vertical=True)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard tables that compare two clans."""
    stats = Store(spark, args.tables).read(STATS)
    reports.refresh_versus_dashboard(
        stats, args.left, args.right, Store(spark, args.target)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the kill_events and player_stats database tables in one transaction."""
    snapshot = Store(spark, args.tables).snapshot()
    tables = {
        "kill_events": snapshot.read(EVENTS),
        "player_stats": snapshot.read(STATS),
    }
    Database(spark, args.jdbc_url).publish(tables, text_length=args.text_length)


_COMMANDS = {
    query: ("name", "--data", "--save"),
    load_pages: ("--archive", "--target", "--file-per-page"),
    publish: (
        "--messages",
        *_TOPIC_OPTIONS,
        "--unordered",
        "--state",
        *_ID_RANGE_OPTIONS,
    ),
    consume: (
        *_SOURCE_OPTIONS,
        "--tables",
        "--checkpoint",
        "--strict",
        *_TRIGGER_OPTIONS,
    ),
    consume_to_database: (
        *_SOURCE_OPTIONS,
        "--jdbc-url",
        "--checkpoint",
        *_TRIGGER_OPTIONS,
    ),
    archive: (*_SOURCE_OPTIONS, "--records", "--checkpoint", *_TRIGGER_OPTIONS),
    replay: ("--records", "--days", "--tables", "--checkpoint"),
    watch: ("view", *_SOURCE_OPTIONS, "--target", *_TRIGGER_OPTIONS),
    watch_logs: ("--log-folder", "--target", *_TRIGGER_OPTIONS),
    configure: ("--tables", *_ID_RANGE_OPTIONS, "--poll-interval"),
    sync: ("--messages", "--tables"),
    rewind: ("--messages", "--tables", *_ID_RANGE_OPTIONS),
    reset: ("--messages", "--tables"),
    merge: ("--kills", "--tables"),
    retract: ("--messages", "--tables"),
    control_page: ("--tables", "--target", "--logs", "--now"),
    dashboard: ("--tables", "--target", "--left", "--right"),
    export: ("--tables", "--jdbc-url", "--text-length"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the command in the active SparkSession, creating one if needed."""
    parser = argparse.ArgumentParser(prog="fragledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session("fragledger"), args)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return pages.read_messages(spark, args.messages)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _build_topic(spark, args).stream(args.batch_records)


def _build_topic(
    spark: SparkSession, args: Namespace, unordered: bool = False
) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.partitions, unordered)
    return FolderTopic(spark, args.topic)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    job.start(None if args.once else args.trigger).awaitTermination()

"""Shared CLI argument groups and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tickloom import files
from tickloom.functions.messages import TradePaths
from tickloom.operators.records import TopicLayout
from tickloom.sources.tick_table import CassandraTickTable, TickStore, TickTable
from tickloom.sources.topics import (
    DEFAULT_RATE,
    DEFAULT_TOPIC,
    EARLIEST,
    LATEST,
    KafkaTopic,
    LandedTopic,
    StartPosition,
    Topic,
)

KAFKA_SCHEME = "kafka://"


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def starting_position(text: str) -> StartPosition:
    """Parse ``earliest``, ``latest`` or an ISO timestamp."""
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def trade_paths(text: str) -> TradePaths:
    """Parse ``ITEMS,NAME,PRICE``."""
    paths = text.split(",")
    if len(paths) != len(TradePaths._fields):
        raise ArgumentTypeError(f"expected ITEMS,NAME,PRICE, not {text!r}")
    return TradePaths(*paths)


def frame_options(parser: ArgumentParser) -> None:
    """Add arguments for the landing path and file format of socket frames."""
    group = parser.add_argument_group("frames")
    group.add_argument("--frames", required=True, help="where socket frames land")
    group.add_argument(
        "--frames-format", choices=["parquet", "json"], default="parquet"
    )


def topic_options(parser: ArgumentParser) -> None:
    """Add arguments for the topic connection and read rate limit."""
    group = parser.add_argument_group("topic")
    group.add_argument(
        "--broker", required=True, help=f"{KAFKA_SCHEME}HOST:PORT, or a folder"
    )
    group.add_argument("--topic", default=DEFAULT_TOPIC)
    group.add_argument(
        "--partitions", type=int, help="on Kafka; by default the broker is asked"
    )
    group.add_argument(
        "--rate",
        type=float,
        default=DEFAULT_RATE,
        help="records read from Kafka per second and partition; 0 for no limit",
    )
    group.add_argument(
        "--fail-on-loss", action="store_true", help="stop if records have expired"
    )
    group.add_argument(
        "--kafka-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def table_options(parser: ArgumentParser) -> None:
    """Add arguments that locate a Parquet tick table."""
    group = parser.add_argument_group("tick table")
    group.add_argument("--table", required=True, metavar="NAMESPACE.TABLE")
    group.add_argument(
        "--warehouse", help="the folder of the namespaces; by default the session's"
    )


def store_options(parser: ArgumentParser) -> None:
    """Add arguments that locate a Parquet or Cassandra tick table."""
    table_options(parser)
    parser.add_argument(
        "--cassandra", metavar="HOST", help="keep the table there, not in Parquet"
    )


def checkpoint_option(parser: ArgumentParser) -> None:
    """Add the streaming checkpoint location argument."""
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for saved progress"
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add the streaming trigger and checkpoint arguments."""
    checkpoint_option(parser)
    group = parser.add_argument_group("triggers")
    group.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="run on; by default stop once caught up",
    )
    group.add_argument(
        "--files-per-trigger", type=int, help="intake limit for landed files"
    )


def reports_option(parser: ArgumentParser) -> None:
    """Add the output directory argument for quarantined records and notices."""
    parser.add_argument(
        "--reports", required=True, help="the folder for quarantines and notices"
    )


def label_option(parser: ArgumentParser) -> None:
    """Add the run label argument, which makes a batch job's appends idempotent."""
    parser.add_argument(
        "--label", required=True, help="names this run; reuse it only to retry"
    )


def layout_option(parser: ArgumentParser) -> None:
    """Add the argument that selects the accepted wire formats."""
    formats = [layout.value for layout in TopicLayout]
    parser.add_argument("--layout", choices=formats, default=TopicLayout.FLAT.value)


def get_trigger_interval(args: Namespace) -> str | None:
    """Return the processing-time trigger interval, or None if ``--every`` is not set."""
    return None if args.every is None else f"{round(args.every * 1000)} milliseconds"


def get_topic(spark: SparkSession, args: Namespace, create: bool = False) -> Topic:
    """Return the Kafka or file-based topic. With ``create``, create its directory if missing."""
    if args.broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark,
            args.broker.removeprefix(KAFKA_SCHEME),
            args.topic,
            partitions=args.partitions,
            rate=args.rate or None,
            trigger_seconds=getattr(args, "every", None) or 1.0,
            tolerate_loss=not args.fail_on_loss,
            options=dict(args.kafka_option),
        )
    path = files.make_folder(spark, args.broker) if create else args.broker
    files_per_trigger = getattr(args, "files_per_trigger", None)
    return LandedTopic(
        spark, path, args.topic, files_per_trigger, not args.fail_on_loss
    )


def get_tick_table(spark: SparkSession, args: Namespace) -> TickTable:
    """Return the Parquet tick table."""
    return TickTable.named(spark, args.table, args.warehouse)


def get_tick_store(spark: SparkSession, args: Namespace) -> TickStore:
    """Return the Cassandra tick table if configured, otherwise the Parquet table."""
    if getattr(args, "cassandra", None):
        return CassandraTickTable(spark, args.cassandra, *args.table.split("."))
    return get_tick_table(spark, args)


def get_existing_tick_store(spark: SparkSession, args: Namespace) -> TickStore:
    """Return the tick store, exiting on a missing Parquet table so a typo is not read as empty."""
    store = get_tick_store(spark, args)
    if isinstance(store, TickTable) and not files.exists(spark, store.location):
        raise SystemExit(f"there is no table {args.table} at {store.location}")
    return store

"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom import files, schemas
from tickloom.cli.options import (
    get_existing_tick_store,
    get_trigger_interval,
    get_tick_store,
    get_tick_table,
    get_topic,
)
from tickloom.jobs import loading, upkeep
from tickloom.jobs.replay import replay_ticks
from tickloom.operators.reads import read_ticks
from tickloom.operators.records import TopicLayout, extract_topic_ticks
from tickloom.plans.catalog import discover_jobs
from tickloom.sources.backlog import SortedBacklog
from tickloom.sources.landed import read_frames, stream_files
from tickloom.sources.outputs import AppendLog
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import AutoCompactingTickTable, TickTable
from tickloom.sources.topics import LandedTopic
from tickloom.streaming import recovery
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.consumer import start_consumer, start_tick_sink
from tickloom.streaming.monitors import FeedHealth, LatestPrices
from tickloom.streaming.price_jumps import PriceJumpDetector
from tickloom.streaming.producers import start_producer
from tickloom.streaming.system import run_system
from tickloom.streaming.tick_views import (
    ActivitySessions,
    LiveBars,
    RangeBreakouts,
    SlidingStats,
    TickView,
)
from tickloom.streaming.unconfirmed import UnconfirmedSends

TOPIC_VIEWS = {
    "bars": LiveBars,
    "closed-bars": ClosedBars,
    "latest-prices": LatestPrices,
    "sessions": ActivitySessions,
    "sliding-stats": SlidingStats,
}


def produce(spark: SparkSession, args: Namespace) -> None:
    """Add timestamps to one feed's landed frames and publish them to the topic."""
    frames_df = _read_frame_stream(spark, args)
    topic = get_topic(spark, args, create=True)
    reports = ReportLogs(spark, args.reports)
    producer_options = {"max_bytes": args.max_bytes, "log_sends": args.log_sends}
    start_producer(
        frames_df,
        args.feed,
        topic,
        reports,
        args.checkpoint,
        get_trigger_interval(args),
        **producer_options,
    ).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Store the topic's ticks in the tick table."""
    store = get_tick_store(spark, args)
    layout = TopicLayout(args.layout)
    if args.vendor and layout is TopicLayout.FLAT:
        raise SystemExit("--vendor needs a --layout that accepts stock messages")
    start_consumer(
        get_topic(spark, args),
        (
            AutoCompactingTickTable(store)
            if args.compact and isinstance(store, TickTable)
            else store
        ),
        ReportLogs(spark, args.reports),
        args.checkpoint,
        get_trigger_interval(args),
        start=args.start,
        layout=layout,
        vendors=args.vendor,
        assets=args.assets,
    ).awaitTermination()


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume consuming from externally saved offsets and report expired offsets."""
    offset_log = AppendLog(spark, args.offsets, schemas.SAVED_OFFSETS_SCHEMA)
    if not files.exists(spark, offset_log.path):
        raise SystemExit(f"there are no saved offsets at {offset_log.path}")
    topic = get_topic(spark, args)
    table = get_tick_store(spark, args)
    reports = ReportLogs(spark, args.reports)
    return recovery.resume_from_commits(
        topic, offset_log.read(), table, reports, args.checkpoint
    )


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume a landed backlog with a strict limit on records per trigger."""
    topic = LandedTopic(spark, args.landed, args.topic)
    reports = ReportLogs(spark, args.reports)
    return recovery.catch_up(
        topic, get_tick_store(spark, args), reports, args.checkpoint, args.limit
    )


def system(spark: SparkSession, args: Namespace) -> None:
    """Run both producers and the consumer."""
    frames_df = _read_frame_stream(spark, args)
    topic = get_topic(spark, args, create=True)
    reports = ReportLogs(spark, args.reports)
    run_system(
        frames_df,
        topic,
        get_tick_store(spark, args),
        reports,
        args.checkpoint,
        get_trigger_interval(args),
    )


def sink(spark: SparkSession, args: Namespace) -> None:
    """Store landed batches of parsed ticks in the tick table."""
    table = get_tick_store(spark, args)
    reports = ReportLogs(spark, args.reports)
    batches_df = stream_files(
        spark, args.batches, schemas.TICK_BATCHES_SCHEMA, args.files_per_trigger
    )
    start_tick_sink(
        batches_df, table, reports, args.checkpoint, get_trigger_interval(args)
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing ticks into the table from landed records."""
    table = get_tick_table(spark, args)
    table.create_if_absent()
    topic = LandedTopic(spark, args.landed, args.topic)
    reports = ReportLogs(spark, args.reports)
    return loading.backfill(topic, table, reports, args.label, TopicLayout(args.layout))


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair landed messages corrupted by known producer bugs and store their ticks."""
    dead_letters_df = loading.extract_dead_letters(
        LandedTopic(spark, args.landed, args.topic).read()
    )
    table = get_tick_store(spark, args)
    table.create_if_absent()
    return loading.repair_dead_letters(
        dead_letters_df, table, ReportLogs(spark, args.reports), args.label
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Compact the tick table's small files in place, or rewrite it to another table sorted by key."""
    if args.into is None:
        return get_existing_tick_store(spark, args).compact(args.days)
    if args.into == args.table:
        raise SystemExit("--into must name another table than --table")
    target = TickTable.named(spark, args.into, args.warehouse)
    return upkeep.compact(get_existing_tick_store(spark, args).read(args.days), target)


def retract(spark: SparkSession, args: Namespace) -> None:
    """Delete confirmed bad ticks from the tick table and prevent later loads from reinserting them."""
    labels_df = spark.read.schema(schemas.TICK_REVIEWS_SCHEMA).parquet(args.labels)
    upkeep.retract_misprints(get_existing_tick_store(spark, args), labels_df)


def thin(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the tick table with older ticks downsampled to hourly closes."""
    return upkeep.apply_retention(
        get_existing_tick_store(spark, args).read(), args.into, args.full_days
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored ticks to a topic."""
    ticks_df = get_existing_tick_store(spark, args).read()
    replay_ticks(ticks_df, get_topic(spark, args, create=True), args.label)


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read one asset's ticks, ordered by price and then timestamp."""
    ticks_df = get_existing_tick_store(spark, args).read()
    return read_ticks(ticks_df, args.name, args.min_price, args.max_price).orderBy(
        "row_no"
    )


def watch_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a streaming view of the topic's ticks."""
    view = TOPIC_VIEWS[args.view](spark, args.folder)
    topic = get_topic(spark, args)
    if not (isinstance(view, ClosedBars) and isinstance(topic, LandedTopic)):
        return _follow_topic(spark, args, view)
    backlog = SortedBacklog(
        spark, topic.path, schemas.ENVELOPES_SCHEMA, view.ORDER, _backlog_folder(args)
    )
    records_df = backlog.stream(args.files_per_trigger).filter(
        col("topic") == topic.name
    )
    backlog.feed(
        view.start(records_df, args.checkpoint, get_trigger_interval(args)), args.every
    )
    return view.read()


def watch_breakouts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report assets whose live ticks break out of their last stored day's price range."""
    view = RangeBreakouts.against(
        get_existing_tick_store(spark, args).read(), args.folder
    )
    return _follow_topic(spark, args, view)


def watch_sends(spark: SparkSession, args: Namespace) -> DataFrame:
    """List topic records with no producer delivery confirmation within the timeout."""
    records_df = get_topic(spark, args).stream(args.checkpoint)
    delivery_reports_df = stream_files(
        spark, args.deliveries, schemas.DELIVERY_REPORTS_SCHEMA
    )
    view = UnconfirmedSends(spark, args.folder)
    view.start(
        records_df, delivery_reports_df, args.checkpoint, get_trigger_interval(args)
    ).awaitTermination()
    return view.read()


def watch_jumps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise an alert for each sudden price move in landed tick batches."""
    view = PriceJumpDetector(spark, args.folder)
    schema = schemas.TICK_BATCHES_SCHEMA
    backlog_dir = _backlog_folder(args)
    backlog = SortedBacklog(spark, args.batches, schema, view.order(), backlog_dir)
    batches_df = backlog.stream(args.files_per_trigger)
    backlog.feed(
        view.start(batches_df, args.checkpoint, get_trigger_interval(args)), args.every
    )
    return view.read()


def watch_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each feed's landed frames and ticks per minute."""
    view = FeedHealth(spark, args.folder)
    frames_df = _read_frame_stream(spark, args)
    view.start(
        frames_df, args.checkpoint, get_trigger_interval(args)
    ).awaitTermination()
    return view.read()


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a data directory."""
    return discover_jobs()[args.job].run(spark, args.data)


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_frames(spark, args.frames, args.files_per_trigger, args.frames_format)


def _backlog_folder(args: Namespace) -> str:
    return f"{args.folder}/backlog"


def _follow_topic(
    spark: SparkSession, args: Namespace, view: TickView | ClosedBars | LatestPrices
) -> DataFrame:
    records_df = get_topic(spark, args).stream(args.checkpoint)
    input_df = (
        extract_topic_ticks(records_df) if isinstance(view, TickView) else records_df
    )
    view.start(input_df, args.checkpoint, get_trigger_interval(args)).awaitTermination()
    return view.read()

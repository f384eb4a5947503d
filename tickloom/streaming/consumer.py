"""The consumer: parses topic messages into ticks and writes them to the tick table.

The stream is stateless and has no watermark. Ticks are deduplicated against the table itself, so
memory usage does not grow with history and late ticks are never dropped.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.messages import TradePaths
from tickloom.jobs.loading import upsert_ticks
from tickloom.operators.records import (
    TopicLayout,
    explode_ticks,
    parse_for_storage,
    extract_quarantine_rows,
)
from tickloom.operators.ticks import filter_assets, stored_forms
from tickloom.schemas import RECORD_KEY
from tickloom.session import allow_repeated_json_keys
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import AutoCompactingTickTable, TickStore, TickTable
from tickloom.sources.topics import StartPosition, Topic
from tickloom.streaming.runner import start_stream
from tickloom.workspace import cached


def start_consumer(
    topic: Topic,
    table: TickStore,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
    *,
    start: StartPosition | None = None,
    layout: TopicLayout = TopicLayout.FLAT,
    vendors: Sequence[TradePaths] = (),
    assets: Collection[str] | None = None,
    journal: bool = False,
) -> StreamingQuery:
    """Stream ticks from ``topic`` into ``table``, optionally filtered to ``assets``.

    The table is created if it does not exist. ``start`` applies only if ``checkpoint`` has no saved
    progress. Rejected messages and invalid prices are quarantined in ``reports``; with ``journal``,
    every record read is also logged there. If ``vendors`` is set, stock messages are parsed using
    those paths. New partitions are discovered automatically.
    """
    table.create_if_absent()

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch) as parsed:
            reports.rejected_records.add_if_any(extract_quarantine_rows(parsed), label)
            ticks = explode_ticks(parsed)
            table.merge(
                stored_forms(ticks if assets is None else filter_assets(ticks, assets))
            )
            if journal:
                entries = parsed.select(
                    *RECORD_KEY, lit(label).alias("trigger"), "ticks"
                )
                reports.journal.add(entries, label)

    envelopes = topic.stream(checkpoint, start)
    allow_repeated_json_keys(envelopes.sparkSession)
    records = parse_for_storage(envelopes, layout, vendors)
    return start_stream(
        records,
        write_batch,
        checkpoint,
        interval,
        min_seconds=topic.min_trigger_seconds,
    )


def start_auto_compacting_consumer(
    topic: Topic,
    table: TickTable,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume ticks in either wire format, compacting the table in place between triggers."""
    store = AutoCompactingTickTable(table)
    return start_consumer(
        topic, store, reports, checkpoint, interval, layout=TopicLayout.EITHER
    )


def start_tick_sink(
    tick_batches: DataFrame,
    table: TickStore,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of already parsed ticks, running only the consumer's sink stage."""
    table.create_if_absent()

    def write_batch(batch: DataFrame, label: str) -> None:
        upsert_ticks(batch, table, reports, label)

    return start_stream(tick_batches, write_batch, checkpoint, interval)

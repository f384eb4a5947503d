"""Batch jobs that load the tick table outside the streaming consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from tickloom.functions.prices import coerce_price
from tickloom.operators.records import (
    TopicLayout,
    deduplicate_records,
    explode_ticks,
    parse_for_storage,
    extract_quarantine_rows,
    repair_records,
    extract_topic_ticks,
)
from tickloom.operators.ticks import stored_forms, unstorable_ticks
from tickloom.schemas import TICK_KEY
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import TickStore, TickTable
from tickloom.sources.topics import LandedTopic
from tickloom.workspace import cached, materialize


def upsert_ticks(
    incoming_ticks: DataFrame, table: TickStore, reports: ReportLogs, label: str
) -> None:
    """Merge incoming ticks into ``table`` and quarantine invalid ones under ``label``."""
    reports.unstorable_ticks.add_if_any(unstorable_ticks(incoming_ticks), label)
    table.merge(stored_forms(incoming_ticks))


def backfill(
    topic: LandedTopic,
    table: TickTable,
    reports: ReportLogs,
    label: str,
    layout: TopicLayout = TopicLayout.FLAT,
) -> DataFrame:
    """Run the consumer logic on all landed records in one batch and return the inserted ticks."""
    with cached(parse_for_storage(topic.read(), layout)) as parsed:
        reports.rejected_records.add(extract_quarantine_rows(parsed), label)
        with cached(stored_forms(explode_ticks(parsed))) as ticks:
            new_ticks = materialize(table.missing(ticks), "backfilled")
    table.append(new_ticks)
    return new_ticks


def store_trades(topic: LandedTopic, table: TickStore) -> None:
    """Upsert ticks from trade messages, which the flat message consumer rejects."""
    table.merge(extract_topic_ticks(topic.read(), layout=TopicLayout.TRADE))


def extract_dead_letters(records: DataFrame) -> DataFrame:
    """Return deduplicated records that fail flat message parsing, with raw payload and reason."""
    rejected = parse_for_storage(records, TopicLayout.FLAT).filter(
        col("reason").isNotNull()
    )
    return deduplicate_records(rejected, "msg_ts", "reason", "msg_value")


def repair_dead_letters(
    dead_letters: DataFrame, table: TickStore, reports: ReportLogs, label: str
) -> DataFrame:
    """Upsert ticks recovered from dead letters and return them with their partition and offset.

    Records that yield no ticks remain quarantined.
    """
    repaired = materialize(repair_records(dead_letters), "repaired")
    has_price = exists("ticks", lambda tick: coerce_price(tick["price"]).isNotNull())
    unrecoverable = repaired.filter(~has_price.eqNullSafe(True)).select(
        dead_letters.columns
    )
    reports.rejected_records.add(unrecoverable, label)

    recovered = stored_forms(
        explode_ticks(repaired, "partition_id", "msg_offset", "repairs")
    )
    table.merge(recovered)
    return recovered.select("partition_id", "msg_offset", *TICK_KEY, "repairs")

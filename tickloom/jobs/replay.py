"""Replay stored ticks as messages to repopulate a topic or bootstrap a new consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from tickloom.functions import messages
from tickloom.functions.clock import SECOND
from tickloom.operators.series import PartitionedSeries, position
from tickloom.operators.ticks import dedup_ticks, filter_finite_ticks
from tickloom.sources.topics import Topic
from tickloom.workspace import materialize

LAYER_HEADER = "layer"


def build_replay_messages(ticks: DataFrame) -> DataFrame:
    """Losslessly encode the ``ticks`` with finite prices in as few flat messages as possible.

    A message holds one price per asset, so additional prices at the same timestamp go into separate
    messages, numbered by the ``layer`` header. An asset named ``timestamp`` is dropped because that
    key is reserved.
    """
    valid_ticks = dedup_ticks(filter_finite_ticks(ticks)).filter(
        col("name") != messages.TIMESTAMP_KEY
    )
    prices = map_from_entries(collect_list(struct("name", col("price").cast("string"))))
    payload = messages.encode_message(col("prices"), col("ts"), SECOND)
    return (
        PartitionedSeries(
            materialize(valid_ticks, "sendable"), ["ts", "name"], ["price"]
        )
        .running(layer=position())
        .groupBy("ts", "layer")
        .agg(prices.alias("prices"))
        .select(
            col("ts").alias("msg_ts"),
            payload.cast("binary").alias("msg_value"),
            messages.build_single_header(LAYER_HEADER, col("layer")).alias("headers"),
        )
    )


def replay_ticks(ticks: DataFrame, topic: Topic, label: str) -> None:
    """Publish ``ticks`` to ``topic``. For a landed topic, this is idempotent per ``label``."""
    topic.publish(build_replay_messages(ticks), label)

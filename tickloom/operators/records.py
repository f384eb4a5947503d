"""Parse topic records into ticks. Everything except deduplication also supports streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    get_json_object,
    inline,
    lit,
    map_contains_key,
    posexplode,
    when,
)

from tickloom.functions import messages
from tickloom.functions.clock import (
    LAST_MICROS,
    MILLISECOND,
    SECOND,
    epoch_to_timestamp,
)
from tickloom.functions.json_values import json_number, json_string
from tickloom.functions.messages import TradePaths
from tickloom.functions.sql_functions import register_sql_functions, ticks_from_json
from tickloom.operators.projection import compute_once
from tickloom.operators.ticks import stored_forms, unstorable_ticks
from tickloom.schemas import RECORD_KEY, TICK_KEY
from tickloom.session import require_duplicate_json_keys_allowed


class TopicLayout(Enum):
    """The wire formats that a topic consumer accepts.

    ``BY_HEADER`` parses a record as a trade message if its header names the stock feed, as set by
    this library's producers, and otherwise as a flat message. ``EITHER`` uses only the payload.
    """

    FLAT = "flat"
    TRADE = "trade"
    EITHER = "either"
    BY_HEADER = "by-header"

    def accepts(self) -> tuple[Column, Column]:
        """Return the conditions for parsing a record as a flat message and as a trade message."""
        if self is TopicLayout.BY_HEADER:
            feed = messages.get_header_text(col("headers"), messages.FEED_HEADER)
            is_stock = feed.eqNullSafe(messages.STOCK)
            return ~is_stock, is_stock
        return lit(self is not TopicLayout.TRADE), lit(self is not TopicLayout.FLAT)


def deduplicate_records(envelopes: DataFrame, *columns: str) -> DataFrame:
    """Select the record key and ``columns``, dropping duplicate deliveries."""
    return envelopes.select(*RECORD_KEY, *columns).distinct()


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Decode the message value into a ``payload`` string, which is null for invalid UTF-8."""
    return envelopes.withColumn("payload", messages.decode_payload(col("msg_value")))


def with_members(df: DataFrame, json_text: Column) -> DataFrame:
    """Parse ``json_text`` once into a ``members`` column, null if it is not a JSON object."""
    require_duplicate_json_keys_allowed(df.sparkSession)
    return compute_once(df, "members", messages.parse_message(json_text))


def parse_records(
    envelopes: DataFrame,
    layout: TopicLayout = TopicLayout.FLAT,
    vendors: Sequence[TradePaths] = (),
) -> DataFrame:
    """Add each record's ``stamp`` and ``ticks``, or a ``reason`` if the whole record is rejected.

    Prices remain strings, since an invalid price rejects only its own tick. Only trade messages
    may be double-encoded as a JSON string. If given, the ``vendors`` paths define the trade format.
    """
    payload = col("payload")
    members = col("members")
    as_flat, as_trade = layout.accepts()
    as_flat &= ~(as_trade & messages.is_double_encoded(payload))
    json_text = when(as_trade, messages.unwrap_json_string(payload)).otherwise(payload)

    parsed = with_members(decode_envelope(envelopes), json_text)
    parsed = _parse_wire_format(
        parsed, "flat", as_flat, SECOND, messages.unpivot_prices
    )
    trade_keys = [paths.items.partition(".")[0] for paths in vendors] or ["trades"]
    as_trade &= reduce(or_, (map_contains_key(members, key) for key in trade_keys))
    parse_trades = (
        partial(messages.vendor_ticks, vendors=vendors)
        if vendors
        else messages.nested_ticks
    )
    parsed = _parse_wire_format(parsed, "trade", as_trade, MILLISECOND, parse_trades)

    ticks = coalesce(concat("flat_ticks", "trade_ticks"), "flat_ticks", "trade_ticks")
    ts = coalesce(
        "flat_stamp", when(col("trade_ticks").isNotNull(), col("trade_stamp"))
    )
    reason = (
        when(ts.isNotNull(), None)
        .when(members.isNull(), "not_object")
        .when(as_flat | (as_trade & col("trade_stamp").isNull()), "bad_timestamp")
        .otherwise("not_trade")
    )
    return parsed.select(
        *envelopes.columns,
        ts.alias("stamp"),
        reason.alias("reason"),
        ticks.alias("ticks"),
    )


def _parse_wire_format(
    parsed: DataFrame,
    prefix: str,
    condition: Column,
    unit: int,
    parse_ticks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the timestamp and ticks for one wire format. Ticks are null for non-matching records."""
    members = col("members")
    epoch = col(f"{prefix}_epoch")
    ts = col(f"{prefix}_stamp")
    raw_epoch = when(condition, json_number(members[messages.TIMESTAMP_KEY]))
    with_ts = compute_once(parsed, f"{prefix}_epoch", raw_epoch)
    with_ts = compute_once(with_ts, f"{prefix}_stamp", epoch_to_timestamp(epoch, unit))
    ticks = when(ts.isNotNull(), parse_ticks(members, ts))
    return with_ts.withColumn(f"{prefix}_ticks", ticks)


def parse_for_storage(
    envelopes: DataFrame,
    layout: TopicLayout = TopicLayout.FLAT,
    vendors: Sequence[TradePaths] = (),
) -> DataFrame:
    """Parse records, keeping the raw bytes only for those that will be quarantined."""
    rejected_value = when(col("reason").isNotNull(), col("msg_value")).alias(
        "msg_value"
    )
    parsed = parse_records(envelopes, layout, vendors)
    return parsed.select(*RECORD_KEY, "msg_ts", "reason", rejected_value, "ticks")


def explode_ticks(parsed: DataFrame, *columns: str) -> DataFrame:
    """Explode ``ticks`` into rows of ``columns``, name, price string and timestamp."""
    # Without the coalesce, Spark would infer a size filter and evaluate the array twice.
    return parsed.select(*columns, inline(coalesce("ticks", array())))


def extract_topic_ticks(
    envelopes: DataFrame, *columns: str, layout: TopicLayout = TopicLayout.FLAT
) -> DataFrame:
    """Extract ticks in storage format with their records' ``columns``, keeping duplicates."""
    return stored_forms(explode_ticks(parse_records(envelopes, layout), *columns))


def extract_quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine: rejected records with their raw bytes, and invalid ticks."""
    source_cols = [*RECORD_KEY, "msg_ts"]
    is_rejected = col("reason").isNotNull()
    # Give each rejected record one null placeholder tick so a single scan finds both kinds.
    records = parsed.select(
        *source_cols,
        col("reason").alias("record_reason"),
        when(is_rejected, col("msg_value")).alias("msg_value"),
        when(is_rejected, array(lit(None))).otherwise(col("ticks")).alias("ticks"),
    )
    invalid = unstorable_ticks(
        explode_ticks(records, *source_cols, "record_reason", "msg_value")
    )
    reason = coalesce("record_reason", "reason").alias("reason")
    return invalid.select(*source_cols, reason, "msg_value", *TICK_KEY)


def repair_records(rejected: DataFrame) -> DataFrame:
    """Fix known producer errors, adding the ``repairs`` applied and the recovered ``ticks``.

    ``unwrap`` handles a double-encoded message, ``unquote`` a timestamp sent as a string, and
    ``rescale`` a timestamp sent in milliseconds.
    """
    payload = col("payload")
    members = col("members")
    epoch = col("_epoch")
    raw_epoch = members[messages.TIMESTAMP_KEY]
    is_quoted = json_string(raw_epoch).rlike(r"\A[0-9]+(\.[0-9]+)?\z")
    unquoted_epoch = when(is_quoted, json_string(raw_epoch)).otherwise(
        json_number(raw_epoch)
    )
    is_millis = epoch.try_cast("decimal(38,20)") >= (LAST_MICROS + 1) // SECOND
    ts = when(is_millis, epoch_to_timestamp(epoch, MILLISECOND)).otherwise(
        epoch_to_timestamp(epoch, SECOND)
    )
    repairs = concat_ws(
        "+",
        when(messages.is_double_encoded(payload), "unwrap"),
        when(is_quoted, "unquote"),
        when(is_millis, "rescale"),
    )
    parsed = with_members(
        decode_envelope(rejected), messages.unwrap_json_string(payload)
    )
    with_ts = compute_once(compute_once(parsed, "_epoch", unquoted_epoch), "_stamp", ts)
    ticks = when(
        col("_stamp").isNotNull(), messages.unpivot_prices(members, col("_stamp"))
    )
    return with_ts.select(
        *rejected.columns, repairs.alias("repairs"), ticks.alias("ticks")
    )


def extract_raw_ticks(records: DataFrame) -> DataFrame:
    """Extract each flat message's raw ticks, numbered in member order, with prices as strings."""
    register_sql_functions(records.sparkSession)
    return (
        decode_envelope(records)
        .select(
            "partition_id", "msg_offset", expr("event_ticks(payload)").alias("ticks")
        )
        .select("*", posexplode(coalesce("ticks", array())).alias("index", "tick"))
        .select(
            "partition_id",
            "msg_offset",
            (col("index") + 1).cast("bigint").alias("tick_no"),
            "tick.name",
            col("tick.price").alias("price_text"),
            col("tick.timestamp").alias("ts"),
        )
    )


def ticks_as_json(records: DataFrame) -> DataFrame:
    """Return each record's ``parse_event`` JSON and fields parsed from it with the tick schema."""
    register_sql_functions(records.sparkSession)
    json_records = decode_envelope(records).selectExpr(
        "partition_id", "msg_offset", "parse_event(payload) AS ticks_json"
    )
    ticks = col("ticks")
    first_tick = get("ticks", 0)
    return compute_once(
        json_records, "ticks", ticks_from_json(col("ticks_json"))
    ).select(
        *json_records.columns,
        array_size(ticks).cast("bigint").alias("tick_count"),
        first_tick["name"].alias("first_name"),
        get_json_object("ticks_json", "$[0].timestamp").alias("stamp_text"),
        first_tick["timestamp"].alias("ts"),
    )

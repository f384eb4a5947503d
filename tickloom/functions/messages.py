"""Parsing and serialization for the two wire formats.

A *flat message* maps asset names to prices and has a timestamp in epoch seconds::

    {"bitcoin": "37000.10", "xrp": "0.61", "timestamp": 1700000000.5}

A *trade message* lists trades and has a timestamp in epoch milliseconds::

    {"type": "trade", "trades": [{"symbol": "ABC", "price": 189.7}], "timestamp": 1700000000500}

A parsed message is a map from key to variant, called its *members*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    lit,
    map_entries,
    map_filter,
    md5,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    unhex,
    when,
)

from tickloom.functions.clock import (
    MILLISECOND,
    SECOND,
    epoch_to_timestamp,
    timestamp_to_epoch,
)
from tickloom.functions.json_values import (
    json_elements,
    json_members,
    json_number,
    json_string,
)

# The reserved key for the message timestamp, and the stock feed's heartbeat frame.
TIMESTAMP_KEY = "timestamp"
HEARTBEAT = '{"type":"ping"}'

# Feed names, their timestamp units, and the record header that identifies the feed.
CRYPTO = "crypto"
STOCK = "stock"
TIMESTAMP_UNITS = {CRYPTO: SECOND, STOCK: MILLISECOND}
FEED_HEADER = "feed"

# Patterns for the body of a JSON string, and for all text up to and including the next number.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"{STRING_CONTENT_PATTERN}")*+)([0-9.eE+-]++)'
_INEXACT_NUMBER_PATTERN = r"[0-9](?:[eE]|[0-9.]{37})"


class TradePaths(NamedTuple):
    """Dot-separated paths to a vendor's item array and to the name and price within each item."""

    items: str
    name: str
    price: str


def decode_payload(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def parse_message(payload: Column) -> Column:
    """Parse a strictly valid JSON object into its members, returning null for any other input."""
    return json_members(try_parse_json(payload))


def is_double_encoded(payload: Column) -> Column:
    """Check whether the payload starts like a JSON string, which indicates double encoding."""
    return payload.rlike(r'\A\s*"')


def unwrap_json_string(payload: Column) -> Column:
    """Decode a payload that is a JSON string, leaving other payloads unchanged."""
    return when(
        is_double_encoded(payload), try_parse_json(payload).cast("string")
    ).otherwise(payload)


def extract_message_timestamp(members: Column, unit: int) -> Column:
    """Return the message timestamp if it is a JSON number in the years 1 to 9999, else null."""
    return epoch_to_timestamp(json_number(members[TIMESTAMP_KEY]), unit)


def drop_timestamp(members: Column) -> Column:
    """Remove the reserved timestamp key from ``members``."""
    return map_filter(members, lambda key, _: key != TIMESTAMP_KEY)


def encode_message(members: Column, ts: Column, unit: int) -> Column:
    """Serialize ``members`` to JSON with timestamp ``ts``, replacing any existing timestamp."""
    content = drop_timestamp(members)
    return concat(
        lit(f'{{"{TIMESTAMP_KEY}":'),
        timestamp_to_epoch(ts, unit).cast("string"),
        when(size(content) > 0, ",").otherwise(""),
        substr(to_json(content), lit(2)),
    )


def rewrite_preserving_numbers(
    payload: Column, members: Column, serialize: Callable[[Column], Column]
) -> Column:
    """Apply ``serialize`` to the ``members`` parsed from ``payload``, preserving numbers exactly.

    Spark parses a number with an exponent or over 38 digits as a double, which may round it or turn
    it into the string ``Infinity``. Numbers in such payloads are temporarily quoted and prefixed
    with the payload's own hash, a marker that cannot occur in the payload.
    """
    marker = md5(payload)
    quoted = regexp_replace(
        payload, lit(_NEXT_NUMBER_PATTERN), concat(lit('$1"'), marker, lit('$2"'))
    )
    marker_pattern = concat(lit('"'), marker, lit('([^"]*)"'))
    lossless_json = regexp_replace(
        serialize(parse_message(quoted)), marker_pattern, lit("$1")
    )
    may_lose_precision = members.isNotNull() & payload.rlike(_INEXACT_NUMBER_PATTERN)
    return when(may_lose_precision, lossless_json).otherwise(serialize(members))


def _tick_struct(name: Column, price: Column, ts: Column) -> Column:
    return struct(
        name.alias("name"), price.cast("string").alias("price"), ts.alias("ts")
    )


def unpivot_prices(members: Column, ts: Column) -> Column:
    """Unpivot a flat message into an array of ``(name, price, ts)`` structs with string prices."""
    prices = F.filter(
        map_entries(members), lambda member: member["key"] != TIMESTAMP_KEY
    )
    return transform(
        prices, lambda member: _tick_struct(member["key"], member["value"], ts)
    )


def extract_trade_entries(members: Column) -> Column:
    """Return the unvalidated elements of ``trades``, or null if it is missing or not an array."""
    return json_elements(members["trades"])


def extract_trades(members: Column) -> Column:
    """Extract trades as structs of variants, returning null for non-trade messages."""
    entries = members["trades"].try_cast(
        "array<struct<symbol:variant,price:variant,volume:variant,time:variant>>"
    )
    trades = F.filter(
        entries, lambda entry: schema_of_variant(entry["symbol"]) == "STRING"
    )
    return when(json_string(members["type"]) == "trade", trades)


def nested_ticks(members: Column, ts: Column) -> Column:
    """Extract ticks from a trade message, with the same schema as :func:`unpivot_prices`."""
    return transform(
        extract_trades(members),
        lambda trade: _tick_struct(trade["symbol"].cast("string"), trade["price"], ts),
    )


def vendor_ticks(members: Column, ts: Column, vendors: Sequence[TradePaths]) -> Column:
    """Extract ticks with a string name from all vendor layouts, or null if no layout matches."""

    def resolve_path(root: Column, path: str) -> Column:
        first_key, *nested_keys = path.split(".")
        return reduce(
            lambda value, key: json_members(value)[key], nested_keys, root[first_key]
        )

    def extract_ticks(paths: TradePaths) -> Column:
        items = transform(
            json_elements(resolve_path(members, paths.items)), json_members
        )
        return transform(
            items,
            lambda item: _tick_struct(
                json_string(resolve_path(item, paths.name)),
                resolve_path(item, paths.price),
                ts,
            ),
        )

    def concat_non_null(acc: Column, next_ticks: Column) -> Column:
        return coalesce(concat(acc, next_ticks), acc, next_ticks)

    null_array = lit(None).cast(
        "array<struct<name:string,price:string,ts:timestamp_ntz>>"
    )
    ticks = aggregate(array(*map(extract_ticks, vendors)), null_array, concat_non_null)
    return F.filter(ticks, lambda tick: tick["name"].isNotNull())


def build_single_header(key: str, value: Column) -> Column:
    """Build a record headers array containing a single header."""
    encoded = value.cast("string").cast("binary")
    return array(struct(lit(key).alias("key"), encoded.alias("value")))


def get_header_text(headers: Column, key: str) -> Column:
    """Return the value of the last header named ``key`` as a string."""
    matching = F.filter(headers, lambda header: header["key"] == key)
    return try_element_at(matching, lit(-1))["value"].cast("string")


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``content``, for use in equality comparisons."""
    return unhex(sha2(content, 256))

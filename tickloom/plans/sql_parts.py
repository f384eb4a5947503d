"""Shared SQL expressions and CTEs for the DuckDB queries that accompany the jobs."""

from __future__ import annotations

JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
IS_HEARTBEAT_SQL = """coalesce(feed = 'stock' AND frame = '{"type":"ping"}', false)"""


def finite_double_sql(expr: str) -> str:
    """Build SQL that parses a price string as a finite double, or returns null if invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') "
        f"AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) + 0 END"
    )


def json_of_type_sql(expr: str, json_type: str) -> str:
    """Build SQL that returns ``expr`` if it is valid JSON of ``json_type``, otherwise null."""
    valid_json = f"CASE WHEN json_valid({expr}) THEN {expr} END"
    return f"CASE WHEN json_type({valid_json}) = '{json_type}' THEN {expr} END"


def unwrap_json_string_sql(expr: str) -> str:
    """Build SQL that decodes a JSON string literal and leaves other text unchanged."""
    return f"coalesce(({json_of_type_sql(expr, 'VARCHAR')}) ->> '$', {expr})"


def epoch_to_timestamp_sql(epoch_expr: str, micros_per_unit: int) -> str:
    """Build SQL that parses an epoch string as a timestamp in years 1 to 9999, otherwise null."""
    micros = f"round(try_cast({epoch_expr} AS DECIMAL(28, 12)) * {micros_per_unit})"
    return (
        f"CASE WHEN {micros} BETWEEN -62135596800000000 AND 253402300799999999 "
        f"THEN make_timestamp(try_cast({micros} AS BIGINT)) END"
    )


def json_members_sql(relation: str, json_expr: str) -> str:
    """Build a query that explodes the JSON objects in ``relation`` to one row per ``id`` and key.

    Duplicate keys take the position of the first occurrence and the type and value of the last.
    """
    return f"""
    SELECT owner.id, member.key AS name, min(member.id) AS place,
           arg_max(member.type, member.id) AS kind,
           arg_max_null(member.value ->> '$', member.id) AS text
    FROM (SELECT id, {json_of_type_sql(json_expr, 'OBJECT')} AS body FROM {relation}) owner,
         json_each(owner.body) member
    GROUP BY ALL"""


def explode_trades_sql(relation: str, json_expr: str) -> str:
    """Build a query that explodes trade messages to one row per trade, with its name and price."""
    return f"""
    SELECT *, trade ->> '$.symbol' AS name, {finite_double_sql("(trade ->> '$.price')")} AS price
    FROM (
        SELECT *, unnest(json_extract(body, '$.trades[*]')) AS trade
        FROM (SELECT *, {json_of_type_sql(json_expr, 'OBJECT')} AS body FROM {relation})
        WHERE (body ->> '$.type') = 'trade')
    WHERE json_type(trade, '$.symbol') = 'VARCHAR'"""


TOPIC_CTES = f"""
records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, try(decode(msg_value)) AS payload
    FROM (
        SELECT partition_id, msg_offset, msg_ts, msg_value, count(*) AS copies
        FROM envelopes WHERE topic = 'market_data' GROUP BY ALL)),
record_members AS ({json_members_sql('records', 'payload')}),
stamped AS (
    SELECT records.*, {epoch_to_timestamp_sql('text', 1_000_000)} AS stamp
    FROM records LEFT JOIN record_members member
        ON member.id = records.id AND name = 'timestamp' AND kind IN {JSON_NUMERIC_TYPES}),
flat_members AS (
    SELECT *, {finite_double_sql('text')} AS price, date_trunc('millisecond', stamp) AS ts
    FROM stamped JOIN record_members USING (id)
    WHERE stamp IS NOT NULL AND name <> 'timestamp'),
flat_ticks AS (
    SELECT partition_id, msg_offset, msg_ts, name, price, ts
    FROM flat_members WHERE price IS NOT NULL),
trade_ticks AS (
    SELECT partition_id, msg_offset, msg_ts, name, price,
           date_trunc('millisecond', {epoch_to_timestamp_sql("(body ->> '$.timestamp')", 1_000)}) AS ts
    FROM ({explode_trades_sql('records', unwrap_json_string_sql('payload'))})
    WHERE price IS NOT NULL AND ts IS NOT NULL
      AND json_type(body, '$.timestamp') IN {JSON_NUMERIC_TYPES})"""

FRAME_CTES = f"""
frames AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM raw_frames),
frame_trades AS ({explode_trades_sql("frames WHERE feed = 'stock'", 'frame')}),
frame_ticks AS (
    SELECT id, connection_id, feed, received_at, name, {finite_double_sql('text')} AS price
    FROM frames JOIN ({json_members_sql('frames', 'frame')}) USING (id)
    WHERE feed = 'crypto' AND name <> 'timestamp'
    UNION ALL
    SELECT id, connection_id, feed, received_at, name, price FROM frame_trades)"""

BATCH_TICKS_CTE = f"""
batch_ticks AS (
    SELECT * FROM (
        SELECT batch_id, name, {finite_double_sql('price')} AS price, date_trunc('millisecond', ts) AS ts
        FROM tick_batches)
    WHERE name IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL)"""

FINITE_TICKS_CTE = "ticks AS (SELECT * FROM stored_ticks WHERE isfinite(price))"
POSITIVE_TICKS_CTE = (
    "ticks AS (SELECT * FROM stored_ticks WHERE isfinite(price) AND price > 0)"
)

SPIKE_CTES = f"""{FINITE_TICKS_CTE},
spikes AS (
    SELECT name, price, ts, list_median(list(price) OVER around) AS local_median
    FROM ticks
    WINDOW around AS (
        PARTITION BY name ORDER BY ts, price
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER around >= 4 AND abs(price - local_median) > 0.1 * abs(local_median))"""

OPEN_PRICE_SQL = "first(price ORDER BY ts, price)"
CLOSE_PRICE_SQL = "last(price ORDER BY ts, price)"
BAR_COLUMNS_SQL = f"""
    {OPEN_PRICE_SQL} AS open_price, max(price) AS high_price, min(price) AS low_price,
    {CLOSE_PRICE_SQL} AS close_price, count(*) AS ticks"""

HOURLY_RETURN_CTES = f"""{POSITIVE_TICKS_CTE},
closes AS (
    SELECT name, date_trunc('hour', ts) AS hour_start, {CLOSE_PRICE_SQL} AS price
    FROM ticks GROUP BY ALL),
hourly AS (
    SELECT now.name, now.hour_start, ln(now.price / before.price) AS log_return
    FROM closes now JOIN closes before
        ON before.name = now.name AND before.hour_start = now.hour_start - INTERVAL 1 HOUR)"""

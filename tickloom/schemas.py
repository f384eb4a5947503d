"""Schemas of the library's input tables. All timestamps are UTC."""

RAW_FRAMES_SCHEMA = (
    "connection_id bigint, feed string, frame string, received_at timestamp_ntz"
)
SUBSCRIPTIONS_SCHEMA = "connection_id bigint, feed string, name string"
SOCKET_EVENTS_SCHEMA = (
    "connection_id bigint, feed string, kind string, logged_at timestamp_ntz, "
    "close_code int, detail string"
)
ENVELOPES_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, msg_ts timestamp_ntz, ts_type int, "
    "msg_key binary, msg_value binary, headers array<struct<key:string,value:binary>>"
)
DELIVERY_REPORTS_SCHEMA = (
    "reported_at timestamp_ntz, topic string, partition_id bigint, msg_offset bigint, "
    "msg_ts timestamp_ntz, error_text string"
)
SEND_LOG_SCHEMA = f"{DELIVERY_REPORTS_SCHEMA}, connection_id bigint, feed string, received_at timestamp_ntz"
SAVED_OFFSETS_SCHEMA = (
    "commit_id bigint, topic string, partition_id bigint, next_offset bigint, "
    "saved_at timestamp_ntz"
)
TICK_BATCHES_SCHEMA = "batch_id bigint, name string, price string, ts timestamp_ntz"
STORED_TICKS_SCHEMA = "name string, price double, ts timestamp_ntz"
READ_REQUESTS_SCHEMA = "request_id bigint, name string, min_price double, max_price double, as_of timestamp_ntz"
TICK_REVIEWS_SCHEMA = "name string, price double, ts timestamp_ntz, is_bad boolean"

TABLE_SCHEMAS = {
    "raw_frames": RAW_FRAMES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "socket_events": SOCKET_EVENTS_SCHEMA,
    "envelopes": ENVELOPES_SCHEMA,
    "delivery_reports": DELIVERY_REPORTS_SCHEMA,
    "saved_offsets": SAVED_OFFSETS_SCHEMA,
    "tick_batches": TICK_BATCHES_SCHEMA,
    "stored_ticks": STORED_TICKS_SCHEMA,
    "read_requests": READ_REQUESTS_SCHEMA,
    "tick_reviews": TICK_REVIEWS_SCHEMA,
}

# The primary key covers every column, so the tick table has set semantics.
TICK_KEY = ["name", "price", "ts"]

# Uniquely identifies a record on the broker. Landed rows with the same key are duplicates.
RECORD_KEY = ["topic", "partition_id", "msg_offset"]
RECORD_KEY_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"

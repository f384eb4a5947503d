"""Jobs that decode, parse and repair topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickloom.functions.messages import FEED_HEADER, decode_payload, get_header_text
from tickloom.jobs import loading
from tickloom.operators import records
from tickloom.plans.run import RunWorkspace, get_market_topic
from tickloom.plans.sql_parts import (
    JSON_NUMERIC_TYPES,
    TOPIC_CTES,
    epoch_to_timestamp_sql,
    json_of_type_sql,
    json_members_sql,
    unwrap_json_string_sql,
    finite_double_sql,
)


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.deduplicate_records(
        get_market_topic(spark, data_dir).read(), "msg_value"
    )


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key, feed header and value as text.

    Useful for inspecting raw producer output. Invalid UTF-8 decodes to null.
    """
    envelopes_df = get_market_topic(spark, data_dir).read()
    with_feed_df = envelopes_df.withColumn(
        "feed", get_header_text(col("headers"), FEED_HEADER)
    )
    deduplicated_df = records.deduplicate_records(
        with_feed_df, "msg_key", "feed", "msg_value"
    )
    decoded_df = records.decode_envelope(deduplicated_df)
    key = decode_payload(col("msg_key")).alias("key_text")
    return decoded_df.select("partition_id", "msg_offset", key, "feed", "payload")


DECODE_ENVELOPE_SQL = """
SELECT DISTINCT partition_id, msg_offset, try(decode(msg_key)) AS key_text,
       decode(list_filter(headers, lambda header: header.key = 'feed')[-1].value) AS feed,
       try(decode(msg_value)) AS payload
FROM envelopes WHERE topic = 'market_data'
"""


def message_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticks of each flat message in field order, keeping prices as strings.

    Prices are not cast or filtered. Each tick includes its partition and offset, so a stored price
    can be traced back to its source message.
    """
    return records.extract_raw_ticks(_values(spark, data_dir))


MESSAGE_TICKS_SQL = f"""
WITH {TOPIC_CTES}
SELECT partition_id, msg_offset, row_number() OVER (PARTITION BY id ORDER BY place) AS tick_no,
       name,
       CASE WHEN abs(number) >= 1e7 OR abs(number) < 0.001 AND number <> 0 THEN regexp_replace(
           list_filter([printf('%.' || digits || 'E', number) FOR digits IN range(1, 17)],
                       lambda spelling: spelling::DOUBLE = number)[1], 'E[+]?(-?)0*', 'E\\1')
           ELSE text END AS price_text,
       stamp AS ts
FROM (SELECT *, if(kind = 'DOUBLE', try_cast(text AS DOUBLE), NULL) AS number FROM flat_members)
"""


def parse_event_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ticks from the ``parse_event`` SQL function, as JSON and deserialised.

    ``ticks_json`` is null if the record is not a flat message, and an empty array if it contains
    only a timestamp.
    """
    return records.ticks_as_json(_values(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the consumer rejects entirely and return them with the reason.

    The reason is ``not_object`` or ``bad_timestamp``. The quarantine keeps the original bytes, so
    that a record can be inspected or repaired after the topic's retention period.
    """
    quarantine = RunWorkspace.begin(spark, "rejects").reports.rejected_records
    quarantine.add(
        loading.extract_dead_letters(get_market_topic(spark, data_dir).read()), "landed"
    )
    value_bytes = length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine.read().select("partition_id", "msg_offset", "reason", value_bytes)


MESSAGE_REJECTS_SQL = f"""
WITH {TOPIC_CTES}
SELECT partition_id, msg_offset,
       if({json_of_type_sql('payload', 'OBJECT')} IS NULL, 'not_object', 'bad_timestamp') AS reason,
       octet_length(msg_value) AS value_bytes
FROM stamped WHERE stamp IS NULL
"""


def recover_trade_message_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticks from plain and double-encoded trade messages and return the tick table.

    A flat-message consumer rejects these messages because their timestamps are in milliseconds.
    The ticks use the message timestamp rather than the exchange timestamp.
    """
    table = RunWorkspace.begin(spark, "trades").create_table()
    loading.store_trades(get_market_topic(spark, data_dir), table)
    return table.read()


RECOVER_STOCK_TICKS_SQL = (
    f"WITH {TOPIC_CTES} SELECT DISTINCT name, price, ts FROM trade_ticks"
)


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters caused by known producer errors and return the stored ticks.

    Handles double serialisation, quoted timestamps and millisecond timestamps. ``repairs`` lists
    the fixes applied to each tick's source record.
    """
    run = RunWorkspace.begin(spark, "repair")
    dead_letters_df = loading.extract_dead_letters(
        get_market_topic(spark, data_dir).read()
    )
    return loading.repair_dead_letters(
        dead_letters_df, run.create_table(), run.reports, "unrepaired"
    )


DEAD_LETTER_REPAIR_SQL = rf"""
WITH {TOPIC_CTES},
letters AS (SELECT *, {unwrap_json_string_sql('payload')} AS content FROM stamped WHERE stamp IS NULL),
letter_members AS ({json_members_sql('letters', 'content')}),
repaired AS (
    SELECT id, partition_id, msg_offset, try_cast(text AS DOUBLE) >= 253402300800 AS is_millis,
           if(is_millis, {epoch_to_timestamp_sql('text', 1_000)}, {epoch_to_timestamp_sql('text', 1_000_000)}) AS fixed,
           concat_ws('+', if(content <> payload, 'unwrap', NULL),
                     if(kind = 'VARCHAR', 'unquote', NULL),
                     if(is_millis, 'rescale', NULL)) AS repairs
    FROM letters JOIN letter_members USING (id)
    WHERE name = 'timestamp'
      AND (kind IN {JSON_NUMERIC_TYPES} OR regexp_full_match(text, '[0-9]+(\.[0-9]+)?')))
SELECT partition_id, msg_offset, name, {finite_double_sql('text')} AS price,
       date_trunc('millisecond', fixed) AS ts, repairs
FROM repaired JOIN letter_members USING (id)
WHERE name <> 'timestamp' AND fixed IS NOT NULL AND price IS NOT NULL
"""

"""SQL functions for parsing flat messages.

The functions are defined in SQL, so Spark inlines them and starts no Python worker. Unlike the
storage path, they preserve key order. Strings are returned unquoted and other values as compact
JSON, with floating-point numbers normalized: 1.5, 1000.0, 1.0E-5, 1.25E7.

``event_ticks(payload)``
    An array of ``name``, ``price`` (string) and ``timestamp``, one element per distinct key in
    order of first appearance, with the key's last value. Null unless the payload is a flat message.
``parse_event(payload)``
    The same array as a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import from_json

from tickloom.functions.clock import FIRST_MICROS, LAST_MICROS, SECOND
from tickloom.functions.messages import TIMESTAMP_KEY, STRING_CONTENT_PATTERN
from tickloom.session import allow_repeated_json_keys

TICK_ARRAY_SCHEMA = "array<struct<name:string,price:string,timestamp:timestamp_ntz>>"

# Format of tick timestamps in the JSON output.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_FUNCTION_DEFINITIONS = (
    f"""
    event_stamp(epoch VARIANT) RETURNS TIMESTAMP_NTZ RETURN
    CASE
        WHEN schema_of_variant(epoch) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
         AND try_cast(epoch AS DECIMAL(18,6)) * {SECOND} BETWEEN {FIRST_MICROS} AND {LAST_MICROS}
        THEN TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * try_cast(epoch AS DECIMAL(18,6))
    END
    """,
    """
    event_members(members MAP<STRING, STRING>)
    RETURNS ARRAY<STRUCT<key: STRING, value: STRING>> RETURN
    CASE
        WHEN size(array_distinct(map_keys(members))) = size(members) THEN map_entries(members)
        ELSE transform(
            array_distinct(map_keys(members)),
            name -> element_at(filter(map_entries(members), member -> member.key = name), -1))
    END
    """,
    # Spark serializes a number that overflows a double as the string "Infinity". To distinguish it
    # from a real string, the payload is reparsed with every string prefixed by an underscore.
    # Java 17 also formats some doubles with more digits than necessary.
    f"""
    event_unpivot(members ARRAY<STRUCT<key: STRING, value: STRING>>, message VARIANT,
                  payload STRING, stamp TIMESTAMP_NTZ)
    RETURNS {TICK_ARRAY_SCHEMA} RETURN
    CASE WHEN stamp IS NOT NULL THEN transform(
        filter(members, member -> member.key != '{TIMESTAMP_KEY}'),
        member -> named_struct(
            'name', member.key,
            'price', CASE
                WHEN member.value IS NULL OR NOT (contains(member.value, 'Infinity"')
                     OR contains(member.value, 'E') AND member.value RLIKE '^[-0-9.]{{17,}}E')
                  OR schema_of_variant((message::MAP<STRING, VARIANT>)[member.key]) = 'STRING'
                THEN member.value
                WHEN contains(member.value, 'Infinity"') THEN regexp_replace(regexp_replace(
                    try_element_at(filter(
                        map_entries(from_json(
                            regexp_replace(payload, r'"({STRING_CONTENT_PATTERN})"', '"_$1"'),
                            'map<string,string>')),
                        marked -> marked.key = '_' || member.key), -1).value,
                    r'(?<![^\\[:,])"(-?)Infinity"', '$11e999'), r'"_({STRING_CONTENT_PATTERN})"', '"$1"')
                ELSE regexp_replace(get(filter(
                    transform(
                        sequence(1, 16),
                        digits -> format_string('%.' || digits || 'E', double(member.value))),
                    spelling -> double(spelling) = double(member.value)), 0), 'E[+]?(-?)0*', 'E$1')
            END,
            'timestamp', stamp))
    END
    """,
    f"""
    event_parsed_ticks(members MAP<STRING, STRING>, message VARIANT, payload STRING)
    RETURNS {TICK_ARRAY_SCHEMA} RETURN
    event_unpivot(
        event_members(members), message, payload,
        event_stamp(try_variant_get(message, '$.{TIMESTAMP_KEY}')))
    """,
    f"""
    event_ticks(payload STRING) RETURNS {TICK_ARRAY_SCHEMA} RETURN
    event_parsed_ticks(from_json(payload, 'map<string,string>'), try_parse_json(payload), payload)
    """,
    f"""
    parse_event(payload STRING) RETURNS STRING RETURN
    to_json(
        event_ticks(payload),
        map('ignoreNullFields', 'false', 'timestampNTZFormat', '{TIMESTAMP_FORMAT}'))
    """,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``parse_event``, ``event_ticks`` and their helpers as temporary SQL functions."""
    allow_repeated_json_keys(spark)
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def ticks_from_json(json_text: Column) -> Column:
    """Parse the JSON output of ``parse_event`` into an array of tick structs."""
    return from_json(
        json_text, TICK_ARRAY_SCHEMA, {"timestampNTZFormat": TIMESTAMP_FORMAT}
    )

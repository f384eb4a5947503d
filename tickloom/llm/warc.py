"""Read, write and deduplicate WARC archives, storing duplicate payloads as revisit records.

Records are rows with ``RECORD_SCHEMA``. Duplicates are identified from headers alone, so payloads
are never shuffled by digest and a heavily duplicated page does not cause partition skew.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    first,
    format_string,
    length,
    lit,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import files
from tickloom.llm.arrays import chunk_ranges
from tickloom.llm.scratch import keep
from tickloom.llm.texts import CHUNK_BYTES
from tickloom.llm.warc_format import HTTP_RESPONSE, compress, parse, serialize_record
from tickloom.operators.joins import lookup_join

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, url string, page_id long, "
    "payload_digest string, refers_to string, refers_to_url string, refers_to_date string, "
    "content_type string, http_head binary, payload binary"
)
ARCHIVE_BYTES = 64 << 20

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 600


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record for each ``(page_id, url, html)`` row. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null URL becomes
    ``about:blank``. Record ids are derived from content, so they are stable across task retries.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias(
            "date"
        ),
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("long"),
        concat(lit("sha1:"), _hex_to_base32(sha1(payload))).alias("payload_digest"),
        payload.alias("payload"),
    )
    key_columns = ("date", "url", "page_id", "payload_digest")
    null_string = lit(None).cast("string")
    return captures.select(
        lit("response").alias("record_type"),
        _record_id(*key_columns).alias("record_id"),
        *key_columns,
        *(
            null_string.alias(name)
            for name in ("refers_to", "refers_to_url", "refers_to_date")
        ),
        lit(HTTP_RESPONSE).alias("content_type"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_head"),
        "payload",
    )


def deduplicate(
    records: DataFrame, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_bytes`` to revisit records.

    The response with the largest ``page_id`` is kept as the original. Null ids sort lowest, and
    ties are broken by record id. Rows are also deduplicated by record id; other record types are
    otherwise unchanged. The result is partitioned for :func:`write_archives`, with up to about
    ``archive_bytes`` per partition.
    """
    payload_size = coalesce(length("payload"), lit(0)).cast("long").alias("size")
    original = struct("page_id", "record_id", "url", "date").alias("original")
    headers = records.select(
        "record_type", "record_id", "payload_digest", payload_size, original
    )
    headers = keep(headers, "warc-headers")
    eligible = headers.where(
        (col("record_type") == "response") & (col("size") >= min_bytes)
    )
    originals = (
        eligible.groupBy("payload_digest")
        .agg(F.max("original").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisits = (
        lookup_join(
            eligible.select("payload_digest", "record_id"),
            originals,
            ["payload_digest"],
        )
        .where(col("record_id") != col("original.record_id"))
        .select("record_id", "original")
        .dropDuplicates(["record_id"])
    )

    total_bytes = headers.agg(F.sum(col("size") + _HEADER_BYTES)).first()[0] or 1
    min_partitions = min(
        records.sparkSession.sparkContext.defaultParallelism, total_bytes / CHUNK_BYTES
    )
    num_partitions = math.ceil(max(total_bytes / archive_bytes, min_partitions))
    updates = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "original"),
        "refers_to": col("original.record_id"),
        "refers_to_url": col("original.url"),
        "refers_to_date": col("original.date"),
        "payload": lit(b""),
    }
    is_revisit = col("original").isNotNull()
    return (
        records.select(StructType.fromDDL(RECORD_SCHEMA).names)
        .repartition(num_partitions, "record_id")
        .dropDuplicates(["record_id"])
        .join(revisits.repartition(num_partitions, "record_id"), "record_id", "left")
        .withColumns(
            {c: when(is_revisit, expr).otherwise(col(c)) for c, expr in updates.items()}
        )
        .drop("original")
    )


def resolve_revisits(records: DataFrame, *, with_payloads: bool = False) -> DataFrame:
    """Return response and revisit headers, joining each revisit to a response on payload digest.

    Adds the full ``payload_bytes`` and, for revisits, the ``original_page_id``. If several
    responses share a payload, the one with the largest page id is the original. Unmatched revisits
    get nulls. ``with_payloads`` also includes the full ``payload`` for every record.
    """
    payload_columns = ["payload_bytes", *(["payload"] if with_payloads else [])]
    captures = records.where(col("record_type").isin("response", "revisit"))
    captures = captures.withColumn("payload_bytes", length("payload").cast("long"))
    header_columns = [
        name for name in StructType.fromDDL(RECORD_SCHEMA).names if name != "payload"
    ]
    captures = keep(captures.select(*header_columns, *payload_columns), "warc-captures")

    responses = captures.where(col("record_type") == "response")
    revisits = captures.where(col("record_type") == "revisit").drop(*payload_columns)
    originals = (
        responses.join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(
            F.max("page_id").alias("original_page_id"),
            *(first(c).alias(c) for c in payload_columns),
        )
    )
    resolved = lookup_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Add one ``.warc.gz`` file per partition to ``output_dir``, with a gzip member per record.

    Uses Spark's text writer, so any storage backend works and only one attempt of each task is
    committed. Each record's trailing zero byte is stripped, then restored by the line separator.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
            for start, end in chunk_ranges(sizes, CHUNK_BYTES):
                members = [
                    compress(serialize_record(row))[:-1]
                    for row in batch[start:end].to_pylist()
                ]
                yield pa.record_batch([pa.array(members, pa.binary())], names=["line"])

    spark = records.sparkSession
    run_id = uuid.uuid4().hex
    staging_dir = files.make_temporary_folder(spark, output_dir, "_unfinished")
    serialized = records.mapInArrow(serialize_batches, "line binary").select(
        col("line").cast("string")
    )
    serialized.write.mode("append").text(staging_dir, compression="none", lineSep="\0")
    for index, name in enumerate(files.list_names(spark, staging_dir)):
        files.rename(
            spark, f"{staging_dir}/{name}", f"{output_dir}/{run_id}-{index:05d}.warc.gz"
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in ``input_dir``.

    Each task holds one raw file and about 1 MB of parsed records in memory at a time. A corrupt
    file fails the job with an error that includes its path.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _iter_record_batches(
                        parse(content.as_py()), arrow_schema
                    )
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{path} is no sound WARC file: {error}"
                    ) from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir).select("path", "content").mapInArrow(parse_files, schema)
    )


def _iter_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"]) + _HEADER_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (conv(substring(sha1_hex, pos, 10), 16, 32) for pos in range(1, 41, 10))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _record_id(*columns: str) -> Column:
    """Build a deterministic version 8 UUID from the SHA-256 digest of ``columns``."""
    digest = sha2(to_json(struct(*columns)), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")

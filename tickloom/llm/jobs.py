"""Predefined jobs that each apply one operator to a full table in a data directory."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from tickloom.llm import pieces, warc
from tickloom.llm.chat import format_turns
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language_model import score_documents
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.minhash import find_near_duplicates
from tickloom.llm.quality import QualityRules
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.sources.landed import table_path
from tickloom.workspace import generate_run_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def learn_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Learn quality rules from the labelled documents in the data directory."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityRules.learn(docs, labels)


def load_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the SentencePiece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {SENTENCEPIECE_MODEL_FILE}"
        )
    return pieces.Vocabulary.load(os.path.join(tokenizer_dir, SENTENCEPIECE_MODEL_FILE))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _total_span_length() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC files, then read them back and return record metadata."""
    archive_dir = generate_run_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    responses = warc.build_response_records(pages, datetime.now(timezone.utc))
    warc.write_archives(warc.deduplicate(responses), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
        "url",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), seen AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM seen JOIN windows USING (width, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's metrics and filter result."""
    evaluated = learn_quality_rules(spark, data_dir).judge(
        _read_document_texts(spark, data_dir)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept", "reason")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    encoded = pieces.encode(
        _read_document_texts(spark, data_dir), load_vocabulary(), verify=True
    )
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids", "round_trip"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes that occur in an earlier document and report per-document stats."""
    return remove_repeated_bytes(
        _read_document_texts(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have at least 80% Jaccard similarity."""
    clustered = find_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=4, percent=80
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each conversation's turn order and format its turns as segments with loss flags."""
    return format_turns(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split of the documents and score all of them."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(_read_document_texts(spark, data_dir), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 20+ words and report per-document stats."""
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(regexp_replace(kept_text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_words=20
    ).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([
               array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)
           ]) AS said
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY said ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, list_distinct(flatten(list(range(start, start + 20)))) AS places
    FROM repeats GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(coalesce(places, [])) AS n_removed,
       sha256(coalesce(array_to_string([
           words[i] FOR i IN range(1, len(words) + 1) IF NOT list_contains(coalesce(places, []), i)
       ], ' '), '')) AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
"""

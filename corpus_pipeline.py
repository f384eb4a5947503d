"""Convert raw documents to token ids: filter, deduplicate twice, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. All stages except the last preserve the input columns. Empty input
produces empty output, and each operator documents how it handles nulls and duplicate rows.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    length,
    lit,
    size,
    when,
)

from tickloom.llm import pieces
from tickloom.llm.columns import PassthroughColumns
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jobs import learn_quality_rules, load_vocabulary, read_table
from tickloom.llm.minhash import drop_near_duplicates
from tickloom.llm.scratch import keep
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules: short, null, repetitive, junk or toxic text."""
    return learn_quality_rules(spark, sf_dir).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (80% similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 20-word passages and drop documents that lose all words."""
    passthrough = PassthroughColumns(docs)
    text_column = passthrough.alias("text")
    deduplicated_df = remove_repeated_passages(
        docs.select(passthrough.hidden()),
        20,
        id_column=passthrough.alias("doc_id"),
        text_column=text_column,
    )
    is_fully_removed = exists(
        "spans", lambda span: span["end"] - span["start"] == col("n_words")
    )
    remaining_df = deduplicated_df.filter(~is_fully_removed).withColumn(
        text_column, col("kept_text")
    )
    if "n_chars" in docs.columns:
        n_chars_column = passthrough.alias("n_chars")
        updated_n_chars = when(size("spans") > 0, length(text_column)).otherwise(
            col(n_chars_column)
        )
        remaining_df = remaining_df.withColumn(n_chars_column, updated_n_chars)
    return remaining_df.select(passthrough.restored())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, a ``round_trip`` flag and ``n_tokens``."""
    encoded_df = pieces.encode(docs, load_vocabulary(), verify=True)
    n_tokens = coalesce(array_size("token_ids"), lit(0))
    return encoded_df.withColumn("n_tokens", n_tokens.cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.data).write.parquet(options.output)

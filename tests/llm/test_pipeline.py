"""Tests for the corpus pipeline on synthetic cases, and for the built-in jobs against their reference SQL."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, assert_same_rows, create_df
from tickloom.llm import jobs
from tickloom.llm.__main__ import main

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_data_dir(spark, data_dir, rows, labels, benchmark_items):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(i, text, None, len(text or "")) for i, text in rows]
    )
    docs_df = with_conflicting_columns(docs_df).selectExpr(
        "*", "1 AS spans", "2 AS n_words", "3 AS kept"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_removes_bad_content_and_preserves_clean_documents(spark, tmp_path):
    # All texts are synthetic, and "grr" is a placeholder for a toxic word.
    rng = random.Random(10)
    clean = {
        i: f"{random_text(rng, 150)}\n\n{random_text(rng, 150)}" for i in range(60)
    }
    low_quality = {
        100 + i: random_text(rng, 80).replace(" ", "$$$ ") for i in range(12)
    }
    toxic = {
        200 + i: f"{random_text(rng, 148)} Grr! grr\n{random_text(rng, 150)}"
        for i in range(14)
    }
    benchmark_text = random_text(rng, 30)
    unique_prefix = random_text(rng, 200)
    injected_cases = {
        300: clean[0],
        301: clean[1] + " and a little more",
        302: f"{unique_prefix} {' '.join(clean[2].split()[:60])}",
        303: f"{random_text(rng, 100)} {benchmark_text.upper()}",
        304: " ".join(clean[3].split()[:100]),
        305: None,
        306: "",
    }
    null_id_text = random_text(rng, 300)
    rows = [
        *(clean | low_quality | toxic | injected_cases).items(),
        (5, clean[5]),
        (None, null_id_text),
    ]
    labelled_ids = [*clean, *list(low_quality)[2:], *list(toxic)[2:]]
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in labelled_ids
    ]

    data_dir = write_data_dir(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    actual = corpus_pipeline.run(spark, data_dir).collect()
    texts = (
        jobs.load_vocabulary()
        .decode(pa.array([row["token_ids"] for row in actual]))
        .to_pylist()
    )
    expected = clean | {302: f"{unique_prefix} ", None: null_id_text}
    assert_same_rows(
        [(row["doc_id"], text, row["n_chars"]) for row, text in zip(actual, texts)],
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    assert {
        (row["spans"], row["n_words"], row["kept"], row["round_trip"]) for row in actual
    } == {(1, 2, 3, True)}
    assert_conflicting_columns_preserved(actual)


def test_all_stages_handle_empty_input(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [], [], [])
    docs_df = jobs.read_table(spark, data_dir, "documents")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result_df.count() for result_df in results] == [0] * 5
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.benchmark_contamination, jobs.BENCHMARK_CONTAMINATION_SQL),
        (jobs.near_duplicates, jobs.NEAR_DUPLICATES_SQL),
        (jobs.repeated_passages, jobs.REPEATED_PASSAGES_SQL),
    ],
    ids=["contamination", "near duplicates", "passages"],
)
def test_cli_jobs_match_reference_sql(spark, sample_dir, tmp_path, job, sql):
    for name, key in [("documents", "doc_id"), ("benchmark", "item_id")]:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet", columns=[key, "text"])
        edge_cases = pa.table(
            {key: [-1, -2, -3, -4], "text": [None, "", " \n", "\tOne  two\n"]}
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), tmp_path / f"{name}.parquet"
        )
    main([job.__name__, "--data", str(tmp_path), "--output", str(tmp_path / "result")])
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{tmp_path}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    actual = pq.read_table(tmp_path / "result")
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

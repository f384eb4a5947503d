"""Tests for SentencePiece encoding: parity with the library's unigram search, and lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickloom.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    TOKENIZER_DIR_ENV_VAR,
    load_vocabulary,
)
from tickloom.llm.pieces import UNKNOWN_TEXT, Vocabulary, decode, encode
from tickloom.llm.trie import DoubleArrayTrie

BYTE_IDS = {byte: byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "▁ marker▁",
    "<s></s><0x41>",
    "\0\n𝄞 梦",
    "a" * 30_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(max_examples=200)
@given(st.sets(st.binary(min_size=1, max_size=3), max_size=80), st.binary(max_size=20))
def test_trie_prefix_search_matches_brute_force(keys, noise):
    values = {key: value for value, key in enumerate(keys)}
    data = noise + b"".join(keys)
    starts = np.arange(len(data))
    trie = DoubleArrayTrie.of(values)
    actual = trie.prefixes(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    spans = {
        (start, min(start + size, len(data))) for start in starts for size in (1, 2, 3)
    }
    expected = [(a, b, values[data[a:b]]) for a, b in spans if data[a:b] in keys]
    assert sorted(zip(*actual)) == sorted(expected)


@settings(max_examples=200)
@given(
    st.dictionaries(st.text("aé▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("aé ", min_size=1, max_size=9),
)
def test_encode_selects_highest_scoring_segmentation(scores, text):
    scores |= {"a": -3, "é": -4, "▁": -2}
    pieces = dict(enumerate(scores.items(), 256))

    def compute_best_score(suffix):
        candidate_scores = (
            s + compute_best_score(suffix[len(p) :])
            for p, s in scores.items()
            if suffix.startswith(p)
        )
        return max(candidate_scores, default=0)

    [ids] = Vocabulary.of(pieces, BYTE_IDS).encode(pa.array([text])).to_pylist()
    assert "".join(pieces[i][0] for i in ids) == f" {text}".replace(" ", "▁")
    assert sum(pieces[i][1] for i in ids) == compute_best_score(
        f" {text}".replace(" ", "▁")
    )


def test_unigram_encoding_matches_sentencepiece(vocabulary, sample_dir, tmp_path):
    with open(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], SENTENCEPIECE_MODEL_FILE), "rb"
    ) as file:
        model = model_format.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram_vocab = Vocabulary.load(str(tmp_path / "unigram.model"))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )

    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:200]
    lines = [line for text in texts for line in text.split("\n")] + ["\0𝄞  梦", " <s>"]
    pairs = list(
        zip(
            unigram_vocab.encode(pa.array(lines)).to_pylist(),
            reference_tokenizer.encode(lines),
        )
    )
    # The library sums scores in single precision, so it resolves a few near ties differently.
    assert np.mean([actual == expected for actual, expected in pairs]) > 0.98
    assert all(
        abs(unigram_vocab.scores[a].sum() - unigram_vocab.scores[b].sum()) < 0.01
        for a, b in pairs
    )


@settings(max_examples=200)
@given(st.lists(st.none() | st.text() | st.text("a ▁\n")))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip_through_spark(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (99, "word " * 400_000),
    ]
    encoded_df = encode(
        with_conflicting_columns(create_documents_df(spark, rows)),
        vocabulary,
        verify=True,
    )
    decoded_rows = decode(encoded_df, vocabulary).collect()
    assert_same_rows([(row["doc_id"], row["text"]) for row in decoded_rows], rows)
    assert all(row["round_trip"] for row in decoded_rows)
    assert_conflicting_columns_preserved(decoded_rows)
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_decode_handles_special_and_invalid_ids(vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xE2])
    ids = pa.array(
        [[1, 2], [0], [None], [-5], [10**9], [lead_byte_id]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids).to_pylist() == ["", *[UNKNOWN_TEXT[1:]] * 4, "�"]


def test_vocabulary_requires_byte_fallback():
    with pytest.raises(ValueError, match="fallback"):
        Vocabulary.of({0: ("a", -1.0)}, {})

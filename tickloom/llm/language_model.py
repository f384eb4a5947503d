"""Document scoring with a hidden Markov language model trained on the corpus itself.

A hidden state emits a word class, and the class emits a word in proportion to its smoothed
count. Words are assigned to classes by a hash of their prefix, which keeps the HMM small. Word
counts are exact and grow with the corpus, so they stay distributed across the cluster: each shard
requests the global counts for its own vocabulary.
"""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickloom.llm.arrays import group_sums, mix64
from tickloom.llm.columns import quoted_col
from tickloom.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel
from tickloom.llm.packets import PacketCodec, answer
from tickloom.llm.scratch import keep
from tickloom.llm.shards import Shard, ShardedCorpus
from tickloom.llm.texts import TextBuffer, WordOffsets, add_columns

SMOOTHING = 0.1
NUM_WORD_CLASSES = 1 << 14

_END_CLASS = 0
_CLASS_BYTES = 4
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    states: int = 8,
    iterations: int = 6,
    piece_tokens: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace with A-Z lowercased, and one end token is appended. Each row
    is returned with its text replaced by ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities of the full text: ``base_score`` from
    a unigram model with add-0.1 smoothing, and ``score`` from the HMM. Long texts are split into
    chunks of ``piece_tokens`` for training, but not for scoring.

    Null text is treated as empty and has only the end token. Duplicate rows are each counted. A
    null ``held_out`` is treated as true. Without training data, all classes are equally likely.
    """
    flagged_docs = docs.withColumn("held_out", coalesce(held_out, lit(True)))
    shards = ShardedCorpus(flagged_docs, id_column, text_column)
    held_out_column = shards.stored_name("held_out")
    request_codec = shards.packets(
        token=bytes, entry=np.uint32, times=np.uint32, word_class=SYMBOL_TYPE
    )
    response_codec = shards.packets(entry=np.uint32, total=np.int64)
    requests = request_codec.post(
        shards.scan(
            partial(_count_tokens, request_codec, held_out_column),
            request_codec.schema,
            [held_out_column],
        )
    )
    counts_schema = f"{response_codec.schema}, word_class long, tokens long, types long"
    global_counts = keep(
        answer(
            requests, partial(_sum_counts, request_codec, response_codec), counts_schema
        ),
        "token-counts",
    )

    class_counts = (
        global_counts.filter(col("target").isNull())
        .groupBy("word_class")
        .sum("tokens", "types")
    )
    token_counts, type_counts = np.zeros((2, NUM_WORD_CLASSES), np.int64)
    for word_class, n_tokens, n_types in class_counts.collect():
        token_counts[word_class], type_counts[word_class] = n_tokens, n_types
    # Reserve probability mass for one out-of-vocabulary word per class.
    class_weights = token_counts + SMOOTHING * (type_counts + 1)
    unigram_normalizer = token_counts.sum() + SMOOTHING * (type_counts.sum() + 1)

    train_texts = flagged_docs.filter(~col("held_out")).select(
        quoted_col(text_column).alias("text")
    )
    sequences = add_columns(
        train_texts, "text", _pack_classes, "symbols binary", keep_source=False
    )
    sequences = keep(sequences, "class-sequences")
    model = HiddenMarkovModel.train(
        sequences, class_weights, states, iterations, piece_tokens
    )

    def score_shard(shard: Shard, mail: pa.Table) -> list[np.ndarray]:
        tokenized = _tokenize_shard(shard)
        known_tokens = response_codec.unpack(mail)
        totals = np.zeros(len(tokenized.vocabulary), np.int64)
        totals[known_tokens.entry] = known_tokens.total
        lengths = np.diff(tokenized.bounds)
        log_counts = group_sums(
            np.log10(totals + SMOOTHING)[tokenized.entries], tokenized.bounds
        )
        log_weights = group_sums(
            np.log10(class_weights)[tokenized.classes], tokenized.bounds
        )
        return [
            lengths,
            group_sums(totals[tokenized.entries] > 0, tokenized.bounds),
            np.full(len(lengths), token_counts.sum()),
            log_counts - lengths * np.log10(unigram_normalizer),
            log_counts
            - log_weights
            + model.log10_likelihoods(tokenized.classes, tokenized.bounds),
        ]

    responses = global_counts.filter(col("target").isNotNull()).drop(
        "word_class", "tokens", "types"
    )
    return shards.finish(response_codec.post(responses), score_shard, _SCORES_SCHEMA)


def _assign_token_classes(words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class, including end tokens, and the token offsets of each text."""
    classes = (1 + mix64(words.heads(_CLASS_BYTES)) % (NUM_WORD_CLASSES - 1)).astype(
        SYMBOL_TYPE
    )
    bounds = words.bounds + np.arange(len(words.bounds))
    return np.insert(classes, words.bounds[1:], _END_CLASS), bounds


def _pack_classes(texts: pa.Array) -> list[pa.Array]:
    classes, bounds = _assign_token_classes(TextBuffer.of(texts).lower().words())
    return [TextBuffer(classes.tobytes(), bounds * classes.itemsize).to_arrow()]


def _tokenize_shard(shard: Shard) -> SimpleNamespace:
    """Dictionary-encode a shard's tokens, representing the end token as an empty string."""
    words = shard.texts.lower().words()
    classes, bounds = _assign_token_classes(words)
    word_buffer = words.spellings()
    token_offsets = np.insert(
        word_buffer.bounds, words.bounds[1:], word_buffer.bounds[words.bounds[1:]]
    )
    encoded = TextBuffer(word_buffer.data, token_offsets).to_arrow().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    return SimpleNamespace(
        vocabulary=encoded.dictionary, entries=token_ids, classes=classes, bounds=bounds
    )


def _count_tokens(asked: PacketCodec, flag: str, shard: Shard) -> pa.Table:
    tokenized = _tokenize_shard(shard)
    train_mask = np.repeat(~shard.rows[flag].to_numpy(), np.diff(tokenized.bounds))
    classes = np.empty(len(tokenized.vocabulary), SYMBOL_TYPE)
    classes[tokenized.entries] = tokenized.classes
    vocab_buffer = TextBuffer.of(tokenized.vocabulary)
    vocab_words = WordOffsets(
        vocab_buffer.data,
        b"",
        vocab_buffer.bounds[:-1],
        vocab_buffer.bounds[1:],
        tokenized.bounds,
    )
    return asked.pack(
        shard.number,
        vocab_words.hashes() % shard.among,
        token=tokenized.vocabulary,
        entry=np.arange(len(classes)),
        times=np.bincount(tokenized.entries[train_mask], minlength=len(classes)),
        word_class=classes,
    )


def _sum_counts(
    asked: PacketCodec, told: PacketCodec, bucket: int, mail: pa.Table
) -> pa.Table:
    """Return packets with global counts of known tokens, plus per-class totals with a null target."""
    requests = asked.unpack(mail)
    token_ids = requests.token.dictionary_encode().indices.to_numpy()
    totals = np.bincount(token_ids, requests.times).astype(np.int64)
    known_indices = np.flatnonzero(totals[token_ids])
    responses = told.pack(
        bucket,
        requests.sender[known_indices],
        entry=requests.entry[known_indices],
        total=totals[token_ids[known_indices]],
    )
    classes = np.empty(len(totals), np.int64)
    classes[token_ids] = requests.word_class
    token_counts, type_counts = (
        np.bincount(classes, weights).astype(np.int64)
        for weights in (totals, totals > 0)
    )
    observed_classes = np.flatnonzero(type_counts)
    class_counts = pa.table(
        {
            "word_class": observed_classes,
            "tokens": token_counts[observed_classes],
            "types": type_counts[observed_classes],
        }
    )
    return pa.concat_tables([responses, class_counts], promote_options="default")

"""SentencePiece tokenization using unigram Viterbi search, with lossless decoding.

Each text is prefixed with one space, and spaces map to the vocabulary's whitespace marker. No
normalisation is applied. Out-of-vocabulary characters fall back to their UTF-8 bytes. A literal
marker character also uses byte fallback, so it is not decoded as a space.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    sizes_to_group_ids,
    ranges,
    runs,
)
from tickloom.llm.texts import TextBuffer, add_columns
from tickloom.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# The decoded text for unknown ids, and the fallback penalty relative to the lowest piece score.
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Replace the text column with its most likely ``token_ids``, without a shuffle.

    Null text yields null and empty text yields an empty array. With ``verify``, the ids are decoded
    in the same pass, and ``round_trip`` indicates whether the result matches the input.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        if not verify:
            return [ids]
        return [ids, pc.equal(vocabulary.decode(ids), texts).fill_null(True)]

    added_schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return add_columns(docs, text_column, encode_batch, added_schema, keep_source=False)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Replace the token id column with the decoded ``text``.

    A null array yields null. Control ids are skipped, null and unknown ids decode to
    ``UNKNOWN_TEXT``, and invalid UTF-8 decodes to the Unicode replacement character.
    """
    return add_columns(
        df,
        ids_column,
        lambda ids: [vocabulary.decode(ids)],
        "text string",
        keep_source=False,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log scores. At about 1 MB, it is serialized with the task closure."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    fallback_score: float
    byte_ids: np.ndarray
    spellings: TextBuffer
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model file with byte fallback enabled.

        Unigram scores are log probabilities and are used unchanged. BPE models only store integer
        merge ranks, so their pieces are assigned Zipfian log probabilities in id order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in normal_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls.of(
            {i: (model.id_to_piece(i), score) for i, score in zip(normal_ids, scores)},
            {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)},
            tuple(i for i in ids if model.is_control(i)),
        )

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Mapping[int, int],
        control_ids: tuple[int, ...] = (),
    ) -> Vocabulary:
        """Build a vocabulary from mappings of id to (piece, log score) and of byte to id."""
        if sorted(byte_ids) != list(range(256)):
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        piece_bytes = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for i, (piece, _) in pieces.items()
        }
        id_to_bytes = piece_bytes | {i: bytes([byte]) for byte, i in byte_ids.items()}
        id_to_bytes |= dict.fromkeys(control_ids, b"")
        decode_table = [
            id_to_bytes.get(i, UNKNOWN_TEXT.encode())
            for i in range(max(id_to_bytes) + 2)
        ]
        scores = np.zeros(len(decode_table))
        scores[list(pieces)] = [score for _, score in pieces.values()]
        return cls(
            DoubleArrayTrie.of({piece: i for i, piece in piece_bytes.items()}),
            scores,
            scores.min() - FALLBACK_PENALTY,
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            TextBuffer.of(pa.array(decode_table)),
            splits_at_spaces=not any(
                b" " in piece.lstrip(b" ") for piece in piece_bytes.values()
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids. If no piece spans words, segment each distinct word once."""
        prefixed = TextBuffer.of(
            pa.array([b" " + text if text else b"" for text in TextBuffer.of(texts)])
        )
        is_boundary = np.zeros(len(prefixed.data) + 1, bool)
        if self.splits_at_spaces:
            is_space = np.frombuffer(prefixed.data, np.uint8) == _SPACE
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[prefixed.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = TextBuffer(prefixed.data, word_bounds).to_arrow().dictionary_encode()
        word_tokens = self._segment(TextBuffer.of(words.dictionary)).take(words.indices)
        bounds = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_bounds, prefixed.bounds)
        ]
        return pa.LargeListArray.from_arrays(
            bounds, word_tokens.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        pieces = TextBuffer.of(self.spellings.to_arrow().take(ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = TextBuffer(pieces.data, pieces.bounds[sizes_to_offsets(lengths)])
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _lattice(self, words: TextBuffer, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build lattice edges: all matching pieces, plus id -1 for out-of-vocabulary characters."""
        starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        starts, ends = starts[:-1], starts[1:]
        limits = np.repeat(words.bounds[1:], np.diff(words.bounds))[starts]
        edge_starts, edge_ends, piece_ids = self.trie.prefixes(data, starts, limits)
        character_end = np.zeros(len(data), np.int64)
        character_end[starts] = ends
        character_end[edge_starts[edge_ends == character_end[edge_starts]]] = 0
        oov_starts = np.flatnonzero(character_end)
        fallbacks = (
            oov_starts,
            character_end[oov_starts],
            np.full(len(oov_starts), -1, np.int32),
        )
        return tuple(
            map(np.concatenate, zip((edge_starts, edge_ends, piece_ids), fallbacks))
        )

    def _segment(self, words: TextBuffer) -> pa.LargeListArray:
        """Find each word's Viterbi path, vectorized across words, one byte offset at a time."""
        data = np.frombuffer(words.data, np.uint8)
        lengths = np.diff(words.bounds)
        edge_starts, edge_ends, piece_ids = self._lattice(words, data)
        offsets = ranges(0, lengths)[edge_starts].astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        order = np.argsort(offsets, kind="stable")
        edge_starts = edge_starts[order]
        edge_ends = edge_ends[order]
        piece_ids = piece_ids[order]
        edge_scores = np.where(
            piece_ids < 0, self.fallback_score, self.scores[piece_ids]
        )

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        step_bounds = sizes_to_offsets(runs(offsets[order])[1]).tolist()
        for low, high in zip(step_bounds, step_bounds[1:]):
            path_scores = edge_scores[low:high] + (
                best_scores[edge_starts[low:high]] if low else 0.0
            )
            improved = np.flatnonzero(path_scores > best_scores[edge_ends[low:high]])
            ends = edge_ends[low + improved]
            best_scores[ends], backpointers[ends] = (
                path_scores[improved],
                low + improved,
            )

        best_edges = np.full(len(data), -1)
        positions = words.bounds[1:]
        word_starts = words.bounds[:-1]
        while len(positions):
            edges = backpointers[positions]
            positions = edge_starts[edges]
            best_edges[positions] = edges
            positions, word_starts = (
                positions[positions > word_starts],
                word_starts[positions > word_starts],
            )
        path = best_edges[best_edges >= 0]

        tokens_per_edge = np.where(
            piece_ids[path] < 0, edge_ends[path] - edge_starts[path], 1
        )
        ids = piece_ids[path][sizes_to_group_ids(tokens_per_edge)]
        ids = np.where(
            ids < 0,
            self.byte_ids[data[ranges(edge_starts[path], tokens_per_edge)]],
            ids,
        )
        counts = group_sums(
            tokens_per_edge, np.searchsorted(edge_starts[path], words.bounds)
        )
        return pa.LargeListArray.from_arrays(sizes_to_offsets(counts), ids)

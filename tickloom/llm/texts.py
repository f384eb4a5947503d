"""Contiguous text buffers, word tokenization, and a helper to map batch functions over DataFrames."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import sizes_to_offsets, chunk_ranges, uint64_windows, mix64
from tickloom.llm.columns import PassthroughColumns, quoted_col

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TextBuffer:
    """Texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string (UTF-8) or binary column. Nulls become empty texts."""
        if len(values) == 0:
            return cls(b"", np.zeros(1, np.int64))
        values = pc.fill_null(values.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            data[int(bounds[0]) : int(bounds[-1])].to_pybytes(), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.bounds.tolist()
        return (self.data[start:end] for start, end in zip(bounds, bounds[1:]))

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBuffer:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    def words(self, separators: bytes = WHITE_SPACE) -> WordOffsets:
        """Tokenize each text into maximal runs of bytes not in ``separators``."""
        is_word_byte = ~self.is_any_of(separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return WordOffsets(
            self.data, separators, starts, ends, np.searchsorted(starts, self.bounds)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        shifts = sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        return TextBuffer(
            b"".join(self.data[start:end] for start, end in retained_ranges),
            self.bounds - shifts,
        )


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of words in ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> TextBuffer:
        """Return a buffer with one entry per word."""
        return TextBuffer(
            self.data.translate(None, self.separators),
            sizes_to_offsets(self.ends - self.starts),
        )

    def spaced(self) -> TextBuffer:
        """Return each word with one trailing space, so equal word sequences are byte-identical."""
        words = self.spellings()
        bounds = words.bounds + np.arange(len(words.bounds))
        is_word_byte = np.ones(bounds[-1], bool)
        is_word_byte[bounds[1:] - 1] = False
        data = np.full(bounds[-1], ord(" "), np.uint8)
        data[is_word_byte] = np.frombuffer(words.data, np.uint8)
        return TextBuffer(data.tobytes(), bounds)

    def heads(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes (at most eight) of each word into a uint64."""
        masks = _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, size)]
        return uint64_windows(self.data)[self.starts] & masks

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word."""
        windows = uint64_windows(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(mix64(self.heads(8)) + sizes.view(np.uint64))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        digests = (
            hashlib.blake2b(self.data[start:end], digest_size=8).digest()
            for start, end in spans
        )
        hashes[pending] = np.frombuffer(b"".join(digests), np.uint64)
        return hashes


def to_arrow_columns(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    """Convert NumPy, Arrow or Python columns to Arrow arrays with the types in ``schema``."""
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]


def add_columns(
    df: DataFrame,
    source_column: str,
    batch_fn: Callable[[pa.Array], Sequence],
    added_ddl: str,
    *,
    keep_source: bool = True,
) -> DataFrame:
    """Apply ``batch_fn`` to ``source_column`` and append the columns declared in ``added_ddl``.

    ``batch_fn`` receives about 1 MB of whole values per call, so its memory is bounded by that or
    by the longest value, regardless of Spark's batch size. No shuffle is required.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough = PassthroughColumns(
        df, replaced=[*added_schema.names, *([] if keep_source else [source_column])]
    )
    input_df = df.select(
        *passthrough.hidden(), quoted_col(source_column).alias("source")
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    arrow_schema = to_arrow_schema(added_schema)
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["source"]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for start, end in chunk_ranges(
                length_fn(values).fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                *other_columns, chunk = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    [*other_columns, *to_arrow_columns(batch_fn(chunk), arrow_schema)],
                    names=names,
                )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough.names, *added_schema.names
    )

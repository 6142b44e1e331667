"""Vectorized text processing on Arrow batches, using flat arrays to avoid per-word objects."""

import string
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE_BYTE = 0x20
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
MEGABYTE = 1 << 20
ROWS_PER_BATCH = 50_000

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 128
_CONVERSION_BATCH_ROWS = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size, ending each batch with the row that reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert dictionaries to small Arrow record batches."""
    while batch_rows := list(islice(rows, _CONVERSION_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a byte buffer and its offsets as an Arrow binary array without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def deduplicate_chunks(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each flagged byte and dictionary-encode the resulting chunks.

    This lets callers process each distinct chunk once per batch. Returns the distinct chunks,
    the dictionary code of every chunk, and each text's offsets into those codes.
    """
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def reassemble_chunks(
    values: np.ndarray,
    value_offsets: np.ndarray,
    codes: np.ndarray,
    text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``deduplicate_chunks``, expanding per-chunk values to per-text values and offsets."""
    lengths = np.diff(value_offsets)[codes]
    return (
        values[concat_ranges(value_offsets[codes], lengths)],
        lengths_to_offsets(lengths)[text_offsets],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary array."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


class WordBatch(NamedTuple):
    """The words of a batch of texts, ASCII-lowercased and each followed by one space.

    Word ``k`` begins at ``data[starts[k]]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with trailing spaces, and every word's dictionary code."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words for each ``[start, stop)`` range of word indices."""
        spans = map(
            slice, self.starts[start].tolist(), (self.starts[stop] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, spans)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> WordBatch:
    """Split texts into words on spaces and the given ASCII separators."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], SPACE_BYTE).tobytes().translate(translation_table),
        np.uint8,
    )
    is_word_byte = normalized != SPACE_BYTE
    is_word_end = ~is_word_byte & np.roll(is_word_byte, 1)
    bounds = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    data = normalized[is_word_byte | is_word_end]
    return WordBatch(data, np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1), bounds)

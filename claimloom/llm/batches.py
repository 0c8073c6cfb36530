"""Arrow batch helpers that limit per-task memory to roughly a fixed size plus one document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimloom.session import with_settings

SLICE_BYTES = 1 << 20

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_BYTES = np.array([not bytes([code]).isspace() for code in range(256)], np.uint8)
WORD_AND_SYMBOL_BYTES = WORD_BYTES * np.array(
    [1 + (code > 127 or chr(code).isalnum()) for code in range(256)], np.uint8
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at 4 MB (default 64 MB), since several copies of each are held in memory."""
    return with_settings(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a list or string array at row boundaries into slices of about ``target_size`` elements or bytes."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(get_lengths(values), dtype=np.int64) // target_size)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list[pa.Array]],
    passthrough_cols: Sequence[str],
    added_schema: str,
    size_col: str,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``target_size`` elements or bytes of ``size_col``.

    ``func`` must return arrays for ``passthrough_cols``, followed by the columns in the DDL string ``added_schema``.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_schema),
        ]
    )
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(batch[span]), names)
                for span in iter_slices(batch[size_col], target_size)
            )
        # Python workers are reused, so release this task's memory instead of holding it while idle.
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream so that no group of consecutive rows is split across batches.

    ``find_group_starts`` returns the indices where a new group starts in a batch, excluding the first row.
    """
    buffered = []
    for batch in filter(len, batches):
        if len(starts := find_group_starts(batch)):
            yield pa.concat_batches([*buffered, batch[: starts[-1]]])
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a 64-bit hash per token, along with per-document token offsets."""
    data, offsets = to_byte_buffer(texts)
    classes = byte_classes[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] > 0
    tokens = to_binary_array(data, boundaries).filter(is_token).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[tokens.indices.to_numpy()], np.searchsorted(
        boundaries[:-1][is_token], offsets
    )


def hash_ngrams(
    token_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each token n-gram within a document, along with per-document n-gram offsets."""
    num_windows = max(len(token_hashes) - ngram_size + 1, 0)
    hashes = token_hashes[:num_windows]
    for shift in range(1, ngram_size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + token_hashes[
            shift : shift + num_windows
        ]
    lengths = np.diff(offsets)
    is_within_doc = (
        np.arange(ngram_size, num_windows + ngram_size)
        <= np.repeat(offsets[1:], lengths)[:num_windows]
    )
    return hashes[is_within_doc], lengths_to_offsets(
        np.maximum(lengths - ngram_size + 1, 0)
    )

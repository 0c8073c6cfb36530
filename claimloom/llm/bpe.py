"""BPE encoding and decoding using lookup tables of distinct words and token pieces.

Spark splits the texts into words and counts them, the tokenizer encodes each distinct word once, and the token ids are
joined back by position. The word table has two parts. A bounded number of common words is broadcast, so hot keys are
never shuffled. Occurrences of all other words are repartitioned by word, tokenized, and joined back to their document,
which is stored as a compact dictionary-encoded sequence of word indices.

Lookups in the two broadcast tables run on whole Arrow batches, because exploding to one row per word or token is
several times more expensive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    get_lengths,
    to_list_array,
    map_slices,
    lengths_to_offsets,
)
from claimloom.llm.expressions import null_to_empty, extract_words
from claimloom.llm.rows import unpack_rows
from claimloom.llm.vocabulary import Vocabulary, encode_words
from claimloom.session import materialize_and_release

# Limits on the broadcast part of the word table: number of words and bytes per word.
MAX_COMMON_WORDS = 1_000_000
MAX_COMMON_WORD_BYTES = 32

# Sentinel index for rare words. Common words are indexed from 1 in descending order of frequency.
_RARE_WORD_INDEX = 0
_WORDS_PER_STEP = 1_000_000
_TOKENS_PER_STEP = 200_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row and return its ``doc_id`` and token ``ids``.

    The ids match the tokenizer's output without added special tokens, regardless of ``max_common_words``. Null or
    empty text yields no ids, and invalid UTF-8 bytes are treated as U+FFFD. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    id_type = vocabulary.id_type
    tokenizer_bc = sc.broadcast(vocabulary.tokenizer)
    # The hash distinguishes different texts that share a doc_id.
    key = F.struct("doc_id", F.hash(null_to_empty("text")).alias("text_hash"))
    doc_words = docs.select(
        key.alias("key"), extract_words("text", vocabulary.word_pattern).alias("words")
    )

    word_counts = (
        doc_words.select(F.explode_outer("words").alias("word")).groupBy("word").count()
    )
    candidates = word_counts.filter(
        (F.col("count") > 1) & (F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    )
    common_table = _with_token_ids(
        _select_most_frequent(candidates, max_common_words), tokenizer_bc, id_type
    ).toArrow()
    common_table = common_table.sort_by([("count", "descending")])
    words_bc, ids_bc = (
        sc.broadcast(common_table[name].combine_chunks()) for name in ("word", "ids")
    )

    # Both consumers read every column of this DataFrame, so Spark computes and shuffles it only once.
    indexed_docs = _dictionary_encode(doc_words, words_bc).repartition("key")
    # Duplicate rows are common in a data mix, so deduplicate to look up their rare words only once.
    rare_words = _explode_rare_words(indexed_docs.dropDuplicates(["key"]))
    rare_tokens = _with_token_ids(
        rare_words.repartition("word").sortWithinPartitions("word"),
        tokenizer_bc,
        id_type,
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    rare_ids_by_doc = (
        rare_tokens.drop("word")
        .repartition("key")
        .groupBy("key")
        .agg(ordered_ids.alias("rare_ids"))
    )
    return _assemble_token_ids(
        indexed_docs.join(rare_ids_by_doc, "key", "left"), ids_bc, id_type
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``.

    The text matches the tokenizer's output with special tokens kept. Null and unknown ids are skipped, and a null or
    empty array decodes to an empty string. No shuffle is required.
    """
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())
    separator = vocabulary.separator

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        piece_indices = pc.index_in(batch["ids"].flatten(), pieces_bc.value["id"])
        offsets = lengths_to_offsets(get_lengths(batch["ids"]))
        offsets -= np.searchsorted(np.flatnonzero(piece_indices.is_null()), offsets)
        pieces = to_list_array(
            pieces_bc.value["piece"].take(piece_indices.drop_null()), offsets
        )
        texts = [
            text.decode(errors="replace")
            for text in pc.binary_join(pieces, separator).to_pylist()
        ]
        return [batch["row"], pa.array(texts, pa.string())]

    # Add a placeholder ``text`` field so the struct is not empty when ``ids`` is the only column.
    packed = encoded.select(
        F.struct("*").withField("text", F.lit("")).dropFields("ids").alias("row"), "ids"
    )
    return unpack_rows(
        map_slices(
            packed, decode_batch, ["row"], "text string", "ids", _TOKENS_PER_STEP
        ),
        ["text"],
    )


def _select_most_frequent(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent words, using the lowest ``count`` cutoff that keeps at most ``limit`` of them."""
    word_counts = materialize_and_release(word_counts)
    histogram = word_counts.groupBy(F.col("count").alias("times")).count()
    total_words = 0
    for frequency, num_words in (
        histogram.orderBy(F.desc("times")).limit(limit + 1).collect()
    ):
        total_words += num_words
        if total_words > limit:
            return word_counts.filter(F.col("count") > frequency)
    return word_counts


def _with_token_ids(
    df: DataFrame, tokenizer_bc: Broadcast, id_type: np.dtype
) -> DataFrame:
    """Add the token ``ids`` of each ``word``. Rows with the same word must be adjacent to avoid re-encoding it."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_word, last_ids = None, None
        for batch in filter(len, batches):
            words = batch["word"].dictionary_encode()
            cached = [last_ids] if words.dictionary[0] == last_word else []
            ids = pa.concat_arrays(
                [
                    *cached,
                    encode_words(
                        tokenizer_bc.value, words.dictionary[len(cached) :], id_type
                    ),
                ]
            )
            last_word = words.dictionary[-1]
            last_ids = ids[-1:]
            yield batch.append_column("ids", ids.take(words.indices))

    return df.mapInArrow(encode_batches, f"{df.schema.toDDL()}, ids binary")


def _dictionary_encode(doc_words: DataFrame, common_words_bc: Broadcast) -> DataFrame:
    """Encode each document as word indices (``numbers``) plus an ordered array of its ``rare`` words."""

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        words = batch["words"].flatten()
        offsets = lengths_to_offsets(get_lengths(batch["words"]))
        dict_array = words.dictionary_encode()
        # Build the hash table on the batch side, which has far fewer distinct words than the broadcast table.
        matches = pc.index_in(common_words_bc.value, dict_array.dictionary)
        indices = np.full(len(dict_array.dictionary), _RARE_WORD_INDEX, np.int32)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid()) + 1
        indices = indices[dict_array.indices.to_numpy()]
        rare_pos = np.flatnonzero(indices == _RARE_WORD_INDEX)
        return [
            batch["key"],
            _encode_varints(indices, offsets),
            to_list_array(words.take(rare_pos), rare_pos.searchsorted(offsets)),
        ]

    return map_slices(
        doc_words,
        encode_batch,
        ["key"],
        "numbers binary, rare array<string>",
        "words",
        _WORDS_PER_STEP,
    )


def _explode_rare_words(indexed_docs: DataFrame) -> DataFrame:
    """Return one row per rare ``word`` occurrence, with its ``position`` among the document's rare words."""

    def explode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        lengths = get_lengths(batch["rare"])
        doc_indices = np.repeat(np.arange(len(batch)), lengths)
        positions = (
            np.arange(len(doc_indices)) - lengths_to_offsets(lengths)[doc_indices]
        )
        return [
            batch["key"].take(doc_indices),
            pa.array(positions),
            batch["rare"].flatten(),
        ]

    return map_slices(
        indexed_docs,
        explode_batch,
        ["key"],
        "position long, word string",
        "rare",
        _TOKENS_PER_STEP,
    )


def _assemble_token_ids(
    indexed_docs: DataFrame, common_ids_bc: Broadcast, id_type: np.dtype
) -> DataFrame:
    """Assemble each document's token ids, looking up common words by index and consuming rare words in order."""

    def assemble_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        indices, offsets = _decode_varints(batch["numbers"])
        is_rare = indices == _RARE_WORD_INDEX
        common_ids = common_ids_bc.value.take(indices[~is_rare] - 1)
        all_ids = pa.concat_arrays([common_ids, batch["rare_ids"].flatten()])
        order = (
            np.where(is_rare, len(common_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
            - 1
        )
        data, starts = to_byte_buffer(all_ids.take(order))
        return [
            batch["key"],
            to_list_array(
                data.view(id_type).astype(np.int32), starts[offsets] // id_type.itemsize
            ),
        ]

    assembled = map_slices(
        indexed_docs,
        assemble_batch,
        ["key"],
        "ids array<int>",
        "numbers",
        _TOKENS_PER_STEP,
    )
    return assembled.select("key.doc_id", "ids")


def _encode_varints(indices: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each document's word indices as varints (7 bits per byte), so the most common words take one byte."""
    widths = 1 + sum(
        (indices >= 1 << shift).astype(np.int8) for shift in range(7, 31, 7)
    )
    starts = lengths_to_offsets(widths)
    shifted = np.repeat(indices, widths) >> 7 * (
        np.arange(starts[-1]) - np.repeat(starts[:-1], widths)
    )
    return to_binary_array(
        np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8),
        starts[offsets],
    )


def _decode_varints(varints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_varints`` into word indices and per-document offsets."""
    data, offsets = to_byte_buffer(varints)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    shifts = 7 * (np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts)))
    return np.add.reduceat((data & 127) << shifts, starts[:-1]), np.searchsorted(
        starts, offsets
    )

"""The arithmetic on batches of vectors that the neighbour search runs inside its tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    align_batches_to_groups,
)

# A near neighbour is one number that sorts by nearness: its rounded cosine, followed by its node in this many bits.
NODE_BITS = 48
_COSINE_LEVELS = 1 << 14
_CODE_BITS = 62
# Added to the error of every sketch, to cover all rounding of floating-point numbers.
_ROUNDING_MARGIN = 1e-6
# About this many doubles are held in one matrix.
_MATRIX_CELLS = 1 << 20


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Finite, non-zero vectors or sketches of one length as the rows of a matrix of doubles, scaled to length 1."""
    values = (
        to_byte_buffer(vectors)[0].view(np.int8)
        if pa.types.is_binary(vectors.type)
        else vectors.flatten().to_numpy()
    )
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps the squares from overflowing or vanishing.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = get_lengths(batch["vector"])
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``sketch``, with a byte for each component, and the ``error``: their distance at length 1."""
    for batch in _split_by_dimension(batches):
        matrix = to_unit_matrix(batch["vector"])
        rounded = np.rint(
            127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
        ).astype(np.int8)
        sketches = to_binary_array(
            rounded.ravel(), matrix.shape[1] * np.arange(len(batch) + 1)
        )
        errors = (
            np.linalg.norm(matrix - to_unit_matrix(sketches), axis=1) + _ROUNDING_MARGIN
        )
        yield batch.append_column("sketch", sketches).append_column(
            "error", pa.array(errors.astype(np.float32))
        )


def compute_tree_codes(
    batches: Iterator[pa.RecordBatch], seed: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Each vector's path in its number of random projection ``trees``: one bit for its side of each hyperplane."""
    for batch in _split_by_dimension(batches):
        matrix, trees = to_unit_matrix(batch["vector"]), batch["trees"].to_numpy()
        planes = np.random.default_rng(seed).standard_normal(
            (trees.max(), matrix.shape[1], _CODE_BITS)
        )
        codes = np.stack(
            [
                (matrix @ normals > 0) @ (1 << np.arange(_CODE_BITS))
                for normals in planes
            ],
            axis=1,
        )
        paths = to_list_array(
            codes[np.arange(len(planes)) < trees[:, None]], lengths_to_offsets(trees)
        )
        yield batch.drop_columns(["vector", "trees"]).append_column("codes", paths)


def compare_within_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float, nearest: int
) -> Iterator[pa.RecordBatch]:
    """For rows sorted by meeting: each node's ``links`` in its meeting, and the ``near`` ones among the others.

    A ``vector`` may be off by its ``error``, and only pairs that link in spite of that are links. If the errors leave
    any pair of a node open, ``undecided`` names the meeting.
    """

    def later_starts(batch: pa.RecordBatch) -> np.ndarray:
        block = batch["block"].to_numpy()
        meeting = batch["meeting"].to_numpy()
        return (
            np.flatnonzero((block[1:] != block[:-1]) | (meeting[1:] != meeting[:-1]))
            + 1
        )

    for batch in align_batches_to_groups(batches, later_starts):
        starts = np.concatenate([[0], later_starts(batch)])
        shapes = np.stack(
            [np.diff(starts, append=len(batch)), get_lengths(batch["vector"])[starts]],
            1,
        )
        for size, length in np.unique(shapes, axis=0):
            members = starts[(shapes == (size, length)).all(axis=1), None] + np.arange(
                size
            )
            step = max(_MATRIX_CELLS // (size * max(size, length)), 1)
            for first in range(0, len(members), step):
                yield _compare(
                    batch.take(members[first : first + step].ravel()),
                    size,
                    threshold,
                    nearest,
                )


def _compare(
    batch: pa.RecordBatch, size: int, threshold: float, nearest: int
) -> pa.RecordBatch:
    """Compare within each of several meetings of ``size`` rows, by one stacked matrix product."""
    stack = to_unit_matrix(batch["vector"]).reshape(len(batch) // size, size, -1)
    cosines = stack @ stack.transpose(0, 2, 1)
    cosines = np.minimum(cosines, cosines.transpose(0, 2, 1)).reshape(len(batch), size)
    nodes = batch["node"].to_numpy()
    errors = batch["error"].to_numpy().astype(np.float64).reshape(-1, size, 1)
    others = np.repeat(nodes.reshape(-1, size), size, axis=0)
    cosines[others == nodes[:, None]] = -np.inf

    margins = _cosine_margins(errors + errors.transpose(0, 2, 1), threshold).reshape(
        len(batch), size
    )
    is_link = cosines >= threshold + margins
    links = to_list_array(others[is_link], lengths_to_offsets(is_link.sum(axis=1)))
    cosines[is_link] = -np.inf
    undecided = pa.array(
        batch["meeting"].to_numpy(), mask=(cosines < threshold - margins).all(axis=1)
    )
    columns = {
        "node": nodes,
        "links": links,
        "near": _select_nearest(cosines, others, nearest),
        "undecided": undecided,
    }
    return pa.record_batch(columns)


def _cosine_margins(errors: np.ndarray, threshold: float) -> np.ndarray:
    """How far from the threshold a cosine must lie to stay on its side when the distance changes by the error.

    Unit vectors at distance d have the cosine 1 - d² / 2.
    """
    return errors * (np.sqrt(max(2 - 2 * threshold, 0)) + errors / 2)


def _select_nearest(cosines: np.ndarray, nodes: np.ndarray, count: int) -> pa.ListArray:
    """For each row, the nodes of its highest finite cosines, as near neighbours."""
    best = np.argpartition(-cosines, min(count, cosines.shape[1]) - 1, axis=1)[
        :, :count
    ]
    cosines = np.take_along_axis(cosines, best, 1)
    nodes = np.take_along_axis(nodes, best, 1)
    is_near = np.isfinite(cosines)
    levels = np.rint(cosines[is_near] * _COSINE_LEVELS).astype(np.int64)
    return to_list_array(
        levels << NODE_BITS | nodes[is_near], lengths_to_offsets(is_near.sum(axis=1))
    )


def count_links(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """By brute force, how many other vectors of its block each probe links with."""
    probe_nodes = probes["node"].to_numpy()
    probe_blocks = probes["block"].to_numpy()
    probe_vectors = probes["vector"].combine_chunks()
    counts = np.zeros(len(probes), np.int64)
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.intersect1d(blocks, probe_blocks):
            asking = np.flatnonzero(probe_blocks == block)
            rows = batch.filter(blocks == block)
            asked = to_unit_matrix(probe_vectors.take(asking))
            matrix = to_unit_matrix(rows["vector"])
            nodes = rows["node"]
            for some, part in product(
                _tile_slices(len(asking)), _tile_slices(len(rows))
            ):
                is_other = probe_nodes[asking[some], None] != nodes[part].to_numpy()
                counts[asking[some]] += (
                    (asked[some] @ matrix[part].T >= threshold) & is_other
                ).sum(axis=1)
    yield pa.record_batch(
        [probe_nodes[counts > 0], counts[counts > 0]], ["node", "true_links"]
    )


def _tile_slices(length: int) -> list[slice]:
    side = isqrt(_MATRIX_CELLS)
    return [slice(first, first + side) for first in range(0, length, side)]

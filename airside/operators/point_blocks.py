"""Compressed blocks of points, for steps that shuffle or read the same vectors many times.

A block is one row holding up to ``POINTS_PER_BLOCK`` points of a ``cell``, with their count as ``size`` and the first
point's ``id``. Values are stored losslessly in column-major order, which compresses far better than row-major order.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from airside.operators.vector_blocks import to_matrix, to_vectors
from airside.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "cell string, id long, size long, width long, points binary"
POINT_SCHEMA = "id long, vector array<double>, label int, cell string"
POINTS_PER_BLOCK = 2048

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "cell": pa.string(),
        "id": pa.int64(),
        "size": pa.int64(),
        "width": pa.int64(),
        "points": pa.binary(),
    }
)

# Ids, vectors and one numeric payload per point, such as its label.
Points = tuple[np.ndarray, np.ndarray, np.ndarray]
# Pairs of a cell and the indices of the points assigned to it.
CellAssignment = Iterable[tuple[str, np.ndarray]]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def pack(
    points: Points, assignment: CellAssignment, block_size: int = POINTS_PER_BLOCK
) -> pa.Table:
    """Pack the assigned points into ``BLOCK_SCHEMA`` rows of at most ``block_size`` points each."""
    ids, vectors, payloads = points
    bits = np.column_stack(
        [
            ids,
            np.column_stack([vectors, payloads])
            .astype(np.float64, copy=False)
            .view(np.int64),
        ]
    )
    blocks = []
    for cell, indices in assignment:
        for start in range(0, len(indices), block_size):
            block = bits[indices[start : start + block_size]]
            compressed = pa.compress(block.T.tobytes(), "zstd", asbytes=True)
            blocks.append(
                dict(
                    zip(
                        _BLOCK_ARROW_SCHEMA.names,
                        (cell, block[0, 0], *block.shape, compressed),
                    )
                )
            )
    return pa.Table.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def unpack(blocks: Iterable[dict]) -> Points:
    """Decompress one or more blocks into ids, vectors and payloads."""
    buffers = [
        (
            pa.decompress(block["points"], 8 * block["size"] * block["width"], "zstd"),
            block,
        )
        for block in blocks
    ]
    bits = np.hstack(
        [
            np.frombuffer(data, np.int64).reshape(block["width"], -1)
            for data, block in buffers
        ]
    )
    return (
        bits[0].copy(),
        bits[1:-1].T.copy().view(np.float64),
        bits[-1].copy().view(np.float64),
    )


def group_indices_by_cell(blocks: Iterable[dict]) -> dict[str, np.ndarray]:
    """Map each cell to the indices of its points in the output of :func:`unpack`."""
    indices_by_cell, offset = defaultdict(list), 0
    for block in blocks:
        indices_by_cell[block["cell"]].append(np.arange(offset, offset + block["size"]))
        offset += block["size"]
    return {cell: np.concatenate(ranges) for cell, ranges in indices_by_cell.items()}


def batch_blocks(
    batches: Iterator[pa.RecordBatch], min_points: int
) -> Iterator[list[dict]]:
    """Yield lists of consecutive blocks with at least ``min_points`` points. The last list may have fewer."""
    buffer, n_points = [], 0
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        buffer.append(block)
        n_points += block["size"]
        if n_points >= min_points:
            yield buffer
            buffer, n_points = [], 0
    if buffer:
        yield buffer


def from_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (id, vector, payload, cell) rows into blocks."""
    for ids, vectors, payloads, cells in (
        batch.columns for batch in batches if len(batch)
    ):
        encoded = cells.dictionary_encode()
        cell_names = encoded.dictionary.to_pylist()
        assignment = (
            (cell_names[code], indices)
            for code, indices in group_indices_by_value(encoded.indices.to_numpy())
        )
        points = (
            ids.to_numpy(),
            to_matrix(vectors),
            payloads.to_numpy(zero_copy_only=False),
        )
        yield from pack(points, assignment).to_batches()


def to_labels(payloads: np.ndarray) -> pa.Array:
    """Cast float payloads back to integer labels, treating NaN as null."""
    return pa.array(payloads, from_pandas=True).cast(pa.int32())


def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks of labelled points into ``POINT_SCHEMA`` rows."""
    for blocks in batch_blocks(batches, POINTS_PER_BLOCK):
        ids, vectors, labels = unpack(blocks)
        cells = pa.concat_arrays(
            [pa.repeat(block["cell"], block["size"]) for block in blocks]
        )
        yield pa.record_batch(
            {
                "id": ids,
                "vector": to_vectors(vectors),
                "label": to_labels(labels),
                "cell": cells,
            }
        )


def merge(blocks: pa.Table) -> pa.Table:
    """Compact each cell's points into as few blocks as possible."""
    block_rows = blocks.to_pylist()
    return pack(unpack(block_rows), group_indices_by_cell(block_rows).items())

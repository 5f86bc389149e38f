"""Executor-side tasks for a nearest-neighbour index: splitting cells, routing points and searching cells.

Points are exchanged in packed blocks, each point with one scalar. For a member (an indexed point) this is its
label; for a query it is the *search radius*, the maximum distance to a neighbour.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from airside.operators.point_blocks import (
    CellAssignment,
    group_indices_by_cell,
    batch_blocks,
    pack,
    group_indices_by_value,
    to_labels,
    unpack,
)
from airside.operators.vector_blocks import (
    TIE_DECIMALS,
    find_cells_within_radius,
    find_centres,
    nearest_centres,
    nearest_members,
    nearest_members_in_reach,
    squared_distances,
    to_matrix,
    to_vectors,
)
from airside.session import register_pickle_by_value

register_pickle_by_value(__name__)

SUBCELL_SCHEMA = "cell string, subcell string, centre array<double>"
MATCH_SCHEMA = "id long, neighbour_id long, label int, distance double"
MATCH_AND_BLOCK_SCHEMA = (
    f"{MATCH_SCHEMA}, cell string, size long, width long, points binary"
)

_ASSIGNMENT_BATCH_SIZE = 131_072
_ROUTING_BATCH_SIZE = 8192
_QUERIES_PER_PRODUCT = 256
_QUERIES_PER_COUNTED_QUERY = 32
# Below this cell size, a brute-force search is cheaper than finding groups to prune.
_MIN_MEMBERS_FOR_GROUPING = 8192

# Maps each split cell to its subcells and their centres.
CellSplits = Mapping[str, tuple[Sequence[str], np.ndarray]]


def divide(sample: pa.Table) -> pa.Table:
    """Compute subcell centres from a sample of a cell's points. The result follows ``SUBCELL_SCHEMA``."""
    cell = sample["cell"][0].as_py()
    n_subcells = sample["parts"][0].as_py()
    centres = find_centres(to_matrix(sample.sort_by("draw")["vector"]), n_subcells)
    paths = [f"{cell}/{index}" for index in range(len(centres))]
    return pa.table(
        {"cell": [cell] * len(paths), "subcell": paths, "centre": to_vectors(centres)}
    )


def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum corners of each batch's bounding box as ``vector`` rows."""
    for blocks in batch_blocks(batches, _ASSIGNMENT_BATCH_SIZE):
        vectors = unpack(blocks)[1]
        yield pa.record_batch(
            {"vector": to_vectors(np.array([vectors.min(axis=0), vectors.max(axis=0)]))}
        )


def _salted_cell_keys(cell: str, dealt: Mapping[str, int]) -> list[str]:
    return (
        [f"{cell}#{salt}" for salt in range(dealt[cell])] if cell in dealt else [cell]
    )


def _assign_to_subcells(
    vectors: np.ndarray, assignments: CellAssignment, divisions: CellSplits
) -> CellAssignment:
    for cell, indices in assignments:
        if cell in divisions:
            subcells, centres = divisions[cell]
            groups = group_indices_by_value(nearest_centres(vectors[indices], centres))
            yield from _assign_to_subcells(
                vectors,
                [
                    (subcells[centre_idx], indices[group])
                    for centre_idx, group in groups
                ],
                divisions,
            )
        else:
            yield cell, indices


def send_home(
    divisions: CellSplits,
    dealt: Mapping[str, int],
    most: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each point to its home cell, the leaf reached by following the nearest centre at each level.

    ``dealt`` maps salted cells to their salt counts. Points in those cells get the first salted key.
    """
    for blocks in batch_blocks(batches, _ASSIGNMENT_BATCH_SIZE):
        points = unpack(blocks)
        assignments = _assign_to_subcells(
            points[1], group_indices_by_cell(blocks).items(), divisions
        )
        yield from pack(
            points,
            (
                (_salted_cell_keys(cell, dealt)[0], indices)
                for cell, indices in assignments
            ),
            most,
        ).to_batches()


def _choose_subcells(
    queries: np.ndarray,
    radii: np.ndarray,
    centres: np.ndarray,
    extent: np.ndarray,
    probes: int | None,
) -> Iterator[np.ndarray]:
    """Return query indices, centre indices and squared distances for the subcells within each search radius.

    If ``probes`` is set, only that many nearest subcells are considered per query.
    """
    centre_distances = np.sqrt(squared_distances(centres, centres))
    results = []
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        chunk = slice(start, start + _QUERIES_PER_PRODUCT)
        sq_distances = squared_distances(queries[chunk], centres)
        if probes and probes < len(centres):
            candidates = np.argpartition(sq_distances, probes - 1, axis=1)[:, :probes]
        else:
            candidates = np.broadcast_to(np.arange(len(centres)), sq_distances.shape)
        # Clip queries outside the members' bounding box (e.g. future dates) to it and shrink their radii accordingly.
        clipped = np.clip(queries[chunk], *extent)
        box_sq_distances = np.sum((queries[chunk] - clipped) ** 2, axis=1)
        clipped_sq_distances = sq_distances.copy()
        clipped_sq_distances[box_sq_distances > 0] = squared_distances(
            clipped[box_sq_distances > 0], centres
        )
        query_idx, centre_idx = find_cells_within_radius(
            clipped_sq_distances,
            centre_distances,
            candidates,
            np.sqrt(np.maximum(radii[chunk] ** 2 - box_sq_distances, 0)),
        )
        results.append(
            (start + query_idx, centre_idx, sq_distances[query_idx, centre_idx])
        )
    return map(np.concatenate, zip(*results))


def _route_queries(
    queries: np.ndarray,
    radii: np.ndarray,
    divisions: CellSplits,
    extent: np.ndarray,
    probes: int | None,
) -> CellAssignment:
    stack = [("", np.arange(len(queries)), np.zeros(len(queries)))]
    leaves = []
    while stack:
        cell, indices, sq_distances = stack.pop()
        if cell in divisions:
            subcells, centres = divisions[cell]
            query_idx, centre_idx, sq_distances = _choose_subcells(
                queries[indices], radii[indices], centres, extent, probes
            )
            stack += [
                (subcells[i], indices[query_idx[group]], sq_distances[group])
                for i, group in group_indices_by_value(centre_idx)
            ]
        else:
            leaves.append((cell, indices, sq_distances))
    cutoffs = np.full(len(queries), np.inf)
    if probes and leaves and len(divisions) > 1:
        query_idx, sq_distances = map(np.concatenate, list(zip(*leaves))[1:])
        order = np.lexsort((sq_distances, query_idx))
        last_probe = order[
            np.arange(len(query_idx))
            - np.searchsorted(query_idx[order], query_idx[order])
            == probes - 1
        ]
        cutoffs[query_idx[last_probe]] = sq_distances[last_probe]
    return [
        (cell, indices[sq_distances <= cutoffs[indices]])
        for cell, indices, sq_distances in leaves
    ]


def send_on(
    divisions: CellSplits,
    dealt: Mapping[str, int],
    most: int,
    extent: np.ndarray,
    probes: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every cell, except its home cell, that may hold a member within its search radius.

    ``probes`` limits this to the candidate cells with the nearest centres. ``extent`` is the members' bounding box.
    """
    for blocks in batch_blocks(batches, _ROUTING_BATCH_SIZE):
        points, home_indices = unpack(blocks), group_indices_by_cell(blocks)
        assignments = (
            (
                cell_key,
                (
                    np.setdiff1d(indices, home_indices[cell_key])
                    if cell_key in home_indices
                    else indices
                ),
            )
            for cell, indices in _route_queries(*points[1:], divisions, extent, probes)
            for cell_key in _salted_cell_keys(cell, dealt)
        )
        yield from pack(points, assignments, most).to_batches(max_chunksize=64)


def count_visits(
    divisions: CellSplits,
    dealt: Mapping[str, int],
    extent: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Estimate the total cell ``visits`` of an exact search by extrapolating from a sample of the queries."""
    for blocks in batch_blocks(batches, _ASSIGNMENT_BATCH_SIZE):
        ids, *points = unpack(blocks)
        sampled_queries, radii = (
            values[::_QUERIES_PER_COUNTED_QUERY] for values in points
        )
        assignments = _route_queries(sampled_queries, radii, divisions, extent, None)
        visits = sum(len(indices) * dealt.get(cell, 1) for cell, indices in assignments)
        yield pa.record_batch({"visits": [visits * len(ids) / len(sampled_queries)]})


def search(
    queries: pa.Table, members: pa.Table, k: int, hand_on: bool = False
) -> pa.Table:
    """Return each query's ``k`` nearest cell members within its search radius, as ``MATCH_SCHEMA`` rows.

    With ``hand_on``, the query blocks are appended for further routing (``MATCH_AND_BLOCK_SCHEMA``). Each radius
    is set to just above the distance of the k-th match, or to infinity if there are fewer than ``k`` matches.
    """
    query_idx = member_idx = query_ids = member_ids = np.empty(0, dtype=np.int64)
    distances = labels = query_vectors = np.empty(0)
    if query_blocks := queries.to_pylist():
        query_ids, query_vectors, radii = unpack(query_blocks)
    if query_blocks and members.num_rows:
        member_ids, member_vectors, labels = unpack(members.to_pylist())
        find_nearest = (
            nearest_members
            if len(member_ids) < _MIN_MEMBERS_FOR_GROUPING
            else nearest_members_in_reach
        )
        query_idx, member_idx, distances = find_nearest(
            query_vectors, member_vectors, member_ids, k, radii
        )
    matches = pa.table(
        {
            "id": query_ids[query_idx],
            "neighbour_id": member_ids[member_idx],
            "label": to_labels(labels[member_idx]),
            "distance": distances,
        }
    )
    if not hand_on:
        return matches
    updated_radii = np.where(
        np.bincount(query_idx, minlength=len(query_ids)) < k, np.inf, 0.0
    )
    np.maximum.at(
        updated_radii, query_idx, distances * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS
    )
    updated_blocks = pack(
        (query_ids, query_vectors, updated_radii),
        group_indices_by_cell(query_blocks).items(),
    )
    return pa.concat_tables([matches, updated_blocks], promote_options="default")

"""Distance computations on a bounded block of vectors. These run inside Spark tasks, on Arrow data."""

import numpy as np
import pyarrow as pa

from airside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Distances that agree to this many decimals are ties.
TIE_DECIMALS = 9

_LLOYD_ITERATIONS = 10
_BOUNDING_CENTRES = 8
_PAIRS_PER_PRODUCT = 1 << 18
_LEAF_SIZE = 256
_BOUND_GROUPS = 64
# Prune candidates to the top k per query once they exceed this multiple of k * len(queries).
_EXTRA_CANDIDATES = 3


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between points and a small set of centres."""
    origin = np.median(centres, axis=0)
    points = points - origin
    centres = centres - origin
    return np.maximum(
        _squared_norms(points)[:, None]
        - 2 * points @ centres.T
        + _squared_norms(centres),
        0.0,
    )


def find_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` k-means centres to a shuffled sample, dropping empty clusters."""
    centres = sample[:max_centres]
    for _ in range(_LLOYD_ITERATIONS):
        _, labels, cluster_sizes = np.unique(
            squared_distances(sample, centres).argmin(axis=1),
            return_inverse=True,
            return_counts=True,
        )
        centres = np.transpose(
            [np.bincount(labels, coordinate) / cluster_sizes for coordinate in sample.T]
        )
    return centres[np.unique(squared_distances(sample, centres).argmin(axis=1))]


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    origin = np.median(centres, axis=0)
    centres, labels = centres - origin, []
    for block in np.array_split(
        points - origin, len(points) * len(centres) // _PAIRS_PER_PRODUCT + 1
    ):
        sq_dists = -2 * block @ centres.T
        sq_dists += _squared_norms(block)[:, None]
        sq_dists += _squared_norms(centres)
        labels.append(np.maximum(sq_dists, 0.0, out=sq_dists).argmin(axis=1))
    return np.concatenate(labels)


def find_cells_within_radius(
    point_sq_dists: np.ndarray,
    centre_dists: np.ndarray,
    candidate_cells: np.ndarray,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return point and centre indices of the candidate cells that may overlap each point's search radius, ``reach``.

    ``point_sq_dists`` holds squared point-to-centre distances, and ``centre_dists`` the distances between centres.
    A Voronoi cell is bounded by the perpendicular bisectors between its centre and every other centre, which give
    lower bounds on the distance to the cell. The centres nearest to the point give the tightest bounds.
    """
    point_idx = np.repeat(np.arange(len(candidate_cells)), candidate_cells.shape[1])
    cell_idx = candidate_cells.ravel()
    remaining_sq_dists = np.take_along_axis(point_sq_dists, candidate_cells, axis=1)
    cell_sq_dists = (1 - 1e-9) * remaining_sq_dists.ravel()
    row_idx = np.arange(len(candidate_cells))
    for _ in range(min(_BOUNDING_CENTRES, candidate_cells.shape[1])):
        nearest_idx = remaining_sq_dists.argmin(axis=1)
        separation = centre_dists[
            candidate_cells[row_idx, nearest_idx][point_idx], cell_idx
        ]
        sq_dist_diff = (
            cell_sq_dists - remaining_sq_dists[row_idx, nearest_idx][point_idx]
        )
        in_radius = (
            np.divide(
                sq_dist_diff,
                2 * separation,
                out=np.zeros_like(separation),
                where=separation > 0,
            )
            <= reach[point_idx]
        )
        point_idx = point_idx[in_radius]
        cell_idx = cell_idx[in_radius]
        cell_sq_dists = cell_sq_dists[in_radius]
        remaining_sq_dists[row_idx, nearest_idx] = np.inf
    return point_idx, cell_idx


def squared_distances_to_boxes(
    points: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
) -> np.ndarray:
    """Compute the minimum squared distance from each point to each axis-aligned bounding box."""
    sq_dists, below, above = np.zeros((3, len(points), len(box_mins)))
    for coordinate, low, high in zip(
        points.T[:, :, None], box_mins.T.copy(), box_maxs.T.copy()
    ):
        np.maximum(
            np.subtract(low, coordinate, out=below),
            np.subtract(coordinate, high, out=above),
            out=below,
        )
        sq_dists += np.square(np.maximum(below, 0, out=below), out=below)
    return sq_dists


def _find_candidate_pairs(
    queries: np.ndarray, members: np.ndarray, k: int, reach: np.ndarray
) -> np.ndarray:
    """Return flat indices into the query-by-member matrix of candidates for each query's ``k`` nearest members.

    ``members`` holds a column ``(-2x, |x|^2)`` per member ``x``, so one float32 matrix product gives
    all squared distances, minus the query's squared norm.
    """
    sq_norms = _squared_norms(queries)
    partial_sq_dists = (
        np.column_stack([queries, np.ones(len(queries))]).astype(np.float32) @ members
    )
    max_sq_dist = reach**2
    n_groups = min(max(_BOUND_GROUPS, 8 * k), members.shape[1])
    if n_groups >= k and np.isinf(max_sq_dist).any():
        # The k-th smallest of many group minima is a tight bound, and far cheaper than a partial sort.
        minima = (
            partial_sq_dists[:, : members.shape[1] // n_groups * n_groups]
            .reshape(len(queries), -1, n_groups)
            .min(axis=1)
        )
        max_sq_dist = np.fmin(
            max_sq_dist,
            np.maximum(np.partition(minima, k - 1, axis=1)[:, k - 1] + sq_norms, 0.0),
        )
    tolerance = (
        32 * (len(members) + 4) * np.finfo(np.float32).eps * (sq_norms + max_sq_dist)
        + 1e-12
    )
    return np.flatnonzero(
        partial_sq_dists
        <= (max_sq_dist + tolerance - sq_norms).astype(np.float32)[:, None]
    )


def _top_k_per_query(
    query_idx: np.ndarray, member_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest matches."""
    order = np.lexsort((member_ids, np.round(distances, TIE_DECIMALS), query_idx))
    return order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx[order], query_idx[order])
        < k
    ]


def nearest_members(
    queries: np.ndarray,
    members: np.ndarray,
    member_ids: np.ndarray,
    k: int,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest members within its search radius, ``reach``.

    Returns query indices, member indices and exact distances. Ties are broken by the smaller member id.
    """
    origin = members.mean(axis=0)
    centred = members - origin
    augmented = np.vstack([-2 * centred.T, _squared_norms(centred)]).astype(np.float32)
    matches = []
    batch_size = max(_PAIRS_PER_PRODUCT // len(members), 32)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        query_idx, member_idx = np.divmod(
            _find_candidate_pairs(queries[batch] - origin, augmented, k, reach[batch]),
            len(members),
        )
        distances = np.sqrt(
            _squared_norms(queries[start + query_idx] - members[member_idx])
        )
        top_k = _top_k_per_query(query_idx, member_ids[member_idx], distances, k)
        matches.append((start + query_idx[top_k], member_idx[top_k], distances[top_k]))
    query_idx, member_idx, distances = map(np.concatenate, zip(*matches))
    return query_idx, member_idx, distances


def _partition_into_leaves(members: np.ndarray) -> list[np.ndarray]:
    """Partition member indices into k-d tree leaves by median splits along the highest-variance dimension."""
    leaves = [np.arange(len(members))]
    while len(leaves[0]) > _LEAF_SIZE:
        sorted_leaves = [
            leaf[np.argsort(members[leaf, members[leaf].var(axis=0).argmax()])]
            for leaf in leaves
        ]
        leaves = [half for leaf in sorted_leaves for half in np.array_split(leaf, 2)]
    return leaves


def _merge_top_k(
    matches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    member_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_idx, member_idx, distances = map(np.concatenate, zip(*matches))
    top_k = _top_k_per_query(query_idx, member_ids[member_idx], distances, k)
    return query_idx[top_k], member_idx[top_k], distances[top_k]


def nearest_members_in_reach(
    queries: np.ndarray,
    members: np.ndarray,
    member_ids: np.ndarray,
    k: int,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`nearest_members`, but prune leaves whose bounding box is outside the query's search radius."""
    if np.isinf(reach).all():
        return nearest_members(queries, members, member_ids, k, reach)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    leaves = _partition_into_leaves(members)
    box_mins, box_maxs = (
        np.array([reducer(members[leaf], axis=0) for leaf in leaves])
        for reducer in (np.min, np.max)
    )
    in_radius = np.empty((len(leaves), len(queries)), dtype=bool)
    n_matches = 0
    for batch in (slice(start, start + 256) for start in range(0, len(queries), 256)):
        in_radius[:, batch] = (
            squared_distances_to_boxes(queries[batch], box_mins, box_maxs).T
            <= reach[batch] ** 2
        )
    for leaf, nearby_idx in zip(leaves, map(np.flatnonzero, in_radius)):
        if len(nearby_idx):
            query_idx, member_idx, distances = nearest_members(
                queries[nearby_idx],
                members[leaf],
                member_ids[leaf],
                k,
                reach[nearby_idx],
            )
            matches.append((nearby_idx[query_idx], leaf[member_idx], distances))
            n_matches += len(query_idx)
        if n_matches > _EXTRA_CANDIDATES * k * len(queries):
            matches = [_merge_top_k(matches, member_ids, k)]
            n_matches = len(matches[0][0])
    return _merge_top_k(matches, member_ids, k)

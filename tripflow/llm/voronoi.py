"""The geometry of a Voronoi join: pivots, cells, distance bounds and query groups.

A query ranks candidates by their norm times the cosine of their angle to it. Cells partition the
vectors by angular distance, so the triangle inequality bounds each angle and therefore each score.
A vector's norm affects only its own bounds, so outliers do not loosen the bounds of other vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripflow.llm.ragged import RaggedArray, lengths_to_offsets

_LLOYD_STEPS = 5
# Margin on each cosine bound, well above the rounding error of a sum of angles.
_TOLERANCE = 1e-5


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded to `dimensions`."""
    ragged = RaggedArray.from_arrow(vectors)
    matrix = np.zeros((len(ragged), dimensions), np.int64)
    matrix[np.arange(dimensions) < ragged.lengths[:, None]] = ragged.values
    return matrix


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise angular distances between rows. A zero vector is orthogonal to everything."""
    return np.arccos(np.clip(_l2_normalize(left) @ _l2_normalize(right).T, -1, 1))


def fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit up to `max_pivots` centroids to a shuffled sample with a few spherical k-means steps."""
    sample = _l2_normalize(sample)
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:max_pivots]]
    for _ in range(_LLOYD_STEPS):
        cells = distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> pa.StructArray:
    angles = distances(points, pivots)
    columns = [
        angles.argmin(axis=1),
        angles.min(axis=1),
        np.linalg.norm(points, axis=1),
    ]
    return pa.StructArray.from_arrays(columns, ["cell", "distance", "length"])


def _nearest_neighbour_order(points: np.ndarray) -> np.ndarray:
    """Return indices ordered so that each point is followed by its nearest unvisited neighbour."""
    angles, order = distances(points, points), [0]
    while len(order) < len(points):
        angles[:, order[-1]] = np.inf
        order.append(int(angles[order[-1]].argmin()))
    return np.array(order)


@dataclass(frozen=True)
class RoutingPlan:
    """Assignment of queries to groups, with the bounds used to route candidates to each group.

    `cells` lists the cells that have queries, ordered so that neighbours are adjacent. The queries
    of the i-th cell start at offset `starts[i]`, and every `group_size` positions form a group, so
    small cells share a group and large ones are split. A cell's queries lie within its `radius`.
    It needs every candidate that could score at least its `floor` against a unit-norm query in it.
    """

    cells: np.ndarray
    pivots: np.ndarray
    radius: np.ndarray
    floor: np.ndarray
    starts: np.ndarray
    group_size: int

    def groups_needing(self, points: np.ndarray) -> pa.ListArray:
        group_starts = np.arange(0, self.starts[-1], self.group_size)
        start_cell = np.searchsorted(self.starts, group_starts, "right") - 1
        end_cell = np.searchsorted(self.starts[:-1], group_starts + self.group_size)
        min_angles = np.maximum(distances(points, self.pivots) - self.radius, 0)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        cell_mask = norms * (np.cos(min_angles) + _TOLERANCE) >= self.floor
        prefix_sums = np.pad(cell_mask.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        group_mask = prefix_sums[:, end_cell] > prefix_sums[:, start_cell]
        return RaggedArray(
            np.nonzero(group_mask)[1], lengths_to_offsets(group_mask.sum(axis=1))
        ).to_arrow()


def plan_routing(
    pivots: np.ndarray,
    query_cells: pa.Table,
    top_candidates: pa.Table,
    k: int,
    group_size: int,
) -> RoutingPlan:
    """Compute each cell's pruning threshold from summary statistics alone.

    `query_cells` has each `cell` with its number of `queries` and their bounding `radius`.
    `top_candidates` has, per `cell`, the `id`, `distance` and `length` of some candidates. The
    triangle inequality through both pivots bounds their angle to a query, which gives a lower
    bound on their score. A candidate guaranteed to score below k + 1 distinct ids cannot appear in
    that cell's results, even as a tie. A cell whose radius reaches a right angle may contain a zero
    query vector, for which all candidates tie, so nothing is pruned for that cell.
    """
    query_cells = query_cells.take(
        _nearest_neighbour_order(pivots[query_cells["cell"].to_numpy()])
    )
    cells = query_cells["cell"].to_numpy()
    radius = query_cells["radius"].to_numpy()
    radius = np.where(radius < np.pi / 2 - _TOLERANCE, radius, np.pi)
    top_candidates = top_candidates.take(
        np.unique(top_candidates["id"].to_numpy(), return_index=True)[1]
    )
    candidate_cells, candidate_angles, norms = (
        top_candidates[name].to_numpy() for name in ("cell", "distance", "length")
    )
    thresholds = np.full(len(cells), -np.inf)
    if len(top_candidates) > k:
        for i, pivot_angles in enumerate(distances(pivots[cells], pivots)):
            max_angles = np.minimum(
                radius[i] + pivot_angles[candidate_cells] + candidate_angles, np.pi
            )
            thresholds[i] = np.partition(
                norms * (np.cos(max_angles) - _TOLERANCE), -k - 1
            )[-k - 1]
    starts = lengths_to_offsets(query_cells["queries"].to_numpy())
    return RoutingPlan(cells, pivots[cells], radius, thresholds, starts, group_size)

"""k-nearest-neighbour graph construction and balanced graph partitioning for sampled vectors."""

import numpy as np

_ROWS_PER_BATCH = 512
_SMOOTHING_STEPS = 40
_SWAP_ROUNDS = 40


def build_knn_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's ``degree`` nearest neighbours by cosine similarity."""
    degree = min(degree, len(unit_vectors) - 1)
    neighbours = np.empty((len(unit_vectors), degree), np.int64)
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        row_slice = slice(start, start + _ROWS_PER_BATCH)
        costs = -(unit_vectors[row_slice] @ unit_vectors.T)
        np.fill_diagonal(costs[:, row_slice], np.inf)
        neighbours[row_slice] = np.argpartition(costs, degree, axis=1)[:, :degree]
    return neighbours


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign nodes to equal-sized partitions by recursive bisection, keeping the edge cut small."""
    rng = np.random.default_rng(seed)
    labels = np.zeros(len(neighbours), np.int64)

    def split(
        nodes: np.ndarray, edges: np.ndarray, first_label: int, count: int
    ) -> None:
        if count == 1:
            labels[nodes] = first_label
            return
        half = count // 2
        is_left = _bisect(len(nodes), edges, len(nodes) * half // count, rng)
        for mask, start, sub_count in (
            (is_left, first_label, half),
            (~is_left, first_label + half, count - half),
        ):
            local_idx = np.cumsum(mask) - 1
            split(
                nodes[mask],
                local_idx[edges[:, mask[edges].all(axis=0)]],
                start,
                sub_count,
            )

    nodes = np.arange(len(neighbours))
    edges = np.array([np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()])
    split(nodes, np.hstack((edges, edges[::-1])), 0, num_partitions)
    return labels


def _bisect(
    num_nodes: int, edges: np.ndarray, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``left_size`` nodes by spectral ordering, then swap pairs to reduce the edge cut."""
    src, dst = edges
    degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
    embedding = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        embedding += np.bincount(src, embedding[dst], num_nodes) / degrees
        embedding -= embedding.mean()
    is_left = np.zeros(num_nodes, bool)
    is_left[np.argsort(embedding)[:left_size]] = True

    max_swaps = num_nodes
    for _ in range(_SWAP_ROUNDS):
        is_cut = is_left[src] != is_left[dst]
        gains = np.bincount(src, np.where(is_cut, 1, -1), num_nodes)
        by_gain = np.argsort(-gains, kind="stable")
        num_pairs = min(max_swaps, left_size, num_nodes - left_size)
        pairs = np.array(
            [by_gain[mask[by_gain]][:num_pairs] for mask in (is_left, ~is_left)]
        )
        pairs = pairs[:, gains[pairs].sum(axis=0) > 0]
        swapped = is_left.copy()
        swapped[pairs] = ~is_left[pairs]
        if (swapped[src] != swapped[dst]).sum() < is_cut.sum():
            is_left = swapped
        else:
            max_swaps = pairs.shape[1] // 2
    return is_left

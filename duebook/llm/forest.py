"""Task-local connected components, reducing edges to one per row while preserving connectivity."""

import numpy as np


def connected_component_ids(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's component, given edges between rows src[i] and dst[i]."""
    order = np.argsort(ids)
    rank = np.argsort(order)
    src, dst = rank[src], rank[dst]
    root = np.arange(len(ids))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return ids[order[root[rank]]]

"""Reduce a tile's edges to connected components, so a dense cluster yields one row per node instead of all pairs."""

import numpy as np


def find_local_components(
    ids: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> np.ndarray:
    """Return the minimum id in the connected component of each of ``ids``. Edge endpoints are indices into ``ids``."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    src = nodes[src_indices]
    dst = nodes[dst_indices]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return unique_ids[parent[nodes]]

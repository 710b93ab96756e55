"""Reduce the edges found by a task to a minimal set with the same connected components."""

import numpy as np


def merge_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by the edges ``(left, right)`` using union-find.

    ``labels`` maps each node to the smallest node in its component and is updated in place.
    """
    while len(left):
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents

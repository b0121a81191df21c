"""A k-d tree that partitions points into equal-sized blocks of near neighbours."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

MAX_AXES = 8
_PCA_SAMPLE_ROWS = 256
# A sort key is a coordinate quantized to steps of 1/16, followed by hash bits that break ties.
_STEPS_PER_UNIT = 16
_TIE_BITS = 20


def project_onto_principal_axes(rows: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Return each row's norm and its coordinates along the sample's principal axes."""
    sample = sample[:_PCA_SAMPLE_ROWS]
    eigvals, eigvecs = np.linalg.eigh(sample @ sample.T)
    eigvals = eigvals[-MAX_AXES:]
    eigvecs = eigvecs[:, -MAX_AXES:]
    # Normalize the eigenvector signs so that all tasks with the same sample get the same points.
    signs = np.sign(
        np.take_along_axis(eigvecs, np.abs(eigvecs).argmax(axis=0)[None], axis=0)
    )
    norms = np.sqrt(np.maximum(eigvals, 1e-9 * (1 + eigvals[-1])))
    axes = sample.T @ (eigvecs * signs) / norms
    return np.column_stack([np.linalg.norm(rows, axis=1), rows @ axes])


class Tree(NamedTuple):
    """An array-backed k-d tree.

    Entry ``m`` splits the blocks before ``m`` from the rest of their node. Axis -1 means no split.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        hashes: np.ndarray,
        n_blocks: int,
        max_extent: float = math.inf,
        min_points: int = 1,
    ) -> Tree:
        """Build a tree, splitting each node on the first axis whose range exceeds ``max_extent``.

        If there is no such axis, the one with the highest variance is used. Equal points are
        partitioned by hash, as are nodes with fewer than ``min_points`` points.
        """
        tree = cls(np.full(n_blocks, -1), np.zeros(n_blocks, np.int64))
        keys = _keys(points, hashes)
        nodes = [(0, n_blocks, np.arange(len(points)))]
        while nodes:
            start, end, rows = nodes.pop()
            if end - start < 2 or len(rows) < min_points:
                continue
            wide_axes = np.flatnonzero(np.ptp(points[rows], axis=0) > max_extent)
            axis = wide_axes[0] if len(wide_axes) else points[rows].std(axis=0).argmax()
            rows = rows[np.argsort(keys[rows, axis])]
            middle = (start + end) // 2
            split_index = len(rows) * (middle - start) // (end - start)
            tree.axes[middle], tree.cuts[middle] = axis, keys[rows[split_index], axis]
            nodes += [
                (start, middle, rows[:split_index]),
                (middle, end, rows[split_index:]),
            ]
        return tree

    def blocks_of(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the block id of each point."""
        keys = _keys(points, hashes)
        rows = np.arange(len(points))
        start = np.zeros(len(points), np.int64)
        end = np.full(len(points), len(self.axes))
        for _ in range(len(self.axes).bit_length()):
            middle = (start + end) // 2
            is_split = (end - start > 1) & (self.axes[middle] >= 0)
            is_right = keys[rows, self.axes[middle]] >= self.cuts[middle]
            start = np.where(is_split & is_right, middle, start)
            end = np.where(is_split & ~is_right, middle, end)
        return start + (hashes >> _TIE_BITS) % (end - start)


def _keys(points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    limit = 1 << 62 - _TIE_BITS
    quantized = np.rint(points * _STEPS_PER_UNIT).clip(-limit, limit).astype(np.int64)
    return quantized << _TIE_BITS | (hashes[:, None] >> 64 - _TIE_BITS) % (
        1 << _TIE_BITS
    )

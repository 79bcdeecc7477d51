"""Boxes of points from median splits, for searches that look at few of them."""

from __future__ import annotations

import numpy as np


class MedianCells:
    """A binary tree that halves a sample of points at the median of its widest dimension.

    Dense regions get small cells and empty ones large cells, so each cell holds
    about the same number of points.  Nodes are numbered from 1; node ``i`` has
    the children ``2 * i`` and ``2 * i + 1``, and the last level are the cells.
    """

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.first_cell, self.width = levels, 1 << levels, sample.shape[1]
        self.dimension = np.zeros(self.first_cell, dtype=np.int32)
        self.median = np.full(self.first_cell, np.inf)
        parts = {1: sample}
        for node in range(1, self.first_cell):
            points = parts.pop(node)
            below = np.ones(len(points), dtype=bool)
            if len(points):
                spread = points.max(axis=0) - points.min(axis=0)
                widest = int(spread.argmax())
                values = points[:, widest]
                median = np.partition(values, len(values) // 2)[len(values) // 2]
                if spread[widest] > 0:
                    # both sides keep points, also where the median repeats up to an end
                    median = values[values < median].max() if median == values.max() else median
                    self.dimension[node], self.median[node] = widest, median
                    below = values <= median
            parts[2 * node], parts[2 * node + 1] = points[below], points[~below]
        self.low = self.high = None

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """The cell in which each point lies."""
        node, row = np.ones(len(points), dtype=np.int64), np.arange(len(points))
        for _ in range(self.levels):
            node = 2 * node + (points[row, self.dimension[node]] > self.median[node])
        return node

    def bound(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the box that the points of each cell fill; cells without points have none."""
        self.low = np.full((2 * self.first_cell, low.shape[1]), np.inf)
        self.high = -self.low
        self.low[cells], self.high[cells] = low, high
        for node in range(self.first_cell - 1, 0, -1):
            self.low[node] = np.minimum(self.low[2 * node], self.low[2 * node + 1])
            self.high[node] = np.maximum(self.high[2 * node], self.high[2 * node + 1])

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (index of a point, cell) whose box is at most ``radius`` away from the point."""
        point, node = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
        for level in range(self.levels + 1):
            x = points[point]
            with np.errstate(invalid="ignore"):
                gap = np.maximum(np.maximum(self.low[node] - x, x - self.high[node]), 0)
            near = np.sqrt((gap * gap).sum(axis=1)) <= radius[point]
            point, node = point[near], node[near]
            if level < self.levels:
                point, node = np.repeat(point, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
        return point, node

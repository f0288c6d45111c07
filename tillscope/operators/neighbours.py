"""Nearest neighbours of many points at once, searched cell by cell.

Some of the points serve as centres, and every point belongs to the cell of its nearest
centre.  A point then looks for neighbours in the few cells whose centres are nearest to
it, its own among them.  Neighbours beyond these cells are missed, which happens to few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points of a cell on average, centres at most, and cells that a point looks through.
CELL_POINTS, MOST_CENTRES, PROBED_CELLS = 1000, 4096, 12


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(2))


def _blocks(rows: int, width: int) -> Iterator[slice]:
    """Slices of ``rows`` that keep a table of ``width`` columns below some millions of numbers."""
    step = max(1, 200_000 // max(width, 1))
    return (slice(i, i + step) for i in range(0, rows, step))


def _into_cells(centres: np.ndarray, probed: int):
    """Every point once for each cell that it looks through, the first of which is its own."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in _blocks(len(frame), len(centres)):
                part = frame.iloc[block]
                nearest = np.argsort(_distances(np.stack(part["point"]), centres), 1, kind="stable")[:, :probed]
                seen = part.loc[part.index.repeat(nearest.shape[1])]
                yield seen.assign(cell=nearest.ravel(), own=np.tile(np.arange(nearest.shape[1]) == 0, len(part)))

    return run


def _in_cell(count: int):
    """The nearest ``count`` points of a cell for every point that looks through it."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        held = cell[cell["own"]].sort_values("id")
        ids, points = held["id"].to_numpy(), np.stack(held["point"]) if len(held) else np.zeros((0, 1))
        found = []
        for block in _blocks(len(cell) if len(held) else 0, len(held)):
            part = cell.iloc[block]
            own = part["id"].to_numpy()
            apart = _distances(np.stack(part["point"]), points)
            apart[own[:, None] == ids[None, :]] = np.inf
            nearest = np.argsort(apart, 1, kind="stable")[:, :count]
            values = np.take_along_axis(apart, nearest, 1).ravel()
            rows = pd.DataFrame({"id": own.repeat(nearest.shape[1]), "other": ids[nearest].ravel(), "distance": values})
            found.append(rows[np.isfinite(values)])
        return pd.concat(found) if found else pd.DataFrame({"id": [], "other": [], "distance": []})

    return run


def nearest_neighbours(
    points: DataFrame, count: int, cell_points: int = CELL_POINTS, probed: int = PROBED_CELLS
) -> DataFrame:
    """The ``count`` nearest other points of each point, by Euclidean distance: (id, rank, other, distance).

    ``points`` has a unique long ``id`` and ``point``, an array of doubles of one length.
    Distances are exact, equal ones go to the smaller id.  With ``cell_points`` points or
    fewer all pairs are compared; beyond that a few true neighbours may be missed.
    """
    n_cells = min(MOST_CENTRES, -(-points.count() // cell_points))
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(n_cells).select("point").collect()
    centres = np.array([row[0] for row in chosen]) if chosen else np.zeros((1, 1))
    cells = points.select("id", "point").mapInPandas(
        _into_cells(centres, probed), "id long, point array<double>, cell long, own boolean"
    )
    pairs = cells.groupBy("cell").applyInPandas(_in_cell(count), "id long, other long, distance double")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "other"))), 1, count)
    ranked = pairs.groupBy("id").agg(nearest.alias("nearest")).select("id", F.posexplode("nearest"))
    return ranked.select("id", (F.col("pos") + 1).alias("rank"), "col.other", "col.distance")

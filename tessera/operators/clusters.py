"""k-means clusters close to the best possible.

Lloyd's steps end in different places from different starts.  Many starts are
run on a bounded sample of distinct points first; the best few of them go on
over the whole table, all in the same passes, until no centre moves, and the
one with the smallest sum of squared distances wins.  Equal points are counted
once with their number, so repeated rows cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.batch_sums import summed
from tessera.session import new_work_dir

SAMPLE = 5_000
STARTS = 200
FINALISTS = 5
MOST_STEPS = 300
SETTLED = 1e-6


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def _sums(points: np.ndarray, counts: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre, the number and the sum of its points; then all squared distances."""
    own, squares = _nearest(points, centres)
    weighted = np.column_stack([counts, points * counts[:, None]])
    total = np.zeros((len(centres), weighted.shape[1]))
    np.add.at(total, own, weighted)
    return np.append(total.ravel(), (squares * counts).sum())


def _moved(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The means of the points; a centre without any stays."""
    total = sums[:-1].reshape(len(centres), -1)
    return np.where(total[:, :1] > 0, total[:, 1:] / np.maximum(total[:, :1], 1), centres)


def _starts(points: np.ndarray, counts: np.ndarray, k: int, seed: int) -> list[np.ndarray]:
    """The best results of many starts on a sample, each begun at points far from each other."""
    rng, found = np.random.default_rng(seed), []
    for _ in range(STARTS):
        chosen = [rng.choice(len(points), p=counts / counts.sum())]
        while len(chosen) < k:
            far = _nearest(points, points[chosen])[1] * counts
            chosen.append(rng.choice(len(points), p=far / far.sum()))
        centres = points[chosen]
        for _ in range(MOST_STEPS):
            sums = _sums(points, counts, centres)
            before, centres = centres, _moved(sums, centres)
            if np.abs(centres - before).max() < SETTLED:
                break
        found.append((round(float(_sums(points, counts, centres)[-1]), 9), centres))
    found.sort(key=lambda result: result[0])
    best = {}
    for cost, centres in found:
        best.setdefault(cost, centres)
    return list(best.values())[:FINALISTS]


def fit_clusters(df: DataFrame, columns: Sequence[str], k: int, seed: int = 1) -> np.ndarray:
    """Centres of at most ``k`` clusters of the rows, which must be complete; fewer distinct rows give fewer."""
    folder = new_work_dir(df.sparkSession, "points")
    df.groupBy(*[F.col(c).cast("double").alias(c) for c in columns]).agg(F.count("*").alias("rows")).write.parquet(folder)
    points = df.sparkSession.read.parquet(folder)
    sample = np.array([list(row) for row in points.orderBy(F.xxhash64(*columns), *columns).limit(SAMPLE).collect()])
    if not len(sample):
        return np.zeros((0, len(columns)))
    k, width = min(k, len(sample)), len(columns) + 1
    running = [(centres, None) for centres in _starts(sample[:, :-1], sample[:, -1], k, seed)]
    for _ in range(MOST_STEPS):
        size, sets = k * width + 1, [centres for centres, _ in running]
        sums = summed(points, [*columns, "rows"], lambda rows: np.concatenate(
            [_sums(rows[:, :-1], rows[:, -1], centres) for centres in sets]), size * len(sets)).reshape(-1, size)
        moved = [_moved(own, centres) for own, centres in zip(sums, sets)]
        running = [(centres, own[-1]) for centres, own in zip(moved, sums)]
        if max(np.abs(a - b).max() for a, b in zip(moved, sets)) < SETTLED:
            break
    return min(running, key=lambda result: result[1])[0]


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> tuple[Column, Column]:
    """The number of the nearest centre, from 1, and the distance to it, as column expressions."""
    distances = [F.sqrt(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)), F.lit(0.0)))
                 for centre in centres]
    best = F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(i + 1).alias("cluster"))
                                 for i, d in enumerate(distances)]))
    return best["cluster"], best["distance"]

"""Whitening of embeddings with principal components found by filtered subspace iteration.

A block of directions Q is multiplied by the covariance in passes over the data: each task
centres its vectors X and returns its part of XᵀXQ. A Chebyshev polynomial of the covariance
shrinks the part of the block that belongs to small variances, QR keeps the block orthogonal,
and a Rayleigh-Ritz step finds the components inside it. This goes on until the residuals
certify the components that are wanted.

Only matrices of the size of the block reach the driver. Vectors are whole numbers, so that
sums are exact; a whole number near the mean is taken off before anything is rounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPARE = 24           # directions beyond the wanted ones
GROWTH = 20.0        # log of the most that a round may stretch the block in one direction
LONGEST = 30         # passes of a round at most
PROBES = 10          # Lanczos steps that find the smallest variance
PRECISION = 2e-14    # residuals allowed, as a share of the largest variance
ROUNDS = 60


@dataclass(frozen=True)
class Components:
    """Number and exact sums of the vectors, and their principal components as columns."""

    n: int
    sums: list[int]
    near: np.ndarray         # whole numbers near the mean
    rest: np.ndarray         # the mean without them
    variances: np.ndarray
    directions: np.ndarray
    total: float             # variance in all directions


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a matrix of vectors, as a flat array."""
    arrow = {"long": pa.int64(), "double": pa.float64()}[kind]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column("vector"))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, arrow)],
                                             ["place", "value"])

    found = vectors.select("vector").mapInArrow(sums, f"place long, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas().sort_values("place")
    return found["value"].to_numpy()


def _lowest_variance(times: Callable[[np.ndarray], np.ndarray], size: int) -> float:
    """A lower bound of the smallest variance, by Lanczos steps from a random direction."""
    basis = np.zeros((size, 0))
    vector = np.random.default_rng(1).normal(size=size)
    alphas, betas = [], []
    for _ in range(min(PROBES, size)):
        vector = vector / np.linalg.norm(vector)
        basis = np.column_stack([basis, vector])
        image = times(vector[:, None])[:, 0]
        alphas.append(vector @ image)
        for _ in range(2):
            image = image - basis @ (basis.T @ image)
        betas.append(np.linalg.norm(image))
        if betas[-1] <= 1e-12 * max(alphas):
            break
        vector = image
    values, inside = np.linalg.eigh(np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1))
    return max(0.0, values[0] - betas[-1] * abs(inside[-1, 0]))


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float,
              top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small between low and high.

    Its degree, the number of passes, is as high as rounding allows: directions must not
    outgrow each other so far that the block loses the weaker ones.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    degree = min(LONGEST, max(2, int(GROWTH / math.acosh((top - middle) / half))))
    first = scale = half / (top - middle)
    before, now = block, (times(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * (following / half) * (times(now) - middle * now) - scale * following * before
        scale = following
    return now


def find_components(vectors: DataFrame, count: int) -> Components | None:
    """The ``count`` principal components of ``vector`` (whole numbers, no nulls, one length).

    Components without variance are left out, so there may be fewer. None for an empty table.
    """
    n = vectors.count()
    if not n:
        return None
    sums = [int(s) for s in _summed(vectors, lambda x: x.sum(axis=0), "long")]
    whole = [(2 * s + n) // (2 * n) for s in sums]
    near = np.array(whole, np.int64)
    rest = np.array([(s - n * w) / n for s, w in zip(sums, whole, strict=True)])

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - near) - rest
            return centred.T @ (centred @ block)
        return _summed(vectors, part, "double").reshape(block.shape) / n

    total = float(_summed(vectors, lambda x: (((x - near) - rest) ** 2).sum(keepdims=True), "double")[0]) / n
    size = len(sums)
    wanted = min(count, size)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, wanted + SPARE))))[0]
    low = _lowest_variance(times, size) if block.shape[1] < size else 0.0
    least = np.inf
    for _ in range(ROUNDS if total else 0):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding may end progress a little above the goal.
        if residual <= PRECISION or (residual <= 100 * PRECISION and residual > least / 2):
            kept = values[:wanted] > 1e-12 * values[0]
            return Components(n, sums, near, rest, values[:wanted][kept], block[:, :wanted][:, kept], total)
        least = min(least, residual)
        high = max(values[-1], low + 1e-9 * values[0])
        block = np.linalg.qr(_filtered(times, block, low, high, max(values[0], high * (1 + 1e-9))))[0]
    if not total:
        return Components(n, sums, near, rest, np.zeros(0), np.zeros((size, 0)), 0.0)
    raise RuntimeError(f"the components are uncertain: residual {least:.1e}")


def whitener(found: Components) -> Callable[[Column], Column]:
    """A function of a vector column: its components, each with mean 0 and variance 1."""
    scaled = found.directions / np.sqrt(found.variances)

    @F.arrow_udf("array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        values = ((_matrix(column) - found.near) - found.rest) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                                        values.ravel())

    return whiten


def identity_error(vectors: DataFrame, found: Components) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, in size."""
    scaled = found.directions / np.sqrt(found.variances)

    def part(x: np.ndarray) -> np.ndarray:
        white = ((x - found.near) - found.rest) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    width = scaled.shape[1]
    moments = _summed(vectors, part, "double").reshape(width + 1, width) / found.n
    return float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(width)).max())

"""Whitening of embeddings along their leading components, by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Every step multiplies it with a thin
block of vectors, which takes one distributed pass over the centred vectors.
Three-term Chebyshev recurrences over such passes damp the part of the
spectrum below the wanted components; then QR and Rayleigh-Ritz give new
estimates. This repeats until the residual of every wanted component shows that
it is an eigenvector. Only blocks of (dimensions x components) numbers reach the
driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.storage import cut_lineage

COMPONENTS = 32
SPARE_COLUMNS = 16
DEGREE = 12
LANCZOS_STEPS = 8
TOLERANCE = 1e-13
MOST_ROUNDS = 200
SCALE = 64
SHIFT = 1_000_000


@dataclass
class Whitening:
    """A fitted transform: ``(x - mean) @ components / sqrt(variances)`` has unit covariance."""

    n: int
    sums: np.ndarray  # int64 per dimension
    components: np.ndarray  # unit eigenvectors, one per column
    variances: np.ndarray  # their eigenvalues, falling
    explained: np.ndarray  # shares of the total variance
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n if self.n else self.sums.astype(float)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def quantised_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors as whole numbers ``floor(64 * entry) + 1000000``: ``vec_id``, ``vector`` (int64, little-endian).

    Reads ``vec_id`` and ``embedding``. Rows whose vector is null, empty or has null or
    non-finite entries are left out, and so are those whose length is not the most common one.
    """
    entries = F.col("entries")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("entries")).where(
        finite & (F.size(entries) > 0)
    )
    lengths = clean.groupBy(F.size(entries).alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["entries"].flatten().to_numpy()
            whole = (np.floor(SCALE * values).astype("<i8") + SHIFT).tobytes()
            width = 8 * common
            rows = [whole[i : i + width] for i in range(0, len(whole), width)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(rows, pa.binary())], names=["vec_id", "vector"])

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    return clean.where(F.size(entries) == common).mapInArrow(quantise, f"vec_id {id_type}, vector binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch, one per row, read in place; all have the same length."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, "<i8", (ends[-1] - ends[0]) // 8, ends[0]).reshape(len(column), -1)


def sum_over(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, dtype: str = "double") -> np.ndarray:
    """Sum of ``part(matrix of vectors)``, itself a matrix with ``width`` columns, over all rows.

    Each task adds up its own batches; Spark adds the tasks' matrices row by row.
    """
    names = [f"c{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch["vector"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["row", *names])

    schema = ", ".join(["row long", *(f"{name} {dtype}" for name in names)])
    parts = vectors.select("vector").mapInArrow(add, schema)
    summed = parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow().sort_by("row")
    return np.array([summed[name].to_numpy() for name in names]).T


def _lowest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], dimensions: int, steps: int) -> float:
    """A lower bound of the spectrum from a short Lanczos run, at least 0."""
    basis = np.zeros((dimensions, 0))
    vector = np.random.default_rng(5).standard_normal((dimensions, 1))
    norm = float(np.linalg.norm(vector))
    images = np.zeros((dimensions, 0))
    for _ in range(steps):
        basis = np.hstack([basis, vector / norm])
        images = np.hstack([images, times(basis[:, -1:])])
        vector = images[:, -1:] - basis @ (basis.T @ images[:, -1:])
        vector -= basis @ (basis.T @ vector)
        norm = float(np.linalg.norm(vector))
        if norm <= 1e-10 * np.abs(images).max(initial=1.0):
            break
    return max(0.0, float(np.linalg.eigvalsh(basis.T @ images)[0]) - norm)


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """Chebyshev polynomial of the matrix, small on [low, high] and 1 at ``top``, times ``block``."""
    centre, half = (high + low) / 2, (high - low) / 2
    first = half / (top - centre)
    sigma = first
    before, now = block, (times(block) - centre * block) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * following / half * (times(now) - centre * now) - sigma * following * before
        sigma = following
    return now


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], dimensions: int, components: int = COMPONENTS
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues (falling) of a positive semi-definite matrix and their unit eigenvectors.

    ``times`` multiplies the matrix with a block of columns. Components without
    any variance are left out. Raises if the residuals do not settle.
    """
    wanted = min(components, dimensions)
    columns = min(dimensions, wanted + SPARE_COLUMNS)
    low = _lowest_eigenvalue(times, dimensions, LANCZOS_STEPS) if columns < dimensions else 0.0
    block = np.random.default_rng(11).standard_normal((dimensions, columns))
    best, stalled = np.inf, 0
    for _ in range(MOST_ROUNDS):
        block = np.linalg.qr(block)[0]
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        error = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        stalled = stalled + 1 if error > best / 2 else 0
        best = min(best, error)
        # Rounding in the sums sets the floor that residuals settle at.
        if error <= TOLERANCE * top or (stalled and error <= 100 * TOLERANCE * top) or columns == dimensions:
            filled = values[:wanted] > 1e-12 * top
            return values[:wanted][filled], block[:, :wanted][:, filled]
        high = max(values[-1], low + 1e-6 * top)
        reach = np.arccosh(max((2 * top - high - low) / (high - low), 1 + 1e-9))
        # Beyond a spread of 1e10 the strongest component would drown the others.
        degree = int(np.clip(np.log(2e10) / reach, 1, DEGREE))
        block = _filtered(times, block, low, high, top, degree)
    raise ArithmeticError(f"components did not settle: residual {best:g} of {top:g}")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit the transform on all rows of ``vectors`` (see ``quantised_vectors``); store them first, they are read often."""
    first = vectors.select(F.octet_length("vector").alias("bytes")).first()
    if first is None:
        nothing = np.zeros(0)
        return Whitening(0, nothing.astype(np.int64), np.zeros((0, 0)), nothing, nothing)
    dimensions = first[0] // 8
    totals = sum_over(vectors, lambda x: np.stack([x.sum(axis=0), np.full(dimensions, len(x))], axis=1), 2, "long")
    n, sums = int(totals[0, 1]), totals[:, 0].astype(np.int64)
    mean = sums / n

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return sum_over(vectors, product, block.shape[1]) / n

    trace = sum_over(vectors, lambda x: np.square(x - mean).sum(axis=0)[:, None], 1).sum() / n
    if trace == 0:
        return Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), np.zeros(0))
    variances, axes = leading_components(times, dimensions, components)
    fitted = Whitening(n, sums, axes, variances, variances / trace)

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    measured = sum_over(vectors, moments, len(variances)) / n
    covariance = measured[:-1] - np.outer(measured[-1], measured[-1])
    fitted.identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    return fitted


def whitened_components(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``deviation``, ``whitened``.

    ``deviation`` is the exact squared distance between n times the vector and the
    vectors' sum; a value beyond 64 bits raises. Vectors without any variance have no components.
    """
    count = len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                rows = batch.slice(low, 2000)
                x = _matrix(rows["vector"])
                apart = fitted.n * x - fitted.sums
                if np.square(apart.astype(float)).sum(axis=1).max() > 9.2e18:
                    raise OverflowError("deviation exceeds 64 bits")
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), count))),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.repeat(np.square(apart).sum(axis=1), count)),
                        pa.array(fitted.apply(x).ravel()),
                    ],
                    names=["vec_id", "component", "deviation", "whitened"],
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, deviation long, whitened double"
    return (vectors if count else vectors.limit(0)).mapInArrow(project, schema)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten all usable vectors of ``embeddings`` (see ``quantised_vectors``) along their leading components.

    Returns the columns of ``whitened_components`` with, for the whole fit, ``n``
    (vectors), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    A repeated or null ``vec_id`` keeps its rows.
    """
    vectors = cut_lineage(quantised_vectors(embeddings))
    fitted = fit_whitening(vectors, components)
    shares = F.array(*(F.lit(float(share)) for share in fitted.explained)) if len(fitted.explained) else F.array(F.lit(0.0))
    return whitened_components(vectors, fitted).withColumns({
        "n": F.lit(fitted.n).cast("long"),
        "explained": F.element_at(shares, F.col("component")),
        "identity_error": F.lit(fitted.identity_error),
    })

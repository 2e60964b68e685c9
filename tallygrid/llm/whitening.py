"""Whitening of vectors along the leading components of their covariance.

Components are found by Chebyshev-filtered subspace iteration. A block of directions is
multiplied by the covariance, degree by degree, in a polynomial that stays small on the part
of the spectrum that is not wanted and grows fast above it. After each filter the block is
orthonormalised (QR) and turned into the best eigenvectors it holds (Rayleigh-Ritz); the work
ends once their residuals reach the precision of the arithmetic.

The covariance itself is never formed. Each product is one pass over the centred vectors, in
which every task adds up its own share and other tasks add up the shares row by row. The
driver only holds blocks of as many rows as a vector has entries.

Entries are whole numbers, so sums and centred values are exact before they become floating
point numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.storage import stored

MAX_COMPONENTS = 32

# Directions carried along beyond the wanted ones, which widen the gap to the unwanted spectrum.
GUARD = 16

# Degree of the filter, and the number of filters after which the residuals have to be met.
DEGREE = 8
MAX_FILTERS = 60

# Entries are counted in steps of 1/64, moved up so that they are positive.
_STEPS, _SHIFT = 64, 1_000_000


class Whitening(NamedTuple):
    """What the fit found: size and sums of the vectors, and the leading components."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn arrays of whole numbers into their bytes, which each later pass reads much faster."""
    for batch in batches:
        if len(batch):
            rows = np.asarray(batch["x"].flatten(), np.int64).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([row.tobytes() for row in rows], pa.binary())], ["vec_id", "x"])


def _added(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``share(x)`` over all batches of vectors; a share has one row per entry of a vector."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = share(_matrix(batch["x"]))
                total = own if total is None else total + own
        if total is not None:
            rows = [row.astype(kind).tobytes() for row in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["entry", "part"])

    def add(rows: pa.Table) -> pa.Table:
        parts = np.stack([np.frombuffer(b, kind) for b in rows["part"].to_pylist()])
        return pa.table({"entry": rows["entry"][:1], "part": pa.array([parts.sum(0).tobytes()], pa.binary())})

    schema = "entry int, part binary"
    summed = vectors.select("x").mapInArrow(shares, schema).groupBy("entry").applyInArrow(add, schema)
    return np.stack([np.frombuffer(row["part"], kind) for row in sorted(summed.collect())])


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and unit eigenvectors of the matrix behind ``multiply``.

    ``multiply(block)`` is the product of a symmetric matrix without negative eigenvalues and a
    block of columns. Each product costs one call.
    """
    size = min(width, wanted + GUARD)
    start = np.random.Generator(np.random.PCG64(12)).standard_normal((width, size + 1))
    block, _ = np.linalg.qr(start[:, :size])
    probe = [start[:, size] / np.linalg.norm(start[:, size])]
    floor, best = 0.0, np.inf
    for _ in range(MAX_FILTERS):
        product = multiply(block)
        values, turn = np.linalg.eigh((s := block.T @ product) / 2 + s.T / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        left = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        if size == width or left <= 1e-15 * values[0] or (left <= 1e-12 * values[0] and left > best / 2):
            return values[:wanted], block[:, :wanted]
        best = min(best, left)
        centre, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-300)
        scale = half / (values[0] - centre)
        # The first filter also runs a few Lanczos steps on one more column. They bound the spectrum
        # from below, so that later filters only have to damp the part that exists.
        alpha, beta = [], []
        before, now = block, (product - centre * block) * (scale / half)
        first_scale = scale
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first_scale - scale)
            joined = multiply(np.column_stack([now, probe[-1]]) if floor == 0 else now)
            if floor == 0:
                step = joined[:, -1]
                alpha.append(probe[-1] @ step)
                for _ in range(2):
                    step = step - np.column_stack(probe) @ (np.column_stack(probe).T @ step)
                beta.append(np.linalg.norm(step))
                probe.append(step / max(beta[-1], 1e-300))
            before, now = now, (joined[:, :size] - centre * now) * (2 * following / half) - before * (scale * following)
            scale = following
        if floor == 0:
            small = np.diag(alpha) + np.diag(beta[:-1], 1) + np.diag(beta[:-1], -1)
            floor = max(np.linalg.eigvalsh(small)[0] - beta[-1], 1e-12 * values[0])
        block, _ = np.linalg.qr(now)
    raise ArithmeticError(f"components did not settle after {MAX_FILTERS} filters")


def fit_whitening(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> Whitening | None:
    """Components of ``vectors(x)``, the bytes of whole numbers, equally many a vector; None without vectors."""
    count = vectors.count()
    if not count:
        return None
    sums = _added(vectors, lambda x: x.sum(0)[:, None], np.int64)[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (count * x - sums) / count

    def multiply(block: np.ndarray) -> np.ndarray:
        return _added(vectors, lambda x: (c := centred(x)).T @ (c @ block), np.float64) / count

    total = _added(vectors, lambda x: np.square(centred(x)).sum(0)[:, None], np.float64).sum() / count
    width = len(sums)
    if not total:
        return Whitening(count, sums, np.empty((width, 0)), np.empty(0), 0.0, 0.0)
    values, components = leading_components(multiply, width, min(width, max_components))
    varied = values > 1e-12 * values[0]
    values, components = values[varied], components[:, varied]
    scaled = components / np.sqrt(values)
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max()
    return Whitening(count, sums, components, values, float(total), float(error))


def _whiten(fit: Whitening) -> Callable:
    scaled = fit.components / np.sqrt(fit.variances)
    kinds = len(fit.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not kinds:
                continue
            apart = fit.count * _matrix(batch["x"]) - fit.sums
            exact = apart if np.abs(apart).max() < 2**31 / max(1, apart.shape[1]) ** 0.5 else apart.astype(object)
            deviation = np.repeat(np.array((exact * exact).sum(1).tolist(), np.int64), kinds)
            number = np.tile(np.arange(1, kinds + 1, dtype=np.int32), len(batch))
            share = np.tile(fit.variances / fit.total_variance, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(batch)), kinds))), pa.array(number), pa.array(deviation), pa.array((apart / fit.count @ scaled).ravel()), pa.array(share)],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return whiten


def whitened_vectors(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors(vec_id, embedding)`` and leading component, from 1.

    Entries are rounded down to steps of 1/64. ``whitened`` is the vector's centred value along
    the component in units of its standard deviation, ``explained`` the component's share of all
    variance, ``deviation`` the exact squared distance of n times the vector from the sum of all n
    vectors, and ``identity_error`` the largest entry by which the covariance of the whitened
    values differs from the identity.

    Vectors that are null or empty, or hold null, NaN or infinite entries, are left out. So are
    components without variance: equal vectors give no rows. If lengths differ, only vectors of the
    most frequent length count (of several, the greatest). Repeated rows count as often as they
    occur. Other columns are ignored.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * _STEPS) + _SHIFT)
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, steps).cast("array<long>").alias("x")).where("x is not null")
    lengths = given.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    given = given.where(F.size("x") == (lengths["width"] if lengths else 0))
    kept = stored(given.mapInArrow(_pack, "vec_id long, x binary"), "whole_vectors")
    fit = fit_whitening(kept, max_components)
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    if fit is None:
        found, n, error = kept.sparkSession.createDataFrame([], schema), 0, 0.0
    else:
        found, n, error = kept.mapInArrow(_whiten(fit), schema), fit.count, fit.identity_error
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the whole ``embeddings`` table."""
    return whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

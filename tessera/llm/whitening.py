"""Whitening of embeddings with leading principal components found by the Jacobi-Davidson method.

The covariance matrix is never formed. Its product with a few directions is a pass over the centred vectors, summed
by Spark. The best directions within a small search space are tested (Rayleigh-Ritz); those whose residual is down
to rounding are locked, and each other one gets a correction, the rough solution of a projected equation by a few
steps of MINRES (Sleijpen and Van der Vorst, 1996). Corrections widen the search space until all are locked.
What the driver holds grows with the dimension of the vectors and the number of components, never with their count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored

#: Entries are counted in steps of 1/64, from an offset that keeps usual ones positive.
STEPS, OFFSET = 64, 1_000_000
#: A residual this small, relative to the largest eigenvalue and times the root of the dimension, is rounding.
ROUNDING = 8 * np.finfo(float).eps
#: MINRES steps per correction, and directions that the search space holds beyond the wanted ones.
INNER_STEPS, SPARE = 6, 8

Product = Callable[[np.ndarray], np.ndarray]


def whole_steps(vector: Column) -> Column:
    """``floor(64 * c) + 1000000`` of each entry, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Ids and whole-number vectors of the rows that take part."""
    vector = F.col(vec_col)
    unfit = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) >= 2.0**45))
    rows = df.select(F.col(id_col).alias("vec_id"), F.when(~unfit & (F.size(vector) > 0), vector).alias("x"))
    return rows.filter("x is not null").withColumn("x", whole_steps(F.col("x")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the matrices ``part(x)`` over all batches ``x`` of vectors; their size must not depend on the batch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["i", "row"])

    cells = (rows.select("x").mapInArrow(add, f"i long, row array<{kind}>").select("i", F.posexplode("row").alias("j", "v"))
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), dtype=cells["v"].dtype)
    out[cells["i"], cells["j"]] = cells["v"]
    return out


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one per column, by ``steps`` shared products."""
    def over(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b != 0)

    x, w, w_before, v_before = (np.zeros_like(right) for _ in range(4))
    beta = np.linalg.norm(right, axis=0)
    v, eta = over(right, beta + 0 * right), beta
    c = c_before = np.ones_like(beta)
    s = s_before = np.zeros_like(beta)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = c * alpha - c_before * s * beta
        length = np.hypot(diagonal, beta_next)
        w, w_before = over(v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w, length + 0 * v), w
        c_before, s_before = c, s
        c, s = over(diagonal, length), over(beta_next, length)
        x = x + c * eta * w
        eta = -s * eta
        v, v_before, beta = over(image, beta_next + 0 * image), v, beta_next
    return x


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the ``known`` orthonormal directions."""
    known = np.hstack(known)
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - known @ (known.T @ new)
        new, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = new[:, sizes > 1e-8]
    return new


def leading_components(product: Product, size: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix of ``size`` rows and their unit vectors, as columns.

    The matrix is known by its ``product`` with a few columns. The search space is narrowed to its best half when it
    holds three times the wanted directions.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    start = np.random.default_rng(seed).standard_normal((size, min(size, count + SPARE)))
    basis = _orthonormal(start, locked)
    images = product(basis)
    best = np.inf
    while True:
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = count - locked.shape[1]
        residuals = images[:, :wanted] - ritz[:wanted] * basis[:, :wanted]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        scale = max(ritz[0], *values, np.finfo(float).tiny)
        whole_space = locked.shape[1] + basis.shape[1] == size
        small_enough = errors <= ROUNDING * np.sqrt(size) * scale
        # Sums of very many vectors round more: what no longer shrinks is as exact as the products are.
        stalled = errors.max() < 1e-12 * scale and errors.max() > best / 2
        best = min(best, errors.max())
        ready = wanted if whole_space or stalled or small_enough.all() else int(np.argmin(small_enough))
        if ready:
            locked, values = np.hstack([locked, basis[:, :ready]]), np.concatenate([values, ritz[:ready]])
            basis, images, ritz = basis[:, ready:], images[:, ready:], ritz[ready:]
            residuals, wanted, best = residuals[:, ready:], wanted - ready, np.inf
        if not wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        near = np.hstack([locked, basis[:, :wanted]])

        def outside(v: np.ndarray) -> np.ndarray:
            return v - near @ (near.T @ v)

        correction = minres(lambda v: outside(product(v) - ritz[:wanted] * v), -outside(residuals), INNER_STEPS)
        if basis.shape[1] > 3 * count:
            basis, images = basis[:, :3 * count // 2], images[:, :3 * count // 2]
        new = _orthonormal(correction, locked, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(seed + basis.shape[1]).standard_normal((size, wanted)), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """``sum((n * x - sums)**2)`` per row, exactly; null where it needs more than 64 bits."""
    largest = max(abs(int(x.max())), abs(int(x.min()))) * n + int(np.abs(sums).max())
    if largest < 2**62 and x.shape[1] * int(np.abs(n * x - sums).max()) ** 2 < 2**63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def whiten(df: DataFrame, components: int = 32, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Each vector in up to ``components`` principal directions, scaled so that they are uncorrelated with variance 1.

    Entries are first turned into whole numbers (:func:`whole_steps`). Gives one row per vector and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors in all), ``deviation`` (exact sum of squares
    of n times the vector less the sum of all), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest difference between the covariance of the result and the identity).

    Vectors that are null, empty, or hold null, non-finite or huge (2**45) entries take no part; nor do those of
    another length than the most frequent one. Repeated rows count as often as they occur. Directions without
    variance have no component, so that equal vectors, one vector alone or none give an empty result.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    rows = stored(usable_vectors(df, id_col, vec_col))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths["size"], lengths["count"]
    rows = rows.filter(F.size("x") == size)
    sums = summed(rows, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    mean, rest = sums // n, (sums % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - mean) - rest

    trace = summed(rows, lambda x: (centred(x) ** 2).sum(axis=0, keepdims=True)).sum() / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ directions)
        return summed(rows, part) / n

    values, vectors = leading_components(product, size, components)
    varied = values > size * np.finfo(float).eps * max(values[0], 1.0)
    if not varied.any():
        return spark.createDataFrame([], schema)
    scaled, explained = vectors[:, varied] / np.sqrt(values[varied]), values[varied] / trace
    width = len(explained)

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return w.T @ w

    identity_error = float(np.abs(summed(rows, spread) / n - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, many = _matrix(batch), batch.num_rows * width
                at = np.repeat(np.arange(batch.num_rows), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(many, n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(at)),
                     pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(many, identity_error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)

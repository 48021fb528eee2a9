"""Whitening of embedding vectors from an accurate singular value decomposition."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, stored

_EPS = 2.0**-52


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: ``r = u B v'`` with ``B`` upper bidiagonal (``a`` on, ``b`` above the diagonal) by Householder reflections."""
    r, size = r.astype(float).copy(), r.shape[1]
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """Unit vector whose reflection turns ``x`` onto the first axis."""
        length = np.linalg.norm(x)
        if length == 0:
            return None
        w = x / length
        w[0] += math.copysign(1.0, w[0])
        return w / np.linalg.norm(w)

    for k in range(size):
        if (w := mirror(r[k:, k])) is not None:
            r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k < size - 1 and (w := mirror(r[k, k + 1:])) is not None:
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step; None if ``shift`` lies above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for above, right in zip(q[1:], e):
        if d < 0 or (whole := d + right) <= 0:
            return None
        ratio = above / whole
        new_q.append(whole)
        new_e.append(right * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix' singular values, largest first, by qd steps with shifts (dqds).

    A step only multiplies, divides and adds positive numbers, so that small values
    come out as accurately as large ones.
    """
    found: list[float] = []
    todo = [((a * a).tolist(), (b * b).tolist(), 0.0)]
    small = (100 * _EPS) ** 2
    while todo:
        q, e, moved = todo.pop()
        while q:
            if len(q) == 1 or e[-1] <= small * (moved + q[-1]):
                found.append(moved + q.pop())
                e = e[:len(q) - 1] if q else []
                continue
            cut = next((i for i, x in enumerate(e) if x <= small * (moved + q[i])), None)
            if cut is not None:
                todo.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if 1.5 * q[0] < q[-1]:  # small values are found fastest at the end
                q, e = q[::-1], e[::-1]
            # The last two rows alone give the smallest value from above.
            mean, product = (q[-2] + q[-1] + e[-1]) / 2, q[-2] * q[-1]
            near = product / (mean + math.sqrt(max(0.0, mean * mean - product)))
            # A shift of zero never fails, as every e left here is positive.
            for shift in (near * (1 - 1e-3), near * 0.75, near * 0.25, 0.0):
                if (step := _qd_step(q, e, shift)) is not None:
                    q, e = step
                    moved += shift
                    break
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, l: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of ``L D L'`` (``l`` below the ones of ``L``) for ``value``.

    One factorisation runs down, one up; they are joined where the remainder is smallest.
    """
    n, tiny = len(d), np.finfo(float).tiny / _EPS
    lower, upper = np.zeros(n - 1), np.zeros(n - 1)
    down, up = np.zeros(n), np.zeros(n)
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        lower[i] = d[i] * l[i] / ((down[i] + d[i]) or tiny)
        down[i + 1] = lower[i] * l[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        whole = (d[i] * l[i] * l[i] + up[i + 1]) or tiny
        upper[i] = d[i] * l[i] / whole
        up[i] = up[i + 1] * d[i] / whole - value
    at = int(np.abs(down + up + value).argmin())
    z = np.zeros(n)
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def _plane(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvectors of ``B'B`` for values so close that they share a plane, as columns, by inverse iteration."""
    square = np.diag(a * a + np.r_[0.0, b * b]) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    moved = square - np.eye(len(a)) * values.mean() * (1 + 4 * _EPS)
    moved += np.eye(len(a)) * values[0] * _EPS
    z = np.linalg.qr(np.random.default_rng(7).standard_normal((len(a), len(values))))[0]
    for _ in range(4):
        z = np.linalg.qr(np.linalg.solve(moved, z))[0]
    return z @ np.linalg.eigh(z.T @ square @ z)[1][:, ::-1]


def leading_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values of ``r``, up to ``most``, and their right singular vectors as columns.

    Values that rounding can't tell from zero are left out.
    """
    a, b, v = bidiagonal(r)
    values = squared_singular_values(a, b)
    values = values[(values > values[0] * (100 * len(a) * _EPS) ** 2) & (values > 0)]
    if not len(values):
        return values, np.zeros((len(v), 0))
    # A zero on the diagonal would end the factorisation; so small a number changes nothing that is kept.
    least = _EPS * math.sqrt(values[0])
    safe = np.where(np.abs(a) < least, least, a)
    d, l = safe * safe, b / safe[:-1]
    ends = [*(np.flatnonzero(values[:-1] - values[1:] > 1e-3 * values[:-1]) + 1).tolist(), len(values)]
    columns, start = [], 0
    for end in ends:
        if start < most:
            columns.append(_twisted(d, l, values[start])[:, None] if end == start + 1 else _plane(a, b, values[start:end]))
        start = end
    return values[:most], v @ np.hstack(columns)[:, :most]


@dataclass
class Whitening:
    """What turns whole-number vectors into whitened ones."""

    n: int
    sums: np.ndarray
    #: Variance along each direction, largest first, and the directions as columns.
    variances: np.ndarray
    directions: np.ndarray
    #: Sum of the variances of all dimensions.
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the difference is taken in whole numbers, so that nothing cancels."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean, times ``n`` squared, exactly."""
        apart = self.n * x - self.sums
        if len(apart) and float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**62:
            apart = apart.astype(object)
        return (apart * apart).sum(axis=1).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit on every row of ``fit``, whose ``x`` holds ``size`` whole numbers; None without rows.

    Each task reduces its centred rows, block by block, to a triangular matrix (QR);
    these are stacked and reduced again in a tree of fixed width.  Only the last one,
    ``size`` squared, reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            total += _matrix(batch["x"]).sum(axis=0)
            rows += batch.num_rows
        yield pa.record_batch({"at": pa.array(range(-1, size), pa.int32()), "part": pa.array([rows, *total.tolist()], pa.int64())})

    added = dict(fit.select("x").mapInArrow(add, "at int, part long").groupBy("at").agg(F.sum("part")).collect())
    if not added.get(-1):
        return None
    model = Whitening(added[-1], np.array([added[i] for i in range(size)], dtype=np.int64), np.zeros(0), np.zeros((size, 0)), 0.0)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            r = _triangle(np.vstack([r, model.centred(_matrix(batch["x"]))]))
        yield pa.record_batch({"r": pa.array([r.tobytes()], pa.binary())})

    def stack(parts: pa.Table) -> pa.Table:
        r = np.zeros((0, size))
        for part in parts["r"]:
            r = _triangle(np.vstack([r, np.frombuffer(part.as_py()).reshape(-1, size)]))
        return pa.table({"r": pa.array([r.tobytes()], pa.binary()), "part": parts["part"][:1]})

    parts = fit.select("x").mapInArrow(reduce_rows, "r binary").withColumn("part", F.spark_partition_id())
    for width in (1024, 32, 1):
        parts = parts.withColumn("part", F.col("part") % width).groupBy("part").applyInArrow(stack, "r binary, part int")
    r = np.frombuffer(parts.first()["r"]).reshape(-1, size)
    r = np.vstack([r, np.zeros((size - len(r), size))])
    values, model.directions = leading_directions(r, components)
    model.variances, model.total = values / model.n, float((r * r).sum() / model.n)
    return model


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry, in size, of the whitened fit rows' covariance minus the identity."""
    sent, count = fit.sparkSession.sparkContext.broadcast(model), len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            y = np.column_stack([sent.value.whitened(_matrix(batch["x"])), np.ones(batch.num_rows)])
            total += y.T @ y
        yield pa.record_batch({"at": pa.array(range(total.size), pa.int32()), "part": pa.array(total.ravel())})

    sums = dict(fit.select("x").mapInArrow(products, "at int, part double").groupBy("at").agg(F.sum("part")).collect())
    total = np.array([sums[i] for i in range((count + 1) ** 2)]).reshape(count + 1, -1) / model.n
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(count)).max())


def whiten(
    vectors: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each row and component.

    Entries are first put on a grid of ``steps`` to a unit, as whole numbers from
    ``offset`` on.  The directions are fitted on each distinct vector once, however
    often it occurs; every row is then projected.  ``deviation`` is the exact
    squared distance from the mean times ``n`` squared.

    Rows take no part if their vector is null, empty, holds null or non-finite
    entries, or has another size than most vectors (the larger size on a tie).
    There are fewer than ``components`` where the vectors vary in fewer directions,
    and no rows at all where they don't vary.  Rows without an id and repeated rows
    are each projected; other columns are ignored.
    """
    spark = vectors.sparkSession
    on_grid = F.transform(vector, lambda c: (F.floor(c.cast("double") * steps) + F.lit(offset)).cast("long"))
    usable = vectors.where((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    rows = usable.select(F.col(id_column).cast("long").alias("vec_id"), on_grid.alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], names)
    rows = rows.where(F.size("x") == sizes["size"])
    fit = stored(rows.select("x").distinct())
    model = fit_whitening(fit, sizes["size"], components)
    if not len(model.variances):
        return spark.createDataFrame([], names)
    error = identity_error(fit, model)
    sent = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        count = len(model.variances)
        for batch in batches:
            x, number = _matrix(batch["x"]), np.arange(count)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            every = np.tile(number, len(x))
            yield pa.record_batch([
                batch["vec_id"].take(row), pa.array(every + 1, pa.int32()), pa.array(np.full(len(every), model.n)),
                pa.array(model.deviations(x), pa.decimal128(38, 0)).take(row), pa.array(model.whitened(x).ravel()),
                pa.array((model.variances / model.total)[every]), pa.array(np.full(len(every), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, names)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors projected on the 16 directions in which they vary most, each with variance one."""
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))

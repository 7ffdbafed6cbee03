"""Whitening of embeddings by a bidiagonal singular value solver.

Each task reduces its centred vectors to a triangular factor by blockwise QR;
factors are then stacked and reduced again, a few at a time, until one is left.
Householder reflections make it bidiagonal, the differential qd algorithm with
shifts (dqds) finds its singular values to full relative accuracy, and twisted
factorisations give the direction of each.  The covariance matrix, which would
square the condition number, is never formed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import stored, with_package

ROWS_AT_ONCE = 4096
FACTORS_AT_ONCE = 16
EPS = np.finfo(float).eps


# -- one triangular factor for all rows --------------------------------------
def triangle(*blocks: np.ndarray) -> np.ndarray:
    """The triangular factor of the blocks' rows, stacked."""
    return np.linalg.qr(np.vstack(blocks), mode="r")


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number vectors minus their mean, from exact differences."""
    exact = n * vectors.astype(object) - sums if _too_large(vectors, n) else n * vectors - sums.astype("i8")
    return (exact / n).astype("f8")


def _too_large(vectors: np.ndarray, n: int) -> bool:
    """Whether n times an entry may exceed 64 bits, half of them to spare."""
    return bool(vectors.size) and n * (int(np.abs(vectors).max()) + 1) >= 1 << 62


def _factor_blocks(n: int, sums: np.ndarray):
    def work(batches):
        factor = np.empty((0, len(sums)))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = _matrix(batch.column(0).slice(start, ROWS_AT_ONCE))
                factor = triangle(factor, centred(rows, n, sums))
        if len(factor):
            yield pa.RecordBatch.from_pydict({"number": [TaskContext.get().partitionId()], "factor": [factor.tobytes()]}).cast(FACTOR)

    return work


FACTOR = pa.schema([("number", pa.int64()), ("factor", pa.binary())])


def _merge_factors(dims: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        factors = [np.frombuffer(x, "f8").reshape(-1, dims) for x in table.sort_by("number").column("factor").to_pylist()]
        return pa.table({"number": pa.array([key[0].as_py()], pa.int64()), "factor": [triangle(*factors).tobytes()]}).cast(FACTOR)

    return work


# -- singular values and directions -------------------------------------------
def reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector v for which x - 2 v (v . x) keeps only its first entry."""
    size = np.linalg.norm(x)
    if size == 0 or not x[1:].any():
        return None
    v = x.copy()
    v[0] += np.copysign(size, v[0])
    return v / np.linalg.norm(v)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U' r V, and V."""
    a, n = r.copy(), r.shape[1]
    right = np.eye(n)
    for k in range(n):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2 and (v := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float] | None:
    """One dqds transform: new q and e, the least d, and the sum of 1 / d.

    None if the shift exceeds the smallest eigenvalue.
    """
    d, least, inverse = q[0] - shift, np.inf, 0.0
    new_q, new_e = [], []
    for k, off in enumerate(e):
        if d <= 0:
            return None
        least, inverse = min(least, d), inverse + 1 / d
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, min(least, d), inverse + (1 / d if d > 0 else np.inf)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first."""
    found, parts = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        while len(q) > 1:
            small = [k for k, off in enumerate(e) if off <= EPS**2 * (taken + min(q[k], q[k + 1])) or off == 0]
            if small and small[-1] == len(q) - 2:  # the last value has settled
                found.append(taken + q.pop())
                e.pop()
            elif small:  # two independent parts
                k = small[-1] + 1
                parts.append((q[:k], e[: k - 1], taken))
                q, e = q[k:], e[k:]
            else:
                # Without a shift, 1 / d sums to the trace of the inverse, so
                # its reciprocal is a safe and ever tighter shift.
                q, e, _, inverse = qd_step(q, e, 0.0) or (q, e, 0.0, np.inf)
                shift = (1 - 4 * EPS * len(q)) / inverse
                if shift > EPS * taken and (done := qd_step(q, e, shift)):
                    q, e, taken = done[0], done[1], taken + shift
        found += [taken + x for x in q]
    return np.sort(found)[::-1]


def twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Twist values, and multipliers from above and below, of B'B - value I."""
    n, tiny = len(diagonal), EPS**2 * value
    pivots, ratio = diagonal**2, above / diagonal[:-1]
    nonzero = lambda x: x if abs(x) > tiny else tiny
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = nonzero(s[i] + pivots[i])
        down[i] = ratio[i] * pivots[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        share = pivots[i] / nonzero(pivots[i] * ratio[i] ** 2 + p[i + 1])
        up[i] = ratio[i] * share
        p[i] = p[i + 1] * share - value
    return s + p + value, down, up


def solve_twisted(at: int, down: np.ndarray, up: np.ndarray) -> np.ndarray:
    """The vector that a factorisation twisted at row ``at`` leaves alone."""
    z = np.zeros(len(down) + 1)
    z[at] = 1
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, len(down)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) for the largest squared ``values``.

    Of values that agree to about half of all digits, each later vector is
    taken from the next best twist and made orthogonal to the earlier ones.
    """
    # A zero pivot would hide the entry beside it; this changes no value by
    # more than rounding does.
    floor = EPS * np.sqrt(values[0]) / 16
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    if len(diagonal) == 1:
        return np.ones((1, len(values)))
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        near = [found[j] for j in range(i) if values[j] - value <= np.sqrt(EPS) * value]
        gammas, down, up = twisted(diagonal, above, value)
        best, best_size = np.zeros(len(diagonal)), 0.0
        for at in np.argsort(np.abs(gammas), kind="stable"):
            z = solve_twisted(int(at), down, up)
            for other in near * 2:  # once more, for what rounding left
                z = z - (other @ z) * other
            if (size := np.linalg.norm(z)) > best_size:
                best, best_size = z / size, size
            if best_size > 0.1:
                break
        found.append(best)
    return np.array(found).T


# -- the operator ---------------------------------------------------------------
class Whitening(NamedTuple):
    """How vectors are whitened: (x - sums / n) @ weights."""

    n: int
    sums: np.ndarray
    explained: np.ndarray
    weights: np.ndarray


def whitening_of(factor: np.ndarray, n: int, sums: np.ndarray, most: int) -> Whitening:
    """The first ``most`` components of rows with a triangular ``factor``.

    Components without variance are left out.
    """
    square = np.zeros((len(sums), len(sums)))
    square[: len(factor)] = factor
    diagonal, above, right = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    kept = values[:most][values[:most] > (len(sums) * EPS) ** 2 * max(values[0], np.finfo(float).tiny)]
    if not len(kept):
        return Whitening(n, sums, np.empty(0), np.empty((len(sums), 0)))
    axes = right @ directions(diagonal, above, kept)
    return Whitening(n, sums, kept / values.sum(), axes / np.sqrt(kept / n))


def whole_vectors(embeddings: DataFrame, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Usable vectors as whole numbers: floor(scale * entry) + offset.

    Vectors that are null or empty, or hold null or non-finite entries, are
    left out.
    """
    usable = F.size("embedding").cast("long") > 0
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    x = F.transform("embedding", lambda c: (F.floor(c.cast("double") * scale) + offset).cast("long"))
    return embeddings.where(usable & finite).select("vec_id", x.alias("x"))


def _sum_up(batches):
    """Number of vectors and sum of each dimension in a task."""
    totals: dict[int, list] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = _matrix(batch.column(0).slice(start, ROWS_AT_ONCE))
            known = totals.setdefault(rows.shape[1], [0, 0])
            known[0] += len(rows)
            known[1] = known[1] + rows.sum(axis=0).astype(object)
    for dims, (n, sums) in totals.items():
        yield pa.RecordBatch.from_pydict({"dims": [dims] * dims, "place": range(dims), "n": [n] * dims, "total": [str(x) for x in sums]})


def fit(vectors: DataFrame, most: int = 8) -> Whitening:
    """Learn from every row of ``vectors``, whole numbers in column ``x``.

    Without rows there are no components.  All vectors need the same length.
    """
    sums = with_package(vectors.select("x")).mapInArrow(_sum_up, "dims long, place long, n long, total string")
    sums = sums.groupBy("dims", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    if not sums:
        return Whitening(0, np.empty(0, object), np.empty(0), np.empty((0, 0)))
    if len({r["dims"] for r in sums}) > 1:
        raise ValueError(f"vectors have different lengths: {sorted({r['dims'] for r in sums})}")
    n, totals = sums[0]["n"], np.array([int(r["total"]) for r in sums], object)

    factors = stored(with_package(vectors.select("x")).mapInArrow(_factor_blocks(n, totals), "number long, factor binary"), "factors")
    count = factors.agg(F.max("number")).first()[0] + 1
    while count > 1:
        count = -(-count // FACTORS_AT_ONCE)
        factors = factors.groupBy(F.pmod("number", F.lit(count)).alias("group")).applyInArrow(_merge_factors(len(totals)), "number long, factor binary")
    factor = np.frombuffer(factors.first()["factor"], "f8").reshape(-1, len(totals))
    return whitening_of(factor, n, totals, most)


def _whiten(model: Whitening):
    def work(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = _matrix(part.column(1))
                exact = rows.astype(object) * model.n - model.sums
                if len(rows) and max(abs(exact.max()), abs(exact.min())) ** 2 * len(model.sums) < 1 << 63:
                    exact = exact.astype("i8")
                squares = (exact * exact).sum(axis=1)
                made = (exact / model.n).astype("f8") @ model.weights
                values = pa.array(list(made), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([str(x) for x in squares]), values], names=["vec_id", "deviation", "whitened"])

    return work


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component).

    ``deviation`` is the exact sum of (n x - sums)^2.  Repeated rows are
    whitened each; other columns of ``vectors`` play no part.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    made = with_package(vectors.select("vec_id", "x")).mapInArrow(_whiten(model), f"vec_id {kind}, deviation string, whitened array<double>")
    return made.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame) -> float:
    """Largest difference of the whitened rows' covariance from the identity."""
    numbered = whitened.select(F.posexplode("whitened").alias("i", "a"), "whitened")
    pairs = numbered.select("i", "a", F.posexplode("whitened").alias("j", "b")).where("i <= j")
    moments = pairs.groupBy("i", "j").agg(F.avg(F.col("a") * F.col("b")).alias("ab"), F.avg("a").alias("a"), F.avg("b").alias("b"))
    same = F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
    return moments.agg(F.max(F.abs(F.col("ab") - F.col("a") * F.col("b") - same))).first()[0] or 0.0

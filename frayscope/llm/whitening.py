"""Whitening of embeddings by shifted CholeskyQR.

The centred rows X are never gathered: each pass sums small Gram matrices over
the partitions, takes a Cholesky factor of their sum and multiplies the rows by
its inverse (a triangular solve), which brings their columns closer to
orthonormal. The first pass shifts the diagonal, so it also works on nearly
dependent columns. The factors multiply to the R of X = QR, and the singular
value decomposition of that small R gives the principal directions and their
variances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage
from frayscope.llm.vectors import grid_vector, matrix, usable

PASSES = 3
#: Singular values below this share of the greatest one count as zero.
NEGLIGIBLE = 1e-12


def _summed(vectors: DataFrame, part_of, size: int, kind: str) -> np.ndarray:
    """Sum over all vectors of ``part_of(matrix)``, an array of ``size`` numbers a batch.

    Partitions add up their own batches; their sums are added by position on
    the executors, so only ``size`` numbers reach the Spark driver.
    """
    numpy_type = np.int64 if kind == "bigint" else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, numpy_type)
        for batch in batches:
            total += part_of(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "bigint" else pa.float64()))], ["part"])

    parts = vectors.select("x").mapInArrow(partial, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size, numpy_type)
    for at, value in rows:
        out[at] = value
    return out


@dataclass(frozen=True)
class Whitening:
    """Statistics of the distinct vectors and their principal directions."""

    n: int
    sums: np.ndarray
    #: Unit directions as columns, by falling variance.
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    #: Greatest distance of the whitened covariance from the identity.
    identity_error: float

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors; NaN along a direction without variance."""
        centred = (self.n * rows - self.sums) / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.directions / np.sqrt(self.variances), np.nan)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor; a matrix without one gets a growing shift."""
    if not np.isfinite(gram).all():
        raise ValueError("embedding entries are too large to whiten")
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * gram.trace())


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on ``x``, distinct grid vectors; None without any.

    Sums are exact whole numbers, and rows are centred before they are
    multiplied, so a large common offset costs no precision.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = _summed(vectors, lambda x: matrix(x, width).sum(axis=0), width, "bigint")

    def gram(inverse: np.ndarray) -> np.ndarray:
        def part(column: pa.Array) -> np.ndarray:
            rows = (n * matrix(column, width) - sums) / n @ inverse
            return (rows.T @ rows).ravel()

        return _summed(vectors, part, inverse.shape[1] ** 2, "double").reshape(inverse.shape[1], -1)

    eye = np.eye(width)
    r, inverse, shift_scale = eye, eye, 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2
    for k in range(PASSES):
        g = gram(inverse)
        if not g.trace():
            r = np.zeros_like(eye)  # all vectors are the same
            break
        step = _factor(g, 0.0 if k else min(shift_scale, 0.01) * g.trace())
        r = step @ r
        inverse = inverse @ np.linalg.solve(step, eye)
    _, singular, directions = np.linalg.svd(r)
    singular[singular < NEGLIGIBLE * singular[0]] = 0
    variances = singular**2 / n
    total = variances.sum()
    kept = min(components, width)
    fitted = Whitening(n, sums, directions[:kept].T, variances[:kept], variances[:kept] / total if total else np.full(kept, np.nan), 0.0)
    live = fitted.variances > 0
    if not live.any():
        return fitted
    whitened = gram(fitted.directions[:, live] / np.sqrt(fitted.variances[live])) / n
    return Whitening(*[getattr(fitted, f) for f in ("n", "sums", "directions", "variances", "explained")], float(np.abs(whitened - np.eye(live.sum())).max()))


def whiten_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable embedding and component:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Rows with a null vector, or a null or non-finite entry, are left out.
    Vectors that occur several times are fitted once, and every row of theirs
    is returned. Shorter vectors are filled up with zeros. ``deviation`` is the
    exact squared distance of n times the vector from the sums, null beyond a
    64-bit number. Along a direction without variance ``whitened`` is null. No
    usable rows give no rows.
    """
    rows = cut_lineage(embeddings.where(usable(F.col("embedding"))).select("vec_id", grid_vector(F.col("embedding")).alias("x")))
    fitted = fit_whitening(cut_lineage(rows.select("x").distinct()), components)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None:
        return rows.select("vec_id").limit(0).selectExpr("vec_id", *[f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")[1:]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fitted.variances)
        for batch in batches:
            x = matrix(batch.column(1), len(fitted.sums))
            off = fitted.n * x - fitted.sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2**63
            whitened = fitted.whiten(x).ravel()
            count = len(whitened)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                    pa.array(np.full(count, fitted.n), pa.int64()),
                    pa.array(np.repeat((off**2).sum(axis=1), kept), pa.int64(), mask=np.repeat(~fits, kept)),
                    pa.array(whitened, pa.float64(), mask=np.isnan(whitened)),
                    pa.array(np.tile(fitted.explained, len(x)), pa.float64()),
                    pa.array(np.full(count, fitted.identity_error), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(apply, schema)

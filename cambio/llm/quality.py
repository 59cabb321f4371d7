"""Score document quality by regularised quadratic discriminant analysis.

Each whole text is reduced to a few statistics on a log scale.  Good and bad
documents are two normal distributions over these; a score is the difference of
their log densities.  The covariance of each class is shrunk towards its
diagonal, which keeps it invertible with few labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cambio.operators.sampling import bounded_sample

SHRINKAGE = 0.1
#: Labelled documents from which scores are calibrated, at most.
CALIBRATION_ROWS = 20_000

_KINDS = np.full(256, 6)  # bytes of other scripts
_KINDS[:128] = 5  # symbols and controls
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:?'\"()-")):
    _KINDS[list(_bytes)] = _kind
FEATURES = 14


def statistics(text: str | None) -> list[float]:
    """``FEATURES`` numbers that describe how ``text`` is written, not what it says."""
    data = (text or "").encode()
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 7) if data else np.zeros(7)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    shares = [*(kinds / max(len(data), 1)), len(set(words)) / n, len(set(lines)) / len(lines), data.count(b".") / n, data.count(b"!") / n]
    return [math.log(x + 0.002) for x in shares] + [math.log1p(len(words)), math.log1p(sum(map(len, words)) / n), math.log(len(lines) / n + 0.002)]


@F.arrow_udf(ArrayType(DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    """``statistics`` of each text."""
    return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


@dataclass
class Normal:
    """A normal distribution, with the inverse Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray, shrinkage: float) -> Normal:
        spread = np.diag(covariance).clip(1e-4)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + np.diag(shrinkage * spread + 1e-4))
        return cls(share, mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant: from the Mahalanobis distance and the volume."""
        return math.log(self.share) - self.log_scale - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1)


@dataclass
class Model:
    """Both classes, and a logistic curve from the difference of their log densities to a probability."""

    classes: tuple[Normal, Normal]
    slope: float = 1.0
    shift: float = 0.0

    def gap(self, x: np.ndarray) -> np.ndarray:
        """Difference of log densities, with its long tails drawn in."""
        return np.arcsinh(self.classes[1].log_density(x) - self.classes[0].log_density(x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.gap(x) + self.shift)))

    def calibrate(self, x: np.ndarray, labels: np.ndarray) -> None:
        """Fit the curve to labelled documents by Newton's method."""
        design, at, ridge = np.stack([self.gap(x), np.ones(len(x))], 1), np.array([1.0, 0.0]), 0.01 * np.eye(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-(design @ at)))
            at -= np.linalg.solve((design.T * (p * (1 - p))) @ design + ridge, design.T @ (p - labels) + ridge @ at)
        self.slope, self.shift = map(float, at)


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Model | float:
    """The classes 0 and 1 over all rows of ``labelled`` (features, label).

    Only counts, means and covariances leave the cluster, and up to
    ``CALIBRATION_ROWS`` rows of statistics, chosen by hash, that set the scale
    of the scores.  If a class has fewer than two rows, the share of class 1 is
    returned instead (a half without any label).
    """
    labelled = labelled.filter("label in (0, 1)")
    x = [F.element_at("features", i + 1) for i in range(FEATURES)]
    pairs = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
    sums = labelled.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance"),
    )
    found = {r.label: r for r in sums.collect()}
    total = sum(r.n for r in found.values())
    if min((found[k].n if k in found else 0) for k in (0, 1)) < 2:
        return found[1].n / total if 1 in found else 0.0 if total else 0.5
    classes = []
    for k in (0, 1):
        covariance = np.zeros((FEATURES, FEATURES))
        for (i, j), v in zip(pairs, found[k].covariance):
            covariance[i, j] = covariance[j, i] = v
        classes.append(Normal.of(found[k].n / total, np.array(found[k].mean), covariance, shrinkage))
    model = Model((classes[0], classes[1]))
    rows = bounded_sample(labelled.select("features", "label"), CALIBRATION_ROWS, ["features", "label"]).collect()
    model.calibrate(np.array([r.features for r in rows]), np.array([r.label for r in rows]))
    return model


def score(model: Model | float, column: str = "features") -> Column:
    """Probability of class 1 for the statistics in ``column``."""

    @F.arrow_udf("double")
    def probability(rows: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(rows), model))
        return pa.array(model.probability(np.array(rows.to_pylist(), float).reshape(-1, FEATURES)))

    return probability(column)


def described(docs: DataFrame) -> DataFrame:
    """doc_id and ``features`` of every row of ``docs``; null texts count as empty."""
    return docs.select("doc_id", features("text").alias("features"))

"""Bayesian linear regression with the prior and the noise learned from the data.

Labels are normal around an intercept plus weighted standardised features.  The
weights share one normal prior; its variance and that of the noise are those that
make the training labels most likely once all weights are integrated out.
Everything the fit needs is in one small matrix of correlations, which Spark
computes in one pass; the search itself takes milliseconds on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BayesianLinearModel:
    """A fitted regression; ``scale`` is 0 for features that were constant in training."""

    rows: int
    intercept: float
    means: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    spread: np.ndarray  # its rows map standardised features to independent parts of the weights' uncertainty
    noise_variance: float

    def _standardised(self, features: Column) -> Column:
        values = F.zip_with(vector_to_array(features), F.lit(self.means.tolist()), lambda x, mean: x - mean)
        return F.zip_with(values, F.lit(self.scale.tolist()), lambda x, scale: x * scale)

    def predict(self, rows: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction``, ``stddev`` and ``noise_stddev``: the predictive distribution of a new label."""
        def product(left: Column, right: Column) -> Column:
            return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)

        known = F.col("__standardised")
        spread = F.array(*[F.lit(row.tolist()) for row in self.spread])
        uncertain = F.aggregate(spread, F.lit(0.0), lambda total, row: total + F.pow(product(row, known), 2))
        variance = F.lit(self.noise_variance) * (1 + 1 / self.rows + uncertain)
        return rows.withColumn("__standardised", self._standardised(F.col(features_col))).withColumns({
            "prediction": F.lit(self.intercept) + product(F.lit(self.weights.tolist()), known),
            "stddev": F.sqrt(variance),
            "noise_stddev": F.lit(float(np.sqrt(self.noise_variance))),
        }).drop("__standardised")


def _prior_ratio(eigenvalues: np.ndarray, signal: np.ndarray, total: float, freedom: int) -> tuple[float, float]:
    """Noise over prior variance that maximises the marginal likelihood, and the noise variance there.

    For a given ratio the best noise variance has a closed form, so one number is left to search for.
    """
    def noise(log_ratio: np.ndarray) -> np.ndarray:
        left = total - (signal[:, None] ** 2 / (eigenvalues[:, None] + np.exp(log_ratio))).sum(axis=0)
        return np.maximum(left, total * 1e-15) / freedom

    def cost(log_ratio: np.ndarray) -> np.ndarray:
        return freedom * np.log(noise(log_ratio)) + np.log1p(eigenvalues[:, None] / np.exp(log_ratio)).sum(axis=0)

    low, high = np.log(freedom) - 25.0, np.log(freedom) + 25.0
    for _ in range(12):  # each pass looks ten times closer around the best point
        grid = np.linspace(low, high, 201)
        best, step = grid[np.argmin(cost(grid))], (high - low) / 200
        low, high = best - 10 * step, best + 10 * step
    return float(np.exp(best)), float(noise(np.array([best]))[0])


def fit_bayesian_regression(rows: DataFrame, features_col: str = "features", label_col: str = "label") -> BayesianLinearModel:
    """Fit on all rows of a features vector and a label; fails on an empty table.

    With constant labels, or a single row, there is no noise and every
    prediction is the mean label.
    """
    both = array_to_vector(F.concat(vector_to_array(features_col), F.array(F.col(label_col).cast("double"))))
    packed = rows.select(both.alias("values"))
    stats = packed.select(Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("values")).alias("s")).first().s
    n, means = int(stats["count"]), stats["mean"].toArray()
    if not n:
        raise ValueError("no rows to fit a regression on")
    varies = stats["max"].toArray() > stats["min"].toArray()
    deviation = np.sqrt(stats["variance"].toArray() * (n - 1) / n)
    size = len(means) - 1
    scale = np.divide(1.0, deviation[:-1], where=varies[:-1], out=np.zeros(size))
    if not varies[-1]:
        return BayesianLinearModel(n, float(means[-1]), means[:-1], scale, np.zeros(size), np.zeros((1, size)), 0.0)
    used = np.flatnonzero(varies[:-1])
    correlations = Correlation.corr(packed, "values").first()[0].toArray()
    eigenvalues, axes = np.linalg.eigh(correlations[np.ix_(used, used)]) if len(used) else (np.zeros(0), np.zeros((0, 0)))
    eigenvalues = n * np.maximum(eigenvalues, 0.0)
    signal = axes.T @ (n * deviation[-1] * correlations[used, -1])
    ratio, noise = _prior_ratio(eigenvalues, signal, n * deviation[-1] ** 2, n - 1)
    weights, spread = np.zeros(size), np.zeros((max(1, len(used)), size))
    weights[used] = axes @ (signal / (eigenvalues + ratio))
    if len(used):
        spread[:, used] = (axes / np.sqrt(eigenvalues + ratio)).T
    return BayesianLinearModel(n, float(means[-1]), means[:-1], scale, weights, spread, noise)

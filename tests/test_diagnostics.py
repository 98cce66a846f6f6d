"""Reports on the tuned models: laws, and plain NumPy versions of the Bayesian regression and the shuffle."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from cinemetric.operators.bayesian import fit_bayesian_regression
from cinemetric.operators.sampling import numbered
from cinemetric.plans import modelling
from cinemetric.plans.extraction import extracted_films


@pytest.fixture(scope="module")
def comparison(spark, small_dir):
    with modelling.film_rows(spark, small_dir) as films:
        yield modelling.compare(films)


def numpy_evidence_fit(x, y):
    """Alternating updates of both variances on the full rows, until they settle."""
    keep = x.std(axis=0) > 0
    z, centred = (x[:, keep] - x[:, keep].mean(axis=0)) / x[:, keep].std(axis=0), y - y.mean()
    prior, noise = 1.0, 1.0  # precisions
    for _ in range(20_000):
        covariance = np.linalg.inv(prior * np.eye(z.shape[1]) + noise * z.T @ z)
        mean = noise * covariance @ z.T @ centred
        known = z.shape[1] - prior * np.trace(covariance)
        prior, noise = known / (mean @ mean), (len(y) - 1 - known) / ((centred - z @ mean) ** 2).sum()

    def predict(new):
        new = (new[:, keep] - x[:, keep].mean(axis=0)) / x[:, keep].std(axis=0)
        return y.mean() + new @ mean, np.sqrt(1 / noise * (1 + 1 / len(y)) + np.einsum("ij,jk,ik->i", new, covariance, new))

    return predict, 1 / math.sqrt(noise)


def test_bayesian_regression_equals_numpy(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(250, 6)) * [1, 5, 0.1, 2, 1, 0] + 3
    x[:, 4] = x[:, 3] + 0.01 * draw.normal(size=250)
    y = x @ [0.5, 0.1, 2.0, 0.2, 0.0, 1.0] + draw.normal(size=250)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).repartition(3)
    predict, noise = numpy_evidence_fit(x, y)
    found = fit_bayesian_regression(rows).predict(rows).collect()
    means, deviations = predict(np.array([r.features.toArray() for r in found]))
    assert np.allclose([r.prediction for r in found], means, atol=1e-5)
    assert np.allclose([r.stddev for r in found], deviations, atol=1e-5)
    assert found[0].noise_stddev == pytest.approx(noise, abs=1e-5)


@pytest.mark.parametrize("labels, expected", [([2.0, 2.0, 2.0], 2.0), ([5.0], 5.0)])
def test_bayesian_regression_without_noise(spark, labels, expected):
    rows = spark.createDataFrame([(Vectors.dense([i, 1.0]), y) for i, y in enumerate(labels)], ["features", "label"])
    for r in fit_bayesian_regression(rows).predict(rows).collect():
        assert (r.prediction, r.stddev, r.noise_stddev) == (expected, 0.0, 0.0)


def test_rows_are_numbered_in_order(spark):
    rows = numbered(spark.range(1000).selectExpr("(id * 7919) % 1009 AS x").repartition(6), "x").collect()
    assert [r.number for r in sorted(rows, key=lambda r: r.x)] == list(range(1000))
    assert numbered(spark.range(0), "id").count() == 0

"""Baselines, single-feature fits, scaling, correlations, PCA and splits."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinemetric.plans import numeric, simple_fits, splits
from cinemetric.plans.extraction import extracted_films
from tests.oracle import assert_matches_sql


def test_split_shares_and_holdout(spark, odd_dir):
    rows = splits.split_train_test(spark, odd_dir).collect()
    holdout_ids = {r.tconst for r in spark.read.parquet(f"{odd_dir}/holdout_titles.parquet").collect()}
    assert all((r.split == "holdout") == (r.id in holdout_ids) for r in rows)
    rest = [r for r in rows if r.split != "holdout"]
    share = sum(r.split == "train" for r in rest) / len(rest)
    assert abs(share - 0.7) <= 0.005 + 3 * math.sqrt(0.21 / len(rest))
    again = splits.split_train_test(spark, odd_dir).repartition(3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_pca_matches_numpy(spark, odd_dir):
    rows = numeric.numeric_films(extracted_films(spark, odd_dir)).select("id", *numeric.PCA_FEATURES).collect()
    x = np.array([[float(v) for v in r[1:]] for r in rows])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    axes = []
    for j in order:
        v = vecs[:, j]
        axes.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    expected = sorted((r[0], float(np.dot(x[i], axes[0])), float(np.dot(x[i], axes[1]))) for i, r in enumerate(rows))
    got = sorted(tuple(r) for r in numeric.pca_projection(spark, odd_dir).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        assert g[1] == pytest.approx(e[1], rel=1e-6, abs=1e-6) and g[2] == pytest.approx(e[2], rel=1e-6, abs=1e-6)


def test_closed_form_line_agrees_with_mllib(spark, odd_dir):
    from pyspark.ml.regression import LinearRegression
    from cinemetric.operators.features import scalar_vector
    rows = numeric.numeric_films(extracted_films(spark, odd_dir)).select(scalar_vector(["duration"], "features"), "ratings").cache()
    closed = {(r.elastic_net, r.reg): (r.slope, r.intercept) for r in simple_fits.linear_rating_by_duration(spark, odd_dir).collect()}
    for (a, lam), (slope, intercept) in closed.items():
        m = LinearRegression(featuresCol="features", labelCol="ratings", elasticNetParam=a, regParam=lam, tol=1e-12, maxIter=500).fit(rows)
        assert m.coefficients[0] == pytest.approx(slope, rel=1e-4, abs=1e-7)
        assert m.intercept == pytest.approx(intercept, rel=1e-4, abs=1e-6)
    rows.unpersist()


def test_scaling_laws(spark, odd_dir):
    rows = numeric.scale_year_duration(spark, odd_dir).collect()
    for col in ("year_scaled", "duration_scaled"):
        vals = [getattr(r, col) for r in rows]
        assert min(vals) == pytest.approx(-1.0) and max(vals) == pytest.approx(1.0)
    by_year = sorted(rows, key=lambda r: r.year)
    assert all(a.year_scaled <= b.year_scaled for a, b in zip(by_year, by_year[1:]))


def test_quarantine_summary_matches_sql(spark, odd_dir):
    from cinemetric.plans import quarantine
    assert_matches_sql(quarantine.quarantine_summary(spark, odd_dir), odd_dir, quarantine.QUARANTINE_SUMMARY_SQL)


def test_constant_variables_have_no_correlation(spark):
    rows = spark.createDataFrame([(1.0, 3.0, 5.0), (2.0, 1.0, 5.0), (4.0, 0.0, 5.0)], "a double, b double, same double")
    found = {(r.a, r.b): r.r for r in numeric.correlation_matrix(rows, ["a", "b", "same"]).collect()}
    assert all((found[a, b] != found[a, b]) == ("same" in (a, b)) for a, b in found)
    assert found["a", "a"] == 1.0 and found["a", "b"] == found["b", "a"] < 0


def test_copies_are_numbered_in_blocks(spark, monkeypatch):
    from cinemetric.plans import splits
    monkeypatch.setattr(splits, "COPY_BLOCK", 4)
    rows = spark.createDataFrame([("a", 1.0)] * 11 + [("a", 2.0)] + [("b", None)] * 4, "id string, ratings double")
    found = sorted(map(tuple, splits.numbered_copies(rows).collect()), key=str)
    assert found == sorted([("a", 1.0, i) for i in range(1, 12)] + [("a", 2.0, 1)] + [("b", None, i) for i in range(1, 5)], key=str)

"""Model comparison and clustering: properties that hold for any fitted models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinemetric.operators import regression, tuning
from cinemetric.plans import modelling


@pytest.fixture(scope="module")
def comparison(spark, small_dir):
    with modelling.film_rows(spark, small_dir) as films:
        yield modelling.compare(films)


def test_compare_models_laws(spark, small_dir, comparison):
    rows = modelling.comparison_summary(comparison).collect()
    assert [r.model for r in rows] and {r.model for r in rows} == set(modelling.MODEL_NAMES)
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    holdout_ids = {r.tconst for r in spark.read.parquet(f"{small_dir}/holdout_titles.parquet").collect()}
    split_rows = comparison.films.rows.select("id", "split").collect()
    assert all((r.split == "holdout") == (r.id in holdout_ids) for r in split_rows)
    n_rest = sum(r.split != "holdout" for r in split_rows)
    assert rows[0].train_rows + rows[0].test_rows == n_rest
    for r in rows:
        assert r.test_rmse == pytest.approx(math.sqrt(r.test_mse))


@pytest.mark.parametrize("name", ["tune_linear_regression", "tune_glm_regression", "tune_decision_tree",
                                  "tune_random_forest", "tune_isotonic_regression"])
def test_exactly_one_lowest_setting_chosen(spark, small_dir, name):
    rows = getattr(modelling, name)(spark, small_dir).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    scores = [r.mean_cv_rmse for r in rows if r.mean_cv_rmse is not None]
    assert chosen[0].mean_cv_rmse == min(scores)


def test_test_scores_match_compare(spark, small_dir, comparison):
    scores = comparison.predictions(comparison.films.test)
    test_pairs = sorted((r.id, r.ratings) for r in comparison.films.test.select("id", "ratings").collect())
    summary = {r.model: r.test_rmse for r in modelling.comparison_summary(comparison).collect()}
    for name in modelling.MODEL_NAMES:
        rows = scores.where(F.col("model") == name).collect()
        assert sorted((r.id, r.ratings) for r in rows) == test_pairs
        assert all(math.isfinite(r.prediction) for r in rows)
        rmse = math.sqrt(sum((r.ratings - r.prediction) ** 2 for r in rows) / len(rows))
        assert rmse == pytest.approx(summary[name], rel=1e-9)


def test_holdout_scores_and_baselines(spark, small_dir, comparison):
    held = comparison.predictions(comparison.films.holdout).collect()
    assert {r.model for r in held} == set(modelling.MODEL_NAMES)
    train_ids = {r.id for r in comparison.films.train.select("id").collect()}
    assert not train_ids & {r.id for r in held}
    base = {r.predictor: r for r in modelling.baseline_errors(comparison).collect()}
    ys = [r.ratings for r in comparison.films.test.select("ratings").collect()]
    mse5 = sum((y - 5) ** 2 for y in ys) / len(ys)
    assert base["constant_5"].mse == pytest.approx(mse5)
    assert base["constant_0"].mae == pytest.approx(sum(abs(y) for y in ys) / len(ys))
    assert {r for r, v in base.items() if v.kind == "model"} == set(modelling.MODEL_NAMES)


def test_validation_search_and_export(spark, small_dir, comparison, scratch):
    rows = modelling.train_validation_split_search(spark, small_dir).collect()
    assert len(rows) == 26
    for name in modelling.MODEL_NAMES:
        per = [r for r in rows if r.model == name]
        assert sum(r.chosen for r in per) == 1
    path = f"{scratch}/csv"
    out = modelling.export_best_predictions(comparison, path)
    assert out.columns == ["ratings", "prediction"]
    assert sorted(r.ratings for r in out.collect()) == sorted(r.ratings for r in comparison.films.test.collect())
    with pytest.raises(Exception):
        modelling.export_best_predictions(comparison, path)


def test_isotonic_fixture(spark):
    from pyspark.ml.regression import IsotonicRegression
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    model = IsotonicRegression(featuresCol="x", labelCol="y").fit(df)
    q = spark.createDataFrame([(v,) for v in (0.0, 1.5, 2.0, 3.0, 9.0)], "x double")
    got = [r.prediction for r in model.transform(q).orderBy("x").collect()]
    assert got == pytest.approx([1.0, 1.75, 2.5, 2.5, 4.0])


def test_boosted_trees_report_the_chosen_depth(spark, small_dir):
    rows = modelling.tune_gbt_regression(spark, small_dir).collect()
    assert sorted(r.max_depth for r in rows) == [10, 25]
    best = min(rows, key=lambda r: r.mean_cv_rmse)
    assert best.chosen and 0 < best.test_rmse < 10
    assert [r.test_rmse for r in rows if not r.chosen] == [None]


def test_lost_job_fails_the_search(spark):
    """A made-up task failure must not pass for a setting without a solution."""
    from pyspark.ml.functions import array_to_vector

    rows = spark.range(40).select(
        array_to_vector(F.array(F.col("id").cast("double"))).alias("features"),
        F.when(F.col("id") == 17, F.raise_error(F.lit("disk lost")).cast("double")).otherwise(F.col("id") + 1.0).alias("label"),
        (F.col("id") % 2).alias("fold"),
    )
    with pytest.raises(Exception, match="disk lost"):
        tuning.cross_validate(rows, [regression.generalized_linear_regression()], "fold", 2)


def test_unsolvable_setting_has_no_score(spark):
    from pyspark.ml.functions import array_to_vector

    rows = spark.range(40).select(
        array_to_vector(F.array(F.col("id").cast("double"))).alias("features"),
        (F.col("id") - 5.0).alias("label"),
        (F.col("id") % 2).alias("fold"),
    )
    result = tuning.cross_validate(rows, [regression.generalized_linear_regression()], "fold", 2)
    scores = dict(zip(map(regression.describe, result["generalized_linear_regression"].candidate.settings),
                      result["generalized_linear_regression"].scores, strict=True))
    assert scores["family=gaussian, link=identity, regParam=0.1"] is not None
    assert scores["family=gamma, link=log, regParam=0.1"] is None  # labels below zero


def test_pooled_isotonic_fit_equals_the_fit_on_all_rows(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import IsotonicRegression

    rows = spark.range(500).select(
        array_to_vector(F.array(F.lit(1.0), (F.col("id") % 7).cast("double"))).alias("features"),
        (F.col("id") * 37 % 11 + F.col("id") % 7).cast("double").alias("label"),
    )
    plain = IsotonicRegression(featureIndex=1).fit(rows).transform(rows)
    pooled = regression.isotonic_regression(1).fit(rows, "features", "label", {"isotonic": True}).transform(rows)
    want, got = ({r.features[1]: r.prediction for r in table.collect()} for table in (plain, pooled))
    assert got == pytest.approx(want)


def test_changed_tables_change_the_rows(spark, small_dir, scratch):
    for name in ("title_basics", "title_crew", "holdout_titles"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    ratings = spark.read.parquet(f"{small_dir}/title_ratings.parquet")
    counts = []
    for rows in (ratings, ratings.limit(600)):
        rows.write.mode("overwrite").parquet(f"{scratch}/title_ratings.parquet")
        with modelling.film_rows(spark, scratch) as films:
            counts.append(films.train_rows + films.test_rows)
    assert 0 < counts[1] < counts[0]

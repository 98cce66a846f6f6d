"""Grown trees: the trees that a plain learner grows, whatever the size of the groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from cinemetric.operators import regression, trees
from cinemetric.operators.tree_models import TreeModel, fit_forest, forest_errors


@pytest.fixture(scope="module")
def rows(spark):
    parts = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(size)).cast("double") for i, size in enumerate((5, 20, 30))]
    table = spark.range(900).select("id", (F.col("id") % 3).alias("fold"), F.array(*parts).alias("x"))
    label = F.round(F.col("x")[0] + F.sin(F.col("x")[1]) * F.col("x")[2] / 7, 1).alias("label")
    return table.select("id", "fold", array_to_vector("x").alias("features"), label).localCheckpoint()


def _predictions(model, rows):
    return {r.id: r.prediction for r in model.transform(rows).collect()}


def test_a_tree_equals_the_plain_learners_tree(rows, scratch):
    want = _predictions(DecisionTreeRegressor(labelCol="label", maxDepth=5).fit(rows), rows)
    model = fit_forest(rows, "features", "label", trees.Growth(depth=5))
    assert _predictions(model, rows) == pytest.approx(want, abs=1e-6)
    model.save(f"{scratch}/tree")
    assert _predictions(TreeModel.load(f"{scratch}/tree"), rows) == pytest.approx(want, abs=1e-6)


def test_a_search_grows_each_fold_once_in_groups_of_any_size(rows, monkeypatch):
    growth = trees.Growth(feature_share=0.5, bootstrap=True)
    settings = [(3, 1), (3, 2), (25, 2)]
    together = forest_errors(rows, "features", "label", "fold", 3, growth, settings)
    monkeypatch.setattr(trees, "GROUP_ROWS", 200)
    split = forest_errors(rows.repartition(5), "features", "label", "fold", 3, growth, settings)
    assert [x for s in split for x in s] == pytest.approx([x for s in together for x in s])
    # A setting's error is that of the same setting fitted alone.
    alone = fit_forest(rows.where("fold != 0"), "features", "label", trees.Growth(2, 3, 0.5, True))
    error = alone.transform(rows.where("fold = 0")).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert error == pytest.approx(together[1][0], rel=1e-6)


def test_all_forest_settings_share_one_growth(rows, monkeypatch):
    from cinemetric.operators import tree_models, tuning

    calls = []
    monkeypatch.setattr(tree_models, "grow", lambda *args: calls.append(args) or trees.grow(*args))
    tuning.cross_validate(rows, [regression.random_forest()], "fold", 3)
    assert len(calls) == 1


def test_sorted_rows_give_the_cuts_of_a_histogram():
    draw = np.random.default_rng(3)
    at = np.append(np.arange(40), draw.integers(0, 40, 60))
    code, weight = draw.integers(0, trees.BINS, 100), draw.integers(1, 4, 100).astype(float)
    total = weight * draw.integers(1, 9, 100)
    want = trees._best_cuts(trees._histogram(at, 40, code, weight, total))
    found = trees._best_cuts_of_few(at, code, weight, total)
    assert np.array_equal(found[0], want[0])
    assert np.array_equal(found[1][want[0] > 0], want[1][want[0] > 0])

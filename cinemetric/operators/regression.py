"""Rating regressors and their tuning grids.

Each candidate is an MLlib estimator, or a way to grow trees, plus a list of
settings (parameter name -> value).  The grids are the ones the film-rating comparison uses:
six elastic-net settings, twelve generalised linear models, two tree depths,
four forests, two isotonic directions and two boosted-tree depths.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    IsotonicRegression,
    LinearRegression,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.tree_models import TreeModel, boosted_errors, fit_boosted, fit_forest, forest_errors
from cinemetric.operators.trees import Growth

MODEL_SEED = 42
# A forest's trees try this share of the features at each node.
FOREST_SHARE = 1 / 3
BOOSTING_ROUNDS, BOOSTING_STEP = 20, 0.1


# Column with the number of rows behind a pooled point.
POINT_WEIGHT = "n_rows"


def pooled_points(rows: DataFrame, value: Column, features: str, label: str, weight: str | None = None) -> DataFrame:
    """One point per distinct ``value``: the value, the mean label and the total weight (the number of rows by default).

    A least-squares fit on these points equals the fit on all rows, as long as
    the model sees nothing but ``value``.
    """
    own = F.col(weight) if weight else F.lit(1.0)
    return rows.groupBy(value.alias(features)).agg(
        (F.sum(F.col(label) * own) / F.sum(own)).alias(label), F.sum(own).alias(POINT_WEIGHT)
    )


def grid(**axes) -> list[dict]:
    """The Cartesian product of parameter values, in the order the axes are given."""
    names = list(axes)
    return [dict(zip(names, values)) for values in itertools.product(*(axes[n] for n in names))]


@dataclass(frozen=True)
class Candidate:
    name: str
    make: Callable[[str, str], Estimator] | None
    settings: list[dict]
    cost: int = 1  # relative fitting cost, used to start expensive fits first
    may_fail: bool = False  # whether some settings have no solution for some data
    pool: Callable[[DataFrame, str, str, str | None], DataFrame] | None = None  # shrinks the rows without changing the fit
    grow: Callable[[DataFrame, str, str, dict, str | None], Model] | None = None  # fits one setting without an estimator
    # Every setting's error per fold, from (rows, features, label, fold column, folds, settings), in shared jobs.
    errors: Callable[[DataFrame, str, str, str, int, list[dict]], list[list[float | None]]] | None = None

    def estimator(self, features: str, label: str, setting: dict) -> Estimator:
        est = self.make(features, label)
        return est.copy({est.getParam(k): v for k, v in setting.items()})

    def fit(self, rows: DataFrame, features: str, label: str, setting: dict, weight: str | None = None) -> Model:
        """Fit one setting on ``rows``, which count by the ``weight`` column if one is named."""
        if self.grow:
            return self.grow(rows, features, label, setting, weight)
        if self.pool:
            return self.estimator(features, label, setting).fit(self.pool(rows, features, label, weight))
        return self.estimator(features, label, setting | ({"weightCol": weight} if weight else {})).fit(rows)


def describe(setting: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in setting.items())


def linear_regression() -> Candidate:
    return Candidate(
        "linear_regression",
        lambda f, y: LinearRegression(featuresCol=f, labelCol=y),
        grid(elasticNetParam=[0.0, 0.5, 1.0], regParam=[0.1, 2.0]),
    )


def generalized_linear_regression() -> Candidate:
    return Candidate(
        "generalized_linear_regression",
        lambda f, y: GeneralizedLinearRegression(featuresCol=f, labelCol=y),
        grid(family=["gaussian", "poisson", "gamma"], link=["identity", "log"], regParam=[0.1, 2.0]),
        cost=2,
        may_fail=True,
    )


def _growth(setting: dict) -> Growth:
    """How the trees of a setting grow; one with ``numTrees`` is a forest."""
    if "numTrees" not in setting:
        return Growth(depth=setting["maxDepth"], seed=MODEL_SEED)
    return Growth(setting["numTrees"], setting["maxDepth"], FOREST_SHARE, bootstrap=True, seed=MODEL_SEED)


def _grow_forest(rows: DataFrame, features: str, label: str, setting: dict, weight: str | None) -> TreeModel:
    return fit_forest(rows, features, label, _growth(setting), weight)


def _forest_errors(rows: DataFrame, features: str, label: str, fold: str, folds: int, settings: list[dict]) -> list[list[float | None]]:
    sizes = [(s["maxDepth"], s.get("numTrees", 1)) for s in settings]
    return forest_errors(rows, features, label, fold, folds, _growth(settings[0]), sizes)


def decision_tree() -> Candidate:
    return Candidate("decision_tree", None, grid(maxDepth=[10, 25]), cost=3, grow=_grow_forest, errors=_forest_errors)


def random_forest() -> Candidate:
    return Candidate("random_forest", None, grid(maxDepth=[10, 25], numTrees=[5, 10]), cost=10,
                     grow=_grow_forest, errors=_forest_errors)


def isotonic_regression(feature_index: int = 0) -> Candidate:
    return Candidate(
        "isotonic_regression",
        lambda f, y: IsotonicRegression(featuresCol=f, labelCol=y, weightCol=POINT_WEIGHT, featureIndex=feature_index),
        grid(isotonic=[True, False]),
        pool=lambda rows, f, y, w: pooled_points(rows, vector_to_array(f)[feature_index], f, y, w),
    )


def _grow_boosted(rows: DataFrame, features: str, label: str, setting: dict, weight: str | None) -> TreeModel:
    return fit_boosted(rows, features, label, _growth(setting), BOOSTING_ROUNDS, BOOSTING_STEP, weight)


def _boosted_errors(rows: DataFrame, features: str, label: str, fold: str, folds: int, settings: list[dict]) -> list[list[float | None]]:
    with ThreadPoolExecutor(len(settings)) as pool:
        return list(pool.map(lambda s: boosted_errors(
            rows, features, label, fold, folds, _growth(s), BOOSTING_ROUNDS, BOOSTING_STEP), settings))


def gbt_regression() -> Candidate:
    return Candidate("gbt_regression", None, grid(maxDepth=[10, 25]), cost=20, grow=_grow_boosted, errors=_boosted_errors)


def compared_candidates(isotonic_feature: int = 0) -> list[Candidate]:
    """The five models the comparison tunes, in report order."""
    return [
        linear_regression(),
        generalized_linear_regression(),
        decision_tree(),
        random_forest(),
        isotonic_regression(isotonic_feature),
    ]

"""Model selection: k-fold cross-validation and a single train/validation split.

Folds come from a hash of each row's key (see ``sampling``), so they do not
depend on partitioning and a rerun picks the same folds.  Tree models score all
settings and folds in shared jobs.  Every other (setting, fold) fit is an independent Spark job; a small thread pool keeps several in
flight so the cluster stays busy while the driver prepares the next one.
A generalised linear setting that has no solution for the data, or predicts
non-finite values, gets no score and is never chosen.  Any other error, a lost
job included, fails the search: a missing score would choose a worse setting.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.regression import Candidate

DEFAULT_PARALLELISM = 4
# What the solvers raise, on the driver or in a task, when data and setting don't fit together.
SOLVER_ERRORS = frozenset({
    "java.lang.ArithmeticException",
    "java.lang.AssertionError",
    "java.lang.IllegalArgumentException",
    "org.apache.spark.mllib.linalg.SingularMatrixException",
})


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """Root mean squared error, or None when any prediction is not finite."""
    err = F.col(label) - F.col(prediction)
    row = predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count_if(F.isnan(prediction) | F.col(prediction).isNull()
                   | (F.abs(F.col(prediction)) == float("inf"))).alias("bad"),
    ).first()
    if row.bad or row.rmse is None or not math.isfinite(row.rmse):
        return None
    return float(row.rmse)


def is_solver_error(error: Exception) -> bool:
    """Whether a fit failed because its setting has no solution, not because a job was lost."""
    if isinstance(error, IllegalArgumentException):
        return True
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if cause.getClass().getName() in SOLVER_ERRORS:
            return True
        cause = cause.getCause()
    return False


def _fit_and_score(candidate: Candidate, setting: dict, fit_rows: DataFrame, eval_rows: DataFrame,
                   features: str, label: str) -> float | None:
    try:
        score = rmse(candidate.fit(fit_rows, features, label, setting).transform(eval_rows), label)
    except (Py4JJavaError, PySparkException) as error:
        if candidate.may_fail and is_solver_error(error):
            return None
        raise
    if score is None and not candidate.may_fail:
        raise ValueError(f"{candidate.name} with {setting} has no rows to score or predicts non-finite values")
    return score


@dataclass(frozen=True)
class SearchResult:
    candidate: Candidate
    scores: list[float | None]

    @property
    def best_index(self) -> int:
        scored = [(s, i) for i, s in enumerate(self.scores) if s is not None]
        if not scored:
            raise RuntimeError(f"no setting of {self.candidate.name} could be fitted")
        return min(scored)[1]

    @property
    def best_setting(self) -> dict:
        return self.candidate.settings[self.best_index]


def cross_validate(rows: DataFrame, candidates: list[Candidate], fold_col: str, folds: int,
                   features: str = "features", label: str = "label",
                   parallelism: int = DEFAULT_PARALLELISM) -> dict[str, SearchResult]:
    """Mean validation RMSE of every setting of every candidate over ``folds`` folds."""
    # A task is one fit, or the whole search of a candidate that scores its settings together.
    tasks = [(c, None, None) for c in candidates if c.errors] + [
        (c, i, k) for c in candidates if not c.errors for i in range(len(c.settings)) for k in range(folds)
    ]
    # Start the costliest fits first so they do not finish alone at the end.
    tasks.sort(key=lambda t: -t[0].cost)

    def run(task):
        c, i, k = task
        if c.errors:
            return shared_errors(c, rows, fold_col, folds, features, label)
        return _fit_and_score(c, c.settings[i], rows.where(F.col(fold_col) != k),
                              rows.where(F.col(fold_col) == k), features, label)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, tasks))
    per_setting: dict[tuple[str, int], list] = {}
    for (c, i, _), score in zip(tasks, results):
        for setting, scores in enumerate(score) if c.errors else [(i, [score])]:
            per_setting.setdefault((c.name, setting), []).extend(scores)
    out = {}
    for c in candidates:
        means = []
        for i in range(len(c.settings)):
            scores = per_setting[(c.name, i)]
            means.append(None if any(s is None for s in scores) else sum(scores) / len(scores))
        out[c.name] = SearchResult(c, means)
    return out


def shared_errors(candidate: Candidate, rows: DataFrame, fold_col: str, folds: int, features: str,
                  label: str) -> list[list[float]]:
    """Each setting's error per fold, from the candidate's shared search."""
    errors = candidate.errors(rows, features, label, fold_col, folds, candidate.settings)
    if any(e is None or not math.isfinite(e) for per_fold in errors for e in per_fold):
        raise ValueError(f"{candidate.name} has a fold without rows to score or predicts non-finite values")
    return errors


def validation_split(fit_rows: DataFrame, eval_rows: DataFrame, candidates: list[Candidate],
                     features: str = "features", label: str = "label",
                     parallelism: int = DEFAULT_PARALLELISM) -> dict[str, SearchResult]:
    """Validation RMSE of every setting on one fixed fitting / validation split."""
    # Fold 0 is scored after training on the rest, here fold 1.
    both = fit_rows.select(features, label, F.lit(1).alias("part")).unionByName(eval_rows.select(features, label, F.lit(0).alias("part")))
    tasks = [(c, i) for c in candidates for i in ([None] if c.errors else range(len(c.settings)))]
    tasks.sort(key=lambda t: -t[0].cost)

    def run(task):
        c, i = task
        if c.errors:
            return [score for score, in shared_errors(c, both, "part", 1, features, label)]
        return [_fit_and_score(c, c.settings[i], fit_rows, eval_rows, features, label)]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, tasks))
    out = {}
    for c in candidates:
        out[c.name] = SearchResult(c, [s for (cc, _), scores in zip(tasks, results) if cc.name == c.name for s in scores])
    return out


def refit(result: SearchResult, rows: DataFrame, features: str = "features", label: str = "label"):
    """Fit the chosen setting on all training rows."""
    return result.candidate.fit(rows, features, label, result.best_setting)


def refit_all(results: dict[str, SearchResult], rows: DataFrame, features: str = "features",
              label: str = "label", parallelism: int = DEFAULT_PARALLELISM) -> dict:
    """Refit every candidate's chosen setting on all training rows, as concurrent jobs."""
    names = sorted(results, key=lambda n: -results[n].candidate.cost)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(lambda n: refit(results[n], rows, features, label), names))
    return dict(zip(names, models))

"""Rating models made of grown trees: single trees, forests and boosted trees, with their searches.

A search grows the trees of all folds together.  Settings that differ only in
depth or number of trees share one growth, see :mod:`cinemetric.operators.trees`.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.trees import Crown, Growth, GrownTrees, feature_codes, grow, pooled_rows, thresholds
from cinemetric.sources.files import staged


@dataclass
class TreeModel:
    """A weighted sum of trees over one vector column; works on any table with that column."""

    trees: GrownTrees
    weights: list[float]
    features: str = "features"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``.  Rows with equal feature codes are looked up once."""
        coded = rows.withColumn("__code", feature_codes(self.features, self.trees.limits))
        codes = coded.select(F.lit(0).alias("fit"), F.col("__code").alias("code"))
        weight = F.array(*map(F.lit, self.weights))[F.col("tree")]
        value = F.col("values")[0]
        # Trees without a value leave their weight to the others.
        found = self.trees.scored(codes, [self.trees.depth]).groupBy(F.col("code").alias("__code")).agg(
            (F.sum(weight * value) / F.sum(F.when(value.isNotNull(), weight)) * sum(self.weights)).alias("prediction"))
        return coded.join(found, "__code", "left").drop("__code")

    def save(self, path: str) -> None:
        """Write the subtrees and all else below ``path``; fails if something is there."""
        spark = self.trees.subtrees.sparkSession
        self.trees.subtrees.write.parquet(f"{path}/subtrees")
        crowns = [(tree, json.dumps(asdict(crown))) for (_, tree), crown in self.trees.crowns.items()]
        spark.createDataFrame(crowns, "tree int, crown string").write.parquet(f"{path}/crowns")
        rest = json.dumps({"limits": self.trees.limits, "depth": self.trees.depth, "weights": self.weights, "features": self.features})
        spark.createDataFrame([(rest,)], "model string").write.parquet(f"{path}/model")

    @classmethod
    def load(cls, path: str) -> TreeModel:
        spark = SparkSession.active()
        rest = json.loads(spark.read.parquet(f"{path}/model").first().model)
        crowns = {(0, r.tree): Crown(**json.loads(r.crown)) for r in spark.read.parquet(f"{path}/crowns").collect()}
        groups = sum(crown.feature.count(-1) for crown in crowns.values())
        trees = GrownTrees(rest["limits"], crowns, spark.read.parquet(f"{path}/subtrees"), rest["depth"], groups)
        return cls(trees, rest["weights"], rest["features"])


def fit_forest(rows: DataFrame, features: str, label: str, growth: Growth, weight: str | None = None) -> TreeModel:
    """A tree, or the mean of several, grown on ``rows``."""
    limits = thresholds(rows, features, growth.seed)
    pools = staged(pooled_rows(rows, feature_codes(features, limits), label, weight).withColumn("fit", F.lit(0)), "tree-rows")
    return TreeModel(grow(pools, limits, growth), [1 / growth.trees] * growth.trees, features)


def _folded(rows: DataFrame, limits: list[list[float]], features: str, label: str, fold: str, folds: int) -> DataFrame:
    """Pooled rows of every fold's fit, with ``train`` false for those that it is scored on."""
    pools = pooled_rows(rows.withColumn("__fold", F.col(fold)), feature_codes(features, limits), label, None, "__fold")
    fits = F.explode(F.array(*[F.lit(k) for k in range(folds)])).alias("fit")
    dealt = staged(pools, "tree-rows").select("*", fits).withColumn("train", F.col("__fold") != F.col("fit"))
    # Equal rows of several training folds are one pool, as in a fit on these folds alone.
    return staged(dealt.groupBy("fit", "train", "code", "label", "weight").agg(F.sum("n").alias("n")), "fold-rows")


def _fold_errors(scored: DataFrame, guesses: list[str], folds: int) -> list[list[float | None]]:
    """Per guess column, the root mean squared error of each fold."""
    found = scored.groupBy("fit").agg(*[
        F.sqrt(F.sum(F.col("n") * (F.col("label") - F.col(g)) ** 2) / F.sum("n")).alias(g) for g in guesses]).collect()
    by_fit = {r.fit: r for r in found}
    return [[by_fit[k][g] if k in by_fit else None for k in range(folds)] for g in guesses]


def forest_errors(rows: DataFrame, features: str, label: str, fold: str, folds: int, growth: Growth,
                  settings: list[tuple[int, int]]) -> list[list[float | None]]:
    """Per (depth, trees) setting, each fold's error after training on the other folds; all settings share one growth."""
    growth = replace(growth, depth=max(d for d, _ in settings), trees=max(t for _, t in settings))
    limits = thresholds(rows, features, growth.seed)
    pools = _folded(rows, limits, features, label, fold, folds)
    grown = grow(pools.where("train"), limits, growth)
    depths = sorted({d for d, _ in settings})
    names = [f"guess{i}" for i in range(len(settings))]
    tested = pools.where("not train")
    guesses = grown.scored(tested, depths).groupBy("fit", "code").agg(*[
        F.avg(F.when(F.col("tree") < trees, F.col("values")[depths.index(depth)])).alias(name)
        for name, (depth, trees) in zip(names, settings)])
    return _fold_errors(tested.join(guesses, ["fit", "code"]), names, folds)


def _boosted(pools: DataFrame, limits: list[list[float]], growth: Growth, rounds: int, step: float) -> tuple[DataFrame, list[GrownTrees]]:
    """Boost trees under squared loss; returns the rows with their ``guess``, and the trees of each round.

    The first tree fits the labels. Each later one fits the loss's slope, twice
    what is missing, and adds ``step`` of its value.
    """
    state, grown = pools.withColumn("guess", F.lit(0.0)), []
    for i in range(rounds):
        missing = F.col("label") if i == 0 else 2 * (F.col("label") - F.col("guess"))
        trees = grow(state.where("train").withColumn("label", missing), limits, growth)
        added = trees.scored(state, [growth.depth]).select("fit", "code", F.col("values")[0].alias("added"))
        moved = F.col("guess") + (1.0 if i == 0 else step) * F.col("added")
        state = staged(state.join(added, ["fit", "code"]).withColumn("guess", moved).drop("added"), "boosted-rows")
        grown.append(trees)
    return state, grown


def boosted_errors(rows: DataFrame, features: str, label: str, fold: str, folds: int, growth: Growth,
                   rounds: int, step: float) -> list[float | None]:
    """Each fold's error of boosted trees trained on the other folds."""
    limits = thresholds(rows, features, growth.seed)
    state, _ = _boosted(_folded(rows, limits, features, label, fold, folds), limits, growth, rounds, step)
    return _fold_errors(state.where("not train"), ["guess"], folds)[0]


def fit_boosted(rows: DataFrame, features: str, label: str, growth: Growth, rounds: int, step: float,
                weight: str | None = None) -> TreeModel:
    """Boosted trees grown on ``rows``; the rounds become the trees of one model."""
    limits = thresholds(rows, features, growth.seed)
    pools = pooled_rows(rows, feature_codes(features, limits), label, weight)
    pools = staged(pools.withColumns({"fit": F.lit(0), "train": F.lit(True)}), "tree-rows")
    _, grown = _boosted(pools, limits, growth, rounds, step)
    subtrees, crowns = None, {}
    for i, trees in enumerate(grown):
        crowns[0, i] = trees.crowns[0, 0]
        own = trees.subtrees.withColumn("tree", F.lit(i))
        subtrees = own if subtrees is None else subtrees.unionByName(own)
    merged = GrownTrees(limits, crowns, staged(subtrees, "subtrees"), growth.depth, sum(t.groups for t in grown))
    return TreeModel(merged, [1.0] + [step] * (rounds - 1), features)

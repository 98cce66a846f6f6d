"""Regression trees and forests that grow, and are kept, as distributed tables.

A row's features are first coded as one byte each, the number of thresholds that
they exceed.  Rows with equal codes, labels and weights are pooled with their
number.  Nodes with many rows are split from histograms that all tasks add up.
As soon as a node's rows fit a small group, they are shuffled together and the
whole subtree below it grows in one go, so deep trees cost a few jobs instead
of one or more for every level.  Subtrees stay in a table: neither the driver
nor a task holds a whole deep tree.

Every node keeps its mean label and draws its features from its own path.  A
tree cut at some depth is thus the tree that would have grown with that limit,
and the first trees of a forest are the forest of that size: one growth scores
every depth and number of trees of a search.  Sums are taken over whole
numbers, bootstrap counts come from a hash of the row, so that a fit doesn't
depend on the partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.sources.files import staged

BINS = 32
# Thresholds are quantiles of about this many rows.
THRESHOLD_ROWS = 20_000
# A node with at most this many rows grows the tree below it within one group.
GROUP_ROWS = 1 << 18
# From so many histogram bins per row, the rows are sorted instead.
FEW_ROWS = 4
# Labels are rounded to this share of the largest one, which keeps their sums exact.
LABEL_STEP = 2.0**-28
# The functions below travel with each job, so workers don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_SUBTREE = "fit int, tree int, node int, feature binary, cut binary, left binary, value binary"
_KEYS = ("fit", "tree", "node")


@dataclass(frozen=True)
class Growth:
    """How trees grow: number, depth, share of the features tried at a node, and whether rows are drawn anew per tree."""

    trees: int = 1
    depth: int = 25
    feature_share: float = 1.0
    bootstrap: bool = False
    seed: int = 42


@dataclass
class Crown:
    """The first nodes of one tree, down to those whose subtrees grow in groups; node 0 is the root."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    depth: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [0])
    path: list[int] = field(default_factory=lambda: [1])

    def split(self, node: int, feature: int, cut: int, value: float) -> tuple[int, int]:
        """Split a node in two and return its children."""
        first = len(self.feature)
        self.feature[node], self.cut[node], self.left[node], self.value[node] = feature, cut, first, value
        paths = _child_paths(np.array([self.path[node]], np.uint64))
        for path in paths:
            for column, x in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.value, 0.0),
                              (self.depth, self.depth[node] + 1), (self.parent, node), (self.path, int(path))):
                column.append(x)
        return first, first + 1

    def route(self, codes: np.ndarray) -> np.ndarray:
        """The last node of the crown that each row reaches."""
        return _walk(codes, np.array(self.feature), np.array(self.cut), np.array(self.left), max(self.depth))

    def above(self, node: int, depth: int) -> float:
        """The value of a node's ancestor at ``depth``."""
        while self.depth[node] > depth:
            node = self.parent[node]
        return self.value[node]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one for each given number."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _child_paths(paths: np.ndarray) -> np.ndarray:
    """The path numbers of both children of every node, side by side."""
    return np.stack([_mixed(paths * np.uint64(2)), _mixed(paths * np.uint64(2) + np.uint64(1))], 1).ravel()


def _walk(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, steps: int) -> np.ndarray:
    at = np.zeros(len(codes), np.int64)
    rows = np.arange(len(codes))
    for _ in range(steps):
        rows = rows[feature[at[rows]] >= 0]
        if not len(rows):
            break
        node = at[rows]
        at[rows] = left[node] + (codes[rows, feature[node]] > cut[node])
    return at


def bootstrap_counts(hashes: np.ndarray, n: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each pool of ``n`` equal rows is drawn for a tree: Poisson numbers fixed by hash, tree and seed."""
    draws = _mixed(hashes ^ _mixed(np.array([tree * 1_000_003 + seed], np.uint64)))
    u = (draws >> np.uint64(11)) * 2.0**-53
    few = n <= 500
    mean = np.where(few, n, 0.0)
    term = np.exp(-mean)
    below, count = term.copy(), np.zeros(len(n))
    open_rows = np.flatnonzero(few & (u > below))
    k = 0
    while len(open_rows) and k < 1000:
        k += 1
        term[open_rows] *= mean[open_rows] / k
        below[open_rows] += term[open_rows]
        count[open_rows] = k
        open_rows = open_rows[u[open_rows] > below[open_rows]]
    # Large numbers follow a normal distribution closely.
    angle = (_mixed(draws) >> np.uint64(11)) * 2.0**-53 * 2 * math.pi
    normal = np.sqrt(-2 * np.log(np.maximum(u, 1e-300))) * np.cos(angle)
    return np.where(few, count, np.maximum(0.0, np.rint(n + np.sqrt(n) * normal)))


def _tried_features(paths: np.ndarray, width: int, share: float, seed: int) -> np.ndarray:
    """The features tried at each node, one row per node."""
    tried = max(1, math.ceil(width * share))
    if tried == width:
        return np.broadcast_to(np.arange(width), (len(paths), width))
    order = _mixed(paths[:, None] + _mixed(np.arange(width, dtype=np.uint64) + np.uint64(seed))[None, :])
    return np.sort(np.argpartition(order, tried - 1, axis=1)[:, :tried], axis=1)


def _histogram(at: np.ndarray, nodes: int, code: np.ndarray, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Weights and label sums per node and code of one feature."""
    key = at * BINS + code
    return np.stack([np.bincount(key, x, nodes * BINS).reshape(nodes, BINS) for x in (weight, total)])


def _gain(weight: np.ndarray, total: np.ndarray, all_weight: np.ndarray, all_total: np.ndarray) -> np.ndarray:
    """How much it lowers the squared error to cut off rows with these weights and label sums; 0 if it doesn't."""
    right = all_weight - weight
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = all_total**2 / all_weight
        gain = total**2 / weight + (all_total - total) ** 2 / right - whole
    return np.where((weight > 0) & (right > 1e-9 * all_weight) & (gain > 1e-12 * whole), gain, 0.0)


def _best_cuts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, how much the best cut of a feature lowers the squared error, and that cut."""
    weight, total = np.cumsum(histogram, axis=2)
    gain = _gain(weight, total, weight[:, -1:], total[:, -1:])
    cut = gain.argmax(1)
    return gain[np.arange(len(cut)), cut], cut


def _best_cuts_of_few(at: np.ndarray, code: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_best_cuts`, for nodes with so few rows that most of a histogram would be empty; each node has rows."""
    # Keys are sorted with their places, which is much faster than an argsort.
    ranked = np.sort((at * BINS + code) << 32 | np.arange(len(at)))
    key, order = ranked >> 32, ranked & 0xFFFFFFFF
    weight, total = np.cumsum(weight[order]), np.cumsum(total[order])
    ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
    node, code, weight, total = key[ends] // BINS, key[ends] % BINS, weight[ends], total[ends]
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    last = np.append(first[1:], len(node)) - 1
    # Sums run through all nodes: what came before a node is taken off again.
    weight, total = (x - np.append(0.0, x[last[:-1]])[node] for x in (weight, total))
    gain = _gain(weight, total, weight[last][node], total[last][node])
    best = np.maximum.reduceat(gain, first)
    return best, np.minimum.reduceat(np.where(gain == best[node], code, BINS), first)


def grow_subtree(codes: np.ndarray, weight: np.ndarray, total: np.ndarray, path: int, levels: int,
                 growth: Growth) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature, cut, first child and mean label of every node below and including one node, level by level.

    Leaves have feature -1; a node's second child follows its first.
    """
    features, cuts, lefts, values = [], [], [], []
    at = np.zeros(len(codes), np.int64)
    paths, done = np.array([path], np.uint64), 0
    for level in range(levels + 1):
        n = len(paths)
        values.append(np.bincount(at, total, n) / np.bincount(at, weight, n))
        feature, cut = np.full(n, -1, np.int8), np.zeros(n, np.uint8)
        if level < levels:
            # Nodes whose rows have one label stay leaves; only the others look for a cut.
            label, one = total / weight, np.zeros(n)
            one[at] = label
            open_nodes = np.flatnonzero(np.bincount(at, label != one[at], n))
            place = np.full(n, -1)
            place[open_nodes] = np.arange(len(open_nodes))
            rows = np.flatnonzero(place[at] >= 0)
            own, own_weight, own_total = place[at[rows]], weight[rows], total[rows]
            tried = _tried_features(paths[open_nodes], codes.shape[1], growth.feature_share, growth.seed)
            gain = np.zeros(len(open_nodes))
            for j in range(tried.shape[1] if len(rows) else 0):
                code = codes[rows, tried[own, j]]
                if len(gain) * BINS > FEW_ROWS * len(rows):
                    found, where = _best_cuts_of_few(own, code, own_weight, own_total)
                else:
                    found, where = _best_cuts(_histogram(own, len(gain), code, own_weight, own_total))
                better = np.flatnonzero(found > gain)
                gain[better], feature[open_nodes[better]], cut[open_nodes[better]] = found[better], tried[better, j], where[better]
        split = feature >= 0
        rank = np.cumsum(split) - 1
        done += n
        features.append(feature)
        cuts.append(cut)
        lefts.append(np.where(split, done + 2 * rank, 0).astype(np.int32))
        if not split.any():
            break
        stay = split[at]
        codes, weight, total, at = codes[stay], weight[stay], total[stay], at[stay]
        at = 2 * rank[at] + (codes[np.arange(len(codes)), feature[at]] > cut[at])
        paths = _child_paths(paths[split])
    return np.concatenate(features), np.concatenate(cuts), np.concatenate(lefts), np.concatenate(values)


def _codes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def thresholds(rows: DataFrame, features: str, seed: int) -> list[list[float]]:
    """Per feature, the rising values that separate its codes: all values but the largest, or quantiles if there are many."""
    n = rows.count()
    drawn = rows if n <= THRESHOLD_ROWS else rows.sample(THRESHOLD_ROWS / n, seed)
    values = np.array([r[0] for r in drawn.select(vector_to_array(features)).collect()], float)
    out = []
    for column in values.T:
        distinct = np.unique(column)
        if len(distinct) > BINS:
            distinct = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:], method="lower"))
        out.append([float(x) for x in distinct[:-1]])
    return out


def feature_codes(features: str, limits: list[list[float]]) -> Column:
    """One byte per feature of a vector column: how many of the feature's thresholds it exceeds."""

    @F.pandas_udf("binary")
    def coded(arrays: pd.Series) -> pd.Series:
        values = np.stack(arrays.to_numpy()) if len(arrays) else np.zeros((0, len(limits)))
        codes = np.stack([np.searchsorted(limit, values[:, i], "left") for i, limit in enumerate(limits)], 1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in codes], dtype=object)

    return coded(vector_to_array(features))


def _parts(spark: SparkSession, groups: int) -> int:
    return max(2 * spark.sparkContext.defaultParallelism, min(groups, 2000))


@dataclass
class GrownTrees:
    """Grown trees of one or more fits: a crown per tree and a table with the subtrees below them."""

    limits: list[list[float]]
    crowns: dict[tuple[int, int], Crown]
    subtrees: DataFrame
    depth: int
    groups: int

    def scored(self, codes: DataFrame, depths: Sequence[int]) -> DataFrame:
        """(fit, code, tree, values) for rows (fit, code): each tree's value at every one of the given depth limits."""
        crowns, width, deepest = self.crowns, len(self.limits), self.depth

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fits = batch.column("fit").to_numpy()
                for (fit, tree), crown in crowns.items():
                    own = batch.column("code").filter(pa.array(fits == fit))
                    if len(own):
                        node = crown.route(_codes(own, width)).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(own), x, np.int32)) for x in (fit, tree)] + [pa.array(node), own], [*_KEYS, "code"])

        def valued(key: tuple, rows: pa.Table, subtree: pa.Table) -> pa.Table:
            fit, tree, node = (k.as_py() for k in key)
            # A tree that drew none of a few rows has no subtree and no value.
            values = np.full((rows.num_rows, len(depths)), np.nan)
            if rows.num_rows and subtree.num_rows:
                crown = crowns[fit, tree]
                part = subtree.to_pylist()[0]
                feature, cut, left, value = (np.frombuffer(part[c], t) for c, t in
                                             (("feature", np.int8), ("cut", np.uint8), ("left", np.int32), ("value", np.float64)))
                codes = _codes(rows.column("code"), width)
                for i, depth in enumerate(depths):
                    levels = min(depth, deepest) - crown.depth[node]
                    values[:, i] = value[_walk(codes, feature, cut, left, levels)] if levels >= 0 else crown.above(node, depth)
            return pa.table({"fit": pa.array(np.full(len(values), fit, np.int32)), "tree": pa.array(np.full(len(values), tree, np.int32)),
                             "code": rows.column("code"), "values": pa.array([[None if math.isnan(x) else x for x in row] for row in values.tolist()], pa.list_(pa.float64()))})

        n = _parts(codes.sparkSession, self.groups)
        sent = codes.select(F.col("fit").cast("int"), "code").distinct().mapInArrow(routed, "fit int, tree int, node int, code binary")
        return sent.repartition(n, *_KEYS).groupBy(*_KEYS).cogroup(self.subtrees.repartition(n, *_KEYS).groupBy(*_KEYS)).applyInArrow(
            valued, "fit int, tree int, code binary, values array<double>")


def pooled_rows(rows: DataFrame, code: Column, label: str, weight: str | None = None, *also: str) -> DataFrame:
    """Rows with equal codes, labels and weights as one, with their number ``n``; ``also`` names columns to keep apart."""
    own = F.col(weight).cast("double") if weight else F.lit(1.0)
    keys = rows.select(*also, code.alias("code"), F.col(label).cast("double").alias("label"), own.alias("weight"))
    return keys.groupBy(*also, "code", "label", "weight").agg(F.count(F.lit(1)).cast("double").alias("n"))


def grow(pools: DataFrame, limits: list[list[float]], growth: Growth) -> GrownTrees:
    """Grow the trees of every fit in ``pools``, rows (fit, code, label, weight, n), all in the same jobs."""
    spark, width = pools.sparkSession, len(limits)
    sizes = pools.groupBy("fit").agg(F.sum("n").alias("n"), F.max(F.abs("label")).alias("largest")).collect()
    if not sizes:
        raise ValueError("no rows to grow a tree on")
    step = 2.0 ** math.ceil(math.log2(max([1e-300, *(r.largest for r in sizes)]))) * LABEL_STEP
    crowns = {(r.fit, tree): Crown(path=[int(_mixed(np.array([tree], np.uint64))[0])]) for r in sizes for tree in range(growth.trees)}
    large = {(r.fit, tree, 0) for r in sizes for tree in range(growth.trees) if r.n > GROUP_ROWS}
    hashed = pools.withColumn("hash", F.xxhash64("code", "label", "weight"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(fit, tree, node per row, codes, weights, label sums) of every batch and tree."""
        for batch in batches:
            fits, codes = batch.column("fit").to_numpy(), _codes(batch.column("code"), width)
            label, weight, n = (batch.column(c).to_numpy() for c in ("label", "weight", "n"))
            label, hashes = np.rint(label / step), batch.column("hash").to_numpy().astype(np.uint64)
            for (fit, tree), crown in crowns.items():
                own = np.flatnonzero(fits == fit)
                drawn = bootstrap_counts(hashes[own], n[own], tree, growth.seed) if growth.bootstrap else n[own]
                own, drawn = own[drawn > 0], drawn[drawn > 0] * weight[own[drawn > 0]]
                if len(own):
                    yield fit, tree, crown.route(codes[own]), codes[own], drawn, drawn * label[own]

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for fit, tree, at, codes, weight, total in placed(batches):
            for node in np.unique(at):
                if (fit, tree, int(node)) in large:
                    own = at == node
                    tried = _tried_features(np.array([crowns[fit, tree].path[node]], np.uint64), width, growth.feature_share, growth.seed)[0]
                    zeros = np.zeros(int(own.sum()), np.int64)
                    found = np.stack([_histogram(zeros, 1, codes[own, f], weight[own], total[own]) for f in tried])
                    key = (fit, tree, int(node))
                    sums[key] = sums[key] + found if key in sums else found
        if sums:
            keys = [pa.array(np.array(k, np.int32)) for k in zip(*sums)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array([x.tobytes() for x in sums.values()], pa.binary())], [*_KEYS, "sums"])

    def best_split(key: tuple, parts: pa.Table) -> pa.Table:
        fit, tree, node = (k.as_py() for k in key)
        tried = _tried_features(np.array([crowns[fit, tree].path[node]], np.uint64), width, growth.feature_share, growth.seed)[0]
        sums = np.sum([np.frombuffer(x, float) for x in parts.column("sums").to_pylist()], axis=0).reshape(len(tried), 2, 1, BINS)
        gains, cuts = zip(*(_best_cuts(s) for s in sums))
        best = int(np.argmax([g[0] for g in gains]))
        cut, (weight, total) = int(cuts[best][0]), sums[best][:, 0]
        return pa.table({"fit": pa.array([fit], pa.int32()), "tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         "feature": pa.array([int(tried[best]) if gains[best][0] > 0 else -1], pa.int32()), "cut": pa.array([cut], pa.int32()),
                         "value": [float(total.sum() / weight.sum() * step)],
                         "left": [float(weight[:cut + 1].sum())], "right": [float(weight[cut + 1:].sum())]})

    while large:
        found = hashed.mapInArrow(histograms, "fit int, tree int, node int, sums binary").groupBy(*_KEYS).applyInArrow(
            best_split, "fit int, tree int, node int, feature int, cut int, value double, left double, right double").collect()
        large = set()
        for r in sorted(found, key=lambda r: (r.fit, r.tree, r.node)):
            crown = crowns[r.fit, r.tree]
            if r.feature >= 0:
                children = crown.split(r.node, r.feature, r.cut, r.value)
                if crown.depth[children[0]] < growth.depth:
                    large |= {(r.fit, r.tree, child) for child, n in zip(children, (r.left, r.right)) if n > GROUP_ROWS}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, tree, at, codes, weight, total in placed(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), x, np.int32)) for x in (fit, tree)]
                + [pa.array(at.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(weight), pa.array(total)],
                [*_KEYS, "code", "weight", "total"])

    def subtree(key: tuple, rows: pa.Table) -> pa.Table:
        fit, tree, node = (k.as_py() for k in key)
        crown = crowns[fit, tree]
        feature, cut, left, value = grow_subtree(
            _codes(rows.column("code"), width), rows.column("weight").to_numpy(), rows.column("total").to_numpy(),
            crown.path[node], growth.depth - crown.depth[node], growth)
        return pa.table({**{k: pa.array([v], pa.int32()) for k, v in zip(_KEYS, (fit, tree, node))},
                         **{k: pa.array([v.tobytes()], pa.binary()) for k, v in
                            (("feature", feature), ("cut", cut), ("left", left), ("value", value * step))}})

    groups = sum(crown.feature.count(-1) for crown in crowns.values())
    rows = hashed.mapInArrow(dealt, "fit int, tree int, node int, code binary, weight double, total double")
    grown = rows.repartition(_parts(spark, groups), *_KEYS).groupBy(*_KEYS).applyInArrow(subtree, _SUBTREE)
    return GrownTrees(limits, crowns, staged(grown, "subtrees"), growth.depth, groups)

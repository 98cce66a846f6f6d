"""Skip-gram token embeddings for list columns, fitted with joins and grouped sums.

A token's vector is trained to predict the tokens that stand near it in the
same list.  The fit never walks through the lists: it counts each pair of near
tokens once and keeps the counts as a table.  Tokens are dealt to groups, and the
pairs between two groups form a block that stays in its place.  Every training
round sends a token's vectors once to each block that has pairs with it, instead of
once per pair, and adds up how its neighbours pull at it.  The noise of negative
sampling is not sampled either, its expected push follows from the mean and the
second moments of all vectors.  Pairs, vocabulary and vectors stay distributed
tables, so neither the driver nor any task holds them whole, and the pairs of a
very frequent token are spread over many blocks.

Sums are taken over fixed-point integers and vectors are kept as multiples of
2**-30.  Additions are thus exact in any order: a fit gives the same vectors on
any partitioning, and lists with the same tokens get the same mean.

A row's vector is the mean of its tokens' vectors; an unknown token adds
nothing but still counts in the divisor, and an empty list gives zeros.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.sources.files import staged

EMBEDDING_SEED = 42
# Tokens up to this many places apart are neighbours; nearer ones count more.
WINDOW = 5
ROUNDS = 5
# Length of a training step, in mean gradients per occurrence of the token.
RATE = 2.0
# A block has about this many pairs at most.
BLOCK_PAIRS = 1 << 19
# Tokens are dealt to a power of two of groups, up to this one: a token's ``near`` has one bit for each.
MOST_GROUPS = 64
# No vector component leaves this range, which keeps rare tokens' steps and all exact sums bounded.
LARGEST = 4.0
_VECTOR_STEP = float(1 << 30)
_SUM_STEP = float(1 << 50)


@dataclass(frozen=True)
class TokenVectors:
    """The fitted vocabulary of one list column: a table (token, vector array<double>)."""

    table: DataFrame
    size: int

    def save(self, path: str) -> None:
        """Write the table to ``path``; fails if something is there."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, path: str, size: int) -> TokenVectors:
        return cls(SparkSession.active().read.parquet(path), size)


def near_pairs(lists: DataFrame, window: int = WINDOW) -> DataFrame:
    """(list, token, neighbour, weight) counted over rows (list, tokens), in both directions.

    Tokens next to each other weigh ``window``, those ``window`` places apart 1.
    """
    pairs = F.expr(f"""
        flatten(transform(sequence(1, least({int(window)}, size(tokens) - 1)), gap ->
            transform(sequence(0, size(tokens) - gap - 1), i -> struct(
                least(tokens[i], tokens[i + gap]) AS token, greatest(tokens[i], tokens[i + gap]) AS neighbour,
                {int(window)} + 1 - gap AS weight))))
    """)
    found = lists.where(F.size("tokens") > 1).select("list", F.explode(pairs).alias("pair")).select("list", "pair.*")
    counted = found.groupBy("list", "token", "neighbour").agg(F.sum("weight").alias("weight"))
    # Pairs are counted in one direction and turned around afterwards; a token next to itself counts both ways.
    both = F.expr("""
        if(token = neighbour, array(struct(token, neighbour, 2 * weight AS weight)),
           array(struct(token, neighbour, weight), struct(neighbour AS token, token AS neighbour, weight)))
    """)
    return counted.select("list", F.explode(both).alias("pair")).select("list", "pair.*")


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its rows; the shares in it add up to 1 at most.

    ``rint`` works on the double itself, ``round`` would make a decimal of every value.
    """
    return F.sum(F.rint(value * _SUM_STEP).cast("long")) / _SUM_STEP


def _start(lists: DataFrame, pairs: DataFrame, sizes: Mapping[str, int], seed: int) -> DataFrame:
    """Every token with its share of the list's tokens, its total pair weight, its neighbours' groups and its start vectors.

    Vectors start as small pseudo-random numbers, fixed by token and seed, and
    context vectors as zeros; components beyond the list's size stay zero.
    """
    counts = lists.select("list", F.explode("tokens").alias("token")).groupBy("list", "token").agg(F.count(F.lit(1)).alias("n"))
    near = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(neighbour), {MOST_GROUPS}) AS int))")
    weights = pairs.groupBy("list", "token").agg(F.sum("weight").alias("total"), F.bit_or(near).alias("near"))
    all_tokens = counts.groupBy("list").agg(F.sum("n").alias("all"))
    size = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])[F.col("list")]
    steps = 1 << 20
    components = {
        f"v{i}": F.when(F.lit(i) < size, F.rint(
            (F.pmod(F.xxhash64("token", F.lit(i), F.lit(seed)), F.lit(steps)) / steps - 0.5) / size * _VECTOR_STEP) / _VECTOR_STEP
        ).otherwise(0.0)
        for i in range(max(sizes.values()))
    }
    zeros = {f"c{i}": F.lit(0.0) for i in range(max(sizes.values()))}
    joined = counts.join(weights, ["list", "token"], "left").join(all_tokens, "list")
    return joined.select("list", "token", (F.col("n") / F.col("all")).alias("share"), "total", "near").withColumns(components | zeros)


def _block(one: Column, other: Column) -> Column:
    """The number of the block with the pairs between two groups."""
    return (F.least(one, other) * MOST_GROUPS + F.greatest(one, other)).cast("int").alias("block")


def _placed(rows: DataFrame, groups: int) -> DataFrame:
    """Rows dealt to partitions by list and block, always to the same ones for a number of groups."""
    parts = max(2 * rows.sparkSession.sparkContext.defaultParallelism, 2 * groups * (groups + 1))
    return rows.repartition(parts, "list", "block")


def in_blocks(pairs: DataFrame, groups: int) -> DataFrame:
    """Each pair once, whichever way round, placed by the block that its tokens' groups give."""
    one, other = (F.pmod(F.xxhash64(c), F.lit(groups)) for c in ("token", "neighbour"))
    # Renamed columns tell the two sides apart where the vectors come from the same pairs.
    found = pairs.where("token <= neighbour").select(
        *[F.col(c).alias(c) for c in ("list", "token", "neighbour", "weight")], _block(one, other))
    return _placed(found, groups).sortWithinPartitions("list", "block")


def _pulls(state: DataFrame, blocks: DataFrame, size: int, groups: int) -> DataFrame:
    """(list, token, pull_v0, ..., pull_c0, ...): how the neighbours within each block pull at a token's vectors."""
    kinds = {"v": "c", "c": "v"}  # vectors are pulled by contexts and contexts by vectors
    names = [f"{kind}{i}" for kind in kinds for i in range(size)]
    # The bits of ``near`` that belong to the first group, as a signed number.
    bits = sum(1 << i for i in range(0, MOST_GROUPS, groups))
    bits -= (bits >> 63) << 64
    others = F.explode(F.expr(f"filter(sequence(0, {groups - 1}), g -> (near & shiftleft({bits}L, g)) != 0)")).alias("other")
    sent = state.select("*", others).select(
        "list", _block(F.pmod(F.xxhash64("token"), F.lit(groups)), F.col("other")), "token", "total", *names)

    def pulled(key: tuple, pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        tokens, n = vectors.column("token").combine_chunks(), vectors.num_rows
        one, other = (pc.index_in(pairs.column(c), value_set=tokens).to_numpy() for c in ("token", "neighbour"))
        weight, total = pairs.column("weight").to_numpy(), vectors.column("total").to_numpy()
        values = {name: vectors.column(name).to_numpy() for name in names}
        sums = {name: np.zeros(n) for name in names}
        # A token next to itself is one pair, every other pair pulls at both of its ends.
        for own, by, share in ((one, other, weight / total[one]), (other, one, np.where(one == other, 0, weight) / total[other])):
            for kind, from_kind in kinds.items():
                angle = sum(values[f"{kind}{i}"][own] * values[f"{from_kind}{i}"][by] for i in range(size))
                missing = share / (1 + np.exp(angle))
                for i in range(size):
                    # Whole numbers below 2**53 add up exactly in any order.
                    sums[f"{kind}{i}"] += np.bincount(own, np.rint(missing * values[f"{from_kind}{i}"][by] * _SUM_STEP), n)
        return pa.table({"list": pa.array([key[0].as_py()] * n, pa.string()), "token": tokens,
                         **{f"pull_{name}": x / _SUM_STEP for name, x in sums.items()}})

    return blocks.groupBy("list", "block").cogroup(_placed(sent, groups).groupBy("list", "block")).applyInArrow(
        pulled, "list string, token string, " + ", ".join(f"pull_{name} double" for name in names))


def _moments(state: DataFrame, names: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per list, the means of all vector components over its tokens, and of the products of any two.

    Each task adds up its own tokens; only these few sums pass through the driver.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lists, share = batch.column("list"), batch.column("share").to_numpy()
            values = np.array([batch.column(name).to_numpy() for name in names])
            for name in pc.unique(lists).to_pylist():
                own = pc.equal(lists, name).to_numpy(zero_copy_only=False)
                means = share[own] * values[:, own]
                # Whole numbers add up exactly in any order.
                both = [np.rint(x * _SUM_STEP).astype(np.int64).sum(axis=1) for x in (means, *(m * values[:, own] for m in means))]
                sums[name] = sums.get(name, 0) + np.array(both)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([x.ravel().tolist() for x in sums.values()])], ["list", "sums"])

    totals: dict[str, np.ndarray] = {}
    for r in state.select("list", "share", *names).mapInArrow(summed, "list string, sums array<long>").collect():
        totals[r.list] = totals.get(r.list, 0) + np.array(r.sums, np.int64).reshape(len(names) + 1, len(names))
    return {name: (x[0] / _SUM_STEP, x[1:] / _SUM_STEP) for name, x in totals.items()}


def _round(state: DataFrame, pairs: DataFrame, size: int, groups: int = 1) -> DataFrame:
    """One training round: all vectors move by the pull of their neighbours less the expected push of noise.

    ``pairs`` come as counted, or from :func:`in_blocks` with the same number of groups.
    """
    kinds = {"v": "c", "c": "v"}
    names = [f"{kind}{i}" for kind in kinds for i in range(size)]
    blocks = pairs if "block" in pairs.columns else in_blocks(pairs, groups)
    pulled = _pulls(state, blocks, size, groups).groupBy("list", "token").agg(
        *[_exact_sum(F.col(f"pull_{name}")).alias(f"pull_{name}") for name in names])
    moments = _moments(state, names)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("list")
            old = np.array([batch.column(name).to_numpy() for name in names])
            pull = np.array([batch.column(f"pull_{name}").to_numpy(zero_copy_only=False) for name in names], float)
            new = old.copy()
            for name in pc.unique(lists).to_pylist():
                means, squares = moments[name]
                # A token without neighbours isn't trained: it keeps its start vectors.
                own = np.flatnonzero(pc.and_(pc.equal(lists, name), pc.is_valid(batch.column("total"))).to_numpy(zero_copy_only=False))
                for i in range(2 * size):
                    kind, by = (0, size) if i < size else (size, 0)
                    place = by + i - kind
                    push = means[place] / 2 + sum(old[kind + j, own] * squares[place, by + j] for j in range(size)) / 4
                    value = old[i, own] + RATE * (pull[i, own] - push)
                    new[i, own] = np.rint(np.clip(value, -LARGEST, LARGEST) * _VECTOR_STEP) / _VECTOR_STEP
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(x) for x in new], [*kept, *names])

    kept = ["list", "token", "share", "total", "near"]
    return state.join(pulled, ["list", "token"], "left").mapInArrow(moved, state.select(*kept, *names).schema)


def fit_embeddings(df: DataFrame, sizes: Mapping[str, int], seed: int = EMBEDDING_SEED, rounds: int = ROUNDS,
                   window: int = WINDOW) -> dict[str, TokenVectors]:
    """Fit one vocabulary of vectors per token-list column; ``sizes`` maps columns to vector lengths.

    Every token is kept, however rare; case counts, and the empty string is a
    token.  Null lists and null tokens are passed over.  All columns train in the
    same jobs.  Pairs and each round's vectors are written to the shared folder,
    so a lost executor repeats one round at most.
    """
    named = F.array(*[F.struct(F.lit(c).alias("list"), F.filter(c, lambda token: token.isNotNull()).alias("tokens")) for c in sizes])
    lists = df.select(F.explode(named).alias("named")).select("named.*")
    pairs = staged(near_pairs(lists, window), "token-pairs")
    size = max(sizes.values())
    state = staged(_start(lists, pairs, sizes, seed), "token-vectors")
    groups, n = 1, pairs.count() / 2
    while groups < MOST_GROUPS and n > BLOCK_PAIRS * groups * (groups + 1) / 2:
        groups *= 2
    # The pairs are put in their blocks once, every round sends the vectors there.
    placed = in_blocks(pairs, groups).persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(rounds):
            state = staged(_round(state, placed, size, groups), "token-vectors")
    finally:
        placed.unpersist()
    return {
        column: TokenVectors(
            state.where(F.col("list") == column).select("token", F.array(*[f"v{i}" for i in range(length)]).alias("vector")), length)
        for column, length in sizes.items()
    }


def embed(df: DataFrame, vectors: TokenVectors, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the mean of the row's token vectors, as array<double>.

    Each distinct list is averaged once and joined back to its rows, so a very
    common list or token is looked up once.  Both joins ship the vocabulary or the
    means to every task where Spark finds them small, and shuffle them otherwise.
    """
    lists = df.select(F.col(input_col).alias("__list")).where(F.size("__list") > 0).distinct()
    tokens = lists.select("__list", F.explode("__list").alias("token"))
    sums = tokens.join(vectors.table, "token", "left").groupBy("__list").agg(
        *[F.sum(F.col("vector")[i]).alias(f"__s{i}") for i in range(vectors.size)])
    means = sums.select("__list", F.array(
        *[F.coalesce(F.col(f"__s{i}"), F.lit(0.0)) / F.size("__list") for i in range(vectors.size)]).alias("__mean"))
    zeros = F.array(*[F.lit(0.0)] * vectors.size)
    joined = df.join(means, df[input_col] == means["__list"], "left")
    return joined.withColumn(output_col, F.coalesce(F.col("__mean"), zeros)).drop("__list", "__mean")

"""Deterministic random splits driven by a hash of the row's key.

``randomSplit`` depends on how rows happen to be partitioned and ordered,
which changes after every shuffle.  Hashing the key with a salt and a seed
gives every row a fixed uniform number in [0, 1) that does not depend on
partitioning, so a rerun with the same seed on the same input gives the same
split, on any cluster size, and a lost task recomputes the same assignment.
Different salts give independent splits (train/test, folds, validation).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.sources.files import staged

HASH_BUCKETS = 1 << 30
SPLIT_SALT = "split"
FOLD_SALT = "fold"
VALIDATION_SALT = "validation"


def uniform_from_key(key_cols: Sequence[str | Column], salt: str, seed: int) -> Column:
    """A number in [0, 1) fixed by the key columns, the salt and the seed."""
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))


def fold_of(key_cols: Sequence[str | Column], folds: int, seed: int, salt: str = FOLD_SALT) -> Column:
    """Fold number in 0..folds-1 from the key."""
    return F.floor(uniform_from_key(key_cols, salt, seed) * F.lit(folds)).cast("int")


def holdout_flag(df: DataFrame, id_col: str, holdout_ids: DataFrame, holdout_key: str = "tconst") -> DataFrame:
    """Add ``__holdout``: true where ``id_col`` equals, exactly, a key of ``holdout_ids``.

    The id list is de-duplicated first so the left join never multiplies rows;
    a short list is broadcast by the planner's size check.
    """
    ids = holdout_ids.select(F.col(holdout_key).alias("__hid")).where(F.col("__hid").isNotNull()).distinct()
    return (
        df.join(ids, F.col(id_col) == F.col("__hid"), "left")
        .withColumn("__holdout", F.col("__hid").isNotNull())
        .drop("__hid")
    )


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... over all rows in the given order, which must leave no ties.

    The sort is spread over range partitions.  Only the number of rows in each of
    them passes through the driver.
    """
    placed = rows.orderBy(*order).withColumn("__place", F.monotonically_increasing_id())
    placed = staged(placed.withColumn("__part", F.shiftright("__place", 33)), "sorted-rows")
    sizes = sorted((r["__part"], r["count"]) for r in placed.groupBy("__part").count().collect())
    starts = list(itertools.accumulate((n for _, n in sizes), initial=0))
    offsets = placed.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, starts)], "__part long, __start long")
    within = F.col("__place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(offsets), "__part").withColumn("number", F.col("__start") + within).drop("__part", "__place", "__start")


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame, key: str = "tconst") -> DataFrame:
    """Rows whose id is not in ``ids``; a null id is dropped, as with ``NOT IN``."""
    return df.where(F.col(id_col).isNotNull()).join(
        ids.select(F.col(key).alias(id_col)).where(F.col(id_col).isNotNull()), id_col, "left_anti"
    )


def assign_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = 0.7,
    seed: int = 42,
    labels: tuple[str, str] = ("train", "test"),
    salt: str = SPLIT_SALT,
    out: str = "split",
) -> DataFrame:
    """Label each row ``train`` with probability ``train_fraction``, else ``test``."""
    u = uniform_from_key(key_cols, salt, seed)
    return df.withColumn(out, F.when(u < F.lit(train_fraction), F.lit(labels[0])).otherwise(F.lit(labels[1])))

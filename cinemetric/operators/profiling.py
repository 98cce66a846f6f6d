"""Profiling operators: counts, group statistics, histograms, list lengths, key checks.

Every operator is one or two aggregations with map-side partial combining, so
a hot group (a genre or a director holding a third of the rows) is reduced to
one partial row per input partition before the shuffle.  Histograms are built
as nine conditional counts in the same aggregate rather than a join against
a bucket table, so empty buckets come out as 0 without a join or cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Edges of the nine unit-width rating buckets [1,2) ... [8,9), [9,10].
RATING_EDGES = tuple(float(e) for e in range(1, 11))


def _rows_from_struct_array(df: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Explode an array of same-shaped structs into rows (a wide-to-long unpivot)."""
    return df.select(*keep, F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_null): nulls per column in one pass; 0, never null, on no nulls."""
    columns = list(columns or df.columns)
    one_row = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return _rows_from_struct_array(
        one_row,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_null")) for c in columns],
    )


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_non_null, n_rows) in one pass."""
    columns = list(columns or df.columns)
    one_row = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in columns]
    )
    return _rows_from_struct_array(
        one_row,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("bigint").alias("n_non_null"),
                F.col("__rows").cast("bigint").alias("n_rows"),
            )
            for c in columns
        ],
    )


def describe_column(df: DataFrame, value: Column | str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of one value."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev_samp"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def exact_median(df: DataFrame, value: Column | str) -> float | None:
    """Exact median of a numeric column (mean of the two middle values for an even count).

    A distributed selection: values are counted per distinct value (combined
    map-side), range-partitioned by value, and only one total per range
    partition reaches the driver.  The middle rank is then found inside the
    one or two range partitions that hold it, so no task or driver ever
    holds all values or all distinct values.
    """
    spark = df.sparkSession
    x = F.col(value) if isinstance(value, str) else value
    counts = (
        df.select(x.cast("double").alias("__x"))
        .where(F.col("__x").isNotNull())
        .groupBy("__x")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    parts = max(1, spark.sparkContext.defaultParallelism)
    # Persisted so both uses below see the same range boundaries.
    ranged = counts.repartitionByRange(parts, "__x").withColumn("__p", F.spark_partition_id()).persist()
    try:
        totals = sorted(
            (r["__p"], r["__c"]) for r in ranged.groupBy("__p").agg(F.sum("__c").alias("__c")).collect()
        )
        n = sum(c for _, c in totals)
        if n == 0:
            return None

        def kth(rank: int) -> float:
            before = 0
            for part, c in totals:
                if before + c >= rank:
                    order = Window.partitionBy("__p").orderBy("__x").rowsBetween(Window.unboundedPreceding, 0)
                    local = (
                        ranged.where(F.col("__p") == part)
                        .withColumn("__cum", F.sum("__c").over(order))
                        .where(F.col("__cum") >= rank - before)
                        .agg(F.min("__x"))
                        .first()[0]
                    )
                    return float(local)
                before += c
            raise AssertionError("rank beyond the counted values")

        low, high = (n + 1) // 2, n // 2 + 1
        a = kth(low)
        b = a if high == low else kth(high)
        return (a + b) / 2.0
    finally:
        ranged.unpersist()


def medians(df: DataFrame, values: dict[str, Column | str]) -> DataFrame:
    """One row of exact medians, one column per named value (null when there are no values)."""
    spark = df.sparkSession
    row = [(exact_median(df, v),) for v in values.values()]
    schema = ", ".join(f"{name} double" for name in values)
    return spark.createDataFrame([tuple(r[0] for r in row)], schema)


def stats_columns(value: str) -> list[Column]:
    v = F.col(value)
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(v).alias("mean_rating"),
        F.min(v).alias("min_rating"),
        F.stddev_pop(v).alias("stddev_pop_rating"),
        F.max(v).alias("max_rating"),
    ]


def group_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows, mean, minimum, population standard deviation and maximum per group."""
    return df.groupBy(group).agg(*stats_columns(value))


def _edges(edges: Sequence[float]) -> list[float]:
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be at least two increasing values")
    return edges


def bucket_conditions(value: Column | str, edges: Sequence[float]) -> list[Column]:
    """One condition per bucket [e_i, e_i+1); the last bucket is closed on the right."""
    v = F.col(value) if isinstance(value, str) else value
    edges = _edges(edges)
    last = len(edges) - 2
    return [
        (v >= F.lit(lo)) & ((v <= F.lit(hi)) if i == last else (v < F.lit(hi)))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]


def bucket_count_columns(value: Column | str, edges: Sequence[float], prefix: str = "__b") -> list[Column]:
    return [
        F.count_if(cond).cast("bigint").alias(f"{prefix}{i}")
        for i, cond in enumerate(bucket_conditions(value, edges))
    ]


def modal_edge(edges: Sequence[float], prefix: str = "__b") -> Column:
    """Lower edge of the fullest bucket; the lowest edge wins a tie."""
    edges = _edges(edges)
    counts = [F.col(f"{prefix}{i}") for i in range(len(edges) - 1)]
    top = F.greatest(*counts) if len(counts) > 1 else counts[0]
    return F.coalesce(*[F.when(c == top, F.lit(lo)) for c, lo in zip(counts, edges)])


def bucket_rows(edges: Sequence[float], prefix: str = "__b") -> Column:
    """Array of (from, to, value) structs from the bucket count columns."""
    edges = _edges(edges)
    return F.array(
        *[
            F.struct(
                F.lit(lo).alias("from"), F.lit(hi).alias("to"), F.col(f"{prefix}{i}").alias("value")
            )
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
        ]
    )


def histogram(df: DataFrame, value: str, edges: Sequence[float] = RATING_EDGES) -> DataFrame:
    """(from, to, value): counts per bucket, empty buckets as 0, out-of-range values ignored."""
    one_row = df.agg(*bucket_count_columns(value, edges))
    return one_row.select(F.inline(bucket_rows(edges)))


def group_histogram(
    df: DataFrame, group: str, value: str, edges: Sequence[float] = RATING_EDGES, with_modal: bool = False
) -> DataFrame:
    """(group, from, to, value[, is_modal]): a histogram per group in one aggregation."""
    per_group = df.groupBy(group).agg(*bucket_count_columns(value, edges))
    if with_modal:
        per_group = per_group.withColumn("__modal", modal_edge(edges))
    rows = per_group.select(group, *(["__modal"] if with_modal else []), F.inline(bucket_rows(edges)))
    if with_modal:
        rows = rows.withColumn("is_modal", F.col("from") == F.col("__modal")).drop("__modal")
    return rows


def explode_distinct(df: DataFrame, list_col: str, out: str) -> DataFrame:
    """One row per distinct token of a list column; other columns repeat."""
    return df.withColumn(out, F.explode(F.array_distinct(F.col(list_col))))


def length_distribution(df: DataFrame, lengths: dict[str, Column | str]) -> DataFrame:
    """(list_name, length, n): rows per list length, for several lists in one pass."""
    structs = [
        F.struct(F.lit(name).alias("list_name"), (F.col(c) if isinstance(c, str) else c).cast("int").alias("length"))
        for name, c in lengths.items()
    ]
    return (
        df.select(F.inline(F.array(*structs)))
        .groupBy("list_name", "length")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def cap_coverage(distribution: DataFrame) -> DataFrame:
    """(list_name, cap, n_over) for caps 0..longest: rows whose list is longer than cap.

    Works on the small output of :func:`length_distribution` (one row per list
    and occurring length): every cap from 0 to the longest length is generated
    per list, and a running sum over caps gives the rows at or below each cap.
    """
    per_list = distribution.groupBy("list_name").agg(
        F.max("length").alias("longest"), F.sum("n").alias("total")
    )
    caps = per_list.select(
        "list_name", "total", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("cap")
    )
    at_cap = distribution.select("list_name", F.col("length").alias("cap"), "n")
    running = Window.partitionBy("list_name").orderBy("cap").rowsBetween(Window.unboundedPreceding, 0)
    return (
        caps.join(at_cap, ["list_name", "cap"], "left")
        .withColumn("n_upto", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running))
        .select("list_name", F.col("cap").cast("int"), (F.col("total") - F.col("n_upto")).cast("bigint").alias("n_over"))
    )


# Repeated keys that may be broadcast to the semi join; beyond this they are shuffled.
DUPLICATE_KEYS_BROADCAST_LIMIT = 2_000_000


def duplicate_keys(df: DataFrame, key: str, broadcast_limit: int = DUPLICATE_KEYS_BROADCAST_LIMIT) -> DataFrame:
    """(key, n_rows, n_distinct) for keys on two or more rows; nulls compare equal.

    Repeated keys are found from the key column alone (a narrow, map-side
    combined aggregate) and counted.  Up to ``broadcast_limit`` of them are
    broadcast to a semi join, so whole rows are never shuffled just to find
    them; beyond that the semi join shuffles.  Only rows of repeated keys are
    then collapsed per distinct row and counted per key.  The repeated keys
    stay cached for the returned plan.
    """
    repeated = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key).persist()
    )
    keys = F.broadcast(repeated) if repeated.count() <= broadcast_limit else repeated
    rows = df.join(keys, key, "left_semi")
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.groupBy(key).agg(
        F.sum("__copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )


def unmatched_key_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Number of distinct ``key`` values of ``left`` absent from ``right`` (one row, n_keys)."""
    return (
        left.select(key).distinct()
        .join(right.select(key), key, "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))
    )

"""Profiling and scaling operators on small rows built here, edge values included."""

from __future__ import annotations

import pytest

from cinemetric.operators import features, profiling as prof


def test_histogram_edges_and_closed_last_bucket(spark):
    df = spark.createDataFrame([(v,) for v in (0.5, 1.0, 2.0, 9.9, 10.0, 10.5)], "r double")
    rows = prof.histogram(df, "r").orderBy("from").collect()
    assert [r["from"] for r in rows] == [float(i) for i in range(1, 10)]
    assert [r["to"] for r in rows] == [float(i) for i in range(2, 11)]
    assert [r.value for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 2]


def test_group_histogram_fills_empty_buckets_and_marks_lowest_tie(spark):
    df = spark.createDataFrame([("a", 3.5), ("a", 7.0), ("b", 5.0), ("c", None)], "g string, r double")
    rows = prof.group_histogram(df, "g", "r", with_modal=True).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append(r)
    assert {g: len(v) for g, v in by_group.items()} == {"a": 9, "b": 9, "c": 9}
    modal = {g: [r["from"] for r in v if r.is_modal] for g, v in by_group.items()}
    assert modal == {"a": [3.0], "b": [5.0], "c": [1.0]}
    assert sum(r.value for r in by_group["c"]) == 0


def test_min_max_scaling_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (5.0, 2.0)], "x double, c double")
    model = features.fit_min_max(df, ["x", "c"])
    out = features.apply_min_max(df, model, ["x", "c"], ["xs", "cs"]).orderBy("x").collect()
    assert [r.xs for r in out] == pytest.approx([-1.0, -0.5, 1.0])
    assert [r.cs for r in out] == [0.0, 0.0, 0.0]


def test_cap_coverage_counts_longer_lists(spark):
    dist = spark.createDataFrame([("d", 1, 5), ("d", 3, 2), ("g", 0, 1)], "list_name string, length int, n bigint")
    rows = {(r.list_name, r.cap): r.n_over for r in prof.cap_coverage(dist).collect()}
    assert rows == {("d", 0): 7, ("d", 1): 2, ("d", 2): 2, ("d", 3): 0, ("g", 0): 0}


def test_duplicate_keys_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("k1", None), ("k1", None), ("k2", "a"), ("k2", "b"), ("k2", "a"), ("k3", "z")], "tconst string, v string"
    )
    rows = {r.tconst: (r.n_rows, r.n_distinct) for r in prof.duplicate_keys(df, "tconst").collect()}
    assert rows == {"k1": (2, 1), "k2": (3, 2)}


def test_null_and_non_null_counts(spark):
    df = spark.createDataFrame([("a", None), ("", "x"), (None, None)], "p string, q string")
    nulls = {r.column_name: r.n_null for r in prof.null_counts(df).collect()}
    assert nulls == {"p": 1, "q": 2}
    present = {r.column_name: (r.n_non_null, r.n_rows) for r in prof.non_null_counts(df).collect()}
    assert present == {"p": (2, 3), "q": (1, 3)}


def test_medians_even_and_odd(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (10.0, 3), (4.0, 4)], "x double, k int")
    row = prof.medians(df, {"mx": "x", "mk": "k"}).first()
    assert row.mx == 3.0 and row.mk == 2.5
    empty = prof.medians(df.where("k > 9"), {"mx": "x"}).first()
    assert empty.mx is None


@pytest.mark.parametrize("values", [[5.0], [2.0, 1.0], [3.0, 1.0, 2.0, 2.0], [float(i % 17) for i in range(1001)],
                                    [0.1 * i for i in range(2000)] + [7.0] * 700])
def test_exact_median_matches_sorting(spark, values):
    import statistics
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(5)
    assert prof.exact_median(df, "x") == pytest.approx(statistics.median(values))


def test_duplicate_keys_same_result_without_broadcast(spark):
    df = spark.createDataFrame(
        [("k1", None), ("k1", None), ("k2", "a"), ("k2", "b"), ("k2", "a"), ("k3", "z")], "tconst string, v string"
    )
    shuffled = {r.tconst: (r.n_rows, r.n_distinct) for r in prof.duplicate_keys(df, "tconst", broadcast_limit=0).collect()}
    assert shuffled == {"k1": (2, 1), "k2": (3, 2)}

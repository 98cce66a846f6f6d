"""Feature preparation: embeddings, scaling, assembling and kept models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetric.operators import embedding
from cinemetric.plans import preparation


def test_row_vectors_follow_the_mean_law(spark):
    rows = [(["a", "b"],), (["a"],), (["b"],), ([],), (["a", "zz"],), (["", "a"],), ([""],), (["b", "a"],)]
    df = spark.createDataFrame(rows, "toks array<string>")
    vectors = embedding.fit_embeddings(df.where(~F.array_contains("toks", "zz")), {"toks": 4})["toks"]
    found = {tuple(r.toks): r.vec for r in embedding.embed(df, vectors, "toks", "vec").collect()}
    assert all(len(v) == 4 for v in found.values()) and len(found) == len(rows)
    assert np.allclose(found[()], [0, 0, 0, 0])
    assert np.allclose(found[("a", "b")], (np.array(found[("a",)]) + np.array(found[("b",)])) / 2)
    assert np.allclose(found[("a", "zz")], np.array(found[("a",)]) / 2)
    assert found[("a", "b")] == found[("b", "a")]


def test_prepare_features_schema_and_models(spark, small_dir, scratch):
    out = preparation.prepare_features(spark, small_dir, f"{scratch}/p", f"{scratch}/q", f"{scratch}/m")
    assert out.columns == preparation.PREPARED_COLUMNS
    rows = out.collect()
    lengths = {"titleVec": 3, "directorsVec": 4, "writersVec": 5, "genresVec": 3}
    for r in rows:
        for c, n in lengths.items():
            assert len(getattr(r, c)) == n
        assert -1.0 - 1e-9 <= r.startYearNormalize <= 1.0 + 1e-9
    # Reloaded models give the same features for the same films.
    models = preparation.FeatureModels.load(f"{scratch}/m")
    from cinemetric.plans.extraction import extracted_films
    again = models.transform(preparation.numeric_rows(extracted_films(spark, small_dir)).where(
        F.col("year").isNotNull() & F.col("duration_value").isNotNull()))
    got = {(r.id, r.ratings): (r.titleVec, r.genresVec, r.durationNormalize) for r in again.collect()}
    for r in rows:
        t, g, d = got[(r.id, r.ratings)]
        assert np.allclose(t, r.titleVec) and np.allclose(g, r.genresVec) and d == pytest.approx(r.durationNormalize)


def test_train_only_preparation_has_split(spark, small_dir, scratch):
    out = preparation.prepare_features_train_only(spark, small_dir, f"{scratch}/p", f"{scratch}/q", f"{scratch}/m")
    assert out.columns[:2] == ["id", "split"]
    splits = {r.split for r in out.select("split").distinct().collect()}
    assert splits <= {"train", "test", "holdout"} and "train" in splits


def test_assembled_vector_layout(spark, small_dir):
    rows = preparation.assemble_feature_vectors(spark, small_dir).collect()
    assert rows and all(len(r.features) == 22 for r in rows)


def dense_fit(lists, size, starts, rounds):
    """The same training on whole matrices: expected skip-gram gradients over all tokens at once."""
    tokens = sorted({t for tokens in lists for t in tokens})
    at = {t: i for i, t in enumerate(tokens)}
    near, share = np.zeros((len(tokens), len(tokens))), np.zeros(len(tokens))
    for own in lists:
        for i, token in enumerate(own):
            share[at[token]] += 1
            for j, other in enumerate(own):
                if 0 < abs(i - j) <= 5:
                    near[at[token], at[other]] += 6 - abs(i - j)
    share /= share.sum()
    total = near.sum(axis=1, keepdims=True)
    near = np.divide(near, total, where=total > 0, out=np.zeros_like(near))
    vectors, contexts = np.array([starts[t] for t in tokens]), np.zeros((len(tokens), size))
    for _ in range(rounds):
        surprise = 1 / (1 + np.exp(vectors @ contexts.T))
        pushes = [share @ m / 2 + own @ (m.T * share @ m) / 4 for own, m in ((vectors, contexts), (contexts, vectors))]
        steps = near * surprise @ contexts - pushes[0], near * surprise.T @ vectors - pushes[1]
        vectors, contexts = (np.where(total > 0, m + 2 * step, m) for m, step in zip((vectors, contexts), steps))
    return dict(zip(tokens, vectors))


def fitted(df, sizes, **options):
    return {name: {r.token: r.vector for r in v.table.collect()} for name, v in embedding.fit_embeddings(df, sizes, **options).items()}


def test_training_equals_dense_matrices(spark):
    draw = np.random.default_rng(2)
    lists = [[f"t{i}" for i in draw.zipf(1.6, draw.integers(0, 9)) % 40] for _ in range(300)] + [["alone"], ["", "t1"]]
    df = spark.createDataFrame([(tokens, tokens[:2]) for tokens in lists], "a array<string>, b array<string>")
    starts, found = (fitted(df, {"a": 3, "b": 5}, rounds=rounds) for rounds in (0, 4))
    for name, own, size in (("a", lists, 3), ("b", [tokens[:2] for tokens in lists], 5)):
        expected = dense_fit(own, size, starts[name], 4)
        assert found[name].keys() == expected.keys()
        assert max(np.abs(np.array(found[name][t]) - expected[t]).max() for t in expected) < 1e-7
    assert found["a"]["alone"] == starts["a"]["alone"]


def test_tokens_with_common_neighbours_are_alike(spark):
    draw = np.random.default_rng(3)
    lists = [[f"g{group}_{i}" for i in draw.integers(0, 20, 4)] for group in (0, 1) for _ in range(400)]
    vectors = fitted(spark.createDataFrame([(tokens,) for tokens in lists], "toks array<string>"), {"toks": 3})["toks"]
    unit = {t: np.array(v) / np.linalg.norm(v) for t, v in vectors.items()}
    centres = [np.mean([v for t, v in unit.items() if t.startswith(f"g{group}_")], axis=0) for group in (0, 1)]
    assert all(v @ centres[int(t[1])] > v @ centres[1 - int(t[1])] for t, v in unit.items())


def test_fits_repeat_exactly_on_any_partitioning(spark, small_dir):
    from cinemetric.plans.extraction import extracted_films
    films = extracted_films(spark, small_dir).select("directors", "title")
    sizes = {"directors": 4, "title": 3}
    assert fitted(films.repartition(1), sizes) == fitted(films.repartition(7), sizes)


def test_odd_lists(spark):
    df = spark.createDataFrame([(None,), ([],), ([None, "a"],), (["a", "a"],)], "toks array<string>")
    assert fitted(df, {"toks": 2})["toks"].keys() == {"a"}
    assert fitted(df.where("false"), {"toks": 2})["toks"] == {}


def test_near_pairs_count_both_ways(spark):
    lists = spark.createDataFrame([("l", ["a", "b", "a"]), ("l", ["b", "c"])], "list string, tokens array<string>")
    pairs = embedding.near_pairs(lists, 1).collect()
    assert sorted(tuple(r) for r in pairs) == [("l", "a", "b", 2), ("l", "b", "a", 2), ("l", "b", "c", 1), ("l", "c", "b", 1)]


def test_a_training_round_rounds_without_decimals(spark):
    lists = spark.createDataFrame([("l", ["a", "b", "a"]), ("l", ["b", "c"])], "list string, tokens array<string>")
    pairs = embedding.near_pairs(lists)
    state = embedding._round(embedding._start(lists, pairs, {"l": 2}, 1), pairs, 2)
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert "rint(" in plan.lower() and "round(" not in plan.lower()


def test_a_round_sends_a_token_once_to_each_block(spark, monkeypatch):
    lists = [[f"t{i}" for i in range(40)]]
    df = spark.createDataFrame([(tokens,) for tokens in lists], "toks array<string>")
    whole = fitted(df, {"toks": 3})
    lists = spark.createDataFrame([("l", tokens) for tokens in lists], "list string, tokens array<string>")
    pairs = embedding.near_pairs(lists, 40)
    state = embedding._start(lists, pairs, {"l": 2}, 1)
    for groups in (1, 4):
        pulls = embedding._pulls(state, embedding.in_blocks(pairs, groups), 2, groups)
        # Every token is a neighbour of all others, yet has at most one sum for each group, not for each pair.
        assert 40 <= pulls.count() <= 40 * groups
    # Vectors don't depend on the number of blocks.
    monkeypatch.setattr(embedding, "BLOCK_PAIRS", 5)
    assert fitted(df, {"toks": 3}) == whole

"""Vector codes against a plain version in Python integers, and on odd tables.  All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cinemetric.llm.vector_codes import exact_products, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, code string, row string"


def plain_codes(rows, parts, entries, rounds):
    """Codebooks, codes and errors computed one number at a time."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[list(cut[i][p]) for i, _ in kept[:entries]] for p in range(parts)]

    def near(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for parts_of in cut.values():
                groups.setdefault(near(parts_of[p], book)[0], []).append(parts_of[p])
            for entry, own in groups.items():
                book[entry] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [near(part, books[p]) for p, part in enumerate(v)] for i, v in cut.items()}
    return books, {i: ("".join(f"{e:02x}" for e, _ in v), sum(d for _, d in v)) for i, v in found.items()}


def test_equals_plain_version(spark):
    draw = random.Random(5)
    rows = [(i, [float(np.float32(draw.choice([draw.gauss(0, 1), draw.gauss(0, 1000), 0.0]))) for _ in range(12)]) for i in range(300)]
    table = spark.createDataFrame([(i, v, "c", "r") for i, v in rows], SCHEMA).repartition(5)
    books = fit_codebooks(table, parts=4, entries=7, rounds=4)
    expected, codes = plain_codes(rows, 4, 7, 4)
    assert books.entries.tolist() == expected
    assert {r.row.vec_id: (r.code, r.error) for r in books.encode(table).collect()} == codes


def test_limbs_keep_products_exact():
    draw = np.random.default_rng(1)
    left, right = draw.integers(-(2**26), 2**26, (20, 64)), draw.integers(-(2**26), 2**26, (9, 64))
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    assert exact_products(left, right).tolist() == exact


@pytest.mark.parametrize("rows, kept", [
    ([], []),
    ([(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0]), (6, [1e30, 0.0])], []),
    ([(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0, 3.0, 4.0]), (9, [-0.5, 0.25])], [None, 7, 7, 9]),
])
def test_odd_tables(spark, rows, kept):
    table = spark.createDataFrame([(i, v, "c", "r") for i, v in rows], SCHEMA)
    coded = fit_codebooks(table, parts=2, entries=3, rounds=2).encode(table).collect()
    assert sorted((r.row.vec_id for r in coded), key=str) == sorted(kept, key=str)
    assert all(r.error == 0 for r in coded)

"""Generic row selection on small rows built here."""

from __future__ import annotations
from cinemetric.operators.sampling import exclude_ids
from cinemetric.sources.files import register_view


def test_exclude_ids_and_views(spark):
    films = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, n int")
    ids = spark.createDataFrame([("a",), ("a",), ("c",)], "tconst string")
    assert [r.id for r in exclude_ids(films, "id", ids).collect()] == ["b"]  # a null id doesn't pass
    register_view(films, "films_view")
    assert spark.sql("SELECT id FROM films_view").count() == 4

"""Extraction: the edge rows, the oracle comparison and the stored table."""

from __future__ import annotations

import pytest

from cinemetric.plans import extraction
from cinemetric.plans.extraction import EXTRACTED_COLUMNS, EXTRACTED_FILMS_SQL
from cinemetric.functions.text import split_tokens, title_tokens
from tests.oracle import assert_matches_sql


TITLE_CASES = [
    ("The Grand Duchess and the Waiter", ["The", "Grand", "Duchess", "and", "the", "Waiter"]),
    ("Café Noir", ["Caf", "Noir"]),
    ("Salt & Iron", ["Salt", "", "Iron"]),
    ("Run !", ["Run"]),
    ("! Run", ["", "Run"]),
    ("Sky-Line", ["SkyLine"]),
    ("東京", [""]),
    ("東京 夜", []),
    ("", [""]),
    ("   ", []),
]


def test_title_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLE_CASES], "t string")
    got = [r[0] for r in df.select(title_tokens("t")).collect()]
    assert got == [want for _, want in TITLE_CASES]


def test_list_split_drops_trailing_empty_tokens(spark):
    rows = [("a,b",), ("a,,b",), (",a",), ("a,b,,",), (",,",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_tokens("s", ",")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a", "b"], [], [""], None]


def test_extracted_schema(spark, small_dir):
    df = extraction.extracted_films(spark, small_dir)
    assert df.columns == EXTRACTED_COLUMNS
    types = dict(df.dtypes)
    assert types["nb_words_title"] == "int" and types["isAdult"] == "int"
    assert types["ratings"] == "double" and types["title"] == "array<string>"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_extraction_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(extraction.extracted_films(spark, data_dir), data_dir, EXTRACTED_FILMS_SQL)


def test_step_counts_match_sql(spark, odd_dir):
    df = extraction.extraction_step_counts(spark, odd_dir)
    assert_matches_sql(df, odd_dir, extraction.EXTRACTION_STEP_COUNTS_SQL)
    n = dict(df.collect())
    assert n["complete"] <= n["with_crew"] and n["extracted"] <= n["complete"]


def test_made_up_rows_edge_cases(spark, scratch):
    # Made-up catalogue rows covering each extraction rule.
    basics = [
        ("tt1", "movie", "The Grand Duchess and the Waiter", None, "0", "1999", None, "90", "Drama"),
        ("tt2", "Movie", "Upper case type", None, "0", "1999", None, "90", "Drama"),
        ("tt3", "movie", "No ratings", None, "0", "1999", None, "90", "Drama"),
        ("tt4", "movie", "Bad flag", None, "x", "1999", None, "90", "Drama"),
        ("tt5", "movie", "Long crew", None, "1", "2001", None, "100", "Comedy,Drama"),
        ("tt6", "movie", "No runtime", None, "0", "2001", None, "", "Comedy"),
        ("tt7", "movie", '"Unclosed quote', None, "0", "2001", None, "80", "Comedy"),
    ]
    ratings = [("tt1", "7.5", None), ("tt1", "8.0", "3"), ("tt2", "5.0", "1"), ("tt4", "5.0", "1"),
               ("tt5", " 6.5", "2"), ("tt6", "6.0", "1"), ("tt7", "7,3", "1")]
    crew = [("tt1", "nm1", "nm2"), ("tt2", "nm1", "nm2"), ("tt3", "nm1", "nm2"), ("tt4", "nm1", "nm2"),
            ("tt5", "nm1,nm2,nm3,nm4,nm5,nm6", "nm1,nm2,nm3,nm4,nm5,nm6,nm7,,"), ("tt6", "nm1", "nm2"),
            ("tt7", "nm1", "nm2")]
    from cinemetric.sources.catalog import BASICS_COLUMNS, CREW_COLUMNS, RATINGS_COLUMNS, string_schema
    for name, rows, cols in [("title_basics", basics, BASICS_COLUMNS), ("title_ratings", ratings, RATINGS_COLUMNS),
                             ("title_crew", crew, CREW_COLUMNS)]:
        spark.createDataFrame(rows, string_schema(cols)).write.parquet(f"{scratch}/{name}.parquet")
    out = extraction.extract_titles(spark, scratch, f"{scratch}/out", f"{scratch}/quarantine")
    rows = {(r.id, r.ratings): r for r in out.collect()}
    assert sorted(rows) == [("tt1", 7.5), ("tt1", 8.0), ("tt5", 6.5)]
    long_crew = rows[("tt5", 6.5)]
    assert long_crew.nb_directors == 6 and long_crew.directors == ["nm1", "nm2", "nm3", "nm4"]
    assert long_crew.nb_writers == 7 and long_crew.writers == ["nm1", "nm2", "nm3", "nm4", "nm5"]
    quarantine = {(r.tconst, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert quarantine == {("tt4", "isAdult_not_integer"), ("tt7", "averageRating_not_decimal")}
    # A rerun replaces the table rather than adding to it.
    again = extraction.extract_titles(spark, scratch, f"{scratch}/out", f"{scratch}/quarantine")
    assert again.count() == 3


def test_bucketed_catalog_joins_without_shuffle(spark, small_dir, scratch):
    from cinemetric.sources.catalog import load_bucketed_catalog, write_bucketed_catalog

    database = "bucketed_" + scratch.rsplit("-", 1)[-1].lower().replace("_", "")
    write_bucketed_catalog(spark, small_dir, database, f"{scratch}/tables", 4)
    catalog = load_bucketed_catalog(spark, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        films = extraction.extract(catalog)
        plan = films._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning(tconst" not in plan
        expected = extraction.extracted_films(spark, small_dir)
        assert films.exceptAll(expected).count() == 0 and expected.exceptAll(films).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)

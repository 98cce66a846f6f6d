"""Raw-table quality reports against DuckDB, and the TSV round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import quality
from tests.oracle import assert_matches_sql

CASES = [
    ("null_counts", quality.NULL_COUNTS_SQL),
    ("non_null_counts", quality.NON_NULL_COUNTS_SQL),
    ("duplicate_keys_report", quality.DUPLICATE_KEYS_REPORT_SQL),
    ("unmatched_keys_report", quality.UNMATCHED_KEYS_REPORT_SQL),
    ("problem_values", quality.VALIDATE_RAW_TITLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(quality, name)(spark, odd_dir), odd_dir, sql)


def test_validate_writes_quarantine(spark, small_dir, scratch):
    out = quality.validate_raw_titles(spark, small_dir, f"{scratch}/q")
    assert out.columns == ["table_name", "tconst", "column_name", "value", "reason"]
    assert out.count() == spark.read.parquet(f"{scratch}/q").count()


def test_tsv_round_trip_keeps_rows(spark, odd_dir, scratch):
    df = quality.read_raw_tsv(spark, odd_dir, f"{scratch}/tsv")
    assert_matches_sql(df, odd_dir, quality.READ_RAW_TSV_SQL)


def test_tsv_unclosed_quote_and_empty(spark, scratch):
    from cinemetric.sources.catalog import string_schema
    from cinemetric.sources.files import read_tsv, write_tsv
    schema = string_schema(["a", "b", "c"])
    rows = [('"open quote', "", None), (" padded ", "x", "y")]
    write_tsv(spark.createDataFrame(rows, schema), f"{scratch}/t")
    got = sorted(read_tsv(spark, f"{scratch}/t", schema).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([('"open quote', None, None), (" padded ", "x", "y")], key=repr)


def test_validation_reasons_on_made_up_rows(spark, scratch):
    # Made-up raw rows, one per validation rule; keys are invented.
    from cinemetric.sources.catalog import BASICS_COLUMNS, CREW_COLUMNS, RATINGS_COLUMNS, string_schema
    basics = [
        ("tt1", "Movie", "A", None, "x", "99", "2001", "1h", "Drama,,Comedy"),
        ("tt2", "movie", "B", None, "0", "1999", None, "90", "Drama"),
        ("tt2", "movie", "B", None, "0", "1999", None, "90", "Drama"),
        ("tt3", "", "C", None, "", None, "", "", ""),
    ]
    ratings = [("tt1", "7,3", "12a"), ("tt2", " 6.5", "10"), ("tt3", "10.5", None), ("tt4", "9.0", "5")]
    crew = [("tt1", "nm1, nm2", "nm3,xx4"), ("tt2", "nm1,", "nm2"), ("tt3", "", "xx9")]
    for name, rows, cols in [("title_basics", basics, BASICS_COLUMNS), ("title_ratings", ratings, RATINGS_COLUMNS),
                             ("title_crew", crew, CREW_COLUMNS)]:
        spark.createDataFrame(rows, string_schema(cols)).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.table_name, r.tconst, r.column_name, r.reason) for r in quality.problem_values(spark, scratch).collect()}
    assert got == {
        ("title_basics", "tt1", "titleType", "unknown_type"),
        ("title_basics", "tt1", "isAdult", "not_flag"),
        ("title_basics", "tt1", "startYear", "not_year"),
        ("title_basics", "tt1", "runtimeMinutes", "not_minutes"),
        ("title_basics", "tt1", "genres", "bad_list"),
        ("title_ratings", "tt1", "averageRating", "not_rating"),
        ("title_ratings", "tt1", "numVotes", "not_count"),
        ("title_ratings", "tt2", "averageRating", "not_rating"),
        ("title_ratings", "tt3", "averageRating", "not_rating"),
        ("title_crew", "tt1", "directors", "bad_list"),
        ("title_crew", "tt1", "writers", "bad_person"),
        ("title_crew", "tt2", "directors", "bad_list"),
        ("title_crew", "tt3", "writers", "bad_person"),
    }


def test_tsv_quoting_on_swallows_an_unclosed_quote(spark, scratch):
    from cinemetric.sources.catalog import string_schema
    from cinemetric.sources.files import read_tsv, write_tsv
    schema = string_schema(["a", "b", "c"])
    write_tsv(spark.createDataFrame([('"open quote', "x", "y"), ("plain", "p", "q")], schema), f"{scratch}/t")
    quoted = {r.a.split("\t")[0]: r for r in read_tsv(spark, f"{scratch}/t", schema, quote='"', mode="PERMISSIVE").collect()}
    assert quoted["plain"].b == "p"
    swallowed = [r for k, r in quoted.items() if k != "plain"]
    assert len(swallowed) == 1 and swallowed[0].c is None
    plain = {r.a: r for r in read_tsv(spark, f"{scratch}/t", schema).collect()}
    assert plain['"open quote'].b == "x" and plain['"open quote'].c == "y"


def test_any_white_space_makes_a_bad_list(spark):
    from cinemetric.functions.checks import BAD_LIST_PATTERN
    lists = ["Drama,War", "Drama, War", "Drama,\u00a0War", "Drama\u3000", "a\u2009b", "a\u0085", "\tDrama"]
    found = spark.createDataFrame([(x,) for x in lists], "x string").where(F.col("x").rlike(BAD_LIST_PATTERN)).count()
    assert found == len(lists) - 1

"""Physical plans: no Python in the row path, partial aggregation, partial top-k, pushed filters."""

from __future__ import annotations

import pytest

from cinemetric.plans import extraction, numeric, quality, reports, splits


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


REPORTS = [
    reports.rating_stats_by_genre_count, reports.rating_histogram, reports.genre_rating_profile,
    reports.director_rating_profile, reports.top_films_per_genre, reports.token_vocabulary,
    reports.wide_crew_layout, reports.list_cap_coverage, quality.problem_values, quality.duplicate_keys_report, numeric.feature_correlations, splits.split_train_test,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_evaluation(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_films_limit_runs_before_the_shuffle(spark, small_dir):
    df = reports.top_films_per_genre(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_grouped_reports_combine_map_side(spark, small_dir):
    for query in (reports.director_rating_profile, reports.genre_rating_profile, reports.rating_stats_by_genre_count):
        text = query(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
        assert "partial_" in text


def test_group_stats_use_one_aggregate_without_extra_joins(spark, small_dir):
    text = optimized_text(reports.rating_stats_by_genre_count(spark, small_dir))
    assert text.count("Join ") == 2  # the two extraction joins only
    assert text.count("Aggregate ") == 1


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(extraction.extracted_films(spark, small_dir))
    assert "EqualTo(titleType,movie)" in text
    ratings_only = plan_text(reports.rating_histogram(spark, small_dir))
    assert "originalTitle" not in ratings_only and "endYear" not in ratings_only

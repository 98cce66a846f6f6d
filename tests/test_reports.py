"""Film reports against their DuckDB reference queries, plus their laws."""

from __future__ import annotations

import pytest

from cinemetric.plans import reports
from tests.oracle import assert_matches_sql

CASES = [
    ("rating_stats_by_genre_count", reports.RATING_STATS_BY_GENRE_COUNT_SQL),
    ("rating_histogram", reports.RATING_HISTOGRAM_SQL),
    ("rating_histogram_by_genre", reports.RATING_HISTOGRAM_BY_GENRE_SQL),
    ("modal_rating_bucket_by_genre", reports.MODAL_RATING_BUCKET_BY_GENRE_SQL),
    ("genre_rating_profile", reports.GENRE_RATING_PROFILE_SQL),
    ("genre_pair_lift", reports.GENRE_PAIR_LIFT_SQL),
    ("director_rating_profile", reports.DIRECTOR_RATING_PROFILE_SQL),
    ("rating_trend_by_year", reports.RATING_TREND_BY_YEAR_SQL),
    ("top_films_per_genre", reports.TOP_FILMS_PER_GENRE_SQL),
    ("list_length_distribution", reports.LIST_LENGTH_DISTRIBUTION_SQL),
    ("list_cap_coverage", reports.LIST_CAP_COVERAGE_SQL),
    ("wide_crew_layout", reports.WIDE_CREW_LAYOUT_SQL),
    ("title_stop_words", reports.TITLE_STOP_WORDS_SQL),
    ("describe_title_length", reports.DESCRIBE_TITLE_LENGTH_SQL),
    ("median_title_length_and_rating", reports.MEDIAN_TITLE_LENGTH_AND_RATING_SQL),
    ("token_vocabulary", reports.TOKEN_VOCABULARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, odd_dir, name, sql):
    df = getattr(reports, name)(spark, odd_dir)
    assert_matches_sql(df, odd_dir, sql)


def test_stop_word_example(spark):
    from cinemetric.operators.text_features import remove_stop_words
    df = spark.createDataFrame([(["The", "Grand", "Duchess", "and", "the", "Waiter"],), (["THE", "A"],), (["", "Of"],)],
                               "title array<string>")
    got = [r[0] for r in remove_stop_words(df).select("title_no_stop").collect()]
    assert got == [["Grand", "Duchess", "Waiter"], [], [""]]


def test_stop_words_equal_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    from cinemetric.functions.stopwords import ENGLISH_STOP_WORDS
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    from cinemetric.plans.extraction import extracted_films
    ratings = sorted(r[0] for r in extracted_films(spark, odd_dir).select("ratings").collect())
    n = len(ratings)
    rows = reports.approx_rating_quantiles(spark, odd_dir).orderBy("p").collect()
    assert [r.p for r in rows] == [pytest.approx(0.1 * i) for i in range(1, 10)]
    import math
    for r in rows:
        positions = [i + 1 for i, v in enumerate(ratings) if v == r.q]
        lo, hi = math.floor(n * (r.p - 0.001)), math.ceil(n * (r.p + 0.001))
        assert any(lo <= p <= hi for p in positions)
    assert [r.q for r in rows] == sorted(r.q for r in rows)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {r.list_name: r.n for r in reports.token_vocabulary(spark, odd_dir).groupBy("list_name").count()
             .withColumnRenamed("count", "n").collect()}
    approx = {r.list_name: r.n_distinct for r in reports.approx_distinct_tokens(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]

"""Reports over the extracted films: rating profiles, histograms, list statistics.

Each report is a function ``(spark, data_dir) -> DataFrame`` that derives the
extracted films lazily from the raw tables, so Catalyst prunes the columns a
report does not use all the way into the Parquet scans.  Reports that can be
stated in SQL carry a DuckDB reference query beside them, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.stopwords import stop_words_sql_list
from cinemetric.functions.text import list_slots
from cinemetric.operators import profiling as prof
from cinemetric.operators.text_features import remove_stop_words, token_occurrences
from cinemetric.plans.extraction import (
    EXTRACTED_FILMS_SQL,
    PARSED_FILMS_SQL,
    extraction_frames,
    extracted_films,
)
from cinemetric.sources.catalog import load_catalog
from cinemetric.sources.files import staged

EDGES = prof.RATING_EDGES
TOP_FILMS = 10
QUANTILE_PROBS = tuple(round(0.1 * i, 1) for i in range(1, 10))
# Relative rank error of the one-pass quantiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01

WITH_FILMS = f"WITH films AS ({EXTRACTED_FILMS_SQL})\n"
_SW = stop_words_sql_list()
_NO_STOP_SQL = f"list_filter(title, lambda x: NOT list_contains({_SW}, lower(x)))"
_BUCKETS_SQL = "SELECT i::DOUBLE AS \"from\", (i + 1)::DOUBLE AS \"to\" FROM range(1, 10) t(i)"
_IN_BUCKET_SQL = "(r >= b.\"from\" AND (r < b.\"to\" OR (b.\"from\" = 9 AND r <= 10)))"


# --------------------------------------------------------------------------- rating statistics


def rating_stats_by_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each number of genres: rows, mean, min, population stddev and max rating."""
    films = extracted_films(spark, data_dir)
    return prof.group_stats(films, "nb_genres", "ratings")


RATING_STATS_BY_GENRE_COUNT_SQL = WITH_FILMS + """
SELECT nb_genres, count(*)::BIGINT AS n, avg(ratings) AS mean_rating, min(ratings) AS min_rating,
       stddev_pop(ratings) AS stddev_pop_rating, max(ratings) AS max_rating
FROM films GROUP BY nb_genres
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ratings in the nine unit-width buckets from 1 to 10, the last one closed."""
    return prof.histogram(extracted_films(spark, data_dir), "ratings", EDGES)


RATING_HISTOGRAM_SQL = WITH_FILMS + f"""
, b AS ({_BUCKETS_SQL})
SELECT b."from", b."to", count(f.r)::BIGINT AS value
FROM b LEFT JOIN (SELECT ratings AS r FROM films) f ON {_IN_BUCKET_SQL}
GROUP BY 1, 2
"""


def _film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    films = extracted_films(spark, data_dir).select("id", "genres", "ratings")
    return prof.explode_distinct(films, "genres", "genre")


_GENRE_ROWS_SQL = "SELECT id, ratings, unnest(list_distinct(genres)) AS genre FROM films"


def rating_histogram_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, its films' ratings in the nine unit-width buckets."""
    return prof.group_histogram(_film_genres(spark, data_dir), "genre", "ratings", EDGES)


_GENRE_HIST_CTES = f"""
, g AS ({_GENRE_ROWS_SQL}), b AS ({_BUCKETS_SQL}),
gb AS (SELECT DISTINCT g.genre, b."from", b."to" FROM (SELECT DISTINCT genre FROM g) g CROSS JOIN b),
hist AS (
  SELECT gb.genre, gb."from", gb."to", count(g.r)::BIGINT AS value
  FROM gb LEFT JOIN (SELECT genre, ratings AS r FROM g) g
    ON g.genre = gb.genre AND (g.r >= gb."from" AND (g.r < gb."to" OR (gb."from" = 9 AND g.r <= 10)))
  GROUP BY 1, 2, 3
),
modal AS (
  SELECT genre, "from" AS modal_bucket, value AS n_in_bucket FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY value DESC, "from") AS k FROM hist
  ) WHERE k = 1
)
"""

RATING_HISTOGRAM_BY_GENRE_SQL = WITH_FILMS + _GENRE_HIST_CTES + "SELECT * FROM hist"


def _genre_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _film_genres(spark, data_dir)
    return rows.groupBy("genre").agg(
        *prof.stats_columns("ratings"), *prof.bucket_count_columns("ratings", EDGES)
    ).withColumn("modal_bucket", prof.modal_edge(EDGES))


def modal_rating_bucket_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the lower edge of its fullest rating bucket (lowest edge on ties)."""
    per_genre = _film_genres(spark, data_dir).groupBy("genre").agg(
        *prof.bucket_count_columns("ratings", EDGES)
    )
    counts = [F.col(f"__b{i}") for i in range(len(EDGES) - 1)]
    return per_genre.select(
        "genre", prof.modal_edge(EDGES).alias("modal_bucket"), F.greatest(*counts).alias("n_in_bucket")
    )


MODAL_RATING_BUCKET_BY_GENRE_SQL = WITH_FILMS + _GENRE_HIST_CTES + "SELECT * FROM modal"


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rows, mean, min, population stddev, max and fullest bucket of ratings."""
    return _genre_buckets(spark, data_dir).select(
        "genre", "n", "mean_rating", "min_rating", "stddev_pop_rating", "max_rating", "modal_bucket"
    )


GENRE_RATING_PROFILE_SQL = WITH_FILMS + _GENRE_HIST_CTES + f"""
, stats AS (
  SELECT genre, count(*)::BIGINT AS n, avg(ratings) AS mean_rating, min(ratings) AS min_rating,
         stddev_pop(ratings) AS stddev_pop_rating, max(ratings) AS max_rating
  FROM ({_GENRE_ROWS_SQL}) g GROUP BY genre
)
SELECT s.genre, n, mean_rating, min_rating, stddev_pop_rating, max_rating, m.modal_bucket
FROM stats s JOIN modal m ON m.genre = s.genre
"""


def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of genres that occur together: films, mean rating, and its lift over the two genres' own means.

    A film's pairs come from its own list, so no table is joined with itself; the
    only joins look up the means of single genres.
    """
    films = extracted_films(spark, data_dir).select("ratings", F.array_sort(F.array_distinct("genres")).alias("genres"))
    pairs = F.expr("flatten(transform(genres, (a, i) -> transform(slice(genres, i + 2, size(genres)), b -> struct(a AS genre_a, b AS genre_b))))")
    together = films.select("ratings", F.explode(pairs).alias("pair")).groupBy("pair.genre_a", "pair.genre_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ratings").alias("mean_rating"))
    alone = films.select("ratings", F.explode("genres").alias("genre")).groupBy("genre").agg(F.avg("ratings").alias("mean"))
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("genre").alias(f"genre_{side}"), F.col("mean").alias(f"mean_{side}")), f"genre_{side}")
    expected = (F.col("mean_a") + F.col("mean_b")) / 2
    return together.select(
        "genre_a", "genre_b", "n", "mean_rating", expected.alias("expected_rating"),
        F.round(F.col("mean_rating") - expected, 10).alias("lift"))


GENRE_PAIR_LIFT_SQL = WITH_FILMS + """
, member AS (SELECT row_id, ratings, unnest(list_distinct(genres)) AS genre
             FROM (SELECT *, row_number() OVER () AS row_id FROM films)),
alone AS (SELECT genre, avg(ratings) AS mean FROM member GROUP BY genre),
pairs AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS n, avg(a.ratings) AS mean_rating
          FROM member a JOIN member b ON b.row_id = a.row_id AND a.genre < b.genre GROUP BY 1, 2)
SELECT genre_a, genre_b, n, mean_rating, (a.mean + b.mean) / 2 AS expected_rating,
       round(mean_rating - (a.mean + b.mean) / 2, 10) AS lift
FROM pairs JOIN alone a ON a.genre = genre_a JOIN alone b ON b.genre = genre_b
"""


def director_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director (of the kept first four): films directed and their mean, min and max rating.

    One director is credited on a large share of films; the aggregate is
    combined map-side, so that director costs one partial row per partition.
    """
    films = extracted_films(spark, data_dir).select("directors", "ratings")
    rows = prof.explode_distinct(films, "directors", "director")
    return rows.groupBy("director").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_films"),
        F.avg("ratings").alias("mean_rating"),
        F.min("ratings").alias("min_rating"),
        F.max("ratings").alias("max_rating"),
    )


DIRECTOR_RATING_PROFILE_SQL = WITH_FILMS + """
SELECT director, count(*)::BIGINT AS n_films, avg(ratings) AS mean_rating, min(ratings) AS min_rating,
       max(ratings) AS max_rating
FROM (SELECT ratings, unnest(list_distinct(directors)) AS director FROM films) d GROUP BY director
"""


def rating_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year (as written): films, mean rating and population stddev."""
    films = extracted_films(spark, data_dir)
    return films.groupBy("startYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("ratings").alias("mean_rating"),
        F.stddev_pop("ratings").alias("stddev_pop_rating"),
    )


RATING_TREND_BY_YEAR_SQL = WITH_FILMS + """
SELECT startYear, count(*)::BIGINT AS n, avg(ratings) AS mean_rating, stddev_pop(ratings) AS stddev_pop_rating
FROM films GROUP BY startYear
"""


def top_films_per_genre(spark: SparkSession, data_dir: str, k: int = TOP_FILMS) -> DataFrame:
    """The ``k`` best-rated films of each genre, ties broken by id.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so even the largest genre sends at most ``k``
    rows per input partition to its final task.
    """
    rows = _film_genres(spark, data_dir)
    order = Window.partitionBy("genre").orderBy(F.col("ratings").desc(), F.col("id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre", F.col("rank").cast("int"), "id", "ratings")
    )


TOP_FILMS_PER_GENRE_SQL = WITH_FILMS + f"""
SELECT genre, rank::INTEGER AS rank, id, ratings FROM (
  SELECT genre, id, ratings, row_number() OVER (PARTITION BY genre ORDER BY ratings DESC, id ASC) AS rank
  FROM ({_GENRE_ROWS_SQL}) g
) WHERE rank <= {TOP_FILMS}
"""


# --------------------------------------------------------------------------- lists and titles


def _films_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_stop_words(extracted_films(spark, data_dir), "title", "title_no_stop")


def list_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per list length (before any cap) for title words, genres, directors, writers."""
    films = extracted_films(spark, data_dir)
    return prof.length_distribution(
        films,
        {"title": "nb_words_title", "genres": "nb_genres", "directors": "nb_directors", "writers": "nb_writers"},
    )


LIST_LENGTH_DISTRIBUTION_SQL = WITH_FILMS + """
SELECT list_name, length, count(*)::BIGINT AS n FROM (
  SELECT 'title' AS list_name, nb_words_title AS length FROM films
  UNION ALL SELECT 'genres', nb_genres FROM films
  UNION ALL SELECT 'directors', nb_directors FROM films
  UNION ALL SELECT 'writers', nb_writers FROM films
) GROUP BY 1, 2
"""


def list_cap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cap from 0 to the longest list: films whose list is longer than the cap."""
    return prof.cap_coverage(list_length_distribution(spark, data_dir))


LIST_CAP_COVERAGE_SQL = WITH_FILMS + """
, lens AS (
  SELECT 'title' AS list_name, nb_words_title AS length FROM films
  UNION ALL SELECT 'genres', nb_genres FROM films
  UNION ALL SELECT 'directors', nb_directors FROM films
  UNION ALL SELECT 'writers', nb_writers FROM films
), caps AS (
  SELECT list_name, unnest(range(0, max(length) + 1)) AS cap FROM lens GROUP BY list_name
)
SELECT c.list_name, c.cap::INTEGER AS cap,
       (SELECT count(*) FROM lens l WHERE l.list_name = c.list_name AND l.length > c.cap)::BIGINT AS n_over
FROM caps c
"""


def wide_crew_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted film in the earlier wide layout with director, writer and genre slots."""
    parsed = extraction_frames(load_catalog(spark, data_dir, with_holdout=False)).parsed
    return parsed.select(
        "tconst", "primaryTitle", "isAdult", "startYear", "runtimeMinutes", "averageRating",
        *list_slots("directors_list", 4, "director"),
        *list_slots("writers_list", 5, "writer"),
        *list_slots("genres_list", 3, "genre"),
    )


def _slot_sql(list_expr: str, n: int, prefix: str) -> str:
    return ", ".join(f"coalesce({list_expr}[{i}], '') AS {prefix}{i}" for i in range(1, n + 1))


WIDE_CREW_LAYOUT_SQL = f"""
SELECT tconst, primaryTitle, isAdult, startYear, runtimeMinutes, averageRating,
       {_slot_sql('d', 4, 'director')},
       {_slot_sql('w', 5, 'writer')},
       {_slot_sql('g', 3, 'genre')}
FROM ({PARSED_FILMS_SQL}) parsed
"""


def title_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's title tokens and the same tokens without English stop words."""
    return _films_with_titles(spark, data_dir).select("id", "title", "title_no_stop")


TITLE_STOP_WORDS_SQL = WITH_FILMS + f"""
SELECT id, title, {_NO_STOP_SQL} AS title_no_stop FROM films
"""


def describe_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of title length after stop-word removal."""
    films = _films_with_titles(spark, data_dir)
    return prof.describe_column(films, F.size("title_no_stop")).select(
        "n",
        F.col("mean").alias("mean_length"),
        F.col("stddev_samp").alias("stddev_samp_length"),
        F.col("min").cast("int").alias("min_length"),
        F.col("max").cast("int").alias("max_length"),
    )


DESCRIBE_TITLE_LENGTH_SQL = WITH_FILMS + f"""
SELECT count(*)::BIGINT AS n, avg(l) AS mean_length, stddev_samp(l) AS stddev_samp_length,
       min(l)::INTEGER AS min_length, max(l)::INTEGER AS max_length
FROM (SELECT len({_NO_STOP_SQL}) AS l FROM films)
"""


def median_title_length_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """True medians of title length after stop-word removal and of the rating."""
    films = staged(_films_with_titles(spark, data_dir).select("title_no_stop", "ratings"), "title-lengths")
    return prof.medians(
        films, {"median_title_length": F.size("title_no_stop"), "median_rating": "ratings"}
    )


MEDIAN_TITLE_LENGTH_AND_RATING_SQL = WITH_FILMS + f"""
SELECT median(len({_NO_STOP_SQL}))::DOUBLE AS median_title_length, median(ratings)::DOUBLE AS median_rating
FROM films
"""


def _embedded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    films = _films_with_titles(spark, data_dir)
    return token_occurrences(
        films, {"title": "title_no_stop", "directors": "directors", "writers": "writers", "genres": "genres"}
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token the four embeddings see, per list, with its number of occurrences."""
    return _embedded_lists(spark, data_dir).groupBy("list_name", "token").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


TOKEN_VOCABULARY_SQL = WITH_FILMS + f"""
SELECT list_name, token, count(*)::BIGINT AS n FROM (
  SELECT 'title' AS list_name, unnest({_NO_STOP_SQL}) AS token FROM films
  UNION ALL SELECT 'directors', unnest(directors) FROM films
  UNION ALL SELECT 'writers', unnest(writers) FROM films
  UNION ALL SELECT 'genres', unnest(genres) FROM films
) GROUP BY 1, 2
"""


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per embedded list, from a mergeable sketch in one pass."""
    return _embedded_lists(spark, data_dir).groupBy("list_name").agg(
        F.approx_count_distinct("token", rsd=DISTINCT_RSD).cast("bigint").alias("n_distinct")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating deciles in one pass with a mergeable quantile sketch."""
    films = extracted_films(spark, data_dir)
    one_row = films.agg(
        F.percentile_approx("ratings", list(QUANTILE_PROBS), QUANTILE_ACCURACY).alias("q")
    )
    return one_row.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_PROBS]).alias("p"), F.col("q").alias("q"))
        )
    ).select(F.col("p").cast("double"), F.col("q").cast("double"))

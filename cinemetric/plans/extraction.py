"""Extraction: three raw catalogue tables to one cleaned, tokenised row per rated film.

Steps, all declared as one DataFrame plan so Catalyst can push the title-type
filter and the not-null checks into the Parquet scans and prune every column
a report does not need:

1. keep basics rows whose ``titleType`` is exactly ``movie``;
2. inner-join ratings, then crew, on ``tconst`` (repeated keys multiply,
   unmatched titles vanish); both joins share the key, so the second join
   reuses the first one's partitioning and only crew is shuffled for it;
3. drop rows missing any required field (null or empty string);
4. set aside rows whose ``isAdult`` is not an integer or whose
   ``averageRating`` is not a decimal number, with the reason, as quarantine;
5. clean and split the title, split the three lists, count them, cap the
   director and writer lists, cast the flag and the rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions import checks
from cinemetric.functions.text import cap_list, present, split_tokens, title_tokens
from cinemetric.session import fresh_path
from cinemetric.sources.catalog import Catalog, load_catalog
from cinemetric.sources.files import read_stage, write_table

MOVIE_TYPE = "movie"
DIRECTOR_CAP = 4
WRITER_CAP = 5

# Joined columns, in the order the extraction uses them.
JOINED_COLUMNS = [
    "tconst", "primaryTitle", "isAdult", "startYear", "runtimeMinutes", "genres",
    "averageRating", "directors", "writers",
]
# Fields a film must have (neither null nor empty) to be extracted.
REQUIRED_FIELDS = [
    "primaryTitle", "isAdult", "startYear", "runtimeMinutes", "genres",
    "averageRating", "directors", "writers",
]
EXTRACTED_COLUMNS = [
    "id", "nb_words_title", "title", "isAdult", "startYear", "duration", "nb_genres",
    "genres", "ratings", "nb_directors", "directors", "nb_writers", "writers",
]
QUARANTINE_REASONS = ("isAdult_not_integer", "averageRating_not_decimal")


def movies(basics: DataFrame) -> DataFrame:
    """Basics rows whose title type is exactly ``movie`` (case and spaces matter)."""
    return basics.where(F.col("titleType") == F.lit(MOVIE_TYPE))


def joined_films(catalog: Catalog, rating_columns: tuple[str, ...] = ()) -> DataFrame:
    """Movies joined to ratings and then crew on ``tconst``, every matching pair a row.

    ``rating_columns`` are further columns of the rating rows to carry along.
    """
    basics = movies(catalog.basics).select(
        "tconst", "primaryTitle", "isAdult", "startYear", "runtimeMinutes", "genres"
    )
    ratings = catalog.ratings.select("tconst", "averageRating", *rating_columns)
    crew = catalog.crew.select("tconst", "directors", "writers")
    return basics.join(ratings, "tconst", "inner").join(crew, "tconst", "inner").select(
        *JOINED_COLUMNS, *rating_columns
    )


def is_complete() -> F.Column:
    condition = F.lit(True)
    for name in REQUIRED_FIELDS:
        condition = condition & present(name)
    return condition


def complete_films(joined: DataFrame) -> DataFrame:
    """Joined rows missing none of the required fields."""
    return joined.where(is_complete())


def problem_reason() -> F.Column:
    """Why a complete row cannot be extracted, or null when it can."""
    return (
        F.when(~checks.is_integer("isAdult"), F.lit(QUARANTINE_REASONS[0]))
        .when(~checks.is_padded_decimal("averageRating"), F.lit(QUARANTINE_REASONS[1]))
    )


def parse_films(rows: DataFrame) -> DataFrame:
    """Tokenise well-formed complete rows; keeps the raw columns next to the parsed ones."""
    return (
        rows.withColumns(
            {
                "_title": title_tokens("primaryTitle"),
                "_genres": split_tokens("genres", ","),
                "_directors": split_tokens("directors", ","),
                "_writers": split_tokens("writers", ","),
            }
        )
        .withColumns(
            {
                "id": F.col("tconst"),
                "nb_words_title": F.size("_title"),
                "title": F.col("_title"),
                "isAdult_int": checks.to_int("isAdult"),
                "duration": F.col("runtimeMinutes"),
                "nb_genres": F.size("_genres"),
                "genres_list": F.col("_genres"),
                "ratings": checks.to_double("averageRating"),
                "nb_directors": F.size("_directors"),
                "directors_list": F.col("_directors"),
                "nb_writers": F.size("_writers"),
                "writers_list": F.col("_writers"),
            }
        )
    )


def to_extracted(parsed: DataFrame, *extra: F.Column) -> DataFrame:
    """The extracted table's columns, and ``extra`` ones, from :func:`parse_films` output."""
    return parsed.select(
        "id",
        "nb_words_title",
        "title",
        F.col("isAdult_int").alias("isAdult"),
        "startYear",
        "duration",
        "nb_genres",
        F.col("genres_list").alias("genres"),
        "ratings",
        "nb_directors",
        cap_list("directors_list", DIRECTOR_CAP).alias("directors"),
        "nb_writers",
        cap_list("writers_list", WRITER_CAP).alias("writers"),
        *extra,
    )


@dataclass(frozen=True)
class Extraction:
    """The lazy frames of one extraction run."""

    joined: DataFrame
    complete: DataFrame
    parsed: DataFrame
    extracted: DataFrame
    quarantine: DataFrame


def extraction_frames(catalog: Catalog, rating_columns: tuple[str, ...] = ()) -> Extraction:
    joined = joined_films(catalog, rating_columns)
    complete = complete_films(joined)
    tagged = complete.withColumn("reason", problem_reason())
    parsed = parse_films(tagged.where(F.col("reason").isNull()).drop("reason"))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return Extraction(joined, complete, parsed, to_extracted(parsed), quarantine)


def extract(catalog: Catalog) -> DataFrame:
    """The extracted films of a catalogue, as a lazy DataFrame."""
    return extraction_frames(catalog).extracted


def extracted_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted films computed from the raw tables in ``data_dir`` (lazy)."""
    return extract(load_catalog(spark, data_dir, with_holdout=False))


def run_extraction(
    catalog: Catalog, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the extracted table and its quarantine, each replacing earlier output.

    The complete joined rows are persisted once so the two writes share one
    join; each write goes through Spark's commit protocol, so a rerun after a
    stop replaces the whole table rather than adding to it.
    """
    frames = extraction_frames(catalog)
    tagged = (
        frames.complete.withColumn("reason", problem_reason())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        good = to_extracted(parse_films(tagged.where(F.col("reason").isNull()).drop("reason")))
        write_table(good, output_path)
        write_table(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        tagged.unpersist()
    spark = catalog.basics.sparkSession
    return read_stage(spark, output_path), read_stage(spark, quarantine_path)


def extract_titles(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Extract the films of the catalogue in ``data_dir`` and store them as Parquet.

    Returns the stored extracted table.  Output folders default to fresh
    folders below the session's shared checkpoint folder.
    """
    output_path = output_path or fresh_path(spark, "extracted")
    quarantine_path = quarantine_path or fresh_path(spark, "extraction-quarantine")
    extracted, _ = run_extraction(
        load_catalog(spark, data_dir, with_holdout=False), output_path, quarantine_path
    )
    return extracted


def _as_steps(one_row: DataFrame, steps: list[str]) -> DataFrame:
    """Turn a one-row aggregate with a column per step into (step, n) rows."""
    return one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).cast("bigint").alias("n")) for s in steps])
        ).alias("s")
    ).select("s.step", "s.n")


def extraction_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each extraction step, to see where titles are lost.

    One scan per raw table and one pass over each join: the basics scan
    counts all rows and movies together, and the crew join counts joined,
    complete and extracted rows in the same aggregate.
    """
    catalog = load_catalog(spark, data_dir, with_holdout=False)
    basics_counts = catalog.basics.agg(
        F.count(F.lit(1)).alias("basics"),
        F.count_if(F.col("titleType") == F.lit(MOVIE_TYPE)).alias("movies"),
    )
    ratings_count = catalog.ratings.agg(F.count(F.lit(1)).alias("ratings"))
    crew_count = catalog.crew.agg(F.count(F.lit(1)).alias("crew"))
    with_ratings = (
        movies(catalog.basics).select("tconst")
        .join(catalog.ratings.select("tconst"), "tconst")
        .agg(F.count(F.lit(1)).alias("with_ratings"))
    )
    complete = is_complete()
    crew_steps = joined_films(catalog).agg(
        F.count(F.lit(1)).alias("with_crew"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & problem_reason().isNull()).alias("extracted"),
    )
    return (
        _as_steps(basics_counts, ["basics", "movies"])
        .unionByName(_as_steps(ratings_count, ["ratings"]))
        .unionByName(_as_steps(crew_count, ["crew"]))
        .unionByName(_as_steps(with_ratings, ["with_ratings"]))
        .unionByName(_as_steps(crew_steps, ["with_crew", "complete", "extracted"]))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the extraction, used by the tests as an oracle.
# ---------------------------------------------------------------------------


def _split_sql(expr: str, sep: str) -> str:
    return (
        f"CASE WHEN {expr} = '' THEN ['']::VARCHAR[] "
        f"WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END"
    )


_CLEAN_TITLE_SQL = "regexp_replace(primaryTitle, '[^A-Za-z0-9 ]', '', 'g')"
PRESENT_SQL = " AND ".join(f"coalesce({c}, '') <> ''" for c in REQUIRED_FIELDS)

# Joined movie rows: basics (movies only) x ratings x crew on tconst.
JOINED_FILMS_SQL = """
SELECT b.tconst, b.primaryTitle, b.isAdult, b.startYear, b.runtimeMinutes, b.genres,
       r.averageRating, c.directors, c.writers
FROM title_basics b
JOIN title_ratings r ON r.tconst = b.tconst
JOIN title_crew c ON c.tconst = b.tconst
WHERE b.titleType = 'movie'
"""

# Complete joined rows whose flag is an integer and rating a decimal number.
WELL_FORMED_FILMS_SQL = f"""
SELECT * FROM ({JOINED_FILMS_SQL}) j
WHERE {PRESENT_SQL}
  AND regexp_matches(isAdult, '^[+-]?[0-9]+$') AND TRY_CAST(isAdult AS INTEGER) IS NOT NULL
  AND regexp_matches(averageRating, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
"""

# Well-formed complete rows with their split lists (raw columns kept).
PARSED_FILMS_SQL = f"""
SELECT *,
       {_split_sql(_CLEAN_TITLE_SQL, ' ')} AS title,
       {_split_sql('genres', ',')} AS g,
       {_split_sql('directors', ',')} AS d,
       {_split_sql('writers', ',')} AS w
FROM ({WELL_FORMED_FILMS_SQL}) ok
"""

# The extracted films, column for column.
EXTRACTED_FILMS_SQL = f"""
SELECT tconst AS id,
       CAST(len(title) AS INTEGER) AS nb_words_title,
       title,
       CAST(isAdult AS INTEGER) AS isAdult,
       startYear,
       runtimeMinutes AS duration,
       CAST(len(g) AS INTEGER) AS nb_genres,
       g AS genres,
       CAST(regexp_replace(averageRating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS ratings,
       CAST(len(d) AS INTEGER) AS nb_directors,
       list_slice(d, 1, {DIRECTOR_CAP}) AS directors,
       CAST(len(w) AS INTEGER) AS nb_writers,
       list_slice(w, 1, {WRITER_CAP}) AS writers
FROM ({PARSED_FILMS_SQL}) parsed
"""

# Rows left after each extraction step.
EXTRACTION_STEP_COUNTS_SQL = f"""
SELECT 'basics' AS step, count(*)::BIGINT AS n FROM title_basics
UNION ALL SELECT 'ratings', count(*)::BIGINT FROM title_ratings
UNION ALL SELECT 'crew', count(*)::BIGINT FROM title_crew
UNION ALL SELECT 'movies', count(*)::BIGINT FROM title_basics WHERE titleType = 'movie'
UNION ALL SELECT 'with_ratings', count(*)::BIGINT FROM title_basics b JOIN title_ratings r
    ON r.tconst = b.tconst WHERE b.titleType = 'movie'
UNION ALL SELECT 'with_crew', count(*)::BIGINT FROM ({JOINED_FILMS_SQL}) j
UNION ALL SELECT 'complete', count(*)::BIGINT FROM ({JOINED_FILMS_SQL}) j WHERE {PRESENT_SQL}
UNION ALL SELECT 'extracted', count(*)::BIGINT FROM ({WELL_FORMED_FILMS_SQL}) e
"""

"""Data-quality reports over the raw catalogue: nulls, repeated keys, unmatched keys, malformed values.

These run on the raw tables, before extraction, so a data team can see what
the inner joins and the completeness filter silently drop and quarantine
malformed rows before they fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions import checks
from cinemetric.functions.text import present
from cinemetric.operators import profiling as prof
from cinemetric.plans.extraction import JOINED_COLUMNS, JOINED_FILMS_SQL, joined_films, movies
from cinemetric.session import fresh_path
from cinemetric.sources.catalog import TABLE_COLUMNS, load_catalog, table_path
from cinemetric.sources.catalog import string_schema
from cinemetric.sources.files import read_stage, read_tsv, write_table, write_tsv

RAW_TABLES = ("title_basics", "title_ratings", "title_crew")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of each raw table; empty strings are values, not nulls."""
    catalog = load_catalog(spark, data_dir, with_holdout=False)
    parts = [
        prof.null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "n_null")
        for name, df in catalog.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS n_null FROM {t}"
    for t in RAW_TABLES
    for c in TABLE_COLUMNS[t]
)


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values per column of the joined movie rows, before incomplete rows are dropped."""
    joined = joined_films(load_catalog(spark, data_dir, with_holdout=False))
    return prof.non_null_counts(joined, JOINED_COLUMNS)


NON_NULL_COUNTS_SQL = f"WITH j AS ({JOINED_FILMS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_non_null, count(*)::BIGINT AS n_rows FROM j"
    for c in JOINED_COLUMNS
)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on two or more rows of a raw table, with their row and distinct-row counts."""
    catalog = load_catalog(spark, data_dir, with_holdout=False)
    parts = [
        prof.duplicate_keys(df, "tconst").select(F.lit(name).alias("table_name"), "tconst", "n_rows", "n_distinct")
        for name, df in catalog.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, tconst, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM (SELECT {', '.join(TABLE_COLUMNS[t])}, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY tconst HAVING sum(c) > 1"""
    for t in RAW_TABLES
)


def unmatched_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys that fail to match across the raw tables, per direction."""
    catalog = load_catalog(spark, data_dir, with_holdout=False)
    film_keys = movies(catalog.basics)
    checks_ = [
        ("ratings_without_basics", catalog.ratings, catalog.basics),
        ("crew_without_basics", catalog.crew, catalog.basics),
        ("movies_without_ratings", film_keys, catalog.ratings),
        ("movies_without_crew", film_keys, catalog.crew),
    ]
    parts = [
        prof.unmatched_key_count(left, right, "tconst").select(F.lit(name).alias("check_name"), "n_keys")
        for name, left, right in checks_
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNMATCHED_KEYS_REPORT_SQL = """
SELECT 'ratings_without_basics' AS check_name,
       (SELECT count(DISTINCT tconst) FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM title_basics))::BIGINT AS n_keys
UNION ALL SELECT 'crew_without_basics',
       (SELECT count(DISTINCT tconst) FROM title_crew WHERE tconst NOT IN (SELECT tconst FROM title_basics))::BIGINT
UNION ALL SELECT 'movies_without_ratings',
       (SELECT count(DISTINCT tconst) FROM title_basics WHERE titleType = 'movie'
          AND tconst NOT IN (SELECT tconst FROM title_ratings))::BIGINT
UNION ALL SELECT 'movies_without_crew',
       (SELECT count(DISTINCT tconst) FROM title_basics WHERE titleType = 'movie'
          AND tconst NOT IN (SELECT tconst FROM title_crew))::BIGINT
"""


# Each raw column's check: (column, reason, condition that marks the value as failing).
def _failures(table: str) -> list[tuple[str, str, F.Column]]:
    def bad_list(c: str) -> F.Column:
        return F.col(c).rlike(checks.BAD_LIST_PATTERN)

    def bad_person(c: str) -> F.Column:
        return ~F.col(c).rlike(checks.PERSON_LIST_PATTERN)

    def list_reason(c: str, people: bool) -> F.Column:
        reason = F.when(bad_list(c), F.lit("bad_list"))
        if people:
            reason = reason.when(bad_person(c), F.lit("bad_person"))
        return reason

    if table == "title_basics":
        return [
            ("titleType", F.when(~F.col("titleType").isin(*checks.TITLE_TYPES), F.lit("unknown_type"))),
            ("isAdult", F.when(~F.col("isAdult").isin(*checks.FLAG_VALUES), F.lit("not_flag"))),
            ("startYear", F.when(~F.col("startYear").rlike(checks.FOUR_DIGITS_PATTERN), F.lit("not_year"))),
            ("endYear", F.when(~F.col("endYear").rlike(checks.FOUR_DIGITS_PATTERN), F.lit("not_year"))),
            ("runtimeMinutes", F.when(~F.col("runtimeMinutes").rlike(checks.DIGITS_PATTERN), F.lit("not_minutes"))),
            ("genres", list_reason("genres", people=False)),
        ]
    if table == "title_ratings":
        value = F.col("averageRating").try_cast("double")
        ok = F.col("averageRating").rlike(checks.DECIMAL_PATTERN) & (value >= 1.0) & (value <= 10.0)
        return [
            ("averageRating", F.when(~ok, F.lit("not_rating"))),
            ("numVotes", F.when(~F.col("numVotes").rlike(checks.DIGITS_PATTERN), F.lit("not_count"))),
        ]
    return [
        ("directors", list_reason("directors", people=True)),
        ("writers", list_reason("writers", people=True)),
    ]


def malformed_values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, tconst, column_name, value, reason) for every failing present value.

    One pass per table: each row becomes one struct per checked column, the
    failing ones are kept, and repeated rows are collapsed by ``distinct``.
    """
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            F.when(present(column), reason).alias("reason"),
        )
        for column, reason in _failures(table)
    ]
    return (
        df.select("tconst", F.inline(F.array(*structs)))
        .where(F.col("reason").isNotNull())
        .select(F.lit(table).alias("table_name"), "tconst", "column_name", "value", "reason")
        .distinct()
    )


def problem_values(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load_catalog(spark, data_dir, with_holdout=False)
    parts = [malformed_values(df, name) for name, df in catalog.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_titles(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every malformed raw value with its reason, written as a quarantine table."""
    quarantine_path = quarantine_path or fresh_path(spark, "raw-quarantine")
    write_table(problem_values(spark, data_dir), quarantine_path)
    return read_stage(spark, quarantine_path)


_TYPES_SQL = ", ".join(f"'{t}'" for t in checks.TITLE_TYPES)
_WS = "[\\s\\v\\p{Z}\\x{85}]"


def _list_reason_sql(c: str, people: bool) -> str:
    bad = f"(regexp_matches({c}, '(^,)|(,$)|(,,)|{_WS}'))"
    sql = f"CASE WHEN {bad} THEN 'bad_list'"
    if people:
        sql += f" WHEN NOT regexp_matches({c}, '^nm[0-9]+(,nm[0-9]+)*$') THEN 'bad_person'"
    return sql + " END"


_CHECKS_SQL = {
    "title_basics": [
        ("titleType", f"CASE WHEN titleType NOT IN ({_TYPES_SQL}) THEN 'unknown_type' END"),
        ("isAdult", "CASE WHEN isAdult NOT IN ('0', '1') THEN 'not_flag' END"),
        ("startYear", "CASE WHEN NOT regexp_matches(startYear, '^[0-9]{4}$') THEN 'not_year' END"),
        ("endYear", "CASE WHEN NOT regexp_matches(endYear, '^[0-9]{4}$') THEN 'not_year' END"),
        ("runtimeMinutes", "CASE WHEN NOT regexp_matches(runtimeMinutes, '^[0-9]+$') THEN 'not_minutes' END"),
        ("genres", _list_reason_sql("genres", False)),
    ],
    "title_ratings": [
        ("averageRating", "CASE WHEN NOT (regexp_matches(averageRating, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
         "AND TRY_CAST(averageRating AS DOUBLE) BETWEEN 1 AND 10) THEN 'not_rating' END"),
        ("numVotes", "CASE WHEN NOT regexp_matches(numVotes, '^[0-9]+$') THEN 'not_count' END"),
    ],
    "title_crew": [
        ("directors", _list_reason_sql("directors", True)),
        ("writers", _list_reason_sql("writers", True)),
    ],
}

VALIDATE_RAW_TITLES_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, tconst, '{c}' AS column_name, {c} AS value, {expr} AS reason "
    f"FROM {t} WHERE coalesce({c}, '') <> '' AND ({expr}) IS NOT NULL"
    for t, items in _CHECKS_SQL.items()
    for c, expr in items
)


def read_raw_tsv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Round-trip title_basics through tab-separated text and read it back as the raw table.

    The table is written with a header, ``\\N`` for null and no quoting, to a
    fresh folder, then read with the declared all-string schema; empty
    fields and nulls both come back as null.
    """
    folder = folder or fresh_path(spark, "title-basics-tsv")
    columns = TABLE_COLUMNS["title_basics"]
    raw = spark.read.schema(string_schema(columns)).parquet(table_path(data_dir, "title_basics"))
    write_tsv(raw, folder)
    return read_tsv(spark, folder, string_schema(columns))


READ_RAW_TSV_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in TABLE_COLUMNS["title_basics"]
) + " FROM title_basics"

"""The raw film catalogue: three dumps plus a list of titles to set apart.

Every raw column is a nullable string, as in the published dumps.  The schema
is declared, never inferred, so a file with extra or reordered columns is read
by name and a missing column shows up as null rather than a shifted value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASICS_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
]
RATINGS_COLUMNS = ["tconst", "averageRating", "numVotes"]
CREW_COLUMNS = ["tconst", "directors", "writers"]
HOLDOUT_COLUMNS = ["tconst", "note"]

TABLE_COLUMNS = {
    "title_basics": BASICS_COLUMNS,
    "title_ratings": RATINGS_COLUMNS,
    "title_crew": CREW_COLUMNS,
    "holdout_titles": HOLDOUT_COLUMNS,
}


def string_schema(columns: list[str]) -> T.StructType:
    """An all-string, all-nullable schema with the given column order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one catalogue table stored as Parquet with its declared string schema."""
    schema = string_schema(TABLE_COLUMNS[table])
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


@dataclass(frozen=True)
class Catalog:
    """The raw tables of one catalogue snapshot."""

    basics: DataFrame
    ratings: DataFrame
    crew: DataFrame
    holdout: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "title_basics": self.basics,
            "title_ratings": self.ratings,
            "title_crew": self.crew,
        }


def load_catalog(spark: SparkSession, data_dir: str, with_holdout: bool = True) -> Catalog:
    """Load the catalogue tables from a folder of ``<table>.parquet`` files."""
    return Catalog(
        basics=read_table(spark, data_dir, "title_basics"),
        ratings=read_table(spark, data_dir, "title_ratings"),
        crew=read_table(spark, data_dir, "title_crew"),
        holdout=read_table(spark, data_dir, "holdout_titles") if with_holdout else None,
    )


def write_bucketed_catalog(spark: SparkSession, data_dir: str, database: str, location: str,
                           buckets: int) -> None:
    """Store the three raw tables as tables bucketed and sorted by ``tconst``.

    All three share the bucket count, so later extractions join them bucket by
    bucket without shuffling any side.  Each table is written once, at
    ``location/<table>``, and registered as ``database.<table>``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table in ("title_basics", "title_ratings", "title_crew"):
        (
            read_table(spark, data_dir, table)
            .write.bucketBy(buckets, "tconst")
            .sortBy("tconst")
            .option("path", f"{location}/{table}")
            .mode("errorifexists")
            .saveAsTable(f"{database}.{table}")
        )


def load_bucketed_catalog(spark: SparkSession, database: str) -> Catalog:
    """The raw tables written by :func:`write_bucketed_catalog`."""
    return Catalog(
        basics=spark.table(f"{database}.title_basics"),
        ratings=spark.table(f"{database}.title_ratings"),
        crew=spark.table(f"{database}.title_crew"),
    )

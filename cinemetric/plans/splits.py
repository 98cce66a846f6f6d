"""Hold-out selection and the train/test split of the extracted films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.sampling import assign_split, holdout_flag
from cinemetric.plans.extraction import extract
from cinemetric.plans.reports import WITH_FILMS
from cinemetric.sources.catalog import load_catalog

TRAIN_FRACTION = 0.7
SPLIT_SEED = 42
# The split hashes a row's film key, its rating and its number among equal rows,
# so every row falls independently and a rerun on other partitions gives the same split.
SPLIT_KEY = ("id", "ratings", "copy")
# Equal rows are written out again by so many at a time.
COPY_BLOCK = 100_000


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted films named in the hold-out list, with the list's note."""
    catalog = load_catalog(spark, data_dir)
    films = extract(catalog).select("id", "ratings", "startYear")
    notes = catalog.holdout.select(F.col("tconst").alias("id"), "note")
    return films.join(notes, "id", "inner").select("id", "note", "ratings", "startYear")


HOLDOUT_ROWS_SQL = WITH_FILMS + """
SELECT f.id, h.note, f.ratings, f.startYear FROM films f JOIN holdout_titles h ON h.tconst = f.id
"""


def numbered_copies(films: DataFrame) -> DataFrame:
    """Add ``copy``: 1, 2, ... among equal rows.

    Equal rows are counted, which combines them before the shuffle, and then
    written out again in blocks that are spread over the tasks.  A film that makes
    up a large part of all rows is thus no single task's work.
    """
    counted = films.groupBy(*films.columns).agg(F.count(F.lit(1)).alias("__n"))
    first = F.explode(F.sequence(F.lit(1), F.col("__n"), F.lit(COPY_BLOCK))).alias("__first")
    blocks = counted.select("*", first).repartition("id", "__first")
    last = F.least(F.col("__first") + (COPY_BLOCK - 1), F.col("__n"))
    return blocks.select(*films.columns, F.explode(F.sequence("__first", last).cast("array<int>")).alias("copy"))


def with_split(films: DataFrame, holdout: DataFrame, train_fraction: float = TRAIN_FRACTION,
               seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'holdout' for listed films, else 'train' with the given probability, else 'test'.

    Also adds ``copy`` (see :func:`numbered_copies`).
    """
    flagged = holdout_flag(numbered_copies(films), "id", holdout)
    split = assign_split(flagged, list(SPLIT_KEY), train_fraction, seed)
    return split.withColumn(
        "split", F.when(F.col("__holdout"), F.lit("holdout")).otherwise(F.col("split"))
    ).drop("__holdout")


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Each extracted film labelled 'train', 'test' or 'holdout'."""
    catalog = load_catalog(spark, data_dir)
    films = extract(catalog).select("id", "ratings")
    return with_split(films, catalog.holdout, seed=seed).select("id", "ratings", "split")

"""How many rows each stage sets aside, and why, so losses can be tracked across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.plans.extraction import JOINED_FILMS_SQL, PRESENT_SQL, extraction_frames
from cinemetric.plans.preparation import QUARANTINE_REASON, numeric_rows
from cinemetric.plans.reports import WITH_FILMS
from cinemetric.functions.checks import PADDED_DECIMAL_PATTERN
from cinemetric.sources.catalog import load_catalog


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, reason, n): rows quarantined by the extraction and by the feature preparation."""
    frames = extraction_frames(load_catalog(spark, data_dir, with_holdout=False))
    extraction = frames.quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit("extraction").alias("stage"), "reason", "n"
    )
    rows = numeric_rows(frames.extracted)
    not_numeric = rows.where(F.col("year").isNull() | F.col("duration_value").isNull())
    preparation = not_numeric.agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 0).select(
        F.lit("preparation").alias("stage"), F.lit(QUARANTINE_REASON).alias("reason"), "n"
    )
    return extraction.unionByName(preparation)


_COMPLETE_SQL = f"SELECT * FROM ({JOINED_FILMS_SQL}) j WHERE {PRESENT_SQL}"
QUARANTINE_SUMMARY_SQL = WITH_FILMS + f"""
, complete AS ({_COMPLETE_SQL}),
tagged AS (
  SELECT CASE
    WHEN NOT (regexp_matches(isAdult, '^[+-]?[0-9]+$') AND TRY_CAST(isAdult AS INTEGER) IS NOT NULL)
      THEN 'isAdult_not_integer'
    WHEN NOT regexp_matches(averageRating, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
      THEN 'averageRating_not_decimal'
  END AS reason FROM complete
)
SELECT 'extraction' AS stage, reason, count(*)::BIGINT AS n FROM tagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'preparation', '{QUARANTINE_REASON}', n FROM (
  SELECT count(*)::BIGINT AS n FROM films
  WHERE NOT (regexp_matches(startYear, '{PADDED_DECIMAL_PATTERN}') AND regexp_matches(duration, '{PADDED_DECIMAL_PATTERN}'))
) WHERE n > 0
"""

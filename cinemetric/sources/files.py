"""Delimited text and Parquet stage tables.

Stage tables are the only link between the extraction, preparation and
modelling jobs.  Writes replace the target folder through Spark's commit
protocol, so a rerun after a failure yields the whole table once, never a
partial or doubled one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinemetric.session import fresh_path

NULL_MARKER = "\\N"


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, quote: str = "",
             mode: str = "FAILFAST") -> DataFrame:
    """Read tab-separated text with a header line, where ``\\N`` marks null.

    ``quote=""`` turns quoting off, so a title that opens a quote and never
    closes it stays an ordinary value instead of swallowing the rest of the
    line.  Empty fields come back as null.  The schema is declared, never
    inferred; columns are bound by position, the header line is skipped.
    ``mode="FAILFAST"`` stops on a line with the wrong number of fields; with
    ``quote='"'`` use ``mode="PERMISSIVE"``, where such a line keeps its
    swallowed field and nulls in the fields it lost.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "true")
        .option("nullValue", NULL_MARKER)
        .option("quote", quote)
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", mode)
        .csv(path)
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated text with a header, ``\\N`` for null, no quoting or escaping.

    Empty strings are written as empty fields.  Fails if the folder exists.
    """
    (
        df.write.option("sep", "\t")
        .option("header", "true")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("quote", "")
        .option("escape", "")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace a stage table with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table written by :func:`write_table`."""
    return spark.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared folder and read it from there.

    For rows that several jobs read: they are computed once, outlive lost
    executors, and hold no executor memory that someone would have to free.
    """
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return read_stage(df.sparkSession, path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export rows as comma-separated text with a header; refuses an existing folder."""
    df.write.option("header", "true").mode("errorifexists").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").csv(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL under ``name`` and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df

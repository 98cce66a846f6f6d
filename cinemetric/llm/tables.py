"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinemetric.session import fresh_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: compressed, safe from lost executors, and of known size."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)

"""Held-out rows and bounded training samples of labelled rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def held_out(id_col: str) -> Column:
    """Whether a row is kept for testing: a quarter of the rows, by the checksum of their id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2, F.lit(False))


def bounded_sample(rows: DataFrame, label_col: str, key_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all where there are fewer.

    Rows are chosen by a hash of their key, so the choice is repeatable.  Adds
    ``weight``, how many rows each chosen one stands for.  Rows without a label
    are left out.  Labels must be few.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    steps = {r[0]: min(_STEPS, max(1, per_label * _STEPS // r[1])) for r in rows.groupBy(label_col).count().collect()}
    taken = reduce(lambda so_far, s: F.when(F.col(label_col) == s[0], s[1]).otherwise(so_far), steps.items(), F.lit(_STEPS))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key_col)), F.lit(_STEPS)) < taken).withColumn("weight", F.lit(float(_STEPS)) / taken)

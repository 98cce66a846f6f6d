"""Numeric feature operators: min-max scaling, embeddings, assembling, statistics.

Fitted pieces (scalers, embeddings) are pyspark.ml models so they can be
saved, reloaded and applied to new rows, for example by the streaming scorer.
Vector columns are converted to and from plain double arrays with the
JVM-side ``array_to_vector`` / ``vector_to_array`` functions, never a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import checks

SCALE_MIN = -1.0
SCALE_MAX = 1.0


def numeric_value(c: str) -> Column:
    """A raw string read as a number, or null when it is not a decimal number."""
    return F.when(checks.is_padded_decimal(c), checks.to_double(c))


def scalar_vector(cols: Sequence[str], out: str) -> Column:
    """Pack numeric columns into one ml vector column."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias(out)


def fit_min_max(df: DataFrame, cols: Sequence[str], lo: float = SCALE_MIN, hi: float = SCALE_MAX) -> MinMaxScalerModel:
    """Fit one scaler over several numeric columns at once (one pass for all minima and maxima)."""
    packed = df.select(scalar_vector(cols, "__raw"))
    return MinMaxScaler(inputCol="__raw", outputCol="__scaled", min=lo, max=hi).fit(packed)


def apply_min_max(df: DataFrame, model: MinMaxScalerModel, cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """Scale ``cols`` linearly so the fitted minimum maps to lo and maximum to hi; a constant column gives the midpoint."""
    packed = df.withColumn("__raw", scalar_vector(cols, "__raw"))
    scaled = model.transform(packed).withColumn("__arr", vector_to_array("__scaled"))
    return scaled.withColumns({o: F.col("__arr")[i] for i, o in enumerate(outs)}).drop("__raw", "__scaled", "__arr")


# Feature order of the formula-style model input: every prepared column but id and label, in table order.
TABLE_ORDER = (
    "nb_words_title", "isAdult", "nb_genres", "nb_directors", "nb_writers",
    "titleVec", "directorsVec", "writersVec", "genresVec", "startYearNormalize", "durationNormalize",
)
# Feature order of the assembled clustering input, flag first.
ASSEMBLER_ORDER = (
    "isAdult", "nb_words_title", "nb_genres", "nb_directors", "nb_writers",
    "titleVec", "directorsVec", "writersVec", "genresVec", "startYearNormalize", "durationNormalize",
)
VECTOR_COLUMNS = ("titleVec", "directorsVec", "writersVec", "genresVec")


def feature_array(order: Sequence[str] = ASSEMBLER_ORDER) -> Column:
    """Concatenate scalar and array feature columns, in order, into one array<double>."""
    parts = [
        F.col(c).cast("array<double>") if c in VECTOR_COLUMNS else F.array(F.col(c).cast("double"))
        for c in order
    ]
    return F.concat(*parts)


def feature_vector(order: Sequence[str] = ASSEMBLER_ORDER) -> Column:
    """The same concatenation as an ml vector, for estimators."""
    return array_to_vector(feature_array(order))


def vector_of(df: DataFrame, columns: Sequence[str]) -> Column:
    """An ml vector from numeric and array columns of ``df``, in the given order."""
    types = dict(df.dtypes)
    parts = [
        F.col(c).cast("array<double>") if types[c].startswith("array") else F.array(F.col(c).cast("double"))
        for c in columns
    ]
    return array_to_vector(F.concat(*parts))

"""Numeric views of the films: scaled year and duration, correlations, principal components."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.checks import PADDED_DECIMAL_PATTERN
from cinemetric.operators.features import apply_min_max, fit_min_max, numeric_value, scalar_vector
from cinemetric.plans.extraction import extracted_films
from cinemetric.plans.reports import WITH_FILMS
from cinemetric.sources.files import staged

CORRELATION_VARIABLES = (
    "isAdult", "nb_words_title", "nb_genres", "nb_directors", "nb_writers", "year", "duration", "ratings",
)
PCA_FEATURES = CORRELATION_VARIABLES[:-1]


def numeric_films(films: DataFrame) -> DataFrame:
    """Extracted films whose year and duration both read as numbers, with those numbers as doubles."""
    return (
        films.withColumn("year", numeric_value("startYear"))
        .withColumn("duration", numeric_value("duration"))
        .where(F.col("year").isNotNull() & F.col("duration").isNotNull())
    )


def scale_year_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and duration of each film, and each rescaled linearly to [-1, 1]."""
    rows = staged(numeric_films(extracted_films(spark, data_dir)).select("id", "year", "duration"), "film-years")
    model = fit_min_max(rows, ["year", "duration"])
    return apply_min_max(rows, model, ["year", "duration"], ["year_scaled", "duration_scaled"])


_NUM = f"regexp_matches(startYear, '{PADDED_DECIMAL_PATTERN}') AND regexp_matches(duration, '{PADDED_DECIMAL_PATTERN}')"
NUMERIC_FILMS_SQL = WITH_FILMS + f"""
, nums AS (
  SELECT *, CAST(regexp_replace(startYear, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS year,
         CAST(regexp_replace(duration, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS duration_value
  FROM films WHERE {_NUM}
)
"""


def _scaled_sql(c: str) -> str:
    return (
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE "
        f"2 * ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) - 1 END"
    )


SCALE_YEAR_DURATION_SQL = NUMERIC_FILMS_SQL + f"""
SELECT id, year, duration_value AS duration, {_scaled_sql('year')} AS year_scaled,
       {_scaled_sql('duration_value')} AS duration_scaled
FROM nums
"""


def correlation_matrix(df: DataFrame, variables) -> DataFrame:
    """(a, b, r): Pearson correlation of every ordered pair of ``variables``.

    The variables are packed into a vector and Spark's correlation statistic
    aggregates them into a small matrix (variables x variables), the only
    thing that reaches the driver.  It reads ``df`` several times, so ``df``
    should be cheap to read.  r is NaN when either variable has
    zero variance, the diagonal included.
    """
    variables = list(variables)
    packed = df.select(scalar_vector(variables, "__v"))
    matrix = Correlation.corr(packed, "__v", "pearson").first()[0].toArray()
    # The diagonal is 1 by definition, so a variable without variance has to be found by its range.
    varies = df.agg(*[(F.min(v) < F.max(v)).alias(v) for v in variables]).first()
    data = [
        (a, b, float(matrix[i][j]) if varies[a] and varies[b] else float("nan"))
        for i, a in enumerate(variables)
        for j, b in enumerate(variables)
    ]
    return df.sparkSession.createDataFrame(data, "a string, b string, r double")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the films' numeric features and rating (64 ordered pairs)."""
    rows = numeric_films(extracted_films(spark, data_dir)).select(*CORRELATION_VARIABLES)
    return correlation_matrix(staged(rows, "film-numbers"), CORRELATION_VARIABLES)


def _corr_sql(a: str, b: str) -> str:
    return (
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
        + ("1.0" if a == b else f"covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b}))")
        + " ELSE 'NaN'::DOUBLE END AS r FROM v"
    )


FEATURE_CORRELATIONS_SQL = NUMERIC_FILMS_SQL + ", v AS (SELECT " + ", ".join(
    f"{'duration_value' if c == 'duration' else c}::DOUBLE AS {c}" for c in CORRELATION_VARIABLES
) + " FROM nums)\n" + "\nUNION ALL\n".join(_corr_sql(a, b) for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES)


def principal_axes(df: DataFrame, features, k: int = 2) -> list[list[float]]:
    """Top-k unit eigenvectors of the features' covariance, each signed so its largest loading is positive."""
    packed = df.select(scalar_vector(features, "__x"))
    pcs = PCA(k=k, inputCol="__x", outputCol="__pc").fit(packed).pc.toArray()
    axes = []
    for j in range(k):
        column = [float(v) for v in pcs[:, j]]
        top = max(range(len(column)), key=lambda i: abs(column[i]))
        sign = 1.0 if column[top] >= 0 else -1.0
        axes.append([sign * v for v in column])
    return axes


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's raw, uncentred numeric features projected on the first two principal axes."""
    rows = staged(numeric_films(extracted_films(spark, data_dir)).select("id", *PCA_FEATURES), "film-numbers")
    axes = principal_axes(rows, PCA_FEATURES, 2)

    def dot(axis: list[float]):
        return sum((F.col(f).cast("double") * F.lit(w) for f, w in zip(PCA_FEATURES, axis)), F.lit(0.0))

    return rows.select("id", dot(axes[0]).alias("pc1"), dot(axes[1]).alias("pc2"))

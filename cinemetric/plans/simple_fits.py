"""Single-feature rating fits: a monotone fit on title length, a penalised line on running time."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.regression import POINT_WEIGHT, pooled_points
from cinemetric.plans.extraction import extracted_films
from cinemetric.plans.numeric import NUMERIC_FILMS_SQL, numeric_films
from cinemetric.plans.reports import WITH_FILMS
from cinemetric.sources.files import staged

# Elastic-net mixing values and penalties of the linear model grid.
ELASTIC_NET_VALUES = (0.0, 0.5, 1.0)
REG_VALUES = (0.1, 2.0)


def isotonic_rating_by_title_length(spark: SparkSession, data_dir: str, increasing: bool = True) -> DataFrame:
    """Least-squares monotone fit of rating on title word count, one row per observed count.

    The fit reads one weighted point per distinct word count, which gives the
    same line as all films would and keeps a common count out of a single task.
    """
    films = extracted_films(spark, data_dir).select(
        F.col("nb_words_title").cast("double").alias("x"), F.col("ratings").alias("y")
    )
    points = staged(pooled_points(films, F.col("x"), "x", "y"), "points")
    model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol=POINT_WEIGHT, isotonic=increasing).fit(points)
    return model.transform(points).select(F.col("x").cast("int").alias("nb_words_title"), "prediction")


ISOTONIC_RATING_BY_TITLE_LENGTH_SQL = WITH_FILMS + """
, xs AS (SELECT nb_words_title AS x, count(*) AS c, sum(ratings) AS s FROM films GROUP BY 1),
seg AS (
  SELECT a.x AS lo, b.x AS hi,
         (SELECT sum(s) / sum(c) FROM xs WHERE xs.x BETWEEN a.x AND b.x) AS m
  FROM xs a JOIN xs b ON a.x <= b.x
),
inner_min AS (
  SELECT xs.x, seg.lo, min(seg.m) AS mn FROM xs JOIN seg ON seg.lo <= xs.x AND seg.hi >= xs.x GROUP BY 1, 2
)
SELECT x::INTEGER AS nb_words_title, max(mn) AS prediction FROM inner_min GROUP BY x
"""


def elastic_net_line(stats: DataFrame, alphas=ELASTIC_NET_VALUES, lambdas=REG_VALUES) -> DataFrame:
    """Closed-form elastic-net line for one feature with standardised feature and label.

    ``stats`` is one row of mx, my, sx, sy (population) and cov.  With
    z = cov / sx: slope = sign(z) max(|z| - l a, 0) / (sx (1 + l (1 - a) / sy)),
    intercept = my - slope mx; a zero sx or sy gives slope 0.
    """
    z = F.try_divide(F.col("cov"), F.col("sx"))
    rows = []
    for a in alphas:
        for lam in lambdas:
            shrunk = F.signum(z) * F.greatest(F.abs(z) - F.lit(lam * a), F.lit(0.0))
            denom = F.col("sx") * (F.lit(1.0) + F.try_divide(F.lit(lam * (1.0 - a)), F.col("sy")))
            slope = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.try_divide(shrunk, denom)).otherwise(F.lit(0.0))
            rows.append(
                F.struct(
                    F.lit(float(a)).alias("elastic_net"),
                    F.lit(float(lam)).alias("reg"),
                    slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                )
            )
    return stats.select(F.inline(F.array(*rows)))


def line_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cov"),
    )


def linear_rating_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net line of rating on running time for the six penalty settings, from one pass."""
    rows = numeric_films(extracted_films(spark, data_dir))
    return elastic_net_line(line_stats(rows, "duration", "ratings"))


def _line_sql(a: float, lam: float) -> str:
    z = "(cov / sx)"
    slope = (
        f"CASE WHEN sx > 0 AND sy > 0 THEN sign({z}) * greatest(abs({z}) - {lam * a}, 0) "
        f"/ (sx * (1 + {lam * (1 - a)} / sy)) ELSE 0.0 END"
    )
    return f"SELECT {a}::DOUBLE AS elastic_net, {lam}::DOUBLE AS reg, {slope} AS slope, my - ({slope}) * mx AS intercept FROM st"


LINEAR_RATING_BY_DURATION_SQL = NUMERIC_FILMS_SQL + """
, st AS (SELECT avg(duration_value) AS mx, avg(ratings) AS my, stddev_pop(duration_value) AS sx,
                stddev_pop(ratings) AS sy, covar_pop(duration_value, ratings) AS cov FROM nums)
""" + "\nUNION ALL\n".join(_line_sql(a, lam) for a in ELASTIC_NET_VALUES for lam in REG_VALUES)

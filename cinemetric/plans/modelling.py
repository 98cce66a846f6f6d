"""Model comparison: tune five rating regressors on one split and score them.

The prepared films minus the hold-out list are split once, by a key hash,
into about 70% training and 30% test rows shared by every model.  Each model
is tuned by 3-fold cross-validation on the training rows (folds also from a
key hash), refitted with its best setting on all training rows and scored on
the test rows.  The tuned models are kept so that test, hold-out and
streaming rows can be scored without refitting.

The split rows are prepared once by :func:`film_rows` and cached while models
are fitted on them: the grid is 26 settings x 3 folds, and every fit rereads
them.  Callers hold these rows and the :class:`Comparison` made from them, so
several reports can share one search, and release the cache when done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.operators import regression
from cinemetric.operators.evaluation import grouped_metrics, metric_columns, uniform_prediction
from cinemetric.operators.profiling import exact_median
from cinemetric.operators.features import ASSEMBLER_ORDER, TABLE_ORDER, feature_array, feature_vector
from cinemetric.operators.sampling import VALIDATION_SALT, fold_of, uniform_from_key
from cinemetric.operators.regression import Candidate
from cinemetric.operators.relational import sort_limit
from cinemetric.operators.tuning import SearchResult, cross_validate, refit, refit_all, validation_split
from cinemetric.plans.baselines import CONSTANTS, RANDOM_RANGE, RANDOM_SEED
from cinemetric.plans.preparation import FeatureModels, prepare
from cinemetric.plans.extraction import extract
from cinemetric.plans.splits import SPLIT_KEY, SPLIT_SEED, TRAIN_FRACTION, with_split
from cinemetric.session import fresh_path
from cinemetric.sources.catalog import load_catalog
from cinemetric.sources.files import export_csv, read_exported_csv, staged

LABEL = "ratings"
FOLDS = 3
VALIDATION_FRACTION = 0.75
# Index of nb_words_title in the formula-order features, the isotonic model's input.
ISOTONIC_FEATURE = TABLE_ORDER.index("nb_words_title")
MODEL_NAMES = tuple(c.name for c in regression.compared_candidates())
# Folder, below a model folder, holding the feature models the tuned models were trained on.
FEATURES_SUBDIR = "features"


@dataclass
class FilmRows:
    """Split films with their features, cached until released; a ``with`` block releases them.

    Tables built from the rows stay valid afterwards: they then read the
    stored copy in the shared folder.
    """

    rows: DataFrame
    train_rows: int
    test_rows: int
    feature_models: FeatureModels | None = None

    def part(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)

    @property
    def train(self) -> DataFrame:
        return self.part("train")

    @property
    def test(self) -> DataFrame:
        return self.part("test")

    @property
    def holdout(self) -> DataFrame:
        return self.part("holdout")

    def release(self) -> None:
        self.rows.unpersist()

    def __enter__(self) -> FilmRows:
        return self

    def __exit__(self, *_) -> None:
        self.release()


@dataclass
class Comparison:
    """Search results and tuned models of one comparison, with the rows that they were made from."""

    films: FilmRows
    searches: dict[str, SearchResult]
    models: dict[str, Model]

    def predictions(self, rows: DataFrame) -> DataFrame:
        """(id, model, ratings, prediction) of every tuned model on ``rows``."""
        out = None
        for name in MODEL_NAMES:
            scored = self.models[name].transform(rows).select(
                "id", F.lit(name).alias("model"), LABEL, F.col("prediction").cast("double")
            )
            out = scored if out is None else out.unionByName(scored)
        return out

    def save(self, model_dir: str) -> None:
        """Keep the tuned models, and the feature models they were trained on, in ``model_dir``.

        Existing model folders are never replaced: saving into a folder that
        already holds a model fails.
        """
        for name, model in self.models.items():
            model.save(f"{model_dir}/{name}")
        if self.films.feature_models is not None:
            self.films.feature_models.save(f"{model_dir}/{FEATURES_SUBDIR}")


def modelling_rows(prepared: DataFrame, holdout: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Prepared films with split, fold, formula-order ``features`` and assembler-order ``cluster_features``."""
    split = with_split(prepared, holdout, TRAIN_FRACTION, seed)
    return split.select(
        *SPLIT_KEY,
        "split",
        fold_of(list(SPLIT_KEY), FOLDS, seed).alias("fold"),
        feature_vector(TABLE_ORDER).alias("features"),
        feature_array(ASSEMBLER_ORDER).alias("cluster_features"),
    )


# Rows per partition of the persisted modelling rows.  Many concurrent fits
# already keep the cores busy, so small tables do best in few partitions.
ROWS_PER_PARTITION = 20_000


def training_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` modelling rows: one per block of rows, at most four per core."""
    cap = 4 * max(1, spark.sparkContext.defaultParallelism)
    return max(1, min(cap, -(-rows // ROWS_PER_PARTITION)))


def film_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> FilmRows:
    """Prepare and split the films in ``data_dir``; fits no rating model."""
    catalog = load_catalog(spark, data_dir)
    prep = prepare(extract(catalog))
    return cached_rows(modelling_rows(prep.prepared, catalog.holdout, seed), prep.models)


def cached_rows(rows: DataFrame, feature_models: FeatureModels | None = None) -> FilmRows:
    """Write modelling rows to the shared folder and cache them, spread evenly, for the fits that reread them."""
    stored = staged(rows, "modelling-rows")
    counts = {r.split: r["count"] for r in stored.groupBy("split").count().collect()}
    # Partitions are sized by rows and filled round-robin, so copies of one film cannot crowd one of them.
    spread = stored.repartition(training_partitions(rows.sparkSession, sum(counts.values()))).persist(StorageLevel.MEMORY_AND_DISK)
    return FilmRows(spread, counts.get("train", 0), counts.get("test", 0), feature_models)


def search(films: FilmRows, candidates: list[Candidate], parallelism: int = 8) -> dict[str, SearchResult]:
    """Cross-validate the settings of the given models on the training films."""
    return cross_validate(films.train, candidates, "fold", FOLDS, "features", LABEL, parallelism)


def compare(films: FilmRows, parallelism: int = 8) -> Comparison:
    """Tune the five models and refit each with its best setting."""
    searches = search(films, regression.compared_candidates(ISOTONIC_FEATURE), parallelism)
    return Comparison(films, searches, refit_all(searches, films.train, "features", LABEL, parallelism))


def comparison_summary(comp: Comparison) -> DataFrame:
    """Per model: chosen setting, its mean CV RMSE and the test RMSE, MSE, MAE and R2."""
    films = comp.films
    metrics = grouped_metrics(comp.predictions(films.test), "model", LABEL, "prediction")
    chosen = films.rows.sparkSession.createDataFrame(
        [
            (name, regression.describe(comp.searches[name].best_setting),
             float(comp.searches[name].scores[comp.searches[name].best_index]))
            for name in MODEL_NAMES
        ],
        "model string, best_setting string, cv_rmse double",
    )
    return chosen.join(metrics, "model", "left").select(
        "model", "best_setting", "cv_rmse",
        F.col("rmse").alias("test_rmse"), F.col("mse").alias("test_mse"),
        F.col("mae").alias("test_mae"), F.col("r2").alias("test_r2"),
        F.lit(films.train_rows).cast("bigint").alias("train_rows"),
        F.lit(films.test_rows).cast("bigint").alias("test_rows"),
    )


def best_model(comp: Comparison) -> str:
    """The model with the lowest test error."""
    errors = grouped_metrics(comp.predictions(comp.films.test), "model", LABEL, "prediction")
    return sort_limit(errors, ["rmse"], 1, tie_break=["model"]).first().model


def compare_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Tune and compare the five models, and keep them in ``model_dir``; see :func:`comparison_summary`."""
    with film_rows(spark, data_dir) as films:
        comp = compare(films)
        comp.save(model_dir or fresh_path(spark, "tuned-models"))
        return comparison_summary(comp)


_TYPES = {"double": T.DoubleType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType()}


def _settings_table(spark: SparkSession, result: SearchResult, columns: list[tuple[str, str, str]],
                    score_name: str = "mean_cv_rmse") -> DataFrame:
    """One row per setting: the named parameters, the score and whether it was chosen."""
    best = result.best_index
    schema = T.StructType(
        [T.StructField(out, _TYPES[kind], True) for _, out, kind in columns]
        + [T.StructField(score_name, T.DoubleType(), True), T.StructField("chosen", T.BooleanType(), False)]
    )
    data = [
        tuple(setting[param] for param, _, _ in columns) + (result.scores[i], i == best)
        for i, setting in enumerate(result.candidate.settings)
    ]
    return spark.createDataFrame(data, schema)


def _search_one(spark: SparkSession, data_dir: str, candidate: Candidate) -> SearchResult:
    with film_rows(spark, data_dir) as films:
        return search(films, [candidate])[candidate.name]


def tune_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of the six elastic-net settings; the lowest is chosen."""
    result = _search_one(spark, data_dir, regression.linear_regression())
    return _settings_table(spark, result, [("elasticNetParam", "elastic_net", "double"), ("regParam", "reg", "double")])


def tune_glm_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of twelve generalised linear models; failed fits score null."""
    result = _search_one(spark, data_dir, regression.generalized_linear_regression())
    return _settings_table(
        spark, result, [("family", "family", "string"), ("link", "link", "string"), ("regParam", "reg", "double")]
    )


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of a regression tree at depths 10 and 25."""
    result = _search_one(spark, data_dir, regression.decision_tree())
    return _settings_table(spark, result, [("maxDepth", "max_depth", "int")])


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of random forests over depth and number of trees."""
    result = _search_one(spark, data_dir, regression.random_forest())
    return _settings_table(spark, result, [("maxDepth", "max_depth", "int"), ("numTrees", "num_trees", "int")])


def tune_isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of the increasing and decreasing monotone fits on title word count."""
    result = _search_one(spark, data_dir, regression.isotonic_regression(ISOTONIC_FEATURE))
    return _settings_table(spark, result, [("isotonic", "increasing", "boolean")])


def tune_gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV RMSE of boosted trees at depths 10 and 25, and the chosen depth's test RMSE."""
    with film_rows(spark, data_dir) as films:
        result = search(films, [regression.gbt_regression()])["gbt_regression"]
        model = refit(result, films.train, "features", LABEL)
        test_rmse = model.transform(films.test).agg(
            F.sqrt(F.avg((F.col(LABEL) - F.col("prediction")) ** 2))
        ).first()[0]
    table = _settings_table(spark, result, [("maxDepth", "max_depth", "int")])
    return table.withColumn("test_rmse", F.when(F.col("chosen"), F.lit(test_rmse)).cast("double"))


def train_validation_split_search(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """All 26 settings scored on one 75/25 fitting / validation split of the training rows."""
    u = uniform_from_key(list(SPLIT_KEY), VALIDATION_SALT, seed)
    with film_rows(spark, data_dir) as films:
        results = validation_split(films.train.where(u < VALIDATION_FRACTION), films.train.where(u >= VALIDATION_FRACTION),
                                   regression.compared_candidates(ISOTONIC_FEATURE), "features", LABEL)
    data = []
    for name in MODEL_NAMES:
        r = results[name]
        best = r.best_index
        for i, setting in enumerate(r.candidate.settings):
            data.append((name, regression.describe(setting), r.scores[i], i == best))
    return spark.createDataFrame(data, "model string, setting string, validation_rmse double, chosen boolean")


def score_test_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test film's rating next to each tuned model's prediction."""
    with film_rows(spark, data_dir) as films:
        return compare(films).predictions(films.test)


def score_holdout_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hold-out film's rating next to each tuned model's prediction."""
    with film_rows(spark, data_dir) as films:
        return compare(films).predictions(films.holdout)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of the five tuned models next to constant, median and random predictors."""
    with film_rows(spark, data_dir) as films:
        return baseline_errors(compare(films))


def baseline_errors(comp: Comparison) -> DataFrame:
    """Test errors of tuned models next to those of constant, median and random predictors."""
    films = comp.films
    models = grouped_metrics(comp.predictions(films.test), "model", LABEL, "prediction").select(
        F.col("model").alias("predictor"), F.lit("model").alias("kind"), "mse", "rmse", "mae", "r2"
    )
    median = exact_median(films.train, LABEL)
    test = films.test.select(LABEL)
    guesses = {f"constant_{int(c)}": F.lit(float(c)) for c in CONSTANTS}
    guesses["median"] = F.lit(median).cast("double")
    guesses["random"] = uniform_prediction(*RANDOM_RANGE, RANDOM_SEED)
    one_row = test.withColumn("__random", guesses.pop("random")).agg(
        *[m for i, (name, pred) in enumerate(guesses.items()) for m in metric_columns(LABEL, pred, f"_{i}")],
        *metric_columns(LABEL, "__random", "_r"),
    )
    names = list(guesses) + ["random"]
    suffixes = [f"_{i}" for i in range(len(guesses))] + ["_r"]
    baselines = one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("predictor"), F.lit("baseline").alias("kind"),
                        *[F.col(m + s).alias(m) for m in ("mse", "rmse", "mae", "r2")],
                    )
                    for name, s in zip(names, suffixes)
                ]
            )
        )
    )
    return models.unionByName(baselines)


EXPORT_SCHEMA = T.StructType([T.StructField("ratings", T.DoubleType()), T.StructField("prediction", T.DoubleType())])


def export_test_predictions_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the best model's test labels and predictions as headed CSV; refuses an existing folder."""
    with film_rows(spark, data_dir) as films:
        return export_best_predictions(compare(films), path or fresh_path(spark, "test-predictions-csv"))


def export_best_predictions(comp: Comparison, path: str) -> DataFrame:
    """Write the test labels and predictions of the model with the lowest test RMSE to ``path``, and read them back."""
    scored = comp.predictions(comp.films.test)
    export_csv(scored.where(F.col("model") == best_model(comp)).select(LABEL, "prediction"), path)
    return read_exported_csv(scored.sparkSession, path, EXPORT_SCHEMA)


def holdout_prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out film: its rating and the lowest, highest, mean and spread of the five models' predictions."""
    scored = score_holdout_titles(spark, data_dir)
    return scored.groupBy("id", LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_predictions"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_pop("prediction").alias("stddev_pop_prediction"),
    )

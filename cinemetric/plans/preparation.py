"""Preparation: extracted films to the 22-value numeric feature table.

Title words lose English stop words; the title words, directors, writers and
genres each get their own skip-gram embedding (sizes 3, 4, 5 and 3) averaged
per film; year and running time are scaled linearly to [-1, 1].  Films whose
year or running time is not a number are quarantined and left out.

The fitted embeddings and scaler are kept together as :class:`FeatureModels`
so new films (for example rows arriving on a stream) can be turned into the
same features without refitting.  By default everything is fitted on all
films; :func:`prepare_features_train_only` fits on training films only so
test and hold-out films cannot leak into the features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import MinMaxScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.embedding import TokenVectors, embed, fit_embeddings
from cinemetric.operators.features import ASSEMBLER_ORDER, apply_min_max, feature_array, fit_min_max, numeric_value
from cinemetric.operators.text_features import remove_stop_words
from cinemetric.plans.extraction import extract
from cinemetric.plans.splits import SPLIT_SEED, TRAIN_FRACTION, with_split
from cinemetric.session import fresh_path
from cinemetric.sources.catalog import load_catalog
from cinemetric.sources.files import read_stage, staged, write_table

# (list column, output column, vector size) of the four embeddings.
EMBEDDINGS = (
    ("title_no_stop", "titleVec", 3),
    ("directors", "directorsVec", 4),
    ("writers", "writersVec", 5),
    ("genres", "genresVec", 3),
)
SCALED = (("year", "startYearNormalize"), ("duration_value", "durationNormalize"))

PREPARED_COLUMNS = [
    "id", "nb_words_title", "isAdult", "nb_genres", "ratings", "nb_directors", "nb_writers",
    "titleVec", "directorsVec", "writersVec", "genresVec", "startYearNormalize", "durationNormalize",
]
QUARANTINE_REASON = "year_or_duration_not_number"


@dataclass
class FeatureModels:
    """The fitted pieces of the preparation: four embeddings and one scaler."""

    embeddings: dict[str, TokenVectors]
    scaler: MinMaxScalerModel

    def save(self, path: str) -> None:
        """Write the five models below ``path``; fails rather than replace an existing model."""
        save_embeddings(self.embeddings, path)
        self.scaler.write().save(f"{path}/scaler")

    @classmethod
    def load(cls, path: str) -> FeatureModels:
        embeddings = {list_col: TokenVectors.load(f"{path}/{out}", size) for list_col, out, size in EMBEDDINGS}
        return cls(embeddings, MinMaxScalerModel.load(f"{path}/scaler"))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Prepared feature rows from numeric films (see :func:`numeric_rows`)."""
        out = remove_stop_words(rows, "title", "title_no_stop")
        for list_col, vec_col, _ in EMBEDDINGS:
            out = embed(out, self.embeddings[list_col], list_col, vec_col)
        out = apply_min_max(out, self.scaler, [c for c, _ in SCALED], [o for _, o in SCALED])
        return out


def numeric_rows(extracted: DataFrame) -> DataFrame:
    """Extracted films with year and duration read as numbers (null when not a number)."""
    return extracted.withColumn("year", numeric_value("startYear")).withColumn(
        "duration_value", numeric_value("duration")
    )


def _is_numeric() -> F.Column:
    return F.col("year").isNotNull() & F.col("duration_value").isNotNull()


def fit_list_embeddings(rows: DataFrame, seed: int = 42) -> dict[str, TokenVectors]:
    """Fit the four list embeddings on rows whose titles have lost their stop words."""
    return fit_embeddings(rows, {list_col: size for list_col, _, size in EMBEDDINGS}, seed=seed)


def save_embeddings(embeddings: dict[str, TokenVectors], path: str) -> None:
    """Write each list's token vectors below ``path``, named for the feature that they give."""
    for list_col, out, _ in EMBEDDINGS:
        embeddings[list_col].save(f"{path}/{out}")


def fit_feature_models(rows: DataFrame, seed: int = 42) -> FeatureModels:
    """Fit the four embeddings and the scaler on ``rows`` (numeric films)."""
    embeddings = fit_list_embeddings(remove_stop_words(rows, "title", "title_no_stop"), seed=seed)
    return FeatureModels(embeddings, fit_min_max(rows, [c for c, _ in SCALED]))


@dataclass
class Preparation:
    prepared: DataFrame
    quarantine: DataFrame
    models: FeatureModels


def prepare(extracted: DataFrame, fit_filter: F.Column | None = None, seed: int = 42,
            keep: tuple[str, ...] = ()) -> Preparation:
    """Prepare features; models are fitted on the rows matching ``fit_filter`` (all rows if None).

    The extraction runs once: its rows are written to the shared folder, and
    the five fits, the features and the quarantine all read them from there.
    """
    rows = staged(numeric_rows(extracted), "numeric-films")
    good = rows.where(_is_numeric())
    fit_rows = good if fit_filter is None else good.where(fit_filter)
    models = fit_feature_models(fit_rows, seed=seed)
    prepared = models.transform(good).select(*keep, *PREPARED_COLUMNS)
    quarantine = rows.where(~_is_numeric()).withColumn("reason", F.lit(QUARANTINE_REASON)).drop(
        "year", "duration_value"
    )
    return Preparation(prepared, quarantine, models)


def _write_preparation(spark: SparkSession, prep: Preparation, output_path: str | None,
                       quarantine_path: str | None, model_dir: str | None) -> DataFrame:
    output_path = output_path or fresh_path(spark, "prepared")
    quarantine_path = quarantine_path or fresh_path(spark, "preparation-quarantine")
    model_dir = model_dir or fresh_path(spark, "feature-models")
    write_table(prep.prepared, output_path)
    write_table(prep.quarantine, quarantine_path)
    prep.models.save(model_dir)
    return read_stage(spark, output_path)


def prepare_features(spark: SparkSession, data_dir: str, output_path: str | None = None,
                     quarantine_path: str | None = None, model_dir: str | None = None,
                     seed: int = 42) -> DataFrame:
    """Prepare the feature table of all extracted films, store it and keep the fitted models."""
    extracted = extract(load_catalog(spark, data_dir, with_holdout=False))
    prep = prepare(extracted, seed=seed)
    return _write_preparation(spark, prep, output_path, quarantine_path, model_dir)


def prepared_films(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The prepared feature rows of all extracted films, without storing them."""
    return prepare(extract(load_catalog(spark, data_dir, with_holdout=False)), seed=seed).prepared


def prepare_features_train_only(spark: SparkSession, data_dir: str, output_path: str | None = None,
                                quarantine_path: str | None = None, model_dir: str | None = None,
                                seed: int = 42, split_seed: int = SPLIT_SEED) -> DataFrame:
    """Prepare features with embeddings and scaler fitted on training films only."""
    catalog = load_catalog(spark, data_dir)
    films = with_split(extract(catalog), catalog.holdout, TRAIN_FRACTION, split_seed)
    prep = prepare(films, fit_filter=F.col("split") == "train", seed=seed, keep=("split",))
    prepared = prep.prepared.select("id", "split", *PREPARED_COLUMNS[1:])
    prep = Preparation(prepared, prep.quarantine, prep.models)
    return _write_preparation(spark, prep, output_path, quarantine_path, model_dir)


def embed_token_lists(spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Each film's four list embeddings; the fitted vocabularies and vectors are kept in ``model_dir``."""
    extracted = extract(load_catalog(spark, data_dir, with_holdout=False))
    lists = [name for name, _, _ in EMBEDDINGS]
    rows = staged(remove_stop_words(extracted, "title", "title_no_stop").select("id", *lists), "token-lists")
    embeddings = fit_list_embeddings(rows, seed=seed)
    save_embeddings(embeddings, model_dir or fresh_path(spark, "embeddings"))
    out = rows
    for list_col, vec_col, _ in EMBEDDINGS:
        out = embed(out, embeddings[list_col], list_col, vec_col)
    return out.select("id", *[vec for _, vec, _ in EMBEDDINGS])


def assemble_feature_vectors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The 22-value model input of each prepared film, in assembler order, with the rating as label."""
    prepared = prepared_films(spark, data_dir, seed=seed)
    return prepared.select("id", feature_array(ASSEMBLER_ORDER).alias("features"), F.col("ratings").alias("label"))

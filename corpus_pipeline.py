"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, does its work on
all of them, and returns a table with the same columns; only the last returns
something else, the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.language import UNKNOWN, fit_document_languages, identify
from cinemetric.llm.near_duplicates import near_duplicate_groups
from cinemetric.llm.packing import pack_documents, tokenizer_file
from cinemetric.llm.secret_scan import mask_secrets
from cinemetric.llm.toxicity import REJECT_FROM, fit_toxicity
from cinemetric.session import checkpointed, fresh_path

#: Documents whose likeliest language has a lower probability have no clear language.
MIN_LANGUAGE_SCORE = 0.3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, going by the labels in the data folder."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).where(F.col("score") < REJECT_FROM).select("row.*")


def drop_unclear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = identify(docs, fit_document_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Of rows with the same id and text, one stays.  Documents without words all stay.
    """
    row_key = [F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")]
    found = checkpointed(near_duplicate_groups(docs).where("n_shingles > 0").groupBy(*row_key).agg(F.min("kept").alias("kept"), F.count("*").alias("n")))
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["hash"])
    single = docs.join(found.where("not kept or n > 1"), same, "left_anti")
    repeated = docs.join(found.where("kept and n > 1"), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

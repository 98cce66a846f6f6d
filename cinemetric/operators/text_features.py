"""Token-list features: stop-word removal and token statistics."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.stopwords import ENGLISH_STOP_WORDS


def stop_words_remover(input_col: str, output_col: str) -> StopWordsRemover:
    """Spark's remover with the default English list, ignoring case, keeping order."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=list(ENGLISH_STOP_WORDS),
        caseSensitive=False,
        locale="en_US",
    )


def remove_stop_words(df: DataFrame, input_col: str = "title", output_col: str = "title_no_stop") -> DataFrame:
    """Drop stop words from a token list; kept tokens keep their order and case, empty ones stay."""
    return stop_words_remover(input_col, output_col).transform(df)


def token_occurrences(df: DataFrame, lists: dict[str, str]) -> DataFrame:
    """(list_name, token): one row per token occurrence over several list columns."""
    structs = [F.struct(F.lit(name).alias("list_name"), F.col(c).alias("tokens")) for name, c in lists.items()]
    return (
        df.select(F.inline(F.array(*structs)))
        .select("list_name", F.explode("tokens").alias("token"))
    )

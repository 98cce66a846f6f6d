"""cinemetric: batch analytics over a film catalogue, built on Spark DataFrames and pyspark.ml.

The package turns three raw catalogue tables (titles, ratings, crews) into one
cleaned row per rated film, profiles those rows, derives a 22-value numeric
feature table, tunes and compares rating regressors against naive baselines,
clusters the films and profiles each cluster.  Every step is a function from
DataFrames (or a data folder) to DataFrames; no step creates a session.

Layout:
    sources/    reading and writing raw dumps, stage tables and CSV exports
    functions/  column expressions (text cleaning, tokenising, value checks, metrics)
    operators/  reusable DataFrame operators (joins, profiling, features, models)
    plans/      the end-to-end jobs and reports, each taking (spark, data_dir)
    streaming/  incremental versions of extraction, histogram and scoring
"""

__version__ = "0.1.0"

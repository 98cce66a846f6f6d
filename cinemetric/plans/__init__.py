"""End-to-end jobs and reports; each public query takes ``(spark, data_dir)``."""

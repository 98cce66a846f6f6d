"""Reusable DataFrame operators: relational steps, profiling, sampling, features, models."""

"""Incremental extraction, histogram and scoring over a stream of rating rows."""

"""Reusable DataFrame transformations.

Each operator takes and returns DataFrames and is written with native Spark
expressions only, so it composes with ``DataFrame.transform`` and lets Catalyst
plan the whole chain at once.
"""

"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame. ``queries`` holds the
ready-made jobs over a folder of tables.
"""

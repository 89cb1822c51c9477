"""Classifiers and embeddings: fitted on Spark, saved to a directory and applied to DataFrames."""

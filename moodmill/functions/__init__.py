"""JVM-native column expressions for batch and streaming DataFrames, plus matrix helpers."""

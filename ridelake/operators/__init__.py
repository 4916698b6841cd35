"""Batch transformations: DataFrame in, DataFrame out."""

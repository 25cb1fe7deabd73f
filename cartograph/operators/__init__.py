"""Operators: DataFrame-to-DataFrame transformations of each layer."""

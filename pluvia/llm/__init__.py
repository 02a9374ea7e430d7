"""Preparation of language-model training data: one module per operator, each on plain DataFrames."""

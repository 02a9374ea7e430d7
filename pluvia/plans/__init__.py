"""Queries and jobs: each is a function of (spark, source folder) returning a DataFrame."""

"""Runnable jobs: each reads the tables under a root folder and returns one
result DataFrame, with SQL of the same result where it can be stated."""

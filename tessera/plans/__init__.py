"""Composed jobs: the report build and the queries run over it."""

"""Readers for the source tables, from Parquet folders or from databases.

See :mod:`tessera.sources.tables` for the readers and
:mod:`tessera.sources.snapshot` for the typed snapshot of the sources.
"""

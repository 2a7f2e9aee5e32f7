"""Sinks: sheet cells, XLSX workbooks, CSV/Parquet folders and run manifests."""

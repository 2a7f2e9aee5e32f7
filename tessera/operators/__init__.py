"""DataFrame operators of the report: facts, catalog, layout, cells and pivot."""

"""Column functions used by the report: text rules, cell types and time slots."""

"""Shared SQL (DuckDB dialect) stating what the report queries return.

These common table expressions spell the report out literally: inner joins
that repeat facts per applicant, a window per code for the first row and a
dense layout x catalog grid. Query modules append their final SELECT; tests
run the text over the same tables and compare with the Spark result.
"""

REPORT_CTES = """
WITH files AS (
  SELECT f.tenant, f.id AS file_id, c.name AS pais, f.code, f.creation_date, f.status
  FROM case_file f
  JOIN classification c ON c.tenant = f.tenant AND c.id = f.classification_id
  WHERE f.active = 1
), facts AS (
  SELECT fi.tenant, fi.file_id, fi.pais, fi.code, fi.creation_date, fi.status,
         m.group_name, m.name AS variable, m.value, m.seq, m.written_at
  FROM files fi
  JOIN applicant a ON a.tenant = fi.tenant AND a.file_id = fi.file_id
  JOIN file_metadata m ON m.tenant = fi.tenant AND m.file_id = fi.file_id AND m.active = 1
), accepted AS (
  SELECT * FROM facts
  WHERE pais IS NOT NULL AND code IS NOT NULL AND creation_date IS NOT NULL
    AND status IS NOT NULL AND group_name IS NOT NULL AND variable IS NOT NULL
), catalog AS (
  SELECT tenant,
         CAST(row_number() OVER (PARTITION BY tenant ORDER BY group_name, variable) AS BIGINT) AS row_no,
         group_name, variable, substring(variable, 1, 100) AS alias
  FROM (SELECT DISTINCT tenant, group_name, variable FROM accepted) d
), keyed_catalog AS (
  SELECT *, CAST(row_no AS VARCHAR) || '_' || alias AS column_key FROM catalog
), targets AS (
  SELECT tenant, variable, min(row_no) AS target_row_no, CAST(count(*) AS BIGINT) AS n_groups
  FROM catalog GROUP BY tenant, variable
), layout AS (
  SELECT DISTINCT tenant, pais, code, creation_date, status FROM accepted
), first_rows AS (
  SELECT tenant, code, pais, creation_date, status, n_layout_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, code
                                 ORDER BY creation_date, pais, status) AS rn,
           CAST(count(*) OVER (PARTITION BY tenant, code) AS BIGINT) AS n_layout_rows
    FROM layout) x
  WHERE rn = 1
), cells AS (
  SELECT tenant, code, row_no, value, seq, file_id, written_at FROM (
    SELECT a.tenant, a.code, t.target_row_no AS row_no, coalesce(a.value, '') AS value,
           a.seq, a.file_id, a.written_at,
           row_number() OVER (PARTITION BY a.tenant, a.code, t.target_row_no
                              ORDER BY a.seq DESC, coalesce(a.value, '') DESC) AS rn
    FROM accepted a JOIN targets t ON t.tenant = a.tenant AND t.variable = a.variable) x
  WHERE rn = 1
), grid AS (
  SELECT l.tenant, l.pais, l.code, l.creation_date, l.status, k.row_no, k.column_key,
         CASE WHEN fr.code IS NOT NULL THEN coalesce(c.value, '') ELSE '' END AS text
  FROM layout l
  JOIN keyed_catalog k ON k.tenant = l.tenant
  LEFT JOIN first_rows fr ON fr.tenant = l.tenant AND fr.code = l.code AND fr.pais = l.pais
       AND fr.creation_date = l.creation_date AND fr.status = l.status
  LEFT JOIN cells c ON c.tenant = l.tenant AND c.code = l.code AND c.row_no = k.row_no
), report AS (
  SELECT tenant, pais, code, creation_date, status, list(text ORDER BY row_no) AS cells
  FROM grid GROUP BY tenant, pais, code, creation_date, status
)
"""


def report_sql(final_select: str) -> str:
    """The report CTEs followed by a query's own SELECT."""
    return REPORT_CTES + final_select

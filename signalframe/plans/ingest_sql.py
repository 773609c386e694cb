"""DuckDB reference queries for the jobs in :mod:`signalframe.plans.ingest`."""

from signalframe.plans.inputs_sql import DECIMAL_PATTERN, LINES_CTE

PARSE_CSV_LINES = (
    f"WITH {LINES_CTE} SELECT file_path, line_no, label, signal FROM valid_lines"
)

QUARANTINE_CSV_LINES = f"""
WITH {LINES_CTE},
invalid AS (
    SELECT file_path, line_no, CASE WHEN fields IS NULL OR fields = [''] THEN 0 ELSE len(fields) END AS n,
           list_position(list_transform(signal, lambda v: coalesce(isfinite(v), false)), false) - 1 AS bad
    FROM checked_lines WHERE NOT is_valid
)
SELECT file_path, line_no,
       CASE WHEN n = 0 THEN 'blank' WHEN n <> 188 THEN 'field_count'
            WHEN bad IS NOT NULL THEN 'bad_sample' ELSE 'bad_label' END AS reason,
       CAST(n AS INTEGER) AS n_fields,
       CAST(CASE WHEN n = 188 THEN coalesce(bad, 187) END AS INTEGER) AS bad_index
FROM invalid
"""

INFER_CSV_SCHEMA = f"""
WITH {LINES_CTE},
filled AS (SELECT * FROM split_lines WHERE fields <> ['']),
widths AS (SELECT file_path, arg_min(len(fields), line_no) AS width FROM filled GROUP BY ALL),
cells AS (
    SELECT file_path, width, unnest(range(width)) AS i, nullif(unnest(fields[1:width]), '') AS field
    FROM filled JOIN widths USING (file_path)
)
SELECT file_path, CAST(i AS INTEGER) AS column_index,
       CASE WHEN i = width - 1 THEN 'label' ELSE 'feat_c' || i END AS column_name,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '{DECIMAL_PATTERN}')) THEN 'double' ELSE 'string' END AS data_type,
       count(*) - count(field) AS n_empty
FROM cells GROUP BY file_path, width, i
"""

SOURCE_NAMING = f"""
WITH {LINES_CTE}
SELECT file_path, source_name, dataset,
       CASE WHEN split_part(source_name, '_', -1) = 'reduced' THEN 'reduced' ELSE 'full' END AS variant,
       min(file_path) OVER (PARTITION BY dataset) AS first_file, count(*) AS n_lines
FROM split_lines GROUP BY file_path, source_name, dataset
"""

UNION_SOURCES = f"""
WITH {LINES_CTE}
SELECT dataset, label, signal FROM valid_lines WHERE source_name IN ('ptbdb_normal', 'ptbdb_abnormal')
"""

DISTINCT_ROW_COUNT = f"""
WITH {LINES_CTE}
SELECT dataset, count(*) AS n_records, count(DISTINCT (label, signal)) AS n_distinct
FROM valid_lines GROUP BY ALL
"""

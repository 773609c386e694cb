"""DuckDB reference queries for the :mod:`signalframe.plans.preparing` results that do not depend on randomness."""

from signalframe.plans.inputs_sql import BEATS_CTE, LINES_CTE, class_cap_cte

PREPARE_PRESPLIT = f"""
WITH {LINES_CTE},
presplit AS (
    SELECT dataset, split_part(source_name, '_', 2) AS split, label
    FROM valid_lines WHERE source_name IN ('mitbih_train', 'mitbih_test')
),
{class_cap_cte("presplit")}
SELECT split, 'full' AS variant, label, n_records FROM capped
UNION ALL
SELECT split, 'reduced', label, n_kept FROM capped WHERE n_kept > 0
"""

OVERWRITE_PREPARED_TABLE = f"""
WITH {LINES_CTE}, {BEATS_CTE},
stored AS (
    SELECT dataset, split, false AS replaced, signal FROM packed WHERE (dataset, split) <> ('mitbih', 'test')
    UNION ALL
    SELECT 'mitbih', 'test', true, signal FROM valid_lines WHERE source_name = 'mitbih_test'
)
SELECT dataset, split, replaced, count(*) AS n_records,
       coalesce(sum(list_sum(list_filter(signal, lambda v: isfinite(v)))), 0) AS sample_sum
FROM stored GROUP BY ALL
"""

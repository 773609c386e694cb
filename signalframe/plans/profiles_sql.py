"""DuckDB reference queries for the jobs in :mod:`signalframe.plans.profiles`."""

from signalframe.plans.inputs_sql import BEATS_CTE, all_finite, class_cap_cte

CLASSES_CTE = f"""
{BEATS_CTE}, {class_cap_cte("listed")},
weights AS (
    SELECT dataset, label, sum(n_records) OVER own / (count(*) OVER own * n_records) AS weight
    FROM capped WHERE split = 'train' WINDOW own AS (PARTITION BY dataset)
)"""

ASSEMBLE_SIGNALS = f"""
WITH {BEATS_CTE}
SELECT beat_id, dataset, split, CASE WHEN label = floor(label) THEN TRY_CAST(label AS INTEGER) END AS label,
       CASE WHEN {all_finite("signal")} THEN signal END AS signal
FROM packed
"""

FILTER_BY_LABEL = f"""
SELECT beat_id, split, signal FROM ({ASSEMBLE_SIGNALS}) WHERE dataset = 'mitbih' AND label = 2
"""

DISTINCT_LABELS = """
SELECT DISTINCT b.dataset, b.label, c.label IS NOT NULL AS is_listed
FROM beats b LEFT JOIN class_names c ON b.dataset = c.dataset AND b.label = c.label
WHERE isfinite(b.label)
"""

DATASET_MANIFEST = f"""
WITH {BEATS_CTE}
SELECT dataset, split, count(*) AS n_records, count(DISTINCT label) FILTER (isfinite(label)) AS n_classes,
       count(*) FILTER (beat_id IN (SELECT beat_id FROM usable)) AS n_usable
FROM beats GROUP BY ALL
"""

NAMED_DISTRIBUTION = """
WITH present AS (SELECT dataset, split, label, count(*) AS n FROM beats WHERE isfinite(label) GROUP BY ALL),
named AS (SELECT * FROM (SELECT DISTINCT dataset, split FROM beats) JOIN class_names USING (dataset))
SELECT dataset, split, CAST(label AS DOUBLE) AS label, class_code, class_name, coalesce(n, 0) AS n_records,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY dataset, split) AS share
FROM present FULL JOIN named USING (dataset, split, label)
"""

CLASS_WEIGHTS = f"""
WITH {CLASSES_CTE}
SELECT dataset, label, n_records, weight FROM capped JOIN weights USING (dataset, label) WHERE split = 'train'
"""

ATTACH_CLASS_WEIGHTS = f"""
WITH {CLASSES_CTE} SELECT beat_id, dataset, split, weight FROM beats LEFT JOIN weights USING (dataset, label)
"""

CLASS_CAP = f"""
WITH {CLASSES_CTE}
SELECT dataset, split, CAST(count(*) AS INTEGER) AS n_classes, max(n_records) AS largest, second_largest, cap
FROM capped GROUP BY ALL
"""

IMBALANCE_REPORT = f"""
WITH {CLASSES_CTE}
SELECT dataset, split, label, class_name, n_records,
       n_records / sum(n_records) OVER (PARTITION BY dataset, split) AS share, weight, cap, n_kept
FROM capped JOIN class_names USING (dataset, label) LEFT JOIN weights USING (dataset, label)
"""

SELECT_VARIANT = f"""
WITH {CLASSES_CTE},
runs AS (SELECT *, coalesce(reduced AND dataset = 'mitbih', false) AS is_capped FROM training_runs),
sized AS (
    SELECT run_id, is_capped, reduced, validated,
           coalesce(sum(if(is_capped, n_kept, n_records)) FILTER (split = 'train'), 0) AS train,
           coalesce(sum(if(is_capped, n_kept, n_records)) FILTER (split = 'test'), 0) AS test
    FROM runs LEFT JOIN capped USING (dataset) GROUP BY ALL
)
SELECT run_id, if(is_capped, 'reduced', 'full') AS variant, reduced IS NOT TRUE AS weighted_loss,
       CAST(train - if(validated, train // 5, 0) AS BIGINT) AS n_train,
       CAST(if(validated, train // 5, 0) AS BIGINT) AS n_valid, CAST(test AS BIGINT) AS n_test
FROM sized
"""

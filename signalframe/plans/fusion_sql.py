"""DuckDB reference queries for the jobs in :mod:`signalframe.plans.fusion`."""

from signalframe.plans.inputs_sql import (
    BEATS_CTE,
    LOGITS_CTE,
    all_finite,
    summary_cte,
    argmax_sql,
)

FEATURES_CTE = f"""
entries AS (
    SELECT dataset, model, split_part(tensor, '.', 1) AS layer, len(shape) = 2 AS is_matrix,
           coalesce(shape[2], 1) AS width, unnest(range(len(weights))) AS i, unnest(weights) AS entry
    FROM model_tensors WHERE model IN ('concat', 'sum', 'attention')
),
layers AS (
    SELECT dataset, model, layer, i // width AS j, max(entry) FILTER (NOT is_matrix) AS bias,
           list(CAST(entry AS DOUBLE) ORDER BY i) FILTER (is_matrix) AS coefficients
    FROM entries GROUP BY ALL
),
intact_features AS MATERIALIZED (
    SELECT DISTINCT beat_id, dataset, view_name AS layer, CAST(hidden AS DOUBLE[]) AS hidden
    FROM view_features JOIN beats USING (beat_id)
    WHERE (view_name, len(hidden)) IN (('raw', 1280), ('spec', 2304)) AND {all_finite("hidden")}
),
projected AS (
    SELECT beat_id, dataset, model, layer, j, list_dot_product(coefficients, hidden) + bias AS feature
    FROM intact_features JOIN layers USING (dataset, layer)
),
paired AS (
    SELECT beat_id, dataset, model, j, r.feature AS raw, s.feature AS spec
    FROM (FROM projected WHERE layer = 'raw') r
    JOIN (FROM projected WHERE layer = 'spec') s USING (beat_id, dataset, model, j)
),
scalars AS (
    SELECT dataset, model, max(weights[1]) FILTER (tensor = 'alpha') AS alpha,
           max(weights[1]) FILTER (tensor = 'beta') AS beta
    FROM model_tensors WHERE model = 'attention' GROUP BY ALL
),
fused AS (
    SELECT beat_id, dataset, model, j, raw AS feature FROM paired WHERE model = 'concat'
    UNION ALL
    SELECT beat_id, dataset, model, j + 64, spec FROM paired WHERE model = 'concat'
    UNION ALL
    SELECT beat_id, dataset, model, j, raw + spec FROM paired WHERE model = 'sum'
    UNION ALL
    SELECT beat_id, dataset, model, j, alpha * spec + beta * raw
    FROM paired JOIN scalars USING (dataset, model)
),
fusion_scores AS (
    SELECT beat_id, model, list(list_dot_product(coefficients, features) + bias ORDER BY j) AS scores
    FROM (SELECT beat_id, dataset, model, list(feature ORDER BY j) AS features FROM fused GROUP BY ALL)
    JOIN (FROM layers WHERE layer = 'out') USING (dataset, model) GROUP BY ALL
)"""

PREDICT_CLASS = f"""
WITH {LOGITS_CTE}
SELECT beat_id, view_name, {argmax_sql("intact")} AS prediction, CAST(list_max(intact) AS DOUBLE) AS top_logit
FROM latest
"""


def _log_softmax_sql(table: str, key_cols: str, scores_col: str) -> str:
    return f"""
SELECT {key_cols}, CAST(k AS INTEGER) AS class_index,
       z - ln(sum(exp(z)) OVER (PARTITION BY {key_cols})) AS log_probability
FROM (SELECT {key_cols}, unnest(range(len({scores_col}))) AS k,
             CAST(unnest({scores_col}) AS DOUBLE) - list_max({scores_col}) AS z
      FROM {table})
"""


LOG_PROBABILITIES = (
    f"WITH {LOGITS_CTE} {_log_softmax_sql('latest', 'beat_id, view_name', 'intact')}"
)

ALIGN_VIEWS = f"""
WITH {LOGITS_CTE}
SELECT beat_id, dataset, r.intact AS raw_logits, s.intact AS spec_logits,
       CASE WHEN r.intact IS NULL THEN if(s.intact IS NULL, 'neither', 'spec_only')
            WHEN s.intact IS NULL THEN 'raw_only'
            ELSE if(len(r.intact) = len(s.intact), 'both', 'mismatch') END AS status
FROM (SELECT beat_id FROM beats UNION SELECT beat_id FROM view_logits)
LEFT JOIN beats USING (beat_id)
LEFT JOIN (FROM latest WHERE view_name = 'raw') r USING (beat_id)
LEFT JOIN (FROM latest WHERE view_name = 'spec') s USING (beat_id)
"""

UPSERT_VIEW_LOGITS = f"""
WITH {LOGITS_CTE}
SELECT beat_id, view_name, scored_at, CAST(len(logits) AS INTEGER) AS n_logits,
       CAST(list_max(intact) AS DOUBLE) AS top_logit
FROM latest
"""

LATE_FUSION = f"""
WITH {LOGITS_CTE}
SELECT beat_id, CAST(k AS INTEGER) AS class_index, score, k = {argmax_sql("scores")} AS is_prediction
FROM (SELECT *, unnest(range(len(scores))) AS k, unnest(scores) AS score FROM blended)
"""

FUSION_WEIGHT_REPORT = """
WITH late AS (
    SELECT dataset, split_part(tensor, '.', 1) AS view_name,
           CAST(unnest(range(len(weights))) AS INTEGER) AS label,
           CAST(unnest(weights) AS DOUBLE) AS weight
    FROM model_tensors WHERE model = 'late'
)
SELECT dataset, view_name, label, class_name, weight,
       exp(weight) / sum(exp(weight)) OVER (PARTITION BY dataset, view_name) AS attention
FROM late JOIN class_names USING (dataset, label)
"""

PROJECT_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT beat_id, layer AS view_name, CAST(j AS INTEGER) AS feature_index, feature
FROM projected WHERE model = 'concat'
"""

_FUSED_FEATURES_QUERY = f"WITH {FEATURES_CTE} SELECT beat_id, CAST(j AS INTEGER) AS feature_index, feature FROM fused"
CONCAT_FUSION = f"{_FUSED_FEATURES_QUERY} WHERE model = 'concat'"
SUM_FUSION = f"{_FUSED_FEATURES_QUERY} WHERE model = 'sum'"
ATTENTION_FUSION = f"{_FUSED_FEATURES_QUERY} WHERE model = 'attention'"

SCORE_INTERMEDIATE_FUSION = f"WITH {FEATURES_CTE} {_log_softmax_sql('fusion_scores', 'beat_id, model', 'scores')}"

COMPARE_FUSION_METHODS = f"""
WITH {BEATS_CTE}, {LOGITS_CTE}, {FEATURES_CTE},
predictions AS (
    SELECT dataset, method, label, {argmax_sql("scores")} AS prediction
    FROM (SELECT beat_id, model AS method, scores FROM fusion_scores
          UNION ALL SELECT beat_id, 'raw', raw FROM both_logits
          UNION ALL SELECT beat_id, 'spec', spec FROM both_logits
          UNION ALL SELECT beat_id, 'late', scores FROM blended)
    JOIN listed USING (beat_id) WHERE split = 'test'
),
{summary_cte("predictions", "dataset, method")}
SELECT * FROM summary
"""

VIEW_AGREEMENT = f"""
WITH {BEATS_CTE}, {LOGITS_CTE},
votes AS (SELECT beat_id, {argmax_sql("raw")} AS r, {argmax_sql("spec")} AS s FROM both_logits)
SELECT dataset, split, label, count(*) AS n_records,
       count(*) FILTER (r = label AND s = label) AS both_right,
       count(*) FILTER (r = label AND s <> label) AS raw_only,
       count(*) FILTER (r <> label AND s = label) AS spec_only,
       count(*) FILTER (r <> label AND s <> label) AS both_wrong,
       count(*) FILTER (r = s) AS n_agree
FROM listed JOIN votes USING (beat_id) GROUP BY ALL
"""

"""Shared SQL fragments for the DuckDB reference queries.

Each ``*_sql`` module reimplements the corresponding job module in plain SQL over views named after
the input tables, and the tests compare the results. The ``*_CTE`` constants are common table expressions.
"""

from signalframe.datasets import FEATURE_COLUMNS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TRIM_CHARS = "' ' || chr(9) || chr(13)"


def all_finite(list_col: str) -> str:
    """Build a SQL predicate that checks a list is non-empty and contains only finite numbers."""
    return f"(len({list_col}) > 0 AND len(list_filter({list_col}, lambda v: isfinite(v))) = len({list_col}))"


def argmax_sql(scores_col: str) -> str:
    """Build a SQL expression for the zero-based index of the highest score, taking the first on ties."""
    return f"CAST(list_position({scores_col}, list_max({scores_col})) - 1 AS INTEGER)"


def summary_cte(predictions_table: str, group_cols: str) -> str:
    """Build the ``classes`` (per-class totals) and ``summary`` (per-group metrics) CTEs."""
    return f"""
classes AS (
    SELECT {group_cols}, class_index, CAST(sum(t) AS BIGINT) AS n_true, CAST(sum(p) AS BIGINT) AS n_predicted,
           CAST(sum(c) AS BIGINT) AS n_correct, 2 * sum(c) / (sum(t) + sum(p)) AS f1
    FROM (SELECT {group_cols}, label AS class_index, 1 AS t, 0 AS p, CAST(label = prediction AS INTEGER) AS c
          FROM {predictions_table}
          UNION ALL
          SELECT {group_cols}, prediction, 0, 1, 0 FROM {predictions_table})
    GROUP BY ALL
),
summary AS (
    SELECT {group_cols}, CAST(s AS BIGINT) AS n_records, c / s AS accuracy,
           coalesce((c * s - pt) / nullif(sqrt((s * s - pp) * (s * s - tt)), 0), 0) AS mcc,
           f / s AS weighted_f1
    FROM (SELECT {group_cols}, sum(n_true) AS s, sum(n_correct) AS c, sum(n_predicted * n_true) AS pt,
                 sum(n_predicted * n_predicted) AS pp, sum(n_true * n_true) AS tt, sum(n_true * f1) AS f
          FROM classes GROUP BY ALL)
)"""


def class_cap_cte(source_table: str) -> str:
    """Build the ``capped`` CTE: class counts, with the second-largest count and cap per dataset and split."""
    return f"""
capped AS (
    SELECT *, list_reverse_sort(list(n_records) OVER (PARTITION BY dataset, split))[2] AS second_largest,
           second_largest // 2 AS cap, least(n_records, coalesce(cap, 0)) AS n_kept
    FROM (SELECT dataset, split, label, count(*) AS n_records FROM {source_table} GROUP BY ALL)
)"""


LINES_CTE = f"""
split_lines AS (
    SELECT *, split_part(split_part(file_path, '/', -1), '.', 1) AS source_name,
           split_part(source_name, '_', 1) AS dataset,
           list_transform(string_split(line_text, ','), lambda f: trim(f, {TRIM_CHARS})) AS fields
    FROM csv_lines
),
number_lines AS (
    SELECT *, list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, '{DECIMAL_PATTERN}') THEN TRY_CAST(f AS DOUBLE) END) AS numbers
    FROM split_lines
),
checked_lines AS (
    SELECT *, (len(fields) = 188 AND {all_finite("signal")} AND numbers[188] IN (0, 1, 2, 3, 4)) IS TRUE
              AS is_valid
    FROM (SELECT *, list_transform(numbers[1:187], lambda v: TRY_CAST(v AS FLOAT)) AS signal
          FROM number_lines)
),
valid_lines AS (SELECT *, TRY_CAST(numbers[188] AS INTEGER) AS label FROM checked_lines WHERE is_valid)"""

BEATS_CTE = f"""
packed AS (
    SELECT beat_id, dataset, split, label,
           list_transform([{", ".join(FEATURE_COLUMNS)}], lambda v: TRY_CAST(v AS FLOAT)) AS signal
    FROM beats
),
finite AS (SELECT * FROM packed WHERE {all_finite("signal")}),
listed AS (
    SELECT beat_id, p.dataset, split, c.label, signal
    FROM packed p JOIN class_names c ON p.dataset = c.dataset AND p.label = c.label
),
usable AS (SELECT * FROM listed WHERE {all_finite("signal")})"""

LOGITS_CTE = f"""
latest AS (
    SELECT *, CASE WHEN {all_finite("logits")} THEN logits END AS intact
    FROM view_logits
    QUALIFY row_number() OVER (PARTITION BY beat_id, view_name ORDER BY scored_at DESC) = 1
),
both_logits AS (
    SELECT beat_id, dataset, CAST(r.intact AS DOUBLE[]) AS raw, CAST(s.intact AS DOUBLE[]) AS spec
    FROM beats
    JOIN (FROM latest WHERE view_name = 'raw') r USING (beat_id)
    JOIN (FROM latest WHERE view_name = 'spec') s USING (beat_id)
    JOIN (SELECT dataset, count(*) AS n_classes FROM class_names GROUP BY ALL) USING (dataset)
    WHERE len(r.intact) = n_classes AND len(s.intact) = n_classes
),
blended AS (
    SELECT beat_id, list_transform(raw, lambda z, k: r.weights[k] * z + s.weights[k] * spec[k]) AS scores
    FROM both_logits
    JOIN (FROM model_tensors WHERE model = 'late' AND tensor = 'raw.w') r USING (dataset)
    JOIN (FROM model_tensors WHERE model = 'late' AND tensor = 'spec.w') s USING (dataset)
)"""

RECORDS_CTE = f"""
records AS (
    SELECT run_id, epoch, phase, batch_no, label, {argmax_sql("z")} AS prediction,
           ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z)))))
               + list_max(z) - z[label + 1] AS loss
    FROM (SELECT DISTINCT *, CAST(logits AS DOUBLE[]) AS z FROM batch_outputs)
    WHERE {all_finite("z")} AND label >= 0 AND label < len(z)
)"""

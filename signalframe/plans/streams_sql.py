"""DuckDB SQL for the final results of the jobs in :mod:`signalframe.plans.streams`."""

from signalframe.plans.inputs_sql import LINES_CTE, LOGITS_CTE, argmax_sql
from signalframe.plans.profiles_sql import CLASSES_CTE
from signalframe.plans.runs_sql import BEST_EPOCH_CTE
from signalframe.plans.spectra_sql import BEAT_SPECTROGRAM_CTE

INGESTED_LINES = f"""
WITH {LINES_CTE}
SELECT source_name, count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_rejected,
       coalesce(sum(list_sum(signal)) FILTER (is_valid), 0) AS sample_sum
FROM checked_lines GROUP BY ALL
"""

DAILY_DISTRIBUTION = f"""
WITH {LINES_CTE}
SELECT CAST(make_timestamp(epoch_us(written_at)) AS DATE) AS written_on, source_name, label,
       count(*) AS n_records
FROM valid_lines WHERE written_at IS NOT NULL GROUP BY ALL
"""

LIVE_CLASS_WEIGHTS = f"""
WITH {CLASSES_CTE}
SELECT dataset, label, n_records, weight, cap
FROM capped JOIN weights USING (dataset, label) WHERE split = 'train'
"""

SPECTROGRAM_SUMMARIES = f"""
WITH {BEAT_SPECTROGRAM_CTE}
SELECT beat_id, sum(power) AS total_power, min(power_db) AS min_db, max(power_db) AS max_db,
       avg(power_db) AS mean_db
FROM cells GROUP BY ALL
"""

FUSED_PREDICTIONS = f"""
WITH {LOGITS_CTE} SELECT beat_id, {argmax_sql("scores")} AS prediction, list_max(scores) AS top_score FROM blended
"""

EPOCH_METRICS = f"WITH {BEST_EPOCH_CTE} SELECT * FROM summary"

BEST_VALIDATED_EPOCH = f"""
WITH {BEST_EPOCH_CTE}
SELECT run_id, count(*) AS n_epochs, kept_epoch, valid_accuracy
FROM kept JOIN summary USING (run_id) WHERE phase = 'valid' GROUP BY ALL
"""

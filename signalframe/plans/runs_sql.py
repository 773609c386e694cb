"""DuckDB SQL equivalents of the jobs in :mod:`signalframe.plans.runs`."""

from signalframe.plans.inputs_sql import RECORDS_CTE, summary_cte

EPOCHS_CTE = f"{RECORDS_CTE}, {summary_cte('records', 'run_id, epoch, phase')}"

BEST_EPOCH_CTE = f"""
{EPOCHS_CTE},
kept AS (
    SELECT run_id, if(phase = 'train' OR accuracy > 0, epoch, NULL) AS kept_epoch,
           if(phase = 'valid', accuracy, NULL) AS valid_accuracy,
           CASE WHEN phase = 'train' THEN 'last' WHEN accuracy > 0 THEN 'best' ELSE 'none' END AS reason
    FROM summary WHERE phase IN ('train', 'valid')
    QUALIFY row_number() OVER (PARTITION BY run_id
                               ORDER BY phase DESC, if(phase = 'valid', accuracy, epoch) DESC, epoch) = 1
)"""


def _batch_losses_cte(weighted_runs_filter: str) -> str:
    return f"""
weighted AS (
    SELECT *, loss_weights[label + 1] AS entry, if(isfinite(entry) AND entry > 0, entry, 1)
              AS weight
    FROM records LEFT JOIN (FROM training_runs WHERE {weighted_runs_filter}) USING (run_id)
),
batches AS (
    SELECT run_id, epoch, phase, batch_no, count(*) AS n_records, avg(loss) AS plain_loss,
           sum(weight * loss) / sum(weight) AS weighted_loss
    FROM weighted GROUP BY ALL
),
losses AS (
    SELECT * FROM (SELECT run_id, epoch, phase, count(*) AS n_batches, avg(weighted_loss) AS loss
                   FROM batches GROUP BY ALL)
    JOIN (SELECT run_id, epoch, phase, sum(weight * loss) / sum(weight) AS pooled_loss
          FROM weighted GROUP BY ALL)
    USING (run_id, epoch, phase)
)"""


CONFUSION_COUNTS = f"""
WITH {RECORDS_CTE} SELECT run_id, epoch, phase, label, prediction, count(*) AS n_records FROM records GROUP BY ALL
"""

ACCURACY = f"""
WITH {RECORDS_CTE}
SELECT run_id, epoch, phase, count(*) AS n_records, count(*) FILTER (label = prediction) AS n_correct,
       n_correct / n_records AS accuracy
FROM records GROUP BY run_id, epoch, phase
"""

MCC = f"WITH {EPOCHS_CTE} SELECT run_id, epoch, phase, n_records, mcc FROM summary"

WEIGHTED_F1 = f"""
WITH {EPOCHS_CTE} SELECT classes.*, weighted_f1 FROM classes JOIN summary USING (run_id, epoch, phase)
"""

CROSS_ENTROPY = f"WITH {RECORDS_CTE}, {_batch_losses_cte('true')} SELECT * FROM batches"

EPOCH_LOSS = f"WITH {RECORDS_CTE}, {_batch_losses_cte('reduced IS NOT TRUE')} SELECT * FROM losses"

LEARNING_CURVES = f"""
WITH {EPOCHS_CTE}, {_batch_losses_cte("reduced IS NOT TRUE")},
measured AS (SELECT * FROM summary JOIN losses USING (run_id, epoch, phase))
SELECT run_id, epoch, t.loss AS train_loss, v.loss AS valid_loss,
       t.accuracy AS train_accuracy, v.accuracy AS valid_accuracy, t.mcc AS train_mcc, v.mcc AS valid_mcc,
       t.weighted_f1 AS train_f1, v.weighted_f1 AS valid_f1
FROM (FROM measured WHERE phase = 'train') t
FULL JOIN (FROM measured WHERE phase = 'valid') v USING (run_id, epoch)
"""

CHECKPOINT_EPOCHS = f"""
WITH {EPOCHS_CTE},
validated AS (SELECT run_id, epoch, accuracy AS valid_accuracy FROM summary WHERE phase = 'valid')
SELECT *, valid_accuracy > best_before AS saved
FROM (SELECT *, (SELECT coalesce(max(valid_accuracy), 0) FROM validated earlier
                 WHERE earlier.run_id = this.run_id AND earlier.epoch < this.epoch) AS best_before
      FROM validated this)
"""

BEST_EPOCH = f"WITH {BEST_EPOCH_CTE} SELECT * FROM kept"

UPSERT_SAVED_MODELS = f"""
WITH {BEST_EPOCH_CTE}
SELECT dataset, model, run_id, kept_epoch, valid_accuracy,
       count(*) OVER (PARTITION BY dataset, model) AS n_runs
FROM training_runs JOIN kept USING (run_id) WHERE kept_epoch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, model ORDER BY started_at DESC, run_id DESC) = 1
"""

RUN_LEADERBOARD = f"""
WITH {RECORDS_CTE}, tests AS (FROM records WHERE phase = 'test'), {summary_cte("tests", "run_id")},
runs AS (
    SELECT run_id, dataset, if(reduced AND dataset = 'mitbih', 'reduced', 'full') AS variant, model
    FROM training_runs
)
SELECT *, row_number() OVER (PARTITION BY dataset, variant ORDER BY accuracy DESC, n_records DESC, run_id)
          AS place
FROM runs JOIN summary USING (run_id)
"""

"""DuckDB SQL equivalents of the jobs in :mod:`signalframe.plans.scoring` that need no model inference."""

MODEL_STORE = """
SELECT dataset, model, tensor, array_to_string(shape, 'x') AS shape_text, len(weights) AS n_values,
       CAST(weights[1] AS DOUBLE) AS first_value, CAST(weights[-1] AS DOUBLE) AS last_value,
       sqrt(list_dot_product(CAST(weights AS DOUBLE[]), CAST(weights AS DOUBLE[]))) AS l2_norm
FROM model_tensors
"""

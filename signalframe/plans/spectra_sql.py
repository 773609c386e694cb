"""DuckDB SQL equivalents of the jobs in :mod:`signalframe.plans.spectra`, using explicit DFT sums."""

from signalframe.plans.inputs_sql import BEATS_CTE, all_finite


def spectrogram_cte(table_name: str, key_col: str, samples_col: str) -> str:
    """Build the CTEs defining ``cells``: each signal's power per frame and frequency bin, for finite frames only."""
    return f"""
frames AS (
    SELECT {key_col}, unnest(range((len({samples_col}) - 4) // 28)) AS t,
           CAST(unnest(list_transform(range((len({samples_col}) - 4) // 28),
                                      lambda f: {samples_col}[28 * f + 1:28 * f + 32])) AS DOUBLE[]) AS frame
    FROM {table_name}
),
centred AS (
    SELECT {key_col}, t, unnest(range(32)) AS n, unnest(frame) - list_avg(frame) AS x
    FROM frames WHERE {all_finite("frame")}
),
taper AS (SELECT n, 0.42 - 0.5 * cos(pi() * n / 16) + 0.08 * cos(pi() * n / 8) AS w FROM range(32) r(n)),
waves AS (SELECT n, w, unnest(range(17)) AS k FROM taper),
cells AS (
    SELECT {key_col}, CAST(t AS INTEGER) AS frame_no, CAST(k AS INTEGER) AS bin_no,
           (16 + 28 * t) / 125 AS time_s, 125 * k / 32 AS freq_hz,
           if(k IN (0, 16), 1, 2) / (125 * sum(w * w))
               * (sum(x * w * cos(pi() * k * n / 16)) ** 2 + sum(x * w * sin(pi() * k * n / 16)) ** 2)
               AS power,
           10 * log10(power + 1e-10) AS power_db
    FROM centred JOIN waves USING (n) GROUP BY {key_col}, t, k
)"""


BEAT_SPECTROGRAM_CTE = f"{BEATS_CTE}, {spectrogram_cte('finite', 'beat_id', 'signal')}"

SPECTROGRAM = f"WITH {BEAT_SPECTROGRAM_CTE} SELECT * EXCLUDE (power_db) FROM cells"

TRACE_POWER_DB = f"WITH {spectrogram_cte('traces', 'trace_id', 'samples')} SELECT * EXCLUDE (power) FROM cells"

NORMALIZED_SPECTROGRAM = f"""
WITH {BEAT_SPECTROGRAM_CTE}
SELECT beat_id, frame_no, bin_no, power_db, if(high - low < 1e-9, 0, (power_db - low) / (high - low)) AS level
FROM cells
JOIN (SELECT beat_id, min(power_db) AS low, max(power_db) AS high FROM cells GROUP BY ALL) USING (beat_id)
"""

CLASS_MEAN_SPECTROGRAM = f"""
WITH {BEAT_SPECTROGRAM_CTE}
SELECT dataset, label, frame_no, bin_no, count(*) AS n_records, avg(power_db) AS mean_db,
       stddev_pop(power_db) AS std_db
FROM usable JOIN cells USING (beat_id) GROUP BY ALL
"""

HYBRID_VIEW = f"""
WITH {BEAT_SPECTROGRAM_CTE},
grids AS (SELECT beat_id, list(power_db ORDER BY bin_no, frame_no) AS transformed FROM cells GROUP BY ALL)
SELECT beat_id, label, signal, transformed FROM usable JOIN grids USING (beat_id)
"""

MAP_SIGNALS = f"""
WITH differences AS (
    SELECT *, CASE WHEN len(samples) = 0 OR {all_finite("samples")}
                   THEN list_transform(range(1, len(samples)), lambda i: samples[i + 1] - samples[i])
                   END AS mapped
    FROM traces
)
SELECT trace_id, CAST(len(samples) AS INTEGER) AS n_in, CAST(len(mapped) AS INTEGER) AS n_out, mapped
FROM differences
"""

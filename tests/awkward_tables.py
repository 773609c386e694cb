"""Adds edge-case rows to a copy of the input tables. All added rows, including corrupt text, are synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from signalframe.sources.tables import SCHEMAS, table_path
from tests.helpers import make_csv_line, make_flat_beat, make_tone

FIRST_ID = 10**12
BASE_TIMESTAMP = datetime(2024, 3, 5, tzinfo=UTC)


def write_edge_case_tables(source_dir, target_dir):
    extra_rows = {
        "csv_lines": _make_line_rows(),
        "beats": _beats(),
        "traces": _make_trace_rows(),
        "view_logits": _make_logit_rows(),
        "view_features": _features(),
        "training_runs": _make_run_rows(),
        "batch_outputs": _make_output_rows(),
    }
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, [])
        ]
        extended_table = pa.concat_tables(
            [pa.Table.from_pylist(rows, table.schema), table]
        )
        pq.write_table(extended_table, table_path(target_dir, name))


def _timestamp_at(minutes):
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def _make_line_rows():
    samples = [
        "1.",
        "+.5",
        "2.5E-1",
        " 3\t",
        "-0",
        "0",
        "3.4e38",
        "3.5e38",
        "1e999",
        "1e-999",
        "0e99",
    ]
    samples += ["9" * 39, "1.e2", "e5", "+", "--1", "1e+", "1-1", "1.2.3", "1e1.5"]
    samples += [
        "9" * 18,
        "9" * 19,
        "NaN",
        "inf",
        "1f",
        "1d",
        "0x1",
        '"1"',
        "",
        ".",
        "1e",
        "1 1",
    ]
    samples += ["\N{ARABIC-INDIC DIGIT ONE}", "1\n"]
    labels = [
        "4.0e0",
        "-0",
        "40e-1",
        " 1\r",
        "5",
        "-1",
        "1.5",
        "",
        "NaN",
        "one",
        "1e999",
        "1\n",
    ]
    texts = [make_csv_line(at7=sample) for sample in samples] + [
        make_csv_line(label) for label in labels
    ]
    texts += [None, "", " \t\r", ",", "\N{NO-BREAK SPACE}", "1,2"]
    texts += [
        make_csv_line() + ",",
        make_csv_line("x", at186="x"),
        make_csv_line() * 300,
    ]
    paths = ["a.b/ptbdb_normal.csv", "ptbdb_normal/mitbih_test.x.csv", "mitbih_train"]
    lines = [
        (n - 3, text, _timestamp_at(n - 20) if n % 9 else None)
        for n, text in enumerate(texts)
    ]
    rows = [(path, *line) for path in paths for line in lines]
    unusual_paths = ["x/", ".csv", "a/reduced.csv", "a/_b_reduced", "blank.csv"]
    unusual_paths += ["\uffff/k_1.csv", "\U0001f600/k_2.csv"]
    rows += [
        (path, 1, " " if path == "blank.csv" else make_csv_line(1), _timestamp_at(0))
        for path in unusual_paths
    ]
    ragged_lines = [
        None,
        " ",
        "1,,2.5,,7",
        "2,,3,x,1,9,9",
        "+3",
        f"{'9' * 18},,1e5,,{'9' * 19}",
    ]
    return rows + [
        ("ragged.csv", n, text, _timestamp_at(0)) for n, text in enumerate(ragged_lines)
    ]


def _beats():
    rng = np.random.default_rng(0)
    valid_signal = make_tone(1, rng).tolist()
    signals = [[value, *valid_signal[1:]] for value in (None, nan, inf, -inf, 1e39)]
    signals += [[*valid_signal[:-1], nan], [0.3] * 187, [0.0] * 187, [-0.0] * 187]
    signals += [[1000 * x for x in valid_signal], valid_signal, valid_signal]
    splits = ("test", "train")
    beats = [
        ("mitbih", split, n % 5, make_tone(n % 5, rng).tolist())
        for n in range(10)
        for split in splits
    ]
    beats += [
        ("mitbih", split, 2.0, signal)
        for signal in signals
        for split in ("train", "test")
    ]
    beats += [
        ("ptbdb", "train", label, valid_signal)
        for label in (None, nan, inf, -0.0, 1.5, 2.0, -1.0, 3e9)
    ]
    beats += [
        ("other", "train", 2.0, valid_signal),
        ("mitbih", "spare", 1.0, valid_signal),
        ("ptbdb", "a/b c", None, valid_signal),
    ]
    return [
        tuple(make_flat_beat(FIRST_ID + n, *beat).values())
        for n, beat in enumerate(beats)
    ]


def _make_trace_rows():
    wave = np.sin(np.arange(200)).tolist()
    traces = [
        None,
        [],
        [1.0],
        [nan],
        [0.5] * 90,
        *(wave[:length] for length in (31, 32, 59, 60)),
    ]
    invalid_samples = {0: None, 29: nan, 70: inf, 199: -inf}
    traces += [
        [*wave[:index], value, *wave[index:]]
        for index, value in invalid_samples.items()
    ]
    return list(enumerate(traces, start=FIRST_ID))


def _make_logit_rows():
    valid_logits = [0.5, 3.0, 3.0, -1.0, 0.0]
    latest_logits = [valid_logits, None, [], valid_logits[:4], [*valid_logits, 1.0]]
    latest_logits += [[4000.0, -4000.0, 3999.0, 0.0, 1.0], [-0.0, 0.0, -1, -1, -1]]
    latest_logits += [[*valid_logits[:4], value] for value in (None, nan, inf, -inf)]
    rows = []
    for beat_id, logits in enumerate(latest_logits, start=FIRST_ID):
        rows += [(beat_id, "raw", logits, _timestamp_at(5))] * 2
        rows += [
            (beat_id, "raw", valid_logits[::-1], _timestamp_at(1)),
            (beat_id, "spec", valid_logits, _timestamp_at(9)),
        ]
    unmatched_keys = [(-1, "raw"), (-2, "third"), (FIRST_ID + 12, "spec")]
    return rows + [(*key, valid_logits, _timestamp_at(0)) for key in unmatched_keys]


def _features():
    rng = np.random.default_rng(1)
    raw = rng.standard_normal(1280).tolist()
    spec = rng.standard_normal(2304).tolist()
    rows = []
    raw_variants = [raw, None, [], raw[1:], spec, [None, *raw[1:]], [*raw[1:], inf]]
    for beat_id, hidden in enumerate(raw_variants, start=FIRST_ID):
        rows += [(beat_id, "raw", hidden)] * 2 + [(beat_id, "spec", spec)]
    return rows + [
        (-1, "raw", raw),
        (-1, "spec", spec),
        (FIRST_ID, "third", raw),
        (FIRST_ID + 8, "raw", raw),
    ]


def _make_run_rows():
    weight_cases = [[2.0, 0.5], [None, nan], [0.0, -1.0], [inf], [], None]
    rows = [
        (FIRST_ID + n, "ptbdb", "raw", None, None, weights, _timestamp_at(10**6))
        for n, weights in enumerate(weight_cases)
    ]
    return rows + [
        (FIRST_ID + 6, "mitbih", "sum", True, True, [3.0, 1.0], _timestamp_at(0)),
        (FIRST_ID + 7, "other", "raw", True, True, [3.0, 1.0], _timestamp_at(0)),
    ]


def _make_output_rows():
    correct = (0, [2.0, 0.0])
    incorrect = (1, [2.0, 0.0])
    invalid = [
        (None, [1.0, 0.0]),
        (-1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (0, None),
        (0, []),
        (0, [nan, 0.0]),
    ]
    invalid += [(0, [None, 0.0]), (0, [-inf, 0.0])]
    mixed = [
        correct,
        incorrect,
        (1, [1.0, 1.0]),
        (1, [3000.0, -3000.0]),
        (0, [7.0]),
        (0, [0.0, 0.0, 1.0]),
        *invalid,
    ]
    batches = [
        (run, epoch, phase, mixed)
        for run in range(9)
        for epoch, phase in ((1, "train"), (0, "test"))
    ]
    batches += [
        (0, 1, "valid", [incorrect]),
        (0, 3, "valid", [correct]),
        (0, 7, "valid", [correct] * 2),
    ]
    batches += [(1, 4, "train", [correct]), (1, 5, "valid", invalid)]
    batches += [(2, 2, "test", [correct]), (5, 1, "valid", [incorrect])]
    batch_positions = [(1, 0), (5, 0), (1, 16), (-1, -20), (2**40 + 1, 64)]
    rows = [
        (
            FIRST_ID + run,
            epoch,
            phase,
            batch_no,
            first_slot + n,
            *record,
            _timestamp_at(0),
        )
        for run, epoch, phase, records in batches
        for batch_no, first_slot in batch_positions
        for n, record in enumerate(records)
    ]
    return rows + rows[::3]

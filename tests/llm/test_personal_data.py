"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

from signalframe.llm import jobs
from signalframe.llm.invented_examples import N_EXAMPLES, generate_synthetic_examples
from signalframe.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    add_colliding_columns,
)

COMMIT_HASH = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
EXPECTED_REDACTIONS = {
    "\ufeff\U0001f600 ann@example.com\ufeff, 192.0.2.7": "\ufeff\U0001f600 [EMAIL]\ufeff, [IP]",
    "écris à rené.12@example.org ou bob [at] example [dot] com": "écris à [EMAIL] ou [EMAIL]",
    "pay 4111 1111 1111 1111 or 4111111111111112 now": "pay [CARD] or [CARD] now",
    "+1 (202) 555-0143 192.0.2.1 or call (202) 555-0199": "[PHONE] or call [PHONE]",
    "SSN 078-05-1120, IBAN DE00 1234 5678 9012 3456 78": "SSN [NATIONAL_ID], IBAN [IBAN]",
    f'token = "{COMMIT_HASH}"': 'token = "[SECRET]"',
    f"use AKIA{'X7' * 8} or ghp_{'aB3' * 12} here": "use [SECRET] or [SECRET] here",
    "Ann at 742 Example Hill Road, Bob in Musterstraße 12a.": "Ann at [ADDRESS], Bob in [ADDRESS].",
    "au 8, rue de l'Exemple ou en Calle del Ejemplo 15": "au [ADDRESS] ou en [ADDRESS]",
    "born on March 4, 1985 and hired on 2011-03-14": "born on [BIRTH_DATE] and hired on 2011-03-14",
    "Geburtsdatum: 14.03.1985, née le 2 août 1990": "Geburtsdatum: [BIRTH_DATE], née le [BIRTH_DATE]",
}
NON_PII_TEXTS = [
    f"see commit {COMMIT_HASH}",
    "on 2021-03-14 at 12:30:45 it cost $1.250.000",
    "tracking no. 9400111899223197",
    "ISBN 978-3-161-48410-0",
    "install tool@latest",
    "published on 4 March 1985, after 12 weeks on the road",
]


def test_high_confidence_spans_match_brute_force(spark, detector):
    rng = random.Random(0)
    fragments = "a _ é @ b.c . - + ( 1 0 255 256 007 1.2 4111 11111111 4111111111111111 +1 555".split() + [
        " "
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    detected_types = set()
    for row in find_personal_data(
        make_documents(spark, enumerate(texts)), detector
    ).collect():
        high_confidence_spans = [span[:3] for span in row.spans if span.is_certain]
        assert high_confidence_spans == brute_force.find_high_confidence_spans(row.text)
        detected_types.update(pii_type for pii_type, *_ in high_confidence_spans)
    assert detected_types == {"email", "ip", "card", "phone"}


def test_redacts_pii_and_preserves_non_pii_and_edge_case_rows(spark, detector):
    rows = [*enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    df = add_colliding_columns(make_documents(spark, rows), "spans", "features")
    redacted_df = redact_personal_data(df, detector)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))
    assert [row.text for row in collect_and_check_passthrough(redacted_df)] == [
        EXPECTED_REDACTIONS.get(row[1], row[1]) for row in rows
    ]
    assert (
        redacted_df.columns == df.columns
        and redact_personal_data(df.limit(0), detector).isEmpty()
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark, detector):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1-" * 20_000,
        "a@b" + ".c" * 100_000,
        "a@b.c " * 10_000,
    ]
    texts += ["1 " + "Ab " * 100_000, "A-" * 100_000 + " 1"]
    rows = find_personal_data(
        make_documents(spark, enumerate(texts)), detector
    ).collect()
    assert [sum(span.is_certain for span in row.spans) for row in rows] == [
        0,
        0,
        0,
        1,
        10_000,
        0,
        0,
    ]


def test_detects_exact_spans_in_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, N_EXAMPLES + 2000).offset(
        N_EXAMPLES
    )
    rows = find_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), detector
    ).collect()
    eval_rows = [
        row
        for row in rows
        if row.truth or not any(span.is_certain for span in row.spans)
    ]
    assert sum(
        [span[:3] for span in row.spans] == row.truth for row in eval_rows
    ) > 0.97 * len(eval_rows)


def test_report_matches_brute_force(spark, sample_data, detector, monkeypatch):
    monkeypatch.setattr(jobs, "fit_detector", lambda examples: detector)
    report_df = jobs.personal_data_spans(spark, sample_data)
    for row in report_df.join(
        jobs.read_documents(spark, sample_data), "doc_id", "right"
    ).collect():
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_high_confidence_spans(row.text)
        ]
        expected_counts = [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *expected_counts,
            brute_force.sha256(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(row.spans.split(","))

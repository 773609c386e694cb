"""Detection and redaction of personal data (PII) by scoring candidate spans with gradient-boosted trees.

The trees are trained with MLlib and then compiled to a single SQL expression, so each document is searched,
scored and redacted in one JVM projection, with no Python UDF and no shuffle.

Texts are never truncated, and score thresholds are inclusive. Duplicate rows are preserved, empty input
gives empty output, and the result column overwrites an input column of the same name.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    col,
    concat,
    concat_ws,
    crc32,
    create_map,
    decode,
    encode,
    exists,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    nvl2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from signalframe.llm.candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from signalframe.llm.columns import (
    let,
    cumulative_scan,
    get_temp_column_name,
    with_column_once,
)
from signalframe.runtime import collect_small, materialize, temporary_dir

MAX_TRAINING_ROWS = 50_000
N_TREES, TREE_DEPTH, STEP_SIZE = 12, 6, 0.4
CALIBRATION_FOLDS = 4
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 3

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double, is_certain: boolean>>"
TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class PiiDetector(NamedTuple):
    """A SQL expression for a candidate's probability given its ``features``, and redaction thresholds by kind."""

    probability_sql: str
    thresholds: dict[str, float]


def fit_detector(
    annotated: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PiiDetector:
    """Train on at most ``max_rows`` distinct rows of ``text`` and ground-truth ``spans``, sampled by hash.

    A candidate is positive if a ground-truth span has the same ``kind``, ``start`` and ``end``. A quarter
    of the texts is held out from training and used to select the lowest-cost threshold for each kind.
    """
    sample = (
        annotated.select("text", "spans")
        .dropna()
        .distinct()
        .orderBy(xxhash64("text"))
        .limit(max_rows)
    )
    span = col("span")
    is_positive = exists(
        "spans", lambda true_span: _span_location(true_span) == _span_location(span)
    )
    examples = sample.select(
        "*", explode(find_candidate_spans(col("text"))).alias("span")
    ).select(
        span["kind"].alias("kind"),
        features(span).alias("features"),
        is_positive.cast("double").alias("label"),
        (crc32("text") % CALIBRATION_FOLDS == 0).alias("held_out"),
    )
    with temporary_dir(annotated.sparkSession, "detector") as temp_dir:
        examples = materialize(examples, temp_dir)
        training_df = examples.filter("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        if training_df.isEmpty():
            raise ValueError("the annotated texts have no candidates to learn from")
        classifier = GBTClassifier(
            maxIter=N_TREES, maxDepth=TREE_DEPTH, stepSize=STEP_SIZE, seed=0
        )
        sql = _build_probability_sql(
            classifier.setCheckpointInterval(-1).fit(training_df)
        )
        group_cols = ["kind", floor(100 * expr(sql)).alias("percent"), "label"]
        score_bins = collect_small(
            examples.filter("held_out").groupBy(*group_cols).count(), "score bins"
        )
    return PiiDetector(
        sql,
        {
            kind: _select_threshold([row for row in score_bins if row.kind == kind])
            for kind in PII_KINDS
        },
    )


def find_personal_data(
    documents: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` of each text, sorted by start and then kind; empty for a null or empty text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``. Strict
    pattern matches are always kept and marked ``is_certain``. A candidate that reaches its threshold is
    added unless another span covers it. Among candidates with the same offsets, the highest-scoring is kept.
    """
    return _with_pii_spans(documents, detector, text, "spans")


def redact_personal_data(
    documents: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder, named after the first span. Null texts and texts
    without PII are unchanged.
    """
    spans_col = get_temp_column_name(documents, "spans")
    redacted = when(
        size(spans_col) > 0, _redact_spans(col(text), col(spans_col))
    ).otherwise(col(text))
    return (
        _with_pii_spans(documents, detector, text, spans_col)
        .withColumn(text, redacted)
        .drop(spans_col)
    )


def _with_pii_spans(
    documents: DataFrame, detector: PiiDetector, text: str, output_col: str
) -> DataFrame:
    candidates_col = get_temp_column_name(documents, "candidates")
    candidates = when(
        col(text).rlike(PREFILTER_PATTERN), find_candidate_spans(col(text))
    )
    featurized = transform(
        candidates,
        lambda span: _span_location(span).withField("features", features(span)),
    )
    scores = expr(
        f"transform({candidates_col}.features, features -> {detector.probability_sql})"
    )
    thresholds = create_map(
        *(lit(value) for entry in detector.thresholds.items() for value in entry)
    )

    scored = zip_with(
        candidates_col,
        scores,
        lambda span, score: _build_span(span, score, is_certain=False),
    )
    accepted = F.filter(scored, lambda span: span["score"] >= thresholds[span["kind"]])
    certain = transform(
        find_strict_spans(col(text)),
        lambda span: _build_span(span, lit(1.0), is_certain=True),
    )
    spans = nvl2(
        candidates_col,
        _drop_covered_spans(concat(certain, accepted)),
        array().cast(SPANS_TYPE),
    )
    return with_column_once(
        with_column_once(documents, candidates_col, featurized), output_col, spans
    ).drop(candidates_col)


def _span_location(span: Column) -> Column:
    return struct(
        span["kind"].alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
    )


def _build_span(span: Column, score: Column, is_certain: bool) -> Column:
    return (
        _span_location(span)
        .withField("score", score)
        .withField("is_certain", lit(is_certain))
    )


def _build_probability_sql(model: GBTClassificationModel) -> str:
    def compile_subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := TREE_SPLIT_PATTERN.fullmatch(line)):
            return f"{float(line.removeprefix('Predict: '))}D"
        left = compile_subtree(lines)
        _ = next(lines)
        right = compile_subtree(lines)
        return f"IF(features[{split[1]}] <= {split[2]}D, {left}, {right})"

    trees = [
        compile_subtree(iter(tree.toDebugString.splitlines()[1:]))
        for tree in model.trees
    ]
    margin = " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _select_threshold(score_bins: Sequence[Row]) -> float:
    """Return the median of the lowest-cost thresholds, which is 0.5 for a kind without examples."""

    def compute_cost(percent: int) -> int:
        misclassified = (
            row for row in score_bins if (row.percent >= percent) != row.label
        )
        return sum(
            row["count"] * (FALSE_NEGATIVE_COST if row.label else 1)
            for row in misclassified
        )

    costs = {percent: compute_cost(percent) for percent in range(1, 100)}
    best_percents = [
        percent for percent, cost in costs.items() if cost == min(costs.values())
    ]
    return best_percents[len(best_percents) // 2] / 100


def _sort_spans(
    spans: Column, sort_keys: Callable[[Column], Sequence[Column]]
) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*sort_keys(span)), span.alias("span"))
    )
    return sort_array(keyed)["span"]


def _with_previous_max_end(spans: Column) -> Column:
    """Add an ``earlier_end`` field to each span, holding the maximum end of all preceding spans."""

    def add_earlier_end(bound_spans: Column, max_ends: Column) -> Column:
        return transform(
            bound_spans,
            lambda span, index: span.withField("earlier_end", max_ends[index]),
        )

    def compute_max_ends(bound_spans: Column) -> Column:
        return cumulative_scan(array_prepend(bound_spans["end"], 0), greatest)

    return let(
        spans,
        lambda bound_spans: let(
            compute_max_ends(bound_spans), partial(add_earlier_end, bound_spans)
        ),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop uncertain spans that are contained in an earlier or wider span."""
    sorted_spans = _sort_spans(
        spans, lambda s: (s["start"], -s["end"], ~s["is_certain"], -s["score"])
    )
    retained = F.filter(
        _with_previous_max_end(sorted_spans),
        lambda s: s["is_certain"] | (s.end > s.earlier_end),
    )
    result = transform(retained, lambda span: span.dropFields("earlier_end"))
    return _sort_spans(
        result,
        lambda span: (
            span["start"],
            array_position(lit(list(PII_KINDS)), span["kind"]),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices the text as UTF-32, where indexing a code point needs no scan."""

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            start = span["start"]
            earlier_end = span["earlier_end"]
            return when(
                start >= earlier_end,
                concat(slice_text(earlier_end, start), placeholder),
            )

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat_ws(
            "", transform(_with_previous_max_end(spans), build_segment), suffix
        )

    return let(encode(make_valid_utf8(text), "UTF-32"), redact)

"""PII detection by weak supervision: labeling functions vote, a label model weights them, a classifier scores spans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rollbook.llm.expressions import let, prefix_scan, whole_text
from rollbook.llm.frames import expand_struct
from rollbook.llm.label_model import estimate_reliabilities, train_classifier
from rollbook.llm.span_labelers import (
    LABELERS,
    SPAN_PATTERNS,
    span_features,
    well_formed,
)

PII_TYPES = tuple(dict.fromkeys(pattern.kind for pattern in SPAN_PATTERNS.values()))
BASE_PII_TYPES = tuple(
    pattern.kind for pattern in SPAN_PATTERNS.values() if pattern.base
)

# Number of characters before a span that are passed to the context labeling functions.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanModel:
    """Labeling function reliabilities and classifier weights, keyed by span pattern name."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]


def learn_span_model(documents: DataFrame) -> SpanModel:
    """Fit the label model and classifier to the votes on every candidate span in the corpus.

    Candidates are counted by span pattern and feature vector in Spark, and only the counts are
    collected to the driver. The number of possible vectors does not grow with the corpus. A pattern
    with no candidates, as in an empty table, keeps the default reliabilities.
    """
    candidates = documents.select(explode(_candidates(whole_text())).alias("candidate"))
    candidate = col("candidate")
    feature_counts = sorted(
        candidates.groupBy(candidate["shape"], _candidate_features(candidate))
        .count()
        .collect()
    )

    reliabilities, weights = {}, {}
    n_features = len(LABELERS) + len(span_features(candidate))
    for name, pattern in SPAN_PATTERNS.items():
        matrix = np.array(
            [
                [*vector, count]
                for row_name, vector, count in feature_counts
                if row_name == name
            ],
            float,
        )
        votes, features, counts = np.split(
            matrix.reshape(-1, n_features + 1), [len(LABELERS), n_features], axis=1
        )
        estimates = estimate_reliabilities(votes, counts.ravel())
        reliabilities[name] = dict(
            zip(
                (labeler.__name__ for labeler in LABELERS),
                estimates.tolist(),
                strict=True,
            )
        )
        weights[name] = train_classifier(
            votes, features, counts.ravel(), estimates, pattern.prior
        ).tolist()
    return SpanModel(reliabilities, weights)


def find_personal_data(
    documents: DataFrame, model: SpanModel, least_score: float = 0.8
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by ``PII_TYPES`` order and then by offset, without a shuffle.

    Each span has ``kind``, ``start`` and ``end`` in code points (zero-based, end exclusive), the classifier's
    ``score``, and a ``base`` flag. Base spans are email addresses, IPv4 addresses, card numbers and
    international phone numbers; they are reported if and only if they are well formed. Any other span
    is reported if it scores at least ``least_score`` and is not nested in another reported span.
    Null and empty texts have no spans.
    """
    base_pattern_names = [
        name for name, pattern in SPAN_PATTERNS.items() if pattern.base
    ]

    def classify(candidate: Column) -> Column:
        pattern_name = candidate["shape"]

        def build_scored_span(features: Column) -> Column:
            terms = zip_with(
                _lookup(model.weights, pattern_name),
                array_prepend(features, 1),
                lambda w, x: w * x,
            )
            score = 1 / (
                1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term))
            )
            is_base = pattern_name.isin(base_pattern_names)
            is_accepted = when(
                is_base, features[LABELERS.index(well_formed)] > 0
            ).otherwise(score >= least_score)
            return struct(
                candidate["start"].alias("start"),
                (candidate["start"] - candidate["end"]).alias("longest_first"),
                (~is_base).alias("added"),
                candidate["end"].alias("end"),
                _lookup(
                    {
                        name: PII_TYPES.index(pattern.kind)
                        for name, pattern in SPAN_PATTERNS.items()
                    },
                    pattern_name,
                ).alias("kind"),
                score.alias("score"),
                is_accepted.alias("accepted"),
            )

        return let(_candidate_features(candidate), build_scored_span)

    accepted_spans = F.filter(
        transform(_candidates(whole_text()), classify), lambda span: span["accepted"]
    )
    return expand_struct(
        documents,
        struct(
            _order_by_pii_type(let(sort_array(accepted_spans), _outermost)).alias(
                "spans"
            )
        ),
    )


def _lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]


def _candidates(text: Column) -> Column:
    """Return all span pattern matches, with ``shape``, ``start``, ``end``, ``value`` and the context ``before``."""
    prefilters = list(dict.fromkeys(pattern.clue for pattern in SPAN_PATTERNS.values()))

    def extract_matches(prefilter_hits: Column) -> Column:
        results = []
        for name, pattern in SPAN_PATTERNS.items():
            values = when(
                prefilter_hits[prefilters.index(pattern.clue)],
                regexp_extract_all(text, lit(pattern.pattern), 0),
            )
            results.append(
                struct(
                    lit(name).alias("shape"),
                    lit(pattern.pattern).alias("pattern"),
                    values.alias("values"),
                )
            )
        return F.filter(array(*results), lambda matches: size(matches["values"]) > 0)

    def locate_matches(matches: Column) -> Column:
        """Compute match offsets as a prefix sum over the lengths of the alternating gaps and matches."""

        def build_candidates(gaps: Column) -> Column:
            def to_candidate(end: Column, index: Column) -> Column:
                value = matches["values"][index]
                return struct(
                    matches["shape"].alias("shape"),
                    (end - length(value)).alias("start"),
                    end.alias("end"),
                    value.alias("value"),
                    right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                )

            lengths = transform(
                matches["values"],
                lambda value, index: length(gaps[index]) + length(value),
            )
            return transform(prefix_scan(lengths), to_candidate)

        return let(split(text, matches["pattern"]), build_candidates)

    return flatten(
        transform(
            let(array(*(text.rlike(regex) for regex in prefilters)), extract_matches),
            locate_matches,
        )
    )


def _candidate_features(candidate: Column) -> Column:
    """Return a candidate's feature vector: labeling function votes (1, -1 or 0), then binary span features."""
    votes = [
        coalesce(2 * labeler(candidate).cast("int") - 1, lit(0)) for labeler in LABELERS
    ]
    return array(*votes, *(feature.cast("int") for feature in span_features(candidate)))


def _outermost(spans: Column) -> Column:
    """Drop non-base spans that are contained in an earlier span. The input must be sorted by start offset."""
    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: ~span["added"]
            | (span["end"] > coalesce(get(max_ends, i - 1), lit(0))),
        ),
    )


def _order_by_pii_type(spans: Column) -> Column:
    def build_span(kind: Column, span: Column, is_base: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "score"))
        return struct(kind.alias("kind"), *fields, is_base.alias("base"))

    sorted_spans = sort_array(
        transform(spans, lambda span: build_span(span["kind"], span, ~span["added"]))
    )
    return transform(
        sorted_spans,
        lambda span: build_span(lit(list(PII_TYPES))[span["kind"]], span, span["base"]),
    )

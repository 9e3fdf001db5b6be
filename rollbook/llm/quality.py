"""Quality filtering using two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, when, xxhash64

from rollbook.llm.decision_list import Rule, first_matching_rule, learn_rules
from rollbook.llm.expressions import whole_text
from rollbook.llm.frames import expand_struct
from rollbook.llm.text_statistics import quality_ratios, text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> tuple[Rule, ...]:
    """Learn rules to reject documents that pass the fixed rules but have ``quality`` 0 in ``labels``.

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by a
    hash of the id. Null labels, conflicting labels and labels with no matching document are ignored.
    No rules are returned unless both classes are present.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    valid_labels = label_ranges.filter(col("quality") == col("highest")).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    features = quality_ratios()
    stats_df = expand_struct(labelled_df, text_statistics(whole_text())).filter(
        _fixed_rule_reason().isNull()
    )
    examples = stats_df.select(
        array((col("quality") == 0).cast("double"), *features.values()).alias("values")
    )
    rows = examples.orderBy(xxhash64("values")).limit(max_examples).collect()
    is_low_quality, *columns = (
        np.array([row["values"] for row in rows]).reshape(-1, len(features) + 1).T
    )
    return learn_rules(
        dict(zip(features, columns, strict=True)), is_low_quality.astype(bool)
    )


def judge_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``text_statistics`` counts and the quality filter results, without a shuffle.

    ``base_failed`` is true if a text has fewer than ``MIN_WORDS`` words (including null and empty texts)
    or more than ``MAX_REPEATED_PERCENT`` percent of its words are in repeated windows. ``rejected_by``
    describes the first fixed or learned rule that rejects the text, and ``kept`` is true if none does.
    """
    stats_df = expand_struct(documents, text_statistics(whole_text()))
    reason = coalesce(
        _fixed_rule_reason(), first_matching_rule(rules, quality_ratios())
    )
    return stats_df.withColumns(
        {
            "base_failed": _fixed_rule_reason().isNotNull(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
    )


def _fixed_rule_reason() -> Column:
    n_words = col("n_words")
    return when(n_words < MIN_WORDS, "too few words").when(
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words, "too repetitive"
    )

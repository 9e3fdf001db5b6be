"""Test text quality metrics against a Python reference, and learned rules on held-out data."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import avg, col

from rollbook.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from rollbook.llm.quality import judge_quality, learn_quality_rules
from rollbook.llm.queries import read_corpus
from rollbook.sources.parquet import create_local_df
from tests.llm.support import make_corpus_from_texts, random_text, split_words
from tests.support import collect_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    words = split_words(text)
    nonblank_lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_random_and_boundary_texts(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "#🌱\n", "\n", "b\xa0<\x0c", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(100)]
    texts += [None, "", random_text(1, 19), random_text(1, 20), "x " * 8, "x " * 9]
    texts += [
        f"{random_text(1, 15)} {random_text(2, gap_words)} {random_text(1, 15)}"
        for gap_words in (69, 70)
    ]
    quality_df = judge_quality(make_corpus_from_texts(spark, texts), ())
    assert collect_rows(quality_df.select("doc_id", *METRIC_COLUMNS)) == [
        (i, *expected_metrics(text or "")) for i, text in enumerate(texts)
    ]
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_learn_rules_finds_conjunctions_despite_label_noise():
    def generate_sample(seed):
        features = dict(
            zip("xyz", np.random.default_rng(seed).random((3, 3000)), strict=True)
        )
        return features, ((features["x"] > 0.7) & (features["y"] <= 0.4)) | (
            features["z"] > 0.9
        )

    features, targets = generate_sample(0)
    rules = learn_rules(features, targets ^ (np.arange(len(targets)) % 50 == 0))
    features, targets = generate_sample(1)
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == targets)
        > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 10


def test_first_matching_rule_returns_rule_description(spark):
    rules = [
        Rule((Condition("x", True, 2), Condition("x", False, 3))),
        Rule((Condition("x", True, 1),)),
    ]
    result_df = spark.range(1, 4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert collect_rows(result_df) == [(1, None), (2, "x > 1"), (3, "x > 2 and x <= 3")]


def test_learned_rules_agree_with_held_out_labels(spark, medium_dir):
    documents_df = read_corpus(spark, medium_dir)
    labels_df = read_corpus(spark, medium_dir, "labels")
    rules = learn_quality_rules(documents_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        judge_quality(documents_df, rules)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    pass_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[0] < 0.15
    assert pass_rate_by_label[1] > 0.98


def test_invalid_labels_produce_no_rules(spark):
    documents_df = make_corpus_from_texts(
        spark,
        [random_text(1, 30), "# " * 3 + random_text(2, 30), random_text(3, 30), None],
    )
    rows = [(0, 1), (1, 0), (1, 1), (2, None), (3, 0), (None, 0), (9, 0)]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int")
    assert learn_quality_rules(documents_df, labels_df) == ()

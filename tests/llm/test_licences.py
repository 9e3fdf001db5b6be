"""Tests for licence scanning, using a brute-force comparison of every passage and template as the reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.licences import LicenceTemplate, scan_licences, standard_templates
from tests.llm.support import make_corpus_from_texts, random_text
from tests.support import collect_rows


def find_licence_matches(spark, texts, *args):
    scanned_df = scan_licences(make_corpus_from_texts(spark, texts), *args)
    return [
        matches for _, matches in collect_rows(scanned_df.select("doc_id", "licences"))
    ]


def dice(words_a, words_b):
    bigrams_a = Counter(pairwise(words_a))
    bigrams_b = Counter(pairwise(words_b))
    return 2 * (bigrams_a & bigrams_b).total() / (bigrams_a.total() + bigrams_b.total())


def test_length_filter_has_no_false_negatives(spark):
    rng = Random(0)
    words_by_licence = {
        str(length): rng.choices("abcde", k=length) for length in (5, 8, 14)
    }
    texts = [rng.choices("abcde", k=rng.randrange(30)) for _ in range(150)]
    templates = [
        LicenceTemplate(name, "any", " ".join(words))
        for name, words in words_by_licence.items()
    ]
    matches_per_doc = find_licence_matches(spark, map(" ".join, texts), templates, 0.65)
    assert 10 < sum(map(bool, matches_per_doc)) < 140
    for words, matches in zip(texts, matches_per_doc, strict=True):
        passages = [
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        ]
        assert bool(matches) == any(
            dice(candidate, template_words) >= 0.65
            for candidate in passages
            for template_words in words_by_licence.values()
        )
        for match in matches:
            passage = words[match["start"] : match["end"]]
            assert match["dice"] == pytest.approx(
                dice(passage, words_by_licence[match["licence"]])
            )


def test_detects_every_template_at_end_of_text(spark):
    templates = standard_templates()
    matches_per_doc = find_licence_matches(
        spark,
        [
            f"{random_text(1, 500)}\n{template.wording.upper()}"
            for template in templates
        ],
    )
    assert [
        [(match["licence"], match["dice"], match["start"]) for match in matches]
        for matches in matches_per_doc
    ] == [[(template.licence, 1.0, 500)] for template in templates]


def test_matches_edited_notices_but_not_unrelated_text(spark):
    mit_text = max(
        (
            template.wording
            for template in standard_templates()
            if template.licence == "MIT"
        ),
        key=len,
    )
    edited_text = mit_text.replace("\n", "\n * ").replace(
        "THE AUTHORS", "THE EXAMPLE TEAM"
    )
    notice_matches, *other_matches = find_licence_matches(
        spark,
        [
            f"All rights reserved. {edited_text}",
            random_text(1, 300),
            "a driving licence",
            "",
            None,
        ],
    )
    assert [match["terms"] for match in notice_matches] == ["reserved", "permissive"]
    assert 0.95 < notice_matches[1]["dice"] < 1
    assert other_matches == [[]] * 4


def test_job_detects_licences_in_sample_corpus(spark, medium_dir):
    texts = dict(
        collect_rows(queries.read_corpus(spark, medium_dir).select("doc_id", "text"))
    )
    licences_by_doc = dict(
        collect_rows(
            queries.licence_scan(spark, medium_dir).select("doc_id", "licences")
        )
    )
    for licence in ("MIT", "Apache"):
        expected_ids = {
            doc_id
            for doc_id in texts
            if re.search(f"{licence} License|Identifier: {licence}", texts[doc_id])
        }
        assert (
            {doc_id for doc_id in licences_by_doc if licence in licences_by_doc[doc_id]}
            == expected_ids
            != set()
        )

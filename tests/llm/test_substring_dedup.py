"""Test substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from rollbook.llm import blocks, queries
from rollbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    make_corpus,
    make_corpus_from_texts,
    random_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_results_equal, sort_rows, collect_rows


def expected_kept_words(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 1 << 20), (6, 200)])
def test_matches_reference_with_null_and_duplicate_ids(
    spark, monkeypatch, window, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rng = Random(window)
    fragments = ["a ", "A\t", "b\n", "é\r\n", "c\xa0d ", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) + str(i) for i in range(80)
    ]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (1, texts[1]),
        (2, "same id"),
        (90, None),
        (91, ""),
        (None, None),
    ]
    deduplicated_df = remove_repeated_passages(make_corpus(spark, rows), window)
    actual = collect_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "text")
    )
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, expected_kept_words([text for _, text in rows], window), strict=True
        )
    ]
    assert sort_rows(
        (*id_and_counts, split_words(text)) for *id_and_counts, text in actual
    ) == sort_rows(expected)


def test_windows_merge_into_maximal_intervals(spark):
    passage_a = random_text(1, 60)
    passage_b = random_text(2, 35)
    short_passage = random_text(3, 34)
    intra_doc_passage = random_text(4, 35)
    texts = [
        f"one\n{passage_a} {passage_b} two",
        f"{passage_b} three {passage_a}",
        f"{short_passage} four {short_passage}",
        f"{intra_doc_passage} five {intra_doc_passage}",
    ]
    deduplicated_df = remove_repeated_passages(make_corpus_from_texts(spark, texts))
    assert collect_rows(
        deduplicated_df.select("doc_id", "text", "removed.start", "removed.end")
    ) == [
        (0, "one\ntwo", [1], [96]),
        (1, "three ", [0, 36], [35, 96]),
        (2, texts[2], [], []),
        (3, "five ", [0, 36], [35, 71]),
    ]


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_passages(make_corpus_from_texts(spark, []), window=0)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_results_equal(
        queries.substring_dedup(spark, medium_dir),
        run_reference_sql(medium_dir, "substring_dedup"),
    )

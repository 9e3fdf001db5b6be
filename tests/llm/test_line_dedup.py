"""Tests for content-defined chunking of lines and chunk-level deduplication."""

from __future__ import annotations

from itertools import accumulate
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, split, when

from rollbook.llm import line_dedup
from rollbook.llm.line_dedup import chunk_lines, remove_repeated_chunks
from tests.llm.support import (
    make_corpus,
    random_sentences,
    make_corpus_from_texts,
    split_words,
)
from tests.support import collect_rows


def get_chunk_lengths(spark, texts):
    chunked_df = make_corpus_from_texts(spark, texts).select(
        "doc_id", chunk_lines(split("text", "\n"))["length"]
    )
    return [lengths for _, lengths in collect_rows(chunked_df)]


def expected_deduplicated_texts(spark, texts):
    seen = set()
    for text, lengths in zip(texts, get_chunk_lengths(spark, texts), strict=True):
        retained_chunks = []
        for length, end in zip(lengths, accumulate(lengths), strict=True):
            chunk = "\n".join(text.split("\n")[end - length : end])
            if chunk not in seen or length == 1 or not split_words(chunk):
                retained_chunks.append(chunk)
            seen.add(chunk)
        yield "\n".join(retained_chunks)


def make_texts_with_shared_lines():
    rng = Random(0)
    passages = [random_sentences(seed, rng.randrange(1, 12)) for seed in range(12)] + [
        ["", "", " "],
        ["same"] * 5,
    ]
    return [
        "\n".join(line for passage in rng.choices(passages, k=3) for line in passage)
        for _ in range(30)
    ]


def test_insertion_shifts_only_nearby_chunk_boundaries(spark):
    lines = random_sentences(1, 200)
    before, after = get_chunk_lengths(
        spark, ["\n".join(lines), "\n".join(["new", *lines])]
    )
    assert (sum(before), min(before)) == (200, 2)
    assert before[3:] == after[3 - len(before) :]


def test_removes_duplicate_chunks_after_first_occurrence(spark):
    texts = make_texts_with_shared_lines()
    expected = list(enumerate(expected_deduplicated_texts(spark, texts)))
    assert expected != list(enumerate(texts))
    assert (
        collect_rows(
            remove_repeated_chunks(make_corpus_from_texts(spark, texts)).select(
                "doc_id", "text"
            )
        )
        == expected
    )


def test_hash_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_chunk_hash", lambda content: F.length(content) % 2
    )
    texts = make_texts_with_shared_lines()
    deduplicated_df = remove_repeated_chunks(make_corpus_from_texts(spark, texts))
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == list(
        enumerate(expected_deduplicated_texts(spark, texts))
    )


def test_detects_shared_passage_at_any_offset(spark):
    passage = random_sentences(0, 40)
    texts = [
        "\n".join(
            [
                *random_sentences(offset, offset),
                *passage,
                *random_sentences(10 + offset, 2),
            ]
        )
        for offset in range(1, 6)
    ]
    first_row, *other_rows = collect_rows(
        remove_repeated_chunks(make_corpus_from_texts(spark, texts)).select(
            "doc_id", "n_removed_lines", "text"
        )
    )
    assert first_row == (0, 0, texts[0])
    for doc_id, n_removed_lines, text in other_rows:
        assert 30 <= n_removed_lines <= 40
        assert set(texts[doc_id].split("\n")) - set(passage) <= set(text.split("\n"))


def test_keeps_one_copy_of_heavily_duplicated_text(spark, many_partitions):
    text = when(col("id") % 3 == 1, "\n".join(random_sentences(0, 9))).otherwise(
        format_string("%d\nend", "id")
    )
    deduplicated_df = remove_repeated_chunks(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    counts_df = deduplicated_df.groupBy("n_removed_lines").agg(
        count("*"), F.min("doc_id")
    )
    assert collect_rows(counts_df) == [(0, 20_001, 0), (9, 9_999, 4)]


def test_heavily_duplicated_row_counts_as_one_document(spark, many_partitions):
    doc_id = when(col("id") % 3 == 1, 1).otherwise(col("id"))
    text = when(doc_id.isin(1, 2), "\n".join(random_sentences(0, 9))).otherwise(
        format_string("%d\nend", "id")
    )
    deduplicated_df = remove_repeated_chunks(
        spark.range(30_000).select(doc_id.alias("doc_id"), text.alias("text"))
    )
    counts_df = deduplicated_df.groupBy("n_removed_lines").agg(
        count("*"), F.min("doc_id")
    )
    assert collect_rows(counts_df) == [(0, 29_999, 0), (9, 1, 2)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, "a\nb"),
        (4, "a\nB"),
        (5, "c"),
        (6, "c"),
        (7, None),
        (8, ""),
    ]
    assert collect_rows(
        remove_repeated_chunks(make_corpus(spark, rows)).select(
            "doc_id", "text", "n_removed_lines"
        )
    ) == [
        (None, "", 2),
        (2, "a\nb", 0),
        (2, "a\nb", 0),
        (3, "", 2),
        (4, "a\nB", 0),
        (5, "c", 0),
        (6, "c", 0),
        (7, None, 0),
        (8, "", 0),
    ]

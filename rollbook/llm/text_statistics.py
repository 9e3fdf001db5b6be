"""Per-document counts and ratios for quality filtering, implemented as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.expressions import WORD_PATTERN, indices, let, total, split_words

REPEAT_WINDOW = 8

SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words`` and ``n_distinct_words``: total and distinct words; ``word_chars``: code points in words;
    - ``n_symbols``, ``n_capitals`` and ``n_exclamations``: character counts;
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def quality_ratios() -> dict[str, Column]:
    """Return the quality rule features, derived from the ``text_statistics`` columns. 0/0 is treated as 0."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "words": col("n_words").cast("double"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "distinct_word_share": safe_ratio("n_distinct_words", "n_words"),
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "exclamations_per_word": safe_ratio("n_exclamations", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": safe_ratio("n_repeat_words", "n_words"),
    }


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows have the same hash. Most texts have no duplicates and can skip the sort."""

    def double_window_width(spans: Column, width: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            count = greatest(size(values) - width, lit(0))
            halves = F.slice(values, 1, count), F.slice(values, width + 1, count)
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return let(spans, hash_pairs)

    windows, width = words, 1
    while width < REPEAT_WINDOW:
        windows, width = double_window_width(windows, width), 2 * width
    return let(windows, lambda hashes: size(array_distinct(hashes)) < size(hashes))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the windows and comparing neighbours."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["words"] == get(windows, i - 1)["words"]) | (
                window["words"] == get(windows, i + 1)["words"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return total(increments)

    sorted_windows = sort_array(
        transform(indices(size(words) - REPEAT_WINDOW + 1), build_window)
    )
    return let(let(sorted_windows, find_duplicate_starts), count_covered_words)

"""Spark expressions for tokenization and array operations, none of them quadratic in text length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK_SIZE = 128


def whole_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count - 1``."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def map_runs(
    count: Column,
    is_run_start: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Split the indices below ``count`` into runs and return ``func(start, length)`` for each run.

    A run starts at 0 and at every later index where ``is_run_start`` is true.
    """

    def apply_to_runs(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: func(start, coalesce(get(starts, i + 1), count) - start),
        )

    return let(
        F.filter(
            indices(count),
            lambda index: when(index == 0, True).otherwise(is_run_start(index)),
        ),
        apply_to_runs,
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array, starting from 0. Defaults to a cumulative sum.

    Appending to an array copies it, so the scan runs in small chunks that are then concatenated.
    """
    zero = lit(0).cast("bigint")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_chunks(values: Column) -> Column:
        num_chunks = ceil(size(values) / _SCAN_CHUNK_SIZE)
        return transform(
            indices(num_chunks),
            lambda i: F.slice(values, i * _SCAN_CHUNK_SIZE + 1, _SCAN_CHUNK_SIZE),
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: combine(acc, x))
        )
        return let(
            scan(chunk_totals, zero),
            lambda offsets: transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, offsets[i]), 2, _SCAN_CHUNK_SIZE),
            ),
        )

    return flatten(let(let(numbers, split_into_chunks), scan_chunks))

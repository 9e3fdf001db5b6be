"""Corpus-wide substring deduplication using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from rollbook.llm.blocks import (
    EncodedWords,
    add_columns_by_block,
    changes,
    counts_to_offsets,
    expand_group_indices,
)
from rollbook.llm.frames import join_document_values, document_key, freeing_shuffles
from rollbook.llm.hash_counts import Listing, DuplicateHashes, find_duplicate_hashes
from rollbook.sources.scratch import materialize

_INTERVALS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a word window that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. ``text`` is replaced
    by the remaining text, with its whitespace preserved. Adds ``n_words``, ``n_removed`` and ``removed``,
    the maximal intervals of removed words (zero-based, end exclusive).

    A null text stays null and has no words. A text shorter than the window is unchanged. Every row
    counts as an occurrence regardless of its id, so duplicate rows count as repeats of each other.

    Windows are considered equal if they have the same 64-bit hash and the same bucket, which is chosen
    by a second hash. Even for 100 TB of text, the collision rate is below one in a billion windows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    key = document_key(documents)
    with freeing_shuffles(documents.sparkSession):
        intervals_df = find_duplicate_hashes(
            documents.select(key.alias("key"), col("text").alias("text")),
            partial(_hash_windows, window=window),
            partial(_merge_windows, window=window),
            f"key bigint, removed {_INTERVALS_TYPE}",
        )
        intervals_df = materialize(intervals_df.distinct())
    joined_df = join_document_values(documents, key, intervals_df, "removed")
    joined_df = joined_df.withColumn(
        "removed", coalesce("removed", array().cast(_INTERVALS_TYPE))
    )
    return add_columns_by_block(
        joined_df,
        "text",
        "text string, n_words bigint, n_removed bigint",
        _remove_block_intervals,
    )


def _hash_windows(block: pa.RecordBatch, window: int) -> Listing:
    """Hash all windows in a block. Duplicates within the block are flagged locally and shuffled only once."""
    words = EncodedWords.of(block["text"])
    window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    row_indices, positions = expand_group_indices(window_counts)
    starts = words.offsets[row_indices] + positions
    hashes = words.hash_spans(starts, starts + window)
    bucket_hashes = words.hash_spans(starts, starts + window, seed=1)

    order = np.argsort(hashes)
    group_starts = np.flatnonzero(changes(hashes[order]))
    counts = np.diff(group_starts, append=len(order))
    is_local_duplicate = np.zeros(len(order), bool)
    is_local_duplicate[order] = np.repeat(counts > 1, counts)
    unique_indices = order[group_starts]
    return Listing(
        hashes[unique_indices],
        bucket_hashes[unique_indices],
        unique_indices,
        counts,
        (block["key"].to_numpy(), window_counts, np.packbits(is_local_duplicate)),
    )


def _merge_windows(
    notes: tuple, repeats: DuplicateHashes, window: int
) -> dict[str, Any]:
    """Merge overlapping or adjacent duplicate windows into intervals, omitting documents with no duplicates."""
    keys, window_counts, local_duplicate_bitmap = notes
    is_duplicate = np.unpackbits(local_duplicate_bitmap)
    is_duplicate[repeats.places] = 1
    duplicate_indices = np.flatnonzero(is_duplicate)
    offsets = counts_to_offsets(window_counts)
    row_indices = np.searchsorted(offsets, duplicate_indices, "right") - 1
    starts = duplicate_indices - offsets[row_indices]

    is_interval_start = changes(row_indices) | (np.diff(starts, prepend=0) > window)
    is_interval_end = np.roll(is_interval_start, -1)
    intervals = pa.StructArray.from_arrays(
        [starts[is_interval_start], starts[is_interval_end] + window], ["start", "end"]
    )
    affected_rows, counts = np.unique(
        row_indices[is_interval_start], return_counts=True
    )
    return {
        "key": keys[affected_rows],
        "removed": pa.ListArray.from_arrays(counts_to_offsets(counts), intervals),
    }


def _remove_block_intervals(block: pa.RecordBatch) -> tuple[list, list, list]:
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    row_intervals = block["removed"].to_pylist()
    return (
        [
            _cut(text, intervals) if intervals else text
            for text, intervals in zip(texts, row_intervals, strict=True)
        ],
        [len(text.split()) if text else 0 for text in texts],
        [
            sum(interval["end"] - interval["start"] for interval in intervals)
            for intervals in row_intervals
        ],
    )


def _cut(text: bytes, intervals: list[dict[str, int]]) -> bytes:
    """Remove the given word intervals from a text, including each interval's trailing whitespace."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_starts = np.append(np.flatnonzero(changes(in_word) & in_word), len(text))
    segments, offset = [], 0
    for interval in intervals:
        segments.append(text[offset : word_starts[interval["start"]]])
        offset = word_starts[interval["end"]]
    return b"".join([*segments, text[offset:]])

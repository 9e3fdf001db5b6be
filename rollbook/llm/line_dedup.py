"""Deduplicate runs of lines using content-defined chunking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.expressions import WORD_PATTERN, indices, let, map_runs, total
from rollbook.llm.frames import (
    join_document_values,
    document_key,
    freeing_shuffles,
    expand_struct,
)
from rollbook.operators.skew import skew_join
from rollbook.sources.scratch import materialize, workspace

# Base and prime modulus of the polynomial rolling hash. The modulus keeps products within 64 bits.
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**31 - 1

_CHUNKS_TYPE = "array<struct<start: int, length: int>>"


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Remove every multi-line chunk that is a byte-for-byte duplicate of an earlier chunk in the corpus.

    Text is split on line feeds and grouped by ``chunk_lines``. The first occurrence is kept, ordered
    by ``doc_id`` (nulls last) and then by position in the document. Single lines and chunks without
    words are always kept.

    Replaces ``text`` with the remaining lines. Adds ``removed``, the zero-based start line and length of
    each removed chunk, and ``n_removed_lines``. Null text stays null. Rows with the same id and text
    are treated as one document and get the same result.
    """
    key = document_key(documents)
    texts = documents.select(key.alias("key"), "doc_id", "text").filter(
        col("text").contains("\n")
    )
    with freeing_shuffles(documents.sparkSession), workspace(
        documents.sparkSession
    ) as scratch:
        candidates = _find_candidate_chunks(
            scratch.keep(_hash_chunks(texts, window, reach))
        )
        duplicates = materialize(
            _find_duplicate_chunks(
                scratch.keep(_fetch_chunk_content(texts, candidates))
            )
        )

    joined = join_document_values(documents, key, duplicates, "removed")
    removed = coalesce("removed", array().cast(_CHUNKS_TYPE))
    deduplicated_text = let(
        _split_lines(), lambda lines: _remove_chunks(lines, removed)
    )
    text = when(col("removed").isNull(), col("text")).otherwise(deduplicated_text)
    fields = [
        text.alias("text"),
        removed.alias("removed"),
        total(removed["length"]).alias("n_removed_lines"),
    ]
    return expand_struct(joined, struct(*fields))


def chunk_lines(lines: Column, window: int = 2, reach: int = 1) -> Column:
    """Split an array of lines into content-defined chunks, returning the ``start`` and ``length`` of each.

    A rolling hash covers the last ``window`` line hashes. A chunk ends where it is a strict local minimum
    within ``reach`` lines on either side, so an insertion only shifts nearby boundaries. Chunks have
    more than ``reach`` lines, unless the text is too short, and ``2 * reach + 1`` on average.
    """
    if window < 1 or reach < 1:
        raise ValueError("The window and the reach are at least one line.")

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(index: Column) -> Column:
            terms = [
                coalesce(get(line_hashes, index - lag), lit(0))
                for lag in reversed(range(window))
            ]
            return reduce(
                lambda acc, term: (acc * _HASH_BASE + term) % _HASH_MODULUS, terms
            )

        return transform(indices(size(line_hashes)), hash_window)

    def split_at_minima(rolling_hashes: Column) -> Column:
        def is_chunk_start(index: Column) -> Column:
            neighbours = [
                rolling_hashes[index - 1 + offset]
                for offset in range(-reach, reach + 1)
                if offset
            ]
            in_bounds = (index > reach) & (index + reach < size(rolling_hashes))
            return when(
                in_bounds, rolling_hashes[index - 1] < least(*neighbours)
            ).otherwise(False)

        return map_runs(
            size(rolling_hashes),
            is_chunk_start,
            lambda start, length: struct(start.alias("start"), length.alias("length")),
        )

    return let(
        let(
            transform(lines, lambda line: pmod(xxhash64(line), lit(_HASH_MODULUS))),
            compute_rolling_hashes,
        ),
        split_at_minima,
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _with_chunk_content(lines: Column, chunks: Column) -> Column:
    def attach_content(chunk: Column) -> Column:
        content = array_join(F.slice(lines, chunk["start"] + 1, chunk["length"]), "\n")
        return struct(chunk.alias("chunk"), content.alias("content"))

    return transform(chunks, attach_content)


def _chunk_hash(content: Column) -> Column:
    return xxhash64(content)


def _hash_chunks(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return one narrow row (key, chunk, hash) per chunk that is eligible for removal."""
    chunk_structs = let(
        _split_lines(),
        lambda lines: _with_chunk_content(lines, chunk_lines(lines, window, reach)),
    )
    chunks = texts.select("key", inline(chunk_structs))
    content = col("content")
    return chunks.filter(content.rlike(WORD_PATTERN)).select(
        "key", "chunk", _chunk_hash(content).alias("hash")
    )


def _find_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Collect, per document, the chunks whose hash occurs more than once in the corpus."""
    duplicate_hashes = chunks.groupBy("hash").count().filter(col("count") > 1)
    return (
        skew_join(chunks, duplicate_hashes, "hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("chunk").alias("chunks"))
    )


def _fetch_chunk_content(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the bytes of each candidate chunk with ``place``, its sort key within the corpus."""
    chunk_structs = let(
        _split_lines(), lambda lines: _with_chunk_content(lines, col("chunks"))
    )
    chunks = skew_join(texts, candidates.hint("shuffle_hash"), "key").select(
        "key", "doc_id", inline(chunk_structs)
    )
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "key", "chunk"
    )
    return chunks.select(col("content").cast("binary"), sort_key.alias("place"))


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Collect, per document, the chunks whose exact bytes occur earlier in the corpus."""
    first_occurrences = chunks.groupBy("content").agg(F.min("place").alias("first"))
    duplicates = skew_join(chunks, first_occurrences, "content").filter(
        col("place") != col("first")
    )
    return duplicates.groupBy("place.key").agg(
        sort_array(collect_set("place.chunk")).alias("removed")
    )


def _remove_chunks(lines: Column, removed: Column) -> Column:
    """Rebuild the text from the lines before, between and after the removed chunks."""

    def slice_retained_lines(index: Column) -> Column:
        previous_chunk = get(removed, index - 1)
        start = coalesce(previous_chunk["start"] + previous_chunk["length"], lit(0))
        return F.slice(
            lines,
            start + 1,
            coalesce(get(removed, index)["start"], size(lines)) - start,
        )

    return array_join(
        flatten(transform(indices(size(removed) + 1), slice_retained_lines)), "\n"
    )

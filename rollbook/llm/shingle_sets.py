"""Document shingle sets, with the blocking keys (tiles) and bitmap signatures used by the similarity join.

With shingles sorted by ascending document frequency, two sufficiently similar sets must share a
shingle in their prefixes (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Each shingle maps
to a tile, so assigning each set to the tiles of its prefix gives every similar pair a common tile.
A tile id is derived from the first document containing the shingle and the shingle's approximate
frequency, so the many shingles shared by a group of near duplicates map to only a few tiles.

Tiles are subdivided into bands by set size. The bands are wide enough that similar sets fall in the
same or adjacent bands, and each set is assigned to its own (home) band and the one below.
"""

from __future__ import annotations

import math
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollbook.llm.blocks import (
    EncodedWords,
    changes,
    counts_to_offsets,
    expand_group_indices,
)
from rollbook.llm.hash_counts import Listing, DuplicateHashes, find_duplicate_hashes

# Signature width for a band. Narrower signatures prune fewer pairs but never cause false negatives.
BITS_PER_SHINGLE = 3
MAX_SIGNATURE_BITS = 1 << 15

_SETS_SCHEMA = """
    key bigint, doc_id bigint, size bigint, shared bigint, digest binary, shingles binary,
    tiles array<struct<tile: bigint, rest: bigint>>,
    bands array<struct<band: int, home: boolean, signature: array<bigint>>>
"""


def build_shingle_sets(
    documents: DataFrame, key: Column, width: int, percent: int
) -> DataFrame:
    """Build each row's shingle set for a similarity join with a Jaccard threshold of ``percent`` percent.

    Every row gets ``key``, ``doc_id``, the set's ``size``, and ``shared``, the number of its shingles
    that also occur in other rows. Only shared shingles can contribute to an overlap. Sets with enough
    of them to reach the threshold also get:

    - ``shingles``: the 64-bit hashes of the shared shingles, sorted and packed;
    - ``digest``: a hash of the set if all its shingles are shared, as they are for an exact duplicate;
    - ``tiles``: the set's tiles, each with the suffix length starting at that tile's first shingle;
    - ``bands``: the set's two size bands, each with a signature of that band's width.
    """
    return find_duplicate_hashes(
        documents.select(
            key.alias("key"),
            col("doc_id").cast("bigint").alias("doc_id"),
            col("text").alias("text"),
        ),
        partial(_hash_shingles, width=width),
        partial(_build_set_columns, percent=percent),
        _SETS_SCHEMA,
        details=True,
    )


def _hash_shingles(block: pa.RecordBatch, width: int) -> Listing:
    """Emit each distinct shingle hash with the first row containing it, and record its other rows in ``notes``."""
    words = EncodedWords.of(pc.ascii_lower(block["text"]))
    word_counts = np.diff(words.offsets)
    row_indices, positions = expand_group_indices(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    starts = words.offsets[row_indices] + positions
    hashes = words.hash_spans(
        starts, starts + np.minimum(word_counts, width)[row_indices]
    )

    order = np.argsort(hashes, kind="stable")
    order = order[changes(hashes[order]) | changes(row_indices[order])]
    hashes = hashes[order]
    row_indices = row_indices[order]
    is_first = changes(hashes)
    counts = np.diff(np.flatnonzero(is_first), append=len(hashes))
    sizes = np.bincount(row_indices, minlength=block.num_rows)
    notes = (
        block.select(["key", "doc_id"]).to_pydict(),
        sizes,
        hashes[~is_first],
        row_indices[~is_first].astype(np.uint32),
    )
    return Listing(
        hashes[is_first], hashes[is_first], row_indices[is_first], counts, notes
    )


def _build_set_columns(
    notes: tuple, repeats: DuplicateHashes, percent: int
) -> dict[str, Any]:
    id_columns, sizes, duplicate_hashes, duplicate_rows = notes
    order = np.argsort(repeats.hashes)
    hashes = repeats.hashes[order]
    doc_freqs = repeats.totals[order]
    first_doc_ids = repeats.witnesses[order]
    hash_indices = np.concatenate(
        [np.arange(len(hashes)), np.searchsorted(hashes, duplicate_hashes)]
    )
    row_indices = np.concatenate([repeats.places[order], duplicate_rows]).astype(
        np.int64
    )
    hash_indices = hash_indices[np.argsort(row_indices << 32 | hash_indices)]
    shared_counts = np.bincount(row_indices, minlength=len(sizes))
    offsets = counts_to_offsets(shared_counts)

    columns = {
        name: [None] * len(sizes) for name in ("digest", "shingles", "tiles", "bands")
    }
    for row in np.flatnonzero((sizes > 0) & (100 * shared_counts >= percent * sizes)):
        indices = hash_indices[offsets[row] : offsets[row + 1]]
        size = int(sizes[row])
        columns["shingles"][row] = packed = hashes[indices].tobytes()
        columns["digest"][row] = (
            xxhash.xxh3_128_digest(packed) if len(indices) == size else None
        )
        columns["tiles"][row] = _assign_tiles(
            doc_freqs[indices],
            first_doc_ids[indices],
            least_overlap=-(-percent * size // 100),
        )
        columns["bands"][row] = _assign_size_bands(hashes[indices], size, percent)
    return {**id_columns, "size": sizes, "shared": shared_counts, **columns}


def _assign_tiles(
    doc_freqs: np.ndarray, first_doc_ids: np.ndarray, least_overlap: int
) -> list[tuple[int, int]]:
    prefix = np.argsort(doc_freqs, kind="stable")[: len(doc_freqs) - least_overlap + 1]
    freq_buckets = np.frexp(doc_freqs[prefix])[1].astype(np.int64) // 2
    tiles, positions = np.unique(
        first_doc_ids[prefix].view(np.int64) ^ (freq_buckets << 56), return_index=True
    )
    return list(zip(tiles.tolist(), (len(doc_freqs) - positions).tolist(), strict=True))


def _assign_size_bands(
    hashes: np.ndarray, size: int, percent: int
) -> list[tuple[int, bool, np.ndarray]]:
    ratio = 101 / percent
    home_band = int(math.log(size, ratio))
    return [
        (band, band == home_band, bitmap_signature(hashes, ratio ** (band + 1)))
        for band in (home_band, home_band - 1)
    ]


def bitmap_signature(hashes: np.ndarray, band_size: float) -> np.ndarray:
    """Return a bitmap in which each hash toggles one bit, packed into 64-bit integers.

    The Hamming distance between two signatures is at most the size of the symmetric difference of
    their sets (Sandes, Teodoro and Melo, 2020).
    """
    n_bits = min(64 * math.ceil(BITS_PER_SHINGLE * band_size / 64), MAX_SIGNATURE_BITS)
    toggle_counts = np.bincount(
        (hashes >> np.uint64(32)).astype(np.int64) * n_bits >> 32, minlength=n_bits
    )
    return np.packbits(toggle_counts & 1).view(np.int64)

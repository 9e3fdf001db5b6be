"""Count one hash per word across a corpus and report the duplicate hashes to each block of documents.

One row per hash would shuffle many times the size of the corpus. Instead:

1. Each block of documents pre-aggregates its hashes and sends each bucket one row of packed distinct
   hashes. Even a hot hash that occurs in a third of the corpus is sent only once per block.
2. Spark groups the rows by bucket. Each bucket sums the counts and responds to each sender with that
   sender's duplicate hashes. The bucket count scales with the input, so bucket size stays constant.
3. Spark groups the responses by sender, together with the sender's own pass-through state (``notes``).

With very many buckets, a row would hold only one or two hashes, and a hot hash would send one bucket
a row from every block. Counts are therefore combined by tree aggregation: a bucket at one level is a
sender at the next, and responses follow the same path in reverse. Two levels are enough for 100 TB.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.blocks import (
    changes,
    split_into_blocks,
    counts_to_offsets,
    expand_group_indices,
)

# Target bytes of input text per bucket, and the maximum number of buckets that one sender writes to.
BUCKET_BYTES = 8 << 20
FAN_OUT = 5000

_REQUEST_SCHEMA = "bucket int, sender bigint, places binary, hashes binary, counts binary, witnesses binary, notes binary"
_RESPONSE_SCHEMA = "sender bigint, places binary, hashes binary, totals binary, witnesses binary, notes binary"

# An odd multiplier that spreads block ids across the 64-bit range.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Listing:
    """The distinct hashes of a block or bucket.

    Attributes:
        hashes: The hash values to count.
        routes: A 64-bit partition key per hash that selects its bucket. Hashes match only within a bucket.
        places: A 32-bit position per hash that identifies it to the sender.
        counts: The sender's local count of each hash.
        notes: Pass-through state that the sender needs to interpret the responses.
        witnesses: As in ``DuplicateHashes``, but limited to the occurrences that a bucket has seen.
    """

    hashes: np.ndarray
    routes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    notes: Any
    witnesses: np.ndarray | None = None


@dataclass(frozen=True)
class DuplicateHashes:
    """The hashes of a ``Listing`` that occur more than once in the corpus. Without ``details``, only ``places`` is set.

    Attributes:
        totals: The corpus-wide count of each hash.
        witnesses: A canonical occurrence of each hash: the minimum of its (block, position) pairs, encoded as integers.
    """

    places: np.ndarray
    hashes: np.ndarray | None = None
    totals: np.ndarray | None = None
    witnesses: np.ndarray | None = None


def find_duplicate_hashes(
    documents: DataFrame,
    extract_hashes: Callable[[pa.RecordBatch], Listing],
    build_output: Callable[[Any, DuplicateHashes], dict[str, Any]],
    output_ddl: str,
    details: bool = False,
) -> DataFrame:
    """Count the hashes from ``extract_hashes`` across all blocks and return the ``build_output`` columns for each block.

    ``documents`` must have ``text`` and a ``key`` shared only by identical rows. It is scanned twice.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = num_partitions * math.ceil(text_bytes / BUCKET_BYTES / num_partitions)
    num_levels = next(depth for depth in count(1) if FAN_OUT**depth >= num_buckets)
    fan_out = math.ceil(num_buckets ** (1 / num_levels))
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            split_into_blocks(batches, "text"), TaskContext.get().partitionId() << 32
        ):
            yield _partition_hashes(
                extract_hashes(block), block_id, 0, num_levels, fan_out
            )

    def make_combiner(level: int) -> Callable[[pa.Table], pa.Table]:
        def aggregate_and_forward(requests: pa.Table) -> pa.Table:
            return pa.table(
                _partition_hashes(
                    _aggregate_bucket(requests, details),
                    requests["bucket"][0].as_py(),
                    level,
                    num_levels,
                    fan_out,
                )
            )

        return aggregate_and_forward

    def aggregate_and_respond(requests: pa.Table) -> pa.Table:
        hash_batch = _aggregate_bucket(requests, details)
        detail_arrays = (
            (hash_batch.hashes, hash_batch.counts, hash_batch.witnesses)
            if details
            else ()
        )
        positions = np.flatnonzero(hash_batch.counts > 1)
        return _build_responses(
            hash_batch.notes,
            DuplicateHashes(
                positions, *(values[positions] for values in detail_arrays)
            ),
        )

    def propagate_responses(responses: pa.Table) -> pa.Table:
        return _build_responses(*_merge_responses(responses, details))

    def finalize_block(responses: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            build_output(*_merge_responses(responses, details)), arrow_schema
        )

    def group_by_bucket(requests_df: DataFrame) -> GroupedData:
        """Assign buckets to partitions round-robin. They are few and equally sized, so hash partitioning would cause skew."""
        return requests_df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    # Sort so that a task retried after executor loss produces the same blocks.
    messages_df = documents.sortWithinPartitions("key").mapInArrow(
        emit_requests, _REQUEST_SCHEMA
    )
    for level in range(1, num_levels):
        messages_df = group_by_bucket(messages_df).applyInArrow(
            make_combiner(level), _REQUEST_SCHEMA
        )
    messages_df = group_by_bucket(messages_df).applyInArrow(
        aggregate_and_respond, _RESPONSE_SCHEMA
    )
    for _ in range(1, num_levels):
        messages_df = messages_df.groupBy("sender").applyInArrow(
            propagate_responses, _RESPONSE_SCHEMA
        )
    return messages_df.groupBy("sender").applyInArrow(finalize_block, output_ddl)


def _partition_hashes(
    hash_batch: Listing, sender: int, level: int, num_levels: int, fan_out: int
) -> pa.RecordBatch:
    """Partition a sender's hashes into one row per destination bucket, plus a final row that carries only ``notes``.

    A bucket id has one base-``fan_out`` digit per level. Each level drops the leading digit and appends
    a digit of the hash's partition key, so the final bucket id depends only on that key.
    """
    origin = sender if level else hash((sender, fan_out))
    first_bucket = origin * fan_out % fan_out**num_levels
    digits = (
        (hash_batch.routes >> np.uint64(16)).astype(np.int64)
        // fan_out**level
        % fan_out
    )
    order = np.argsort(digits << 32 | hash_batch.places)
    digits = digits[order]
    starts = np.flatnonzero(changes(digits))
    offsets = np.append(starts, [len(order), len(order)])
    null_column = pa.nulls(len(starts) + 1, pa.binary())
    return pa.record_batch(
        {
            "bucket": (
                first_bucket + np.append(digits[starts], origin % fan_out)
            ).astype(np.int32),
            "sender": np.full(len(starts) + 1, sender),
            "places": _delta_encode(hash_batch.places[order], offsets),
            "hashes": _pack(hash_batch.hashes[order], offsets),
            "counts": _pack_uint32(hash_batch.counts[order], offsets),
            "witnesses": (
                null_column
                if hash_batch.witnesses is None
                else _pack(hash_batch.witnesses[order], offsets)
            ),
            "notes": pa.array(
                [None] * len(starts) + [pickle.dumps(hash_batch.notes)], pa.binary()
            ),
        }
    )


def _aggregate_bucket(bucket: pa.Table, details: bool) -> Listing:
    """Merge a bucket's rows into one ``Listing`` whose ``notes`` map each input hash to its merged position."""
    hashes, offsets = _unpack(bucket["hashes"], np.uint64)
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    starts = np.flatnonzero(is_run_start)
    merged_positions = np.empty(len(order), np.uint32)
    merged_positions[order] = np.cumsum(is_run_start) - 1
    counts = np.add.reduceat(
        _unpack_uint32(bucket["counts"])[0][order], starts, dtype=np.int64
    )
    return Listing(
        hashes=(distinct_hashes := hashes[order[starts]]),
        routes=distinct_hashes,
        places=np.arange(len(starts), dtype=np.uint32),
        counts=np.minimum(counts, np.iinfo(np.uint32).max),
        notes=(bucket.select(["sender", "places", "notes"]), offsets, merged_positions),
        witnesses=(
            np.minimum.reduceat(_resolve_witnesses(bucket, offsets)[order], starts)
            if details
            else None
        ),
    )


def _resolve_witnesses(bucket: pa.Table, offsets: np.ndarray) -> np.ndarray:
    """Return the ``witnesses`` sent by upstream buckets, or derive them from block ids and positions if absent."""
    if not bucket["witnesses"].null_count:
        return _unpack(bucket["witnesses"], np.uint64)[0]
    block_hashes = bucket["sender"].to_numpy().astype(np.uint64) * _HASH_MULTIPLIER
    return np.repeat(block_hashes, np.diff(offsets)) + _delta_decode(bucket["places"])


def _build_responses(notes: tuple, duplicates: DuplicateHashes) -> pa.Table:
    """Build a bucket's responses by filtering each request row to its duplicate hashes."""
    requests, offsets, merged_positions = notes
    dup_indices = np.full(len(merged_positions), -1, np.int32)
    dup_indices[duplicates.places] = np.arange(len(duplicates.places))
    dup_indices = dup_indices[merged_positions]
    is_duplicate = dup_indices >= 0
    dup_indices = dup_indices[is_duplicate]
    dup_offsets = counts_to_offsets(is_duplicate)[offsets]
    columns = {
        "sender": requests["sender"],
        "places": _delta_encode(
            _delta_decode(requests["places"])[is_duplicate], dup_offsets
        ),
    }
    if duplicates.hashes is None:
        columns |= dict.fromkeys(
            ("hashes", "totals", "witnesses"), pa.nulls(requests.num_rows, pa.binary())
        )
    else:
        columns["hashes"] = _pack(duplicates.hashes[dup_indices], dup_offsets)
        columns["totals"] = _pack_uint32(duplicates.totals[dup_indices], dup_offsets)
        columns["witnesses"] = _pack(duplicates.witnesses[dup_indices], dup_offsets)
    has_payload = (np.diff(dup_offsets) > 0) | requests["notes"].is_valid().to_numpy()
    return pa.table({**columns, "notes": requests["notes"]}).filter(has_payload)


def _merge_responses(responses: pa.Table, details: bool) -> tuple[Any, DuplicateHashes]:
    """Return a sender's ``notes`` and the duplicate hashes from all of its responses."""
    notes = pickle.loads(responses["notes"].drop_null()[0].as_py())
    positions = _delta_decode(responses["places"])
    if not details:
        return notes, DuplicateHashes(positions)
    hashes, witnesses = (
        _unpack(responses[name], np.uint64)[0] for name in ("hashes", "witnesses")
    )
    return notes, DuplicateHashes(
        positions, hashes, _unpack_uint32(responses["totals"])[0], witnesses
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of an array, delimited by ``offsets``, into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    packed = column.cast(pa.large_binary()).combine_chunks()
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], kind)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _byte_plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Return the indices of the four byte planes, with each segment storing its least significant plane first."""
    sizes = np.diff(offsets)
    segment_ids, positions = expand_group_indices(sizes)
    base_indices = 4 * offsets[segment_ids] + positions
    strides = sizes[segment_ids]
    return (base_indices + plane * strides for plane in range(4))


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack 32-bit integers as byte planes, so that zero bytes are contiguous and compress well in the shuffle."""
    raw_bytes = values.astype("<u4").view(np.uint8)
    planes = np.empty_like(raw_bytes)
    for plane, target_indices in enumerate(_byte_plane_indices(offsets)):
        planes[target_indices] = raw_bytes[plane::4]
    return _pack(planes, 4 * offsets)


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    planes, byte_offsets = _unpack(column, np.uint8)
    raw_bytes = np.empty_like(planes)
    for plane, source_indices in enumerate(_byte_plane_indices(byte_offsets // 4)):
        raw_bytes[plane::4] = planes[source_indices]
    return raw_bytes.view("<u4"), byte_offsets // 4


def _delta_encode(places: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and pack each segment of ascending integers."""
    deltas = np.diff(places, prepend=0)
    segment_starts = offsets[offsets < len(places)]
    deltas[segment_starts] = places[segment_starts]
    return _pack_uint32(deltas, offsets)


def _delta_decode(column: pa.ChunkedArray) -> np.ndarray:
    deltas, offsets = _unpack_uint32(column)
    prefix_sums = counts_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.uint32)

"""Arrow and NumPy helpers for processing documents in blocks of a few megabytes within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target block size, which bounds task memory. A block ends with the document that reaches this size.
BLOCK_BYTES = 4 << 20

# Base of the Rabin-Karp polynomial. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def block_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about one block, to reduce buffering in both the JVM and Python."""
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``BLOCK_BYTES`` in the given column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        split_points = (
            np.flatnonzero(np.diff(cumulative_bytes // BLOCK_BYTES, prepend=0)) + 1
        )
        for start, end in pairwise([0, *split_points, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def add_columns_by_block(
    df: DataFrame,
    column: str,
    ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns declared in ``ddl`` by calling ``compute`` on each block, sized by ``column``."""
    added_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_indices = [
        idx
        for idx, name in enumerate(df.columns)
        if name.lower() not in {*added_schema.names, *dropping}
    ]
    schema = StructType(
        [*(df.schema[idx] for idx in passthrough_indices), *added_schema]
    )
    names = schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, column):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(block), arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(idx) for idx in passthrough_indices), *arrays], names
            )

    # ``mapInArrow`` would parse a dot in a column name as a nested field reference.
    safe_names = [
        name if name.isidentifier() else f"column {idx}"
        for idx, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(append_columns, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


@dataclass(frozen=True)
class EncodedWords:
    """The flattened words of several texts, as ``codes`` into ``vocabulary``. Text ``i`` starts at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace and dictionary-encode the words. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            counts_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute the 64-bit Rabin-Karp hash of each span of words. Different seeds give independent hashes.

        The polynomial is computed as a prefix sum over the whole block, so a span of any length costs
        one subtraction and one multiplication.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes),
            np.uint64,
            len(vocab_bytes),
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(digests[self.codes] * self._powers(_HASH_BASE), out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self._powers(
            pow(_HASH_BASE, -1, 1 << 64)
        )[starts]

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.codes), base, np.uint64))

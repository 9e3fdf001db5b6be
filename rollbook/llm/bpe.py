"""Encode a corpus to BPE token ids and decode it again, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.blocks import add_columns_by_block
from rollbook.llm.transducers import TextDecoder, TextEncoder, Vocabulary

T = TypeVar("T")


def load_vocabulary(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> Vocabulary:
    """Load a vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``. Each task receives a copy."""
    return Vocabulary.from_json(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    The ids match the ``tokenizers`` library with no special tokens added; special tokens already
    present in the text are recognised. A null text has no tokens. With ``round_trip``, the same pass
    adds ``decoded`` as ``decode_documents`` would.
    """
    get_encoder = _lazy_init(lambda: TextEncoder(vocabulary))
    get_decoder = _lazy_init(lambda: TextDecoder(vocabulary, readable=False))

    def encode_block(block: pa.RecordBatch) -> list[list]:
        ids = [
            b"".join(get_encoder().encode(text or b""))
            for text in block["text"].cast(pa.large_binary()).to_pylist()
        ]
        columns = [ids, [len(packed) // 4 for packed in ids]]
        return (
            [*columns, list(map(get_decoder().decode, ids))] if round_trip else columns
        )

    ddl = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return add_columns_by_block(documents, "text", ddl, encode_block, dropping=["text"])


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, empty for null ids. See ``TextDecoder`` for ``readable``."""
    get_decoder = _lazy_init(lambda: TextDecoder(vocabulary, readable))

    def decode_block(block: pa.RecordBatch) -> list[list]:
        return [
            [
                get_decoder().decode(packed or b"")
                for packed in block["token_ids"].to_pylist()
            ]
        ]

    return add_columns_by_block(encoded_df, "token_ids", "decoded string", decode_block)


def _lazy_init(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` on first use and caches the result for the rest of the task."""
    cache = []

    def get() -> T:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get

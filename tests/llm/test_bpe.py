"""Tests for the streaming BPE encoder and decoder, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import json
import os
import re
import struct
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rollbook.llm import queries, transducers
from rollbook.llm.bpe import decode_documents, encode_documents, load_vocabulary
from rollbook.llm.transducers import TextDecoder, TextEncoder, Vocabulary, WordEncoder
from tests.llm.support import make_corpus_from_texts, random_text
from tests.support import collect_rows

TEXT_FRAGMENTS = ["the", "ing", "a", "'ll", "'", "s", "İ", "Σ", "é", "🌱", "12", "!"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "\xa0", "한"]


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module")
def lossless():
    return load_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


def assert_matches_reference(encoder, reference, text):
    ids = np.frombuffer(b"".join(encoder.encode(text.encode())), "<u4").tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(st.text() | st.sampled_from([*TEXT_FRAGMENTS, " ", "\n", "\x1c"]))
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, parts):
    assert_matches_reference(encoder, library, "".join(parts))


def test_encoding_is_independent_of_chunk_size(vocabulary, library, monkeypatch):
    monkeypatch.setattr(transducers, "PIECE_CHARS", 7)
    monkeypatch.setattr(transducers, "STRETCH_BYTES", 16)
    rng, encoder = Random(0), TextEncoder(vocabulary)
    for _ in range(1000):
        assert_matches_reference(
            encoder, library, "".join(rng.choices([*TEXT_FRAGMENTS, " "], k=30))
        )


@pytest.mark.parametrize(
    "word", ["a" * 20_000, re.sub("[^a-z]", "", random_text(1, 4000))], ids=len
)
def test_very_long_word_uses_bounded_memory(vocabulary, library, word):
    encoder, ids = WordEncoder(vocabulary), []
    for letter in word[:-1]:
        ids += encoder.feed(letter)
        assert len(encoder.pending) <= 2 * encoder.lookahead < 2000
    assert (
        ids + encoder.finish(word[-1])
        == library.encode(word, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("piece_chars", [7, transducers.PIECE_CHARS])
def test_whitespace_preserving_vocabulary_matches_reference(
    lossless, monkeypatch, piece_chars
):
    monkeypatch.setattr(transducers, "PIECE_CHARS", piece_chars)
    monkeypatch.setattr(transducers, "STRETCH_BYTES", 2 * piece_chars)
    rng = Random(0)
    encoder = TextEncoder(lossless)
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    fragments = [
        *TEXT_FRAGMENTS,
        " ",
        " " * 9,
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u3000",
        "0123456789",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    for text in [*texts, " " * 9000 + "x", "7" * 9000, "=-" * 4500, "ab" * 4500]:
        assert_matches_reference(encoder, reference, text)


def make_random_tokenizer(rng):
    """Build a two-letter BPE tokenizer with a few random merges, so its lookahead is small enough to exercise."""
    tokens, merges = ["a", "b"], []
    for _ in range(rng.randrange(1, 12)):
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = Random(0)
    for _ in range(500):
        reference = make_random_tokenizer(rng)
        vocabulary = Vocabulary.from_json(reference.to_str())
        word = "".join(rng.choices(vocabulary.spellings, k=150))
        assert WordEncoder(vocabulary).finish(word) == reference.encode(word).ids


def test_rejects_unsupported_pre_tokenizer():
    spec = json.loads(make_random_tokenizer(Random(0)).to_str())
    with pytest.raises(ValueError, match="standard byte-level split"):
        Vocabulary.from_json(
            json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
        )


def test_decoder_buffers_incomplete_utf8_sequences(vocabulary, library):
    ids = np.array(library.encode("naïve 𓀀𓀁 end", add_special_tokens=False).ids)
    decoder = TextDecoder(vocabulary, readable=True)
    outputs = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "" in outputs
    assert "".join(outputs) + decoder.finish() == "naïve 𓀀𓀁 end"


def test_dataframe_round_trip_returns_normalized_text(spark, vocabulary):
    encoded_df = encode_documents(
        make_corpus_from_texts(spark, ["Größe  und\nMaß 🌱", "", None]), vocabulary
    )
    decoded_df = decode_documents(encoded_df, vocabulary, readable=True).select(
        "doc_id", "decoded"
    )
    assert collect_rows(decoded_df) == [(0, "größe und maß 🌱"), (1, ""), (2, "")]


def test_lossless_vocabulary_round_trips_exactly(spark, lossless):
    texts = [
        " Größe  und\r\nMaß 🌱 ",
        "",
        "\n\n",
        "a <|endoftext|> B\x00",
        "𓀀" * 6000,
        random_text(1, 20_000),
    ]
    decoded_df = decode_documents(
        encode_documents(make_corpus_from_texts(spark, [*texts, None]), lossless),
        lossless,
    )
    assert collect_rows(decoded_df.select("doc_id", "decoded")) == list(
        enumerate([*texts, ""])
    )


def test_job_digests_match_reference(spark, small_dir, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    documents = collect_rows(
        queries.read_corpus(spark, small_dir).select("doc_id", "text")
    )
    assert collect_rows(queries.bpe_round_trip(spark, small_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in documents
    ]

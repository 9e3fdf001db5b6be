"""Streaming byte-pair encoding (BPE) and decoding, with state bounded independently of input length."""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
import weakref
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Chunk sizes for splitting text into words and for normalising long words, respectively.
STRETCH_BYTES = 1 << 16
PIECE_CHARS = 1 << 12

# Limits for the token cache, which only stores short words.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_WORD_LENGTH = 48

# A word boundary can depend on this many subsequent characters, as in "'ll".
_SPLIT_LOOKAHEAD = 3

# Safe split points: a word never spans dropped whitespace, or a visible character followed by preserved whitespace.
_BEFORE_SPACE = re.compile(rb"(?=\s)")
_AFTER_VISIBLE = re.compile(rb"(?<=[!-~])(?=\s)")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary that is either lossless, or drops whitespace and uses an end-of-word suffix.

    Attributes:
        spellings: Token strings indexed by id, with one character per byte.
        merges: The (left, right, merged) token ids of each merge rule, in priority order.
        special: The ids of special tokens, which are matched before any other processing.
        suffix: The end-of-word suffix; empty for a lossless vocabulary.
        splitter: Tokenizer JSON with the file's normalisation and pre-tokenization rules.
    """

    spellings: list[str]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    suffix: str
    splitter: str

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        """Parse the contents of a ``tokenizers`` JSON file."""
        spec = json.loads(text)
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-level BPE is supported.")
        suffix = model.get("end_of_word_suffix") or ""
        if not suffix and not _uses_standard_pre_tokenizer(spec):
            raise ValueError(
                "Without an end-of-word suffix, only the standard byte-level split is supported."
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = model["vocab"] | special_tokens
        return cls(
            spellings=sorted(ids, key=ids.get),
            merges=[
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ],
            special=special_tokens,
            suffix=suffix,
            splitter=json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
        )

    def width(self, token_id: int) -> int:
        """Return the token's length in bytes, excluding the end-of-word suffix."""
        return len(self.spellings[token_id].removesuffix(self.suffix))

    def lookahead(self) -> int:
        """Return the number of bytes that must follow a token before further input can no longer change it.

        Future input only affects tokens past a frontier. The frontier moves left by one token when a
        merge combines that token with the one at the frontier, and merges are applied in priority order.
        The longest chain of such merges therefore bounds the lookahead (Berglund and van der Merwe, 2023).
        """
        lookaheads = [0] * len(self.spellings)
        merge_inputs = set()
        for left, right, merged in self.merges:
            if merged in merge_inputs:
                raise ValueError(
                    "A merge uses a token that a later merge makes, so no lookahead is known to suffice."
                )
            merge_inputs.update((left, right))
            lookaheads[left] = max(
                lookaheads[left], lookaheads[right] + self.width(left)
            )
            lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
        # Add one because the last byte read may turn out to be the end of the word.
        return max(lookaheads) + 1


def _uses_standard_pre_tokenizer(spec: dict) -> bool:
    standard_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        not spec["normalizer"]
        and standard_config.items() <= (spec["pre_tokenizer"] or {}).items()
    )


class WordEncoder:
    """Incrementally encodes one word at a time, buffering at most twice the lookahead."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Each step emits the tokens that end within one lookahead window, so the longest token must fit in it.
        self.lookahead = max(
            vocabulary.lookahead(),
            *map(vocabulary.width, range(len(vocabulary.spellings))),
        )
        self.pending = ""
        self._vocabulary = vocabulary
        self._ids = {
            token: token_id for token_id, token in enumerate(vocabulary.spellings)
        }
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }

    def feed(self, chars: str) -> list[int]:
        """Consume the next part of the word and return the tokens that can no longer change."""
        self.pending += chars
        stable_tokens = []
        while len(self.pending) > 2 * self.lookahead:
            consumed = 0
            for token_id in self._merge(
                [self._ids[char] for char in self.pending[: 2 * self.lookahead]]
            ):
                if consumed + self._vocabulary.width(token_id) > self.lookahead:
                    break
                stable_tokens.append(token_id)
                consumed += self._vocabulary.width(token_id)
            self.pending = self.pending[consumed:]
        return stable_tokens

    def finish(self, chars: str) -> list[int]:
        """Consume the last part of the word and return all remaining tokens."""
        stable_tokens = self.feed(chars)
        symbols = [self._ids[char] for char in self.pending]
        symbols[-1] = self._ids[self.pending[-1] + self._vocabulary.suffix]
        self.pending = ""
        return stable_tokens + self._merge(symbols)

    def _merge(self, symbols: list[int]) -> list[int]:
        merges = self._vocabulary.merges
        get_rank = self._ranks.get
        no_merge_rank = len(merges)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            symbols[index] = merged = merges[min_rank][2]
            del symbols[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((symbols[index - 1], merged), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((merged, symbols[index + 1]), no_merge_rank)
        return symbols


class _BoundedCache(dict):
    """Memoises a function for short keys. The cache is cleared when full."""

    def __init__(self, compute: Callable[..., bytes]) -> None:
        self._compute = compute

    def __missing__(self, word: bytes | str) -> bytes:
        result = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[word] = result
        return result


class TextEncoder:
    """Encodes text as token ids, packed as little-endian unsigned 32-bit integers.

    Each chunk is normalised and pre-tokenized by the ``tokenizers`` library, so that its Unicode tables apply.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.splitter)
        self._boundary = _BEFORE_SPACE if vocabulary.suffix else _AFTER_VISIBLE
        self._cut = bytes.split if vocabulary.suffix else _AFTER_VISIBLE.split
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = WordEncoder(vocabulary)
        # Avoid a reference cycle, so that the caches are freed as soon as the encoder is.
        weak_self = weakref.proxy(self)
        self._words = _BoundedCache(
            lambda word: _pack_tokens(weak_self._word.finish(word))
        )
        self._runs = _BoundedCache(
            lambda run: b"".join(weak_self._encode_run(run.decode(errors="replace")))
        )

    def encode(self, text: bytes) -> Iterator[bytes]:
        """Yield the packed token ids of UTF-8 text, one chunk at a time."""
        start = 0
        while start < len(text):
            boundary = self._boundary.search(text, start + STRETCH_BYTES)
            end = boundary.start() if boundary else len(text)
            yield b"".join(map(self._runs.__getitem__, self._cut(text[start:end])))
            start = end

    def _encode_run(self, run: str) -> Iterator[bytes]:
        """Encode a run of complete words."""
        for part in self._around_special.split(run):
            if part in self._special:
                yield _pack_tokens([self._special[part]])
            else:
                yield from self._encode_ordinary(part)

    def _encode_ordinary(self, text: str) -> Iterator[bytes]:
        """Encode text in chunks, carrying over each chunk's unstable tail to be split again with the next."""
        carryover, start = "", 0
        while start < len(text):
            end = _find_normalisation_boundary(text, start + PIECE_CHARS)
            chunk = carryover + self._normalise(text[start:end])
            carryover = ""
            stable_end = (
                len(chunk) if end >= len(text) else len(chunk) - _SPLIT_LOOKAHEAD
            )
            for word, (word_start, word_end) in self._split(chunk):
                if word_end > stable_end:
                    # Three characters of the incomplete word are enough for it to resume as the same word type.
                    resume_offset = max(word_start, stable_end + 1 - _SPLIT_LOOKAHEAD)
                    yield _pack_tokens(
                        self._word.feed(
                            word[: len(chunk[word_start:resume_offset].encode())]
                        )
                    )
                    carryover = chunk[resume_offset:]
                    break
                yield (
                    _pack_tokens(self._word.finish(word))
                    if self._word.pending
                    else self._words[word]
                )
            start = end


def _find_normalisation_boundary(text: str, end: int) -> int:
    """Return the first normalisation-safe split offset from ``end``, skipping combining marks and Hangul vowels."""
    while end < len(text) and (
        unicodedata.category(text[end])[0] == "M" or "ᅠ" <= text[end] <= "ᇿ"
    ):
        end += 1
    return end


def _pack_tokens(tokens: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


class TextDecoder:
    """Incrementally decodes token ids, buffering only an incomplete UTF-8 character and a pending space.

    A lossless vocabulary round-trips the encoded text exactly. For other vocabularies, ``readable``
    decodes tokens to their underlying bytes and separates words with spaces. Without it, the raw
    token strings are joined with spaces, as the ``tokenizers`` library does for a file with no
    decoder. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool) -> None:
        self._gap = separator = " " if vocabulary.suffix else ""
        if readable or not vocabulary.suffix:
            char_to_byte = _build_char_to_byte_map() | {ord(" "): ord(" ")}
            spaced_tokens = [
                (
                    token + separator
                    if token in vocabulary.special
                    else token.replace(vocabulary.suffix, separator)
                )
                for token in vocabulary.spellings
            ]
            pieces = [
                token.translate(char_to_byte).encode("latin-1")
                for token in spaced_tokens
            ]
        else:
            pieces = [f"{token} ".encode() for token in vocabulary.spellings]
        self._pieces = pa.array(pieces, pa.binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._space_due = ""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the text that can be fully decoded."""
        pieces = self._pieces.take(ids[ids < len(self._pieces)])
        text = self._space_due + self._characters.decode(
            pieces.buffers()[2][: pieces.total_values_length].to_pybytes()
        )
        self._space_due = self._gap if text.endswith(self._gap) else ""
        return text.removesuffix(self._gap)

    def finish(self) -> str:
        """Flush the decoder and return any remaining text."""
        remainder = self._characters.decode(b"", final=True)
        pending_space, self._space_due = self._space_due, ""
        return pending_space + remainder if remainder else ""

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token ids to text."""
        ids = np.frombuffer(packed_ids, "<u4")
        step = STRETCH_BYTES // 4
        return "".join(
            [
                *(
                    self.feed(ids[start : start + step])
                    for start in range(0, len(ids), step)
                ),
                self.finish(),
            ]
        )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points to bytes. Visible Latin-1 bytes map to themselves; the rest are numbered from U+0100."""
    visible_bytes = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    other_bytes = [byte for byte in range(0x100) if byte not in visible_bytes]
    return {byte: byte for byte in visible_bytes} | dict(enumerate(other_bytes, 0x100))

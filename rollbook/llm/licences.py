"""Detect licences in documents using the Dice coefficient between the word bigrams of passages and templates."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.blocks import (
    EncodedWords,
    add_columns_by_block,
    changes,
    counts_to_offsets,
    expand_group_indices,
)

_MATCHES_SCHEMA = "licences array<struct<licence: string, terms: string, dice: double, start: bigint, end: bigint>>"

# Tolerance that stops floating-point error from tightening a bound that is exactly an integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LicenceTemplate:
    """One wording of a licence, from a two-word name to the full text, with the category of its terms."""

    licence: str
    terms: str
    wording: str


def standard_templates() -> list[LicenceTemplate]:
    """Load the templates for common public licences, including an SPDX identifier line for each licence."""
    entries = tomllib.loads(
        Path(__file__).with_name("licence_templates.toml").read_text(encoding="utf-8")
    )
    return [
        LicenceTemplate(licence, entry["terms"], wording)
        for licence, entry in entries.items()
        for wording in (*entry["wordings"], f"SPDX-License-Identifier: {licence}")
    ]


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    least_dice: float = 0.85,
) -> DataFrame:
    """Add a ``licences`` column listing the passages that match a template, in text order. Requires no shuffle.

    Texts and templates are normalised to lower-case alphanumeric tokens. Every passage is considered,
    so a notice is detected anywhere in the text. A passage matches if its Dice coefficient with a template
    (twice the shared bigrams over the total bigrams of both) is at least ``least_dice``. Overlaps are
    resolved in favour of the match with the highest count of shared minus unshared bigrams.

    Each match has ``licence``, ``terms``, ``dice``, and the word offsets ``start`` and ``end``
    (zero-based, end exclusive). Null and empty texts have no matches.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("The Dice coefficient is above 0 and at most 1.")
    index = _TemplateIndex(
        standard_templates() if templates is None else templates, least_dice
    )
    return add_columns_by_block(
        documents, "text", _MATCHES_SCHEMA, lambda batch: [index.scan(batch["text"])]
    )


class _NormalisedWords(NamedTuple):
    """A flat sequence of dictionary-encoded, normalised words, each with its text index and original word offset."""

    vocabulary: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    origins: np.ndarray


def _normalise(texts: pa.Array) -> _NormalisedWords:
    words = EncodedWords.of(texts)
    lowercased = pc.replace_substring(
        pc.utf8_lower(words.vocabulary), "licenc", "licens"
    )
    tokens = EncodedWords.of(pc.replace_substring_regex(lowercased, r"[^\pL\pN]+", " "))
    word_ids, token_offsets = expand_group_indices(np.diff(tokens.offsets)[words.codes])
    text_ids, word_offsets = expand_group_indices(np.diff(words.offsets))
    codes = tokens.codes[tokens.offsets[words.codes[word_ids]] + token_offsets]
    return _NormalisedWords(
        tokens.vocabulary.cast(pa.string()),
        codes,
        text_ids[word_ids],
        word_offsets[word_ids],
    )


class _TemplateMatch(NamedTuple):
    evidence: int
    dice: float
    first: int
    last: int
    template: int


class _TemplateIndex:
    """Inverted index from each bigram to the templates that contain it and its frequency in each."""

    def __init__(self, templates: Sequence[LicenceTemplate], least_dice: float) -> None:
        self._templates = templates
        self._least_dice = least_dice
        words = _normalise(
            pa.array([template.wording for template in templates], pa.string())
        )
        self._vocabulary = words.vocabulary
        positions, bigrams = self._known_pairs(words)
        self._sizes = np.bincount(words.texts[positions], minlength=len(templates))
        if not templates or not self._sizes.all():
            raise ValueError("There must be templates, each of two words or more.")
        self._bigrams, bigram_ids = np.unique(bigrams, return_inverse=True)
        postings, self._quotas = np.unique(
            bigram_ids * len(templates) + words.texts[positions], return_counts=True
        )
        self._holders = postings % len(templates)
        self._postings_at = counts_to_offsets(np.bincount(postings // len(templates)))

        # Per-template bounds for a match: the minimum shared bigrams and the maximum passage length in bigrams.
        ratio = least_dice / (2 - least_dice)
        self._least = [math.ceil(size * ratio - _EPSILON) for size in self._sizes]
        self._most = [math.floor(size / ratio + _EPSILON) for size in self._sizes]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = _normalise(texts)
        positions, bigrams = self._known_pairs(words)
        bigram_ids = np.searchsorted(self._bigrams, bigrams)
        is_indexed = self._bigrams.take(bigram_ids, mode="clip") == bigrams
        hits, offsets = expand_group_indices(
            np.diff(self._postings_at)[bigram_ids[is_indexed]]
        )
        positions = positions[is_indexed][hits]
        postings = self._postings_at[bigram_ids[is_indexed]][hits] + offsets

        matches_by_text: dict[int, list[_TemplateMatch]] = {}
        for hit_positions, cutoffs, template in self._candidates(
            words.texts[positions], positions, postings
        ):
            matches_by_text.setdefault(words.texts[hit_positions[0]], []).extend(
                self._search(hit_positions, cutoffs, template)
            )
        results = [[] for _ in range(len(texts))]
        for text_id, matches in matches_by_text.items():
            for _, dice, first, last, template_id in _remove_overlaps(matches):
                template = self._templates[template_id]
                span = int(words.origins[first]), int(words.origins[last + 1]) + 1
                results[text_id].append((template.licence, template.terms, dice, *span))
        return results

    def _known_pairs(self, words: _NormalisedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and integer codes of bigrams whose words are both in the template vocabulary."""
        ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.codes]
        )
        positions = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & (words.texts[:-1] == words.texts[1:])
        )
        return positions, ids[positions] * len(self._vocabulary) + ids[positions + 1]

    def _candidates(
        self, text_ids: np.ndarray, positions: np.ndarray, postings: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the hits for each (text, template) pair that shares enough bigrams to possibly match.

        A bigram counts as shared only up to its frequency in the template. Each hit therefore has a cutoff:
        the latest start position from which a passage reaches that limit before the hit, or -1 if none.
        """
        pair_keys = text_ids * len(self._templates) + self._holders[postings]
        order = np.lexsort((postings, pair_keys))
        pair_keys = pair_keys[order]
        positions = positions[order]
        postings = postings[order]
        _, ranks = expand_group_indices(
            np.diff(
                np.flatnonzero(changes(pair_keys) | changes(postings)),
                append=len(pair_keys),
            )
        )
        limits = self._quotas[postings]
        cutoffs = np.where(
            ranks < limits,
            -1,
            positions.take(np.arange(len(positions)) - limits, mode="clip"),
        )

        bounds = np.append(np.flatnonzero(changes(pair_keys)), len(pair_keys))
        template_ids = self._holders[postings[bounds[:-1]]]
        shared_counts = np.diff(counts_to_offsets(ranks < limits)[bounds])
        for pair in np.flatnonzero(shared_counts >= np.take(self._least, template_ids)):
            sorted_hits = bounds[pair] + np.argsort(
                positions[bounds[pair] : bounds[pair + 1]]
            )
            yield positions[sorted_hits], cutoffs[sorted_hits], template_ids[pair]

    def _search(
        self, positions: np.ndarray, cutoffs: np.ndarray, template_id: int
    ) -> Iterator[_TemplateMatch]:
        """Yield the best match starting at each hit, if it meets the Dice threshold."""
        ends = np.searchsorted(positions, positions + self._most[template_id])
        for start in np.flatnonzero(
            ends - np.arange(len(positions)) >= self._least[template_id]
        ):
            shared_counts = np.cumsum(cutoffs[start : ends[start]] < positions[start])
            total_sizes = (
                positions[start : ends[start]]
                - positions[start]
                + 1
                + self._sizes[template_id]
            )
            dice = 2 * shared_counts / total_sizes
            best = dice.argmax()
            if dice[best] >= self._least_dice:
                score = 3 * shared_counts[best] - total_sizes[best]
                yield _TemplateMatch(
                    score,
                    float(dice[best]),
                    positions[start],
                    positions[start + best],
                    template_id,
                )


def _remove_overlaps(matches: list[_TemplateMatch]) -> list[_TemplateMatch]:
    selected, covered = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.evidence, -m.dice, m.first, m.template)
    ):
        positions = range(match.first, match.last + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda m: m.first)

"""Name formatting, and search that ignores case and Latin accents."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    translate,
)

# Wildcard and escape characters in a search term.
SPECIAL_CHARACTERS = r"[%_\\]"


def _build_fold_map() -> dict[str, str]:
    """Map lower-case letters to the folded form used for comparison."""
    fold_map = {}
    # A few letters have a second lower-case form, such as the Greek final sigma.
    for letter in map(chr, range(0x80, 0x2000)):
        canonical = letter.upper().lower()
        if (
            letter.islower()
            and len(canonical) == 1
            and canonical != letter
            and canonical == letter.casefold()
        ):
            fold_map[letter] = canonical
    # Latin-1 and Latin Extended-A. Letters that do not decompose, such as ł and ø, stay distinct.
    for letter in map(chr, range(0xC0, 0x180)):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter:
            fold_map[letter] = base
    return fold_map


_FOLD_MAP = _build_fold_map()


def full_name(
    first: Column | str = "firstname", last: Column | str = "lastname"
) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first, lit(" "), last)


def fold_case_and_accents(text: Column | str) -> Column:
    """Fold case and strip accents from precomposed Latin letters.

    Each code point maps to exactly one code point, and the text is not trimmed or normalised.
    """
    # The dotted capital I is the only letter that lower-cases to two code points.
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return translate(lowered, "".join(_FOLD_MAP), "".join(_FOLD_MAP.values()))


def contains_pattern(term: Column | str) -> Column:
    """Translate the ``LIKE`` pattern ``%term%`` into a regular expression.

    ``%`` matches any sequence of characters and ``_`` any single character. A backslash escapes
    the next character, even if that is the trailing ``%``.

    Spark's ``LIKE`` is unsuitable for user input: it rejects a backslash before an ordinary
    character, and its run time grows exponentially with the number of ``%``. Here each segment between
    two ``%`` is an atomic group, which matches the first occurrence and is never backtracked into.
    """
    pattern = concat(term, lit("%"))
    # Escape exactly those literals that need escaping in a regular expression.
    pattern = regexp_replace(pattern, r"(?s)(\\\p{Punct})|\\(.)", "$1$2")
    pattern = regexp_replace(pattern, r"\\(.)|([\p{Punct}&&[^%_]])", r"\\$1$2")
    # Hex-encode literal backslashes, so a backslash before a wildcard is always an escape.
    pattern = replace(pattern, lit(r"\\"), lit(r"\x5c"))
    pattern = regexp_replace(pattern, r"(?<!\\)_", ".")
    pattern = regexp_replace(pattern, r"(?<!\\)%+", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>.*?"), pattern, lit(r"\z)"))


def matches_search_term(name: Column | str, term: str | None) -> Column:
    """Check whether a name matches a search term. An empty or missing term matches every non-null name."""
    if not term:
        return isnotnull(name)
    if re.search(SPECIAL_CHARACTERS, term):
        return rlike(
            fold_case_and_accents(name),
            contains_pattern(fold_case_and_accents(lit(term))),
        )
    return contains(fold_case_and_accents(name), fold_case_and_accents(lit(term)))

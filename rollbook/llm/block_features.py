"""Features for classifying a page's blocks, derived from their DOM ancestors, text and position."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from functools import reduce
from operator import and_, or_

from rollbook.llm.page_blocks import (
    HEADING_TAGS,
    FLAG_BITS,
    NAME_FLAGS,
    Block,
    Element,
    Page,
)

_LENGTH_THRESHOLDS = (12, 30, 70, 160, 400)
_LINK_DENSITY_THRESHOLDS = (0.001, 0.35, 0.7)

_FEATURE_NAMES = [
    *FLAG_BITS,
    *"""always boilerplate clean_content outside_content paragraph heading item sentence notice_words headline
    before_headline under_headline beyond_headline in_densest beyond_densest beside_densest""".split(),
    *(f"length_{bucket}" for bucket in range(len(_LENGTH_THRESHOLDS) + 1)),
    *(f"links_{bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
]

# A block's features are packed into a 64-bit bitmask, with its element flags in the lowest bits.
FEATURES = {name: 1 << bit for bit, name in enumerate(_FEATURE_NAMES)}

_BOILERPLATE_MASK = sum(
    FLAG_BITS[name]
    for name in ("nav", "header", "footer", "aside", "form", "control", *NAME_FLAGS)
)
_BOILERPLATE_MASK -= FLAG_BITS["named_content"]
_HEADER_MASK = FLAG_BITS["header"] | FLAG_BITS["named_header"]
_LENGTH_FEATURES = [
    FEATURES[f"length_{bucket}"] for bucket in range(len(_LENGTH_THRESHOLDS) + 1)
]
_LINK_DENSITY_FEATURES = [
    FEATURES[f"links_{bucket}"] for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)
]
_TAG_FEATURES = {
    "p": FEATURES["paragraph"],
    "pre": FEATURES["paragraph"],
    "li": FEATURES["item"],
}
_TAG_FEATURES |= dict.fromkeys(HEADING_TAGS, FEATURES["heading"])

# Elements that belong to the text flow rather than defining a page region.
_TEXT_FLOW_TAGS = HEADING_TAGS | set(
    "p pre ul ol li dl dt dd blockquote figure figcaption table thead tbody tr".split()
)

_NOTICE_WORDS = re.compile(
    "©|advertisement|cookie|copyright|newsletter|privacy|rights reserved|sponsored|subscribe"
)


def extract_block_features(page: Page) -> tuple[list[int], list[bool]]:
    """Return each block's feature bitmask, and whether it is in the same region as the previous block."""
    if not page.blocks:
        return [], []
    block_flags = _get_informative_flags(page.blocks)
    regions = _find_regions(page)
    headline_idx = _find_headline(page, block_flags)
    headline_region = (
        None
        if headline_idx is None
        else _find_headline_region(page, headline_idx, regions[headline_idx])
    )
    content_chars: Counter[Element] = Counter()
    for block, flags, region in zip(page.blocks, block_flags, regions, strict=True):
        content_chars[region] += (
            0 if flags & _BOILERPLATE_MASK else len(block.text) - block.link_chars
        )
    densest_region = max(
        content_chars,
        key=lambda r: (
            headline_region is None
            or headline_region.first <= r.first < headline_region.end,
            content_chars[r],
        ),
    )
    clean_flags = reduce(
        or_, (flags for flags in block_flags if not flags & _BOILERPLATE_MASK), 0
    )
    content_flag = (
        clean_flags & FLAG_BITS["article"]
        or clean_flags & FLAG_BITS["main"]
        or clean_flags & FLAG_BITS["named_content"]
    )

    block_features = []
    for idx, (block, flags, region) in enumerate(
        zip(page.blocks, block_flags, regions, strict=True)
    ):
        features = flags | _text_features(block)
        if flags & _BOILERPLATE_MASK & ~(_HEADER_MASK if idx == headline_idx else 0):
            features |= FEATURES["boilerplate"]
        elif content_flag:
            features |= FEATURES[
                "clean_content" if flags & content_flag else "outside_content"
            ]
        if headline_region is not None:
            if idx <= headline_idx:
                features |= FEATURES[
                    "headline" if idx == headline_idx else "before_headline"
                ]
            features |= FEATURES[
                (
                    "under_headline"
                    if headline_region.first <= idx < headline_region.end
                    else "beyond_headline"
                )
            ]
        features |= FEATURES[
            (
                "in_densest"
                if densest_region.first <= idx < densest_region.end
                else "beyond_densest"
            )
        ]
        block_features.append(
            features | (FEATURES["beside_densest"] if region is densest_region else 0)
        )
    return block_features, [
        region is prev_region for region, prev_region in zip(regions, [None, *regions])
    ]


def _text_features(block: Block) -> int:
    text = block.text
    features = FEATURES["always"] | _TAG_FEATURES.get(block.element.tag, 0)
    features |= _LENGTH_FEATURES[bisect(_LENGTH_THRESHOLDS, len(text))]
    features |= _LINK_DENSITY_FEATURES[
        bisect(_LINK_DENSITY_THRESHOLDS, block.link_chars / len(text))
    ]
    if text[-1] in '.!?"”。':
        features |= FEATURES["sentence"]
    if len(text) < _LENGTH_THRESHOLDS[-2] and _NOTICE_WORDS.search(text.lower()):
        features |= FEATURES["notice_words"]
    return features


def _get_informative_flags(blocks: list[Block]) -> list[int]:
    """Return each block's flags, ignoring any form, table or sidebar layout that wraps the whole page."""
    block_flags = [block.element.marks for block in blocks]
    wrapper_flags = reduce(and_, block_flags) & (
        FLAG_BITS["form"] | FLAG_BITS["table"] | FLAG_BITS["named_sidebar"]
    )
    return [flags & ~wrapper_flags for flags in block_flags]


def _find_regions(page: Page) -> list[Element]:
    """Return each block's region: the nearest ancestor that groups several blocks or is an article or main element."""
    region_by_element: dict[Element, Element] = {}
    for element in page.elements:
        is_wrapper = element.end - element.first < 2 and element.tag not in (
            "article",
            "main",
        )
        inherits_region = element.tag in _TEXT_FLOW_TAGS or is_wrapper
        region_by_element[element] = (
            region_by_element[element.parent]
            if inherits_region and element.parent
            else element
        )
    return [region_by_element[block.element] for block in page.blocks]


def _find_headline(page: Page, block_flags: list[int]) -> int | None:
    """Return the index of the likeliest headline, if any, ranked by location, title match, links and heading level."""

    def score_heading(idx: int) -> tuple:
        block, flags = page.blocks[idx], block_flags[idx]
        in_page_header = flags & _HEADER_MASK and not flags & (
            FLAG_BITS["article"] | FLAG_BITS["main"] | FLAG_BITS["named_content"]
        )
        return (
            not in_page_header,
            page.title.startswith(block.text),
            not block.link_chars,
            block.element.tag == "h1",
        )

    heading_indices = [
        idx
        for idx, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2")
        and not block_flags[idx] & _BOILERPLATE_MASK & ~_HEADER_MASK
    ]
    best_idx = max(heading_indices, key=score_heading, default=None)
    if best_idx is None:
        return None
    outside_page_header, matches_title, _, is_h1 = score_heading(best_idx)
    return best_idx if outside_page_header and (matches_title or is_h1) else None


def _find_headline_region(page: Page, headline_idx: int, region: Element) -> Element:
    """Return the nearest ancestor of the headline that also contains body text."""
    body_indices = (
        idx
        for idx, block in enumerate(page.blocks)
        if idx > headline_idx and not block.element.marks & _HEADER_MASK
        if len(block.text) - block.link_chars >= _LENGTH_THRESHOLDS[2]
    )
    first_body_idx = next(body_indices, headline_idx)
    while region.end <= first_body_idx and region.tag != "article":
        region = region.parent
    return region

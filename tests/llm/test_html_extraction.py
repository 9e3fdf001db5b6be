"""Tests for leaf block parsing, linear-chain CRF inference and main text extraction from held-out pages."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from rollbook.llm.chain_crf import ChainModel, compute_marginals, train_chain_model
from rollbook.llm.html_extraction import (
    bootstrap_labels,
    extract_main_text,
    train_extractor,
)
from rollbook.llm.page_blocks import Page
from rollbook.llm.page_layouts import composed_page
from rollbook.llm.queries import TABLE_SCHEMAS, read_corpus
from rollbook.sources.parquet import create_local_df
from tests.llm.support import random_text
from tests.support import collect_rows


def extract_texts(spark, model, pages):
    pages_df = create_local_df(
        spark, [(i, None, html) for i, html in enumerate(pages)], TABLE_SCHEMAS["pages"]
    )
    rows = collect_rows(extract_main_text(pages_df, model))
    assert all(len(text) == n_chars for _, _, text, n_chars in rows)
    return [text for _, _, text, _ in rows]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p> e &amp;lt; &#233;\n f", ["a bc d", "e &lt; é f"]),
        (
            '<script>var t = "</p>";</script><style>p {}</style><!-- <p>no --><div title="a>b">yes</div>',
            ["yes"],
        ),
        ("<ul><li>a<li>b</ul></div>1 < 2<p hidden>no</p>", ["a", "b", "1 < 2"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<", ["<"]),
    ],
    ids=["inline", "unshown", "broken", "deep", "no tag"],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    paths = np.array(list(product((0, 1), repeat=6)))
    for _ in range(20):
        model = ChainModel(rng.normal(size=64), rng.normal(size=(2, 2, 2)))
        edge_types = rng.integers(0, 2, 6)
        scores = paths @ model.weights[:6] + model.transitions[
            edge_types[1:], paths[:, :-1], paths[:, 1:]
        ].sum(1)
        assert (
            model.decode([1 << i for i in range(6)], edge_types.tolist())
            == paths[scores.argmax()].tolist()
        )
        marginals, _ = compute_marginals(
            np.exp(model.weights[:6, None]),
            np.exp(model.transitions)[edge_types[:, None]],
        )
        assert marginals.ravel() == pytest.approx(
            np.exp(scores) @ paths / np.exp(scores).sum()
        )


def test_extracts_articles_from_held_out_crawl_pages(spark, medium_dir, extractor):
    def get_article_text(html):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = [
            " ".join(
                unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            )
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = [
        html
        for (html,) in collect_rows(
            read_corpus(spark, medium_dir, "pages").select("html")
        )
    ]
    assert extract_texts(spark, extractor, pages) == [
        get_article_text(html) for html in pages
    ]
    non_semantic_pages = [
        re.sub("(</?)(?:article|nav|footer|aside|header|main)", r"\1div", html)
        for html in pages
    ]
    assert (
        np.mean(
            np.array(extract_texts(spark, extractor, non_semantic_pages), object)
            == [get_article_text(html) for html in pages]
        )
        > 0.9
    )


def test_generalizes_to_held_out_layouts(spark, extractor):
    pages, texts = zip(*map(composed_page, range(10_000, 10_300)), strict=True)
    assert (
        np.mean(np.array(extract_texts(spark, extractor, pages), object) == texts)
        > 0.85
    )


def test_removes_all_boilerplate_types(spark, extractor):
    first, second, boilerplate = (f"{random_text(seed, 40)}." for seed in range(3))
    page = f"""<title>Rivers</title><header><p>{boilerplate}</p></header><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">{boilerplate}</div><main><article><h1>Rivers</h1><p>{first}</p>
        <div class="advert">{boilerplate}</div><h2>Sources</h2><ul><li>Rain &amp; snow</li></ul><p>{second}</p><p>End.</p>
        <form><label>Mail</label></form><section id="comments"><p>{boilerplate}</p></section></article></main>
        <aside><p>{boilerplate}</p></aside><footer>{boilerplate}</footer>"""
    expected_blocks = ["Rivers", first, "Sources", "Rain & snow", second, "End."]
    assert extract_texts(spark, extractor, [page]) == ["\n\n".join(expected_blocks)]


def test_handles_empty_malformed_and_very_long_pages(spark, extractor):
    paragraphs = [f"{random_text(seed, 12)}." for seed in range(5000)]
    pages = [
        None,
        "",
        "<p",
        "<script>never closed",
        f"<article><p>{'<p>'.join(paragraphs)}</article>",
    ]
    assert extract_texts(spark, extractor, pages) == [
        "",
        "",
        "",
        "",
        "\n\n".join(paragraphs),
    ]


def test_training_succeeds_without_usable_crawl_pages(spark):
    pages_df = create_local_df(
        spark, [(1, None, None), (1, None, None)], TABLE_SCHEMAS["pages"]
    )
    model = train_extractor(bootstrap_labels(pages_df, composed_pages=100))
    assert extract_texts(
        spark, model, ["<nav>Home</nav><article><p>Some text.</p></article>"]
    ) == ["Some text."]


def test_model_trained_on_no_examples_drops_all_blocks():
    assert train_chain_model([]).decode([1, 3], [False, True]) == [False, False]

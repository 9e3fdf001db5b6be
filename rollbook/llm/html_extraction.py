"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rollbook.llm.block_features import FEATURES, extract_block_features
from rollbook.llm.blocks import add_columns_by_block
from rollbook.llm.chain_crf import ChainModel, train_chain_model
from rollbook.llm.page_blocks import Page
from rollbook.llm.page_layouts import composed_page
from rollbook.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace ``html`` with ``text``, the blocks labelled as main content, and ``n_chars``, its length in code points.

    Blocks are joined in page order, separated by blank lines. Character references are decoded, and
    whitespace within a block, including line breaks, is collapsed to a single space. Scripts, styles
    and hidden elements are always excluded. Pages that are null, empty or have no text produce an
    empty string. No shuffle is required.
    """

    def extract_page(html: str | None) -> str:
        page = Page(html or "")
        return BLOCK_SEPARATOR.join(
            block.text
            for block in compress(
                page.blocks, model.decode(*extract_block_features(page))
            )
        )

    def extract_batch(batch: pa.RecordBatch) -> tuple[list[str], list[int]]:
        texts = [extract_page(html) for html in batch["html"].to_pylist()]
        return texts, [len(text) for text in texts]

    return add_columns_by_block(
        pages, "html", "text string, n_chars bigint", extract_batch, dropping=["html"]
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 2_000) -> ChainModel:
    """Train the model on pages with ``html`` and ``main_text``, whose blocks are separated by blank lines.

    At most ``max_pages`` pages are sampled by hash, and only their block features and labels are
    collected to the driver. Rows with a null in either column are skipped. A model trained on no
    examples extracts no text.
    """

    def featurize_batch(batch: pa.RecordBatch) -> list[list]:
        sequences = []
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist(), strict=True
        ):
            page, main_blocks = Page(html), {
                " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
            }
            sequences.append(
                (
                    *extract_block_features(page),
                    [block.text in main_blocks for block in page.blocks],
                )
            )
        return [list(column) for column in zip(*sequences, strict=True)]

    sample_df = _sample_pages_by_hash(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    ddl = "features array<bigint>, joined array<boolean>, labels array<boolean>"
    return train_chain_model(
        sorted(
            add_columns_by_block(
                sample_df, "html", ddl, featurize_batch, dropping=sample_df.columns
            ).collect()
        )
    )


def bootstrap_labels(
    pages: DataFrame, max_article_pages: int = 200, composed_pages: int = 800
) -> DataFrame:
    """Build a labelled training set for an unlabelled crawl.

    Up to ``max_article_pages`` crawled pages with an ``article`` element are labelled from that
    markup. Another ``composed_pages`` synthetic pages are generated by ``page_layouts``.
    """
    article_mask = FEATURES["article"] | FEATURES["clean_content"]

    def extract_article_text(html: str) -> str:
        page = Page(html)
        in_article = [
            features & article_mask == article_mask
            for features in extract_block_features(page)[0]
        ]
        return BLOCK_SEPARATOR.join(
            block.text for block in compress(page.blocks, in_article)
        )

    def generate_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            synthetic_pages = [composed_page(seed) for seed in seeds["id"].to_pylist()]
            yield pa.record_batch(
                [list(column) for column in zip(*synthetic_pages, strict=True)],
                ["html", "main_text"],
            )

    sample_df = _sample_pages_by_hash(
        pages.select("html").filter(col("html").contains("<article")), max_article_pages
    )
    labelled_df = add_columns_by_block(
        sample_df,
        "html",
        "main_text string",
        lambda batch: [list(map(extract_article_text, batch["html"].to_pylist()))],
    )
    return materialize(
        labelled_df.union(
            pages.sparkSession.range(composed_pages).mapInArrow(
                generate_pages, labelled_df.schema
            )
        )
    )


def _sample_pages_by_hash(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages. The hash cutoff is found first, so only sampled pages are shuffled."""
    html_hash = xxhash64("html")
    cutoff = (
        pages.select(html_hash.alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(max_pages)
        .agg(F.max("hash"))
        .first()[0]
    )
    return pages.filter(html_hash <= lit(cutoff)).dropDuplicates(["html"])

"""Spark expressions that build Merkle trees over the sections and paragraphs of a text.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at a
blank paragraph, or at one in four paragraphs selected by hash, so an edit leaves the other sections
unchanged. A paragraph's hash is derived from its sentence hashes, so edits can be located even in a
text that is one long paragraph. All hashes are SHA-256 and tagged with their tree level, so two
root hashes are equal if and only if the texts are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rollbook.llm.expressions import let, map_runs, total, whole_text
from rollbook.llm.frames import unique_column_name, expand_struct

_SENTENCE_BOUNDARY = r" (?<=[.!?] )"

# A paragraph ends a section if its hex digest sorts before this value.
_SECTION_BOUNDARY_THRESHOLD = "4"


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and root hash, ``fingerprint``, without a shuffle. Null text is treated as empty."""
    return expand_struct(
        documents,
        let(
            merkle_tree(whole_text()),
            lambda tree: struct(tree["hash"].alias("fingerprint"), tree.alias("tree")),
        ),
    )


def compare_versions(documents: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Add each text's ``fingerprint`` and an ``against_<name>`` diff for each text column in ``versions``.

    Each diff is the struct returned by ``compare_trees``. No shuffle is required. Null texts and
    versions are treated as empty.
    """
    trees_col = unique_column_name(documents, "trees")
    texts = array(*map(whole_text, ["text", *versions]))
    trees_df = expand_struct(
        documents, struct(transform(texts, merkle_tree).alias(trees_col))
    )
    base_tree = col(trees_col)[0]
    diffs = [
        compare_trees(base_tree, col(trees_col)[i]).alias(f"against_{name}")
        for i, name in enumerate(versions, 1)
    ]
    return expand_struct(
        trees_df, struct(base_tree["hash"].alias("fingerprint"), *diffs)
    ).drop(trees_col)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text.

    The root, section and paragraph nodes each have a ``hash`` and ``children``. A sentence node has a
    ``hash``, zero-based ``paragraph`` and ``sentence`` indices, and a ``size``: its length in code
    points plus one for the trailing separator.
    """

    def build_paragraph(line: Column, paragraph_index: Column) -> Column:
        def build_leaf(sentence: Column, sentence_index: Column) -> Column:
            return struct(
                _hash_node("sentence", sentence).alias("hash"),
                paragraph_index.alias("paragraph"),
                sentence_index.alias("sentence"),
                (F.length(sentence) + 1).alias("size"),
            )

        return _build_node(
            "paragraph", transform(split(line, _SENTENCE_BOUNDARY), build_leaf)
        )

    def build_sections(paragraphs: Column) -> Column:
        def is_section_start(index: Column) -> Column:
            prev_hash = paragraphs[index - 1]["hash"]
            return (prev_hash < _SECTION_BOUNDARY_THRESHOLD) | (
                prev_hash == _hash_node("paragraph", _hash_node("sentence", lit("")))
            )

        return map_runs(
            size(paragraphs),
            is_section_start,
            lambda start, length: _build_node(
                "section", F.slice(paragraphs, start + 1, length)
            ),
        )

    return _build_node(
        "document", let(transform(split(text, "\n"), build_paragraph), build_sections)
    )


def locate_edits(old_tree: Column, new_tree: Column) -> Column:
    """Return the sentences ``removed`` from ``old_tree`` and ``added`` in ``new_tree``, each in document order.

    Trees with equal root hashes are not traversed. At each lower level, matching subtrees are pruned
    regardless of position and only the rest are expanded, so moved text does not count as an edit.
    """

    def diff_children(diff: Column) -> Column:
        return _diff_nodes(
            flatten(diff["removed"]["children"]), flatten(diff["added"]["children"])
        )

    def get_sections_if_changed(tree: Column) -> Column:
        return F.filter(
            tree["children"], lambda _: old_tree["hash"] != new_tree["hash"]
        )

    section_diff = _diff_nodes(
        get_sections_if_changed(old_tree), get_sections_if_changed(new_tree)
    )
    return let(let(section_diff, diff_children), diff_children)


def compare_trees(old_tree: Column, new_tree: Column) -> Column:
    """Diff two Merkle trees. The original texts are not needed, so stored trees can be compared.

    Returns a struct with the new ``fingerprint``, the ``removed`` and ``added`` sentences from
    ``locate_edits``, and ``likeness``: the fraction of both texts, from 0 to 1, that is unchanged.

    Both trees must be DataFrame columns. Inlining ``merkle_tree`` makes the expression too deep for Spark to analyse.
    """

    def get_text_size(tree: Column) -> Column:
        return total(flatten(flatten(tree["children"]["children"])["children"])["size"])

    def summarize_edits(edits: Column) -> Column:
        edited_size = total(edits["removed"]["size"]) + total(edits["added"]["size"])
        return struct(
            new_tree["hash"].alias("fingerprint"),
            edits["removed"].alias("removed"),
            edits["added"].alias("added"),
            (
                1 - edited_size / (get_text_size(old_tree) + get_text_size(new_tree))
            ).alias("likeness"),
        )

    return let(locate_edits(old_tree, new_tree), summarize_edits)


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_node(level: str, children: Column) -> Column:
    return let(
        children,
        lambda nodes: struct(
            _hash_node(level, concat_ws("", nodes["hash"])).alias("hash"),
            nodes.alias("children"),
        ),
    )


def _diff_nodes(old_nodes: Column, new_nodes: Column) -> Column:
    """Match nodes one-to-one by hash and return the unmatched nodes as ``removed`` and ``added``."""

    def find_unmatched_positions(entries: Column) -> Column:
        def get_unmatched_in_run(start: Column, length: Column) -> Column:
            def drop_matched(run: Column) -> Column:
                old_count = size(F.filter(run, lambda pos: pos < 0))
                slice_start = when(2 * old_count > length, 1).otherwise(
                    2 * old_count + 1
                )
                return F.slice(run, slice_start, F.abs(length - 2 * old_count))

            singleton = array(entries[start]["place"])
            return when(length == 1, singleton).otherwise(
                let(F.slice(entries, start + 1, length)["place"], drop_matched)
            )

        return flatten(
            map_runs(
                size(entries),
                lambda i: entries[i]["hash"] != entries[i - 1]["hash"],
                get_unmatched_in_run,
            )
        )

    def build_diff(old: Column, new: Column) -> Column:
        # Encode old node positions as -1, -2, ... so that they sort first among equal hashes.
        entries = concat(
            transform(
                old,
                lambda node, i: struct(
                    node["hash"].alias("hash"), (-1 - i).alias("place")
                ),
            ),
            transform(
                new,
                lambda node, i: struct(node["hash"].alias("hash"), i.alias("place")),
            ),
        )
        return let(
            sort_array(let(sort_array(entries), find_unmatched_positions)),
            lambda positions: struct(
                transform(
                    reverse(F.filter(positions, lambda pos: pos < 0)),
                    lambda pos: old[-1 - pos],
                ).alias("removed"),
                transform(
                    F.filter(positions, lambda pos: pos >= 0), lambda pos: new[pos]
                ).alias("added"),
            ),
        )

    return let(old_nodes, lambda old: let(new_nodes, lambda new: build_diff(old, new)))

"""Exact Jaccard similarity self-join of documents on their word shingles.

A document's shingle set contains its distinct ``width``-word n-grams, with ASCII letters lowercased.
A shorter text has its full word sequence as its only shingle. A text that is null or has no words
has an empty set, which matches nothing. Two documents match if the intersection of their sets is at
least ``percent`` percent of the union. Shingles are compared by their 64-bit hashes.

Identical sets are deduplicated before the join. Candidate pairs are generated within size-banded
tiles (see ``shingle_sets``) and pruned with an overlap bound from signature bit counts. The sorted
shingles are fetched only to verify the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from rollbook.llm.blocks import add_columns_by_block, block_sized_batches
from rollbook.llm.frames import (
    document_key,
    freeing_shuffles,
    is_unique,
    unique_column_name,
)
from rollbook.llm.shingle_sets import build_shingle_sets
from rollbook.operators.graphs import component_labels
from rollbook.operators.skew import skew_join
from rollbook.sources.scratch import ScratchSpace, materialize, workspace

# Number of pivot sets per tile in the first iteration, and the growth factor for each later iteration.
INITIAL_PIVOTS = 4
PIVOT_GROWTH = 64

# Tiles are salted so that each task receives about this many of a tile's sets.
SETS_PER_TASK = 128

_TILE_KEY = ["tile", "band"]
_MEMBER_COLUMNS = [
    *_TILE_KEY,
    "node",
    "label",
    "size",
    "shared",
    "rest",
    "home",
    "signature",
]


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and connected component in the similarity graph.

    ``component_id`` is the component's smallest id, null only if all its ids are null, and ``component_size``
    is its row count. Ids do not affect matching, except that rows with the same id and text are always grouped.
    """
    labelled_df = _label_documents(documents, document_key(documents), width, percent)
    components = labelled_df.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labelled_df, components, "label").select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id, nulls last, in each group from ``find_near_duplicate_groups``.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    key = document_key(documents)
    key_col = unique_column_name(documents, "key")
    labelled_df = _label_documents(documents, key, width, percent)
    canonical_key = min_by("key", struct(col("doc_id").isNull(), "doc_id", "key"))
    canonical_df = labelled_df.groupBy("label").agg(canonical_key.alias(key_col))
    keyed_df = documents.withColumn(key_col, key)
    if not is_unique(labelled_df, "key"):
        keyed_df = _deduplicate_by_key(keyed_df, key_col)
    return keyed_df.join(canonical_df.hint("shuffle_hash"), key_col, "left_semi").drop(
        key_col
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    Pairs are ``(set_a, set_b, overlap, similarity)`` with ``set_a < set_b``. The mapping has one
    ``(doc_id, set_id)`` row per input row. A set's id is its smallest ``doc_id``, or a hash if any id
    is null or duplicated. The number of pairs is quadratic in the size of a near-duplicate group, so
    use ``find_near_duplicate_groups`` if only the groups are needed.
    """
    spark = documents.sparkSession
    with freeing_shuffles(spark), block_sized_batches(spark), workspace(
        spark
    ) as scratch:
        doc_nodes, shingle_sets = _deduplicate_sets(
            documents, document_key(documents), width, percent, scratch
        )
        members = scratch.keep(
            _filter_active_tiles(_explode_tile_members(shingle_sets), percent)
        )
        edges = _verify_pairs(
            _candidates(members, members, percent), shingle_sets, percent
        ).select(
            col("a.node").alias("set_a"),
            col("b.node").alias("set_b"),
            "overlap",
            (col("overlap") / (col("a.size") + col("b.size") - col("overlap"))).alias(
                "similarity"
            ),
        )
        return materialize(edges), materialize(
            doc_nodes.select("doc_id", col("node").alias("set_id"))
        )


def _deduplicate_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Tasks deduplicate before the shuffle, so even a key in a third of the rows causes no skew."""
    row_number_col = unique_column_name(documents, "place")
    tiebreakers = [
        col(f"`{column.replace('`', '``')}`")
        for column in documents.columns
        if column != "text"
    ]
    key_window = Window.partitionBy(key).orderBy(struct(*tiebreakers).cast("string"))
    return (
        documents.withColumn(row_number_col, row_number().over(key_window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _label_documents(
    documents: DataFrame, key: Column, width: int, percent: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``size`` and connected component ``label``."""
    spark = documents.sparkSession
    with freeing_shuffles(spark), block_sized_batches(spark), workspace(
        spark
    ) as scratch:
        doc_nodes, shingle_sets = _deduplicate_sets(
            documents, key, width, percent, scratch
        )
        labelled_df = doc_nodes.withColumnRenamed("node", "label")
        for label_mapping in _merge_groups(shingle_sets, percent, scratch):
            labelled_df = _relabel(labelled_df, label_mapping)
        return materialize(labelled_df)


def _deduplicate_sets(
    documents: DataFrame, key: Column, width: int, percent: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical ``node`` for each row's shingle set, and the distinct sets that could have a match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent."
        )
    shingle_sets = scratch.keep(build_shingle_sets(documents, key, width, percent))
    digests_df = shingle_sets.select(
        "key", "doc_id", "size", coalesce(F.hex("digest"), F.hex("key")).alias("digest")
    )
    canonical_df = digests_df.groupBy("digest").agg(F.min("key").alias("node"))
    candidate_sets = (
        shingle_sets.filter(col("shingles").isNotNull())
        .drop("doc_id", "digest")
        .withColumnRenamed("key", "node")
    )
    if not is_unique(shingle_sets, "key"):
        candidate_sets = candidate_sets.dropDuplicates(["node"])
    return skew_join(digests_df, canonical_df, "digest").drop("digest"), scratch.keep(
        candidate_sets.join(canonical_df, "node", "left_semi")
    )


def _explode_tile_members(shingle_sets: DataFrame) -> DataFrame:
    banded_df = shingle_sets.select(
        "node", col("node").alias("label"), "size", "shared", "tiles", inline("bands")
    )
    return banded_df.select("*", inline("tiles")).select(*_MEMBER_COLUMNS)


def _merge_groups(
    shingle_sets: DataFrame, percent: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Search the tiles iteratively, yielding a label mapping for each iteration that merges groups.

    Each iteration compares a tile's pivot sets with its other sets, then removes the pivots from the
    tile. Sets already in the same group are not compared, and a tile is dropped once it contains only
    one group. No edge between groups is missed, and a large group of near duplicates takes linear work.
    """
    members = _explode_tile_members(shingle_sets)
    pivot_window = Window.partitionBy(*_TILE_KEY).orderBy(
        col("size") - col("rest"), "node"
    )
    for iteration in count():
        members, metrics = scratch.keep_and_measure(
            _filter_active_tiles(members, percent), count=F.count("*")
        )
        if not metrics["count"]:
            return
        pivot_candidates = members.filter(col("label") != col("main_label"))
        ranked = pivot_candidates.withColumn("place", row_number().over(pivot_window))
        pivots = ranked.filter(col("place") <= INITIAL_PIVOTS * PIVOT_GROWTH**iteration)
        edges = _verify_pairs(
            _candidates(pivots, members, percent), shingle_sets, percent
        )
        edges, metrics = scratch.keep_and_measure(
            edges.select(col("a.label").alias("a"), col("b.label").alias("b")),
            count=F.count("*"),
        )
        members = members.join(pivots, [*_TILE_KEY, "node"], "left_anti").select(
            *_MEMBER_COLUMNS
        )
        if metrics["count"]:
            label_mapping = component_labels(edges, scratch.keep)
            members = _relabel(members, label_mapping)
            yield label_mapping


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, label_mapping.toDF("label", "merged"), "label", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_sum - overlap)


def _filter_active_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Keep members that could connect two groups, adding their tile's salt count and the label of its largest group."""
    group_stats = members.groupBy(*_TILE_KEY, "label").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("home").alias("home"),
    )
    tile_stats = group_stats.groupBy(*_TILE_KEY).agg(
        ((F.count("*") > 1) & F.max("home")).alias("open"),
        max_by("label", struct("sets", "label")).alias("main_label"),
        ceil(F.sum("sets") / SETS_PER_TASK).alias("salts"),
        F.min("smallest").alias("smallest"),
    )
    joined = skew_join(members, tile_stats.filter("open"), _TILE_KEY)
    return joined.filter(
        _meets_jaccard_threshold(col("rest"), col("size") + col("smallest"), percent)
    )


def _candidates(pivots: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs (``a``, ``b``) of a pivot and a set from another group that pass the overlap bounds."""
    member_struct = struct(*_MEMBER_COLUMNS)
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    joined = pivots.select(
        *_TILE_KEY, all_salts.alias("salt"), member_struct.alias("a")
    ).join(
        members.select(
            *_TILE_KEY,
            pmod(xxhash64("node"), "salts").alias("salt"),
            member_struct.alias("b"),
        ),
        [*_TILE_KEY, "salt"],
    )
    a, b = col("a"), col("b")
    size_sum = a["size"] + b["size"]
    bit_counts = zip_with(
        a["signature"], b["signature"], lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda acc, x: acc + x)
    candidate_pairs = joined.filter(
        (a["label"] != b["label"])
        & (a["home"] | b["home"])
        & _meets_jaccard_threshold(least(a["rest"], b["rest"]), size_sum, percent)
        & _meets_jaccard_threshold(
            shiftright(a["shared"] + b["shared"] - hamming_distance, 1),
            size_sum,
            percent,
        )
    )
    endpoints = [
        struct(*(side[name].alias(name) for name in ("node", "label", "size")))
        for side in (a, b)
    ]
    return candidate_pairs.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Compute each pair's exact ``overlap`` and keep the pairs that meet the Jaccard threshold."""
    for side in ("a", "b"):
        shingles = shingle_sets.select(
            "node", col("shingles").alias(f"shingles_{side}")
        )
        pairs = skew_join(pairs.withColumn("node", col(side)["node"]), shingles, "node")
    overlaps_df = add_columns_by_block(
        pairs,
        "shingles_a",
        "overlap bigint",
        _compute_overlaps,
        dropping=("shingles_a", "shingles_b"),
    )
    return overlaps_df.filter(
        _meets_jaccard_threshold(col("overlap"), col("a.size") + col("b.size"), percent)
    )


def _compute_overlaps(pairs: pa.RecordBatch) -> tuple[list[int]]:
    overlaps = []
    for packed_pair in zip(pairs["shingles_a"], pairs["shingles_b"], strict=True):
        left, right = (
            np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in packed_pair
        )
        overlaps.append(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
    return (overlaps,)

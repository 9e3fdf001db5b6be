"""Graph operators for group overlap and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.skew import skew_join
from rollbook.sources.scratch import materialize, workspace

# Members of more groups than this are salted to spread pair generation across tasks.
GROUPS_PER_TASK = 256


def count_shared_members(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    at_least: int,
    size_ratio: float = 0.0,
) -> DataFrame:
    """Return the group pairs ``a < b`` with ``at_least`` or more common members, and the exact count as ``shared``.

    ``memberships`` must have distinct rows and is scanned several times. Pairs whose ratio of smaller
    to larger group size is below ``size_ratio`` are pruned before counting.

    In a plain self-join, a high-degree member would generate every pair of its groups, although few of
    them share any other member. Prefix filtering avoids this (Chaudhuri, Ganti and Kaushik, 2006).
    Each group's ``at_least - 1`` highest-degree members form its suffix, and the rest its prefix. Any
    qualifying pair has a member in both prefixes, so candidate pairs are generated from the prefixes
    alone, and suffix members are looked up only for those candidates.
    """
    memberships = memberships.select(
        col(group_col).alias("group"), col(member_col).alias("member")
    )
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    enriched_df = skew_join(memberships, degrees, "member")
    if size_ratio:
        enriched_df = skew_join(
            enriched_df,
            memberships.groupBy("group").agg(count("*").alias("size")),
            "group",
        )
    enriched_df = materialize(enriched_df)

    degree_window = Window.partitionBy("group").orderBy(desc("degree"), desc("member"))
    suffixes = materialize(
        enriched_df.withColumn("place", row_number().over(degree_window))
        .filter(col("place") < at_least)
        .groupBy("group")
        .agg(sort_array(collect_list(struct("degree", "member"))).alias("held"))
    )
    suffix_members = suffixes.select("group", explode("held.member").alias("member"))
    pairs = _generate_group_pairs(
        enriched_df.join(suffix_members, ["group", "member"], "left_anti"), size_ratio
    )
    candidates = pairs.groupBy("a", "b").agg(count("*").alias("shared"))

    for side in ("a", "b"):
        candidates = skew_join(
            candidates, suffixes.toDF(side, f"held_{side}"), side, "left"
        )
    # All groups rank their members by the same global ordering, so the common members not yet
    # counted are all in one group's suffix: whichever starts earlier in that ordering.
    use_suffix_a = get("held_a", 0) <= get("held_b", 0)
    probes = candidates.select(
        "a",
        "b",
        "shared",
        when(use_suffix_a, col("b")).otherwise(col("a")).alias("group"),
        explode_outer(
            when(use_suffix_a, col("held_a.member")).otherwise(col("held_b.member"))
        ).alias("member"),
    )
    probe_results = skew_join(
        probes, memberships.withColumn("hit", lit(1)), ["group", "member"], "left"
    )
    overlap_counts = probe_results.groupBy("a", "b").agg(
        (F.max("shared") + count("hit")).alias("shared")
    )
    return overlap_counts.filter(col("shared") >= at_least)


def _generate_group_pairs(memberships: DataFrame, size_ratio: float) -> DataFrame:
    """Return one row per group pair and common member, using a self-join salted by member degree."""
    num_salts = ceil(col("degree") / GROUPS_PER_TASK)
    lower_df = memberships.withColumn("salt", pmod(xxhash64("group"), num_salts)).alias(
        "lower"
    )
    higher_df = memberships.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).alias("higher")
    pairs = lower_df.join(higher_df, ["member", "salt"]).filter(
        col("lower.group") < col("higher.group")
    )
    if size_ratio:
        size_columns = ["lower.size", "higher.size"]
        pairs = pairs.filter(
            least(*size_columns) / greatest(*size_columns) >= size_ratio
        )
    return pairs.select(col("lower.group").alias("a"), col("higher.group").alias("b"))


def connected_components(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``component_id``, the minimum ``key`` in the node's connected component, and ``component_size``.

    ``edges`` has two columns of node keys. An isolated node forms a component of size one.
    """
    labelled_nodes = nodes.join(
        component_labels(edges).withColumnRenamed("node", key), key, "left"
    )
    labelled_nodes = labelled_nodes.withColumn("label", coalesce("label", key))
    components = labelled_nodes.groupBy("label").agg(
        F.min(key).alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(labelled_nodes, components, "label").drop("label")


def component_labels(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Assign each non-isolated ``node`` a component ``label``, which is one of the nodes in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each step, every node picks as its
    leader the first of itself and its neighbours in a pseudo-random order, and edges between nodes with the
    same leader are dropped. Each step removes a fraction of the nodes regardless of topology, so even a long
    chain converges in a logarithmic number of steps, and fully contracted components need no further work.

    ``materialize_fn`` writes the result.
    """
    leaders_by_step = []
    with workspace(edges.sparkSession) as scratch:
        edges = scratch.keep(_deduplicate_edges(edges.toDF("a", "b")))
        while True:
            leaders = scratch.keep(_choose_leaders(edges, step=len(leaders_by_step)))
            leaders_by_step.append(leaders)
            for side in ("a", "b"):
                edges = (
                    skew_join(edges, leaders.toDF(side, "label"), side)
                    .drop(side)
                    .withColumnRenamed("label", side)
                )
            edges, metrics = scratch.keep_and_measure(
                _deduplicate_edges(edges), links=count("*")
            )
            if not metrics["links"]:
                break

        labels = leaders_by_step.pop()
        for previous_leaders in reversed(leaders_by_step):
            joined_df = skew_join(
                previous_leaders, labels.toDF("label", "later"), "label", "left"
            )
            labels = joined_df.select("node", coalesce("later", "label").alias("label"))
        return materialize_fn(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the first of itself and its neighbours in this step's ordering.

    The initial ordering is by key, which contracts a star centred on its minimum key in one step.
    Each ordering is used for two steps, which is enough to contract any other star.
    """

    def sort_key(node_col: str) -> Column:
        return col(node_col) if step < 2 else xxhash64(lit(step // 2), node_col)

    leader = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), leader.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", sort_key("label")).alias("label")
    )

"""Test group overlap counts and connected components against brute-force results."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from rollbook.operators.graphs import (
    GROUPS_PER_TASK,
    connected_components,
    count_shared_members,
)
from rollbook.sources.parquet import create_local_df
from tests.support import collect_rows


def assert_overlaps(spark, groups, at_least):
    memberships_df = create_local_df(
        spark,
        [(group, user) for group in groups for user in groups[group]],
        "course long, user long",
    )
    overlaps = [
        (a, b, len(groups[a] & groups[b])) for a, b in combinations(sorted(groups), 2)
    ]
    assert collect_rows(
        count_shared_members(memberships_df, "course", "user", at_least)
    ) == [row for row in overlaps if row[2] >= at_least]


@pytest.mark.parametrize("at_least", [1, 2, 3, 5])
def test_count_shared_members_matches_brute_force(spark, at_least):
    rng = Random(at_least)
    groups = {
        group: {int(rng.expovariate(0.15)) for _ in range(rng.randrange(1, 16))}
        for group in range(60)
    }
    assert_overlaps(spark, groups, at_least)


def test_excludes_pairs_below_size_ratio(spark):
    memberships_df = create_local_df(
        spark,
        [(size, user) for size in (3, 15, 16) for user in range(size)],
        "course long, user long",
    )
    assert collect_rows(
        count_shared_members(memberships_df, "course", "user", 3, size_ratio=0.2)
    ) == [(3, 15, 3), (15, 16, 15)]


def test_handles_members_exceeding_groups_per_task(spark):
    groups = {group: {1, 2, 3, 10 + group % 7} for group in range(GROUPS_PER_TASK + 20)}
    assert_overlaps(spark, groups, at_least=3)


def test_hot_key_does_not_cause_pair_explosion(spark):
    # Member -1 is in every group, so a self-join on it would produce five billion pairs.
    members_col = array(lit(-1), floor(col("id") / 2), floor(col("id") / 2) + 1_000_000)
    memberships_df = spark.range(100_000).select(
        "id", explode(members_col).alias("user")
    )
    assert collect_rows(
        count_shared_members(memberships_df, "id", "user", at_least=3)
        .groupBy("shared")
        .count()
    ) == [(3, 50_000)]


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    nodes = list(range(-20, 480))
    Random(5).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:497]
    pair = nodes[497:499]
    singleton = nodes[499:]
    ascending_chain = list(range(1000, 1100))
    edges = [
        *pairwise(chain),
        *pairwise(ascending_chain),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]

    result_df = connected_components(
        create_local_df(
            spark, [(node,) for node in nodes + ascending_chain], "id long"
        ),
        create_local_df(spark, edges, "a long, b long"),
        "id",
    )
    components = (chain, ascending_chain, star, pair, singleton)
    assert collect_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )

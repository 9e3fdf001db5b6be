"""Detection of ambiguous user names and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    trim,
)

from rollbook.functions.text import fold_case_and_accents
from rollbook.operators.dimensions import select_user_names
from rollbook.operators.graphs import connected_components
from rollbook.operators.skew import skew_join
from rollbook.sources.warehouse import Warehouse


def namesake_users(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find users with the same normalised full name, whom a name search combines into one grade report."""
    names = select_user_names(Warehouse(spark, warehouse_dir).users).withColumn(
        "folded", coalesce(fold_case_and_accents("name"), lit(""))
    )
    groups = names.groupBy("folded").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(names, groups.filter(col("group_size") > 1), "folded").drop(
        "folded"
    )


def duplicate_account_clusters(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email, or a shared name and city.

    Each account is linked only to the lowest ID with the same match key. A common key, such as a
    placeholder address, therefore produces one edge per account rather than one per pair.
    """
    users = Warehouse(spark, warehouse_dir).users
    match_keys = users.select(
        "id",
        explode(
            array(
                _normalize_columns("email"),
                _normalize_columns("firstname", "lastname", "city"),
            )
        ).alias("trait"),
    ).filter(~array_contains("trait", ""))
    key_groups = match_keys.groupBy("trait").agg(
        F.min("id").alias("lowest"), count("*").alias("accounts")
    )
    edges = skew_join(
        match_keys, key_groups.filter(col("accounts") > 1), "trait"
    ).select("id", "lowest")
    clusters = connected_components(users.select("id"), edges, "id")
    return clusters.withColumnsRenamed(
        {"component_id": "cluster_id", "component_size": "cluster_size"}
    )


def _normalize_columns(*columns: str) -> Column:
    return array(*(fold_case_and_accents(trim(name)) for name in columns))

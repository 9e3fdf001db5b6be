"""Mix sources to target weights by allocating a token budget over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.expressions import whole_text, split_words
from rollbook.llm.frames import unique_column_name, expand_struct
from rollbook.operators.skew import skew_join
from rollbook.sources.scratch import materialize, workspace

WILDCARD = "*"
OTHER_DOMAIN = "other"

# Per-leaf tables are broadcast up to this estimated size; larger ones use a shuffle join.
BROADCAST_BYTES = 8 << 20

_DEPTHS = (1, 2, 3)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        domains: The sources in each domain. Unlisted sources, including null, belong to ``OTHER_DOMAIN``.
        weights: Each node's weight relative to its siblings, keyed by path: ``(domain,)``, ``(domain, lang)``
            or ``(domain, lang, source)``. ``WILDCARD`` matches any value, and the path with the fewest
            wildcards takes precedence. Unmatched nodes default to weight 1; nodes of weight 0 are excluded.
        tokens: The total token budget, or None to use the fraction ``share`` of the corpus's tokens.
        max_epochs: The maximum number of times a document may be used.
        seed: The random seed for the document order in each epoch.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tokens or 0, self.share, *self.weights.values()) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Budgets and weights cannot be negative, and there is at least one epoch."
            )


def compute_leaf_budgets(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the ``available`` tokens and allocated ``budget`` per ``domain``, ``lang`` and ``source``."""
    budgets = _allocate_budgets(
        materialize(
            _aggregate_leaves(_count_document_tokens(documents, recipe, tokens))
        ),
        recipe,
    )
    path_columns = [
        col("path")[index].alias(name)
        for index, name in enumerate(("domain", "lang", "source"))
    ]
    return budgets.select(*path_columns, "available", "budget")


def mix_sources(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per use of a document in the mixture, adding ``domain``, ``n_tokens`` and zero-based ``epoch``.

    ``documents`` must also have ``lang`` and ``source`` columns; null is treated as a regular value.
    ``tokens`` is the token count per document and defaults to the word count. Documents with no tokens,
    such as those with null text, are excluded.

    Each node splits its budget among its children by weight. Budget that a child cannot fill within
    ``max_epochs`` is redistributed to its siblings first, and only then further up the tree.
    A leaf takes as many full epochs as fit, then the shortest prefix of the next epoch's order that
    meets its budget. Rows with the same id and text tie in that order and are included or excluded together.
    The result is independent of input order and partitioning.
    """
    with workspace(documents.sparkSession) as scratch:
        token_counts = scratch.keep(_count_document_tokens(documents, recipe, tokens))
        leaves, metrics = scratch.keep_and_measure(
            _aggregate_leaves(token_counts),
            bytes=F.sum(octet_length(to_json("path")) + 128),
        )
        can_broadcast = (metrics["bytes"] or 0) <= BROADCAST_BYTES

        def join_by_leaf(
            df: DataFrame, leaf_df: DataFrame, join_key: str = "path"
        ) -> DataFrame:
            return (
                df.join(broadcast(leaf_df), join_key)
                if can_broadcast
                else skew_join(df, leaf_df, join_key)
            )

        quotas = _allocate_budgets(leaves, recipe).select(
            "path",
            "documents",
            expr("budget div available").alias("epochs"),
            (col("budget") % col("available")).alias("remainder"),
        )
        quotas = scratch.keep(quotas)
        plan = quotas.join(
            _compute_rank_cutoffs(token_counts, quotas, recipe.seed, join_by_leaf),
            "path",
            "left",
        )
        plan = materialize(
            plan.select("path", struct("epochs", "cutoff").alias("quota"))
        )

    annotated = expand_struct(
        documents,
        struct(_domain(recipe).alias("domain"), _token_count(tokens).alias("n_tokens")),
    )
    path_col = unique_column_name(annotated, "path")
    quota_col = unique_column_name(annotated, "quota")
    annotated = annotated.filter(col("n_tokens") > 0).withColumn(
        path_col, array("domain", "lang", "source")
    )
    epochs = col(quota_col)["epochs"]
    cutoff = col(quota_col)["cutoff"]
    n_copies = epochs + when(
        _rank(recipe.seed, epochs, _document_hash()) <= cutoff, 1
    ).otherwise(0)
    sampled = join_by_leaf(annotated, plan.toDF(path_col, quota_col), path_col).filter(
        n_copies > 0
    )
    return sampled.withColumn("epoch", explode(sequence(lit(0), n_copies - 1))).drop(
        path_col, quota_col
    )


def _domain(recipe: MixtureConfig) -> Column:
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in recipe.domains.items()
    ]
    return coalesce(*cases, lit(OTHER_DOMAIN))


def _token_count(tokens: Column | None) -> Column:
    return (size(split_words(whole_text())) if tokens is None else tokens).cast(
        "bigint"
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _rank(seed: int, epoch: Column, document_hash: Column) -> Column:
    """Return a document's deterministic pseudo-random sort key for an epoch."""
    return xxhash64(lit(seed), epoch, document_hash)


def _node_weight(recipe: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at the given depth of ``path``."""
    cases = []
    for path in sorted(
        (path for path in recipe.weights if len(path) == depth),
        key=lambda path: path.count(WILDCARD),
    ):
        matches = lit(True)
        for index, name in enumerate(path):
            if name != WILDCARD:
                matches &= col("path")[index] == name
        cases.append(when(matches, float(recipe.weights[path])))
    return coalesce(*cases, lit(1.0))


def _count_document_tokens(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None
) -> DataFrame:
    path = array(_domain(recipe), "lang", "source")
    row = struct(
        path.alias("path"),
        _document_hash().alias("identity"),
        _token_count(tokens).alias("tokens"),
    )
    return documents.select(inline(array(row))).filter(col("tokens") > 0)


def _aggregate_leaves(token_counts: DataFrame) -> DataFrame:
    return token_counts.groupBy("path").agg(
        count("*").alias("documents"), F.sum("tokens").alias("available")
    )


def _allocate_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add each leaf's ``budget``, rounded to whole tokens."""
    is_included = least(*(_node_weight(recipe, depth) for depth in _DEPTHS)) > 0
    capacities = leaves.filter(is_included).select(
        "path", (col("available") * recipe.max_epochs).alias("supply")
    )

    def aggregate_nodes(depth: int) -> DataFrame:
        totals = capacities.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("supply").alias("supply")
        )
        return totals.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(recipe, depth),
            }
        )

    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = recipe.share * (leaves.agg(F.sum("available")).first()[0] or 0)
    nodes = _allocate_to_children(
        aggregate_nodes(1).withColumn("budget", lit(float(total_budget)))
    )
    for depth in _DEPTHS[1:]:
        nodes = _allocate_to_children(
            aggregate_nodes(depth).join(
                nodes.withColumnRenamed("path", "parent"), "parent"
            )
        )
    return leaves.join(nodes, "path", "left").withColumn(
        "budget", zeroifnull(F.round("budget").cast("bigint"))
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by weighted water-filling.

    Each child gets ``min(supply, level * weight)``, at the level that uses up the budget. Children
    saturate in order of supply per unit weight. Assuming that all children before a given one are
    saturated gives a candidate level for the rest, and the highest candidate is the correct level.
    """
    sibling_window = Window.partitionBy("parent")
    sort_columns = [col("supply") / col("weight"), col("path")]
    preceding_supply = F.sum("supply").over(
        sibling_window.orderBy(*sort_columns)
    ) - col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(column.desc() for column in sort_columns))
    )
    levels = children.withColumn(
        "level", (col("budget") - preceding_supply) / remaining_weight
    )
    return levels.select(
        "path",
        least("supply", F.max("level").over(sibling_window) * col("weight")).alias(
            "budget"
        ),
    )


def _compute_rank_cutoffs(
    token_counts: DataFrame,
    quotas: DataFrame,
    seed: int,
    join_by_leaf: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the highest rank that each leaf includes from its partial epoch.

    To avoid sorting a whole leaf, its n ranks are bucketed by their leading bits into about sqrt(n) buckets.
    Cumulative token sums identify the bucket containing the cutoff, and only that bucket is searched.
    """
    bucket_bits = ceil(log2(col("documents") + 1) / 2).cast("int")
    ranked = join_by_leaf(token_counts, quotas.filter(col("remainder") > 0))
    ranked = ranked.withColumn("rank", _rank(seed, col("epochs"), col("identity")))
    ranked = ranked.withColumn(
        "slice", call_function("shiftright", col("rank"), 64 - bucket_bits)
    )
    cutoff_buckets = _find_cumulative_cutoff(ranked, "slice").withColumnRenamed(
        "slice", "last_slice"
    )
    candidates = join_by_leaf(ranked.drop("remainder"), cutoff_buckets).filter(
        col("slice") == col("last_slice")
    )
    return _find_cumulative_cutoff(candidates, "rank").select(
        "path", col("rank").alias("cutoff")
    )


def _find_cumulative_cutoff(ranked: DataFrame, step: str) -> DataFrame:
    """Find, per leaf, the value of the ``step`` column at which the running token total reaches ``remainder``.

    The returned ``remainder`` is the budget left after subtracting the tokens of all preceding values.
    """
    totals = ranked.groupBy("path", "remainder", step).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step)
    ) - col("tokens")
    remainders = totals.withColumn("remainder", col("remainder") - preceding_tokens)
    return remainders.filter(col("remainder").between(1, col("tokens"))).drop("tokens")

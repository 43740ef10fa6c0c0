"""Sample a corpus to target weights over a label hierarchy, such as domain, language and source.

A token budget is allocated top-down, with each node splitting its budget among its children by
weight. Budget beyond a child's capacity is redistributed to its siblings, and moves further up the
tree only when all siblings are at capacity. Each leaf then orders its documents in seeded epochs,
each with a new random order, and samples the prefix of that sequence that fits its budget.

Only labels, ids and token counts are shuffled, and running totals are split across tasks, so leaves
and sibling groups can be any size. The texts are joined to a single cutoff row per leaf.

Null is treated as a regular label. Documents are never truncated, and those with no tokens are
never sampled. Duplicate rows are counted separately, and rows with the same id in a leaf are
sampled together. Output columns overwrite columns of the same name. Empty input returns no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.llm.tables import (
    pack_row,
    read_table,
    materialise_with_broadcast_hint,
    text_or_empty,
    unpack_row,
)
from marketloom.operators import ordered
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordered import (
    with_window_aggregates,
    sum_preceding,
    sum_over_group,
)
from marketloom.runtime import materialize

# Fallback domains for corpora without a domain column, mapped to their minimum word counts.
LENGTH_DOMAINS = {"snippets": 0, "articles": 200, "long_form": 2000}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: its label column and the relative weights of sibling nodes.

    ``weights`` is keyed by label or by the tuple of labels from the root, which takes precedence.
    Unlisted nodes use ``default``. Each weight is multiplied by the node's token count raised to
    ``size_power``: 0 leaves it unchanged, and 1 scales it by size. Zero-weight nodes are excluded.
    """

    column: str
    weights: Mapping[str | tuple[str | None, ...] | None, float] = field(
        default_factory=dict
    )
    default: float = 1.0
    size_power: float = 0.0

    def __post_init__(self):
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError(f"The weights of {self.column} must not be negative")


@dataclass(frozen=True)
class MixtureConfig:
    """The label hierarchy and its budget: ``tokens`` if set, otherwise a ``share`` of the corpus.

    Each leaf is sampled for at most ``max_epochs`` epochs, so a larger budget is only partly met.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain",
            {"articles": 0.65, "long_form": 0.25, "snippets": 0.1},
            default=0.1,
        ),
        MixtureLevel("lang", size_power=0.7),
        MixtureLevel("source", size_power=0.5),
    ),
    share=0.9,
    max_epochs=2.0,
)


def compute_leaf_budgets(
    documents: DataFrame, config: MixtureConfig, tokens: ColumnOrName
) -> DataFrame:
    """Return ``path, tokens, budget``: each leaf's labels, available tokens and token budget."""
    return _allocate_budgets(_pack_with_leaf_path(documents, config, tokens), config)


def sample_mixture(
    documents: DataFrame, config: MixtureConfig, tokens: ColumnOrName
) -> DataFrame:
    """Return one row for each time a document is sampled, with its zero-based ``epoch``.

    The document that crosses a leaf's budget is sampled with probability equal to the fraction that
    fits. Each leaf is thus within one document of its budget, and the overall total is unbiased.
    """
    labelled = _pack_with_leaf_path(documents, config, tokens)
    token_counts = materialize(labelled.select("path", "id", "tokens")).filter(
        "tokens > 0"
    )
    cutoffs = materialise_with_broadcast_hint(
        _sampling_cutoffs(
            token_counts, _allocate_budgets(token_counts, config), config.seed
        )
    )
    in_last_epoch = F.coalesce(
        _sampling_key(config.seed) <= F.col("last_draw"), F.lit(False)
    )
    n_samples = F.col("whole_epochs") + in_last_epoch.cast("int")
    epochs = F.when(
        (F.col("tokens") > 0) & (n_samples > 0), F.sequence(F.lit(0), n_samples - 1)
    )
    sampled = lookup_join(labelled, cutoffs, "path").select(
        "row", F.explode(epochs).alias("epoch")
    )
    return unpack_row(sampled, epoch=F.col("epoch"))


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the word count as ``n_tokens``, and a length-based ``domain`` if the column is absent."""
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
    with_counts = documents.withColumn("n_tokens", word_count.cast("long"))
    if "domain" in documents.columns:
        return with_counts
    longest_first = reversed(LENGTH_DOMAINS.items())
    domains = [
        F.when(F.col("n_tokens") >= min_words, name)
        for name, min_words in longest_first
    ]
    return with_counts.withColumn("domain", F.coalesce(*domains))


def mix_documents(
    documents: DataFrame, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Run ``sample_mixture`` with words as tokens, returning one unchanged input row per sample."""
    required_columns = {
        "doc_id",
        "text",
        "domain",
        *[level.column for level in config.levels],
    }
    packed = pack_row(
        documents,
        **{name: F.col(name) for name in documents.columns if name in required_columns},
    )
    return unpack_row(
        sample_mixture(with_domain(packed).drop("text"), config, "n_tokens")
    )


def mixed_documents(
    spark: SparkSession, corpus: str, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Return the sampled documents, once per epoch, with their labels and token counts."""
    columns = ["doc_id", *[level.column for level in config.levels], "n_tokens"]
    metadata = materialize(
        with_domain(read_table(spark, corpus, "documents")).select(*columns)
    )
    return sample_mixture(metadata, config, "n_tokens")


def _pack_with_leaf_path(
    documents: DataFrame, config: MixtureConfig, tokens: ColumnOrName
) -> DataFrame:
    path = F.array(*[F.col(level.column).cast("string") for level in config.levels])
    return pack_row(
        documents, path=path, id=F.col("doc_id"), tokens=as_column(tokens).cast("long")
    )


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    path = F.col("path")
    levels = list(enumerate(config.levels, 1))
    is_included = reduce(
        and_, [_configured_weight(level, depth) > 0 for depth, level in levels]
    )
    leaves = materialize(
        token_counts.filter("tokens > 0")
        .groupBy("path")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "supply", F.when(is_included, F.col("tokens") * float(config.max_epochs))
        )
    )
    n_leaves, corpus_tokens = leaves.select(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()
    total_budget = (
        corpus_tokens * config.share if config.tokens is None else config.tokens
    )

    budgets = None
    for depth, level in levels:
        nodes = (
            leaves.filter("supply > 0")
            .groupBy(F.slice(path, 1, depth).alias("path"))
            .agg(F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply"))
            .withColumn(
                "weight",
                _configured_weight(level, depth) * F.pow("tokens", level.size_power),
            )
            .withColumn("parent", F.slice(path, 1, depth - 1))
        )
        if budgets is None:
            nodes = nodes.withColumn("family_budget", F.lit(float(total_budget)))
        else:
            parents = budgets.select(
                path.alias("parent"), F.col("budget").alias("family_budget")
            )
            nodes = lookup_join(nodes, parents, "parent")
        budgets = materialize(
            _water_fill_budgets(nodes, split=n_leaves > ordered.LARGE_GROUP_ROWS)
        )
    return budgets.withColumn("budget", F.round("budget", 3))


def _configured_weight(level: MixtureLevel, depth: int) -> Column:
    """Return the weight that ``level`` assigns to the node at ``depth`` in ``path``."""
    node = F.slice("path", 1, depth)
    default_weight = F.lit(float(level.default))
    overrides = [
        F.when(node == F.lit(list(key)).cast("array<string>"), float(value))
        for key, value in level.weights.items()
        if isinstance(key, tuple)
    ] + [
        F.when(node[depth - 1].eqNullSafe(key), float(value))
        for key, value in level.weights.items()
        if not isinstance(key, tuple)
    ]
    return F.coalesce(*overrides, default_weight)


def _water_fill_budgets(nodes: DataFrame, split: bool) -> DataFrame:
    """Allocate siblings the same budget per unit of weight, capped at each one's supply.

    Siblings are sorted in the order they reach capacity. Each yields a candidate rate that assumes
    only the preceding siblings are capped. The maximum candidate is the actual rate.
    """
    aggregates = {
        "supplied": sum_preceding("supply"),
        "dry_weight": sum_preceding("weight"),
        "family_weight": sum_over_group("weight"),
    }
    saturation_order = [F.col("supply") / F.col("weight"), "path"]
    ranked = with_window_aggregates(
        nodes, ["parent"], saturation_order, aggregates, split
    )
    remaining_weight = F.greatest(
        F.col("family_weight") - F.col("dry_weight"), "weight"
    )
    candidate_rate = (F.col("family_budget") - F.col("supplied")) / remaining_weight
    rates = ranked.groupBy("parent").agg(F.max(candidate_rate).alias("rate"))
    budget = F.least("supply", F.col("weight") * F.col("rate"))
    return lookup_join(nodes, rates, "parent").select(
        "path", "tokens", budget.alias("budget")
    )


def _sampling_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's sampling cutoff as ``path, whole_epochs, last_draw``."""
    whole_epochs = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    remainder = F.col("budget") - whole_epochs * F.col("tokens")
    epoch_budgets = budgets.select(
        "path", whole_epochs.alias("whole_epochs"), remainder.alias("remainder")
    )
    last_epoch = (
        lookup_join(
            token_counts,
            materialise_with_broadcast_hint(epoch_budgets),
            "path",
            "inner",
        )
        .filter("remainder > 0")
        .groupBy("path", "remainder", _sampling_key(seed).alias("draw"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    running_totals = with_window_aggregates(
        last_epoch, ["path"], ["draw"], {"before": sum_preceding("tokens")}
    )
    random_fraction = F.pmod(F.xxhash64(F.lit(seed), "path"), 1 << 32) / (1 << 32)
    sampled = running_totals.filter(
        F.col("before") + random_fraction * F.col("tokens") < F.col("remainder")
    )
    cutoffs = sampled.groupBy("path").agg(F.max("draw").alias("last_draw"))
    return epoch_budgets.join(cutoffs, "path", "left").drop("remainder")


def _sampling_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key in its leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "id")

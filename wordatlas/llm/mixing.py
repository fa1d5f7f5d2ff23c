"""Mix sources to target weights by allocating token budgets over a domain-language-source tree."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wordatlas.llm.columns import local_table, named, unique_column_name
from wordatlas.plans.workspace import materialize

# Budgets are computed in driver memory and broadcast, at about 100 bytes per leaf.
MAX_LEAVES = 250_000
_LEAF_TYPE = "struct<domain: string, lang: string, source: string>"

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mixture.

    ``domain_of`` maps sources to domains; unmapped sources use ``default_domain``. ``weights`` are
    relative among siblings and keyed by node path: ``("books",)``, ``("books", "fr")`` or
    ``("books", "fr", "novels")``. A ``"*"`` wildcard can replace all ancestors, as in
    ``("*", "fr")``. The default weight is 1, and weight 0 excludes a subtree. The target size is
    ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document
    appears more than ``max_epochs`` times.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    domain_of: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        amounts = [*self.weights.values(), self.corpus_share, self.total_tokens or 0]
        if self.max_epochs < 1 or not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "weights and sizes must be finite and not negative, epochs at least 1"
            )

    def weight(self, path: Path) -> Fraction:
        wildcard_path = ("*",) * (len(path) - 1) + path[-1:]
        return Fraction(str(self.weights.get(path, self.weights.get(wildcard_path, 1))))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. This is the default token count."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Sample documents according to ``mixture``, returning one row per document occurrence.

    Adds ``domain``, ``epoch``, ``n_tokens`` and ``n_taken``. Each leaf of the tree is sampled epoch
    by epoch, in a seeded random order, until its budget from ``allocate_token_budgets`` is used up.
    The last document of a leaf is not truncated; ``n_taken`` is the number of its tokens that fit
    within the budget.

    ``tokens`` is the per-row token count, by default the word count of the full ``text``. Rows with
    no tokens, such as null and empty texts, are never sampled. A null language or source forms its
    own node. Within a leaf, rows with the same id, or a null id, are sampled together and split the
    remaining budget proportionally if they fall on the cutoff. Empty input returns no rows. The
    added columns overwrite existing columns of the same name, and all others pass through.

    Text data is never shuffled: only each leaf's cutoff is computed, from token counts.
    """
    # Matching one word is much cheaper than a full word count, which the caller may not need.
    has_tokens = (
        col("text").rlike(r"\S") if tokens is None else tokens.cast("bigint") > 0
    )
    tokens = word_count(col("text")) if tokens is None else tokens
    tokens = greatest(tokens.cast("bigint"), lit(0))
    leaf = _leaf_key(mixture, named(lang).cast("string"), named(source).cast("string"))
    id_hash = xxhash64(named(id_col))
    token_counts = docs.select(
        leaf.alias("leaf"), id_hash.alias("key"), tokens.alias("tokens")
    )
    token_counts = materialize(token_counts).filter(col("tokens") > 0)

    plan_col = unique_column_name(docs, "plan")
    tokens_col = unique_column_name(docs, "tokens")
    plans = _with_epoch_cutoffs(
        token_counts, _compute_leaf_budgets(token_counts, mixture), mixture.seed
    )
    plans = broadcast(plans.select(struct("*").alias(plan_col)))
    plan = col(plan_col)
    doc_tokens = col(tokens_col)
    shuffle_key = _shuffle_key(id_hash, plan.full_epochs, mixture.seed)
    num_epochs = plan.full_epochs + coalesce(
        shuffle_key <= plan.last_draw, lit(False)
    ).cast("int")
    is_at_cutoff = (col("epoch") == plan.full_epochs) & (shuffle_key == plan.last_draw)
    prorated_tokens = call_function(
        "div", doc_tokens.cast("decimal(19)") * plan.room, plan.last_tokens
    )
    return (
        docs.join(plans, leaf == plan.leaf)
        .filter(has_tokens & (num_epochs > 0))
        .withColumn(tokens_col, tokens)
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn(
            "n_taken", when(is_at_cutoff, prorated_tokens).otherwise(doc_tokens)
        )
        .withColumns({"n_tokens": doc_tokens, "domain": plan.leaf.domain})
        .drop(plan_col, tokens_col)
    )


def allocate_token_budgets(
    tokens_per_epoch: Mapping[Path, int], mixture: Mixture
) -> dict[Path, int]:
    """Return the token budget of each leaf, given its token count for one epoch.

    A node's budget is split among its children by weight. A child's shortfall is redistributed to
    its siblings first, and only their combined shortfall moves elsewhere in the tree. Budgets are
    integers that sum exactly to the target size, unless the entire corpus is too small.
    """
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = int(
            sum(tokens_per_epoch.values()) * Fraction(str(mixture.corpus_share))
        )
    leaf_capacities = {
        leaf: tokens_per_epoch[leaf] * mixture.max_epochs
        for leaf in sorted(tokens_per_epoch, key=repr)
        if all(mixture.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
    }
    budgets = dict.fromkeys(tokens_per_epoch, 0)

    def allocate_subtree(node: Path, leaves: list[Path], budget: int) -> None:
        if leaves == [node]:
            budgets[node] = budget
            return
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[: len(node) + 1]].append(leaf)
        capacities = {
            child: sum(map(leaf_capacities.get, child_leaves))
            for child, child_leaves in children.items()
        }
        weights = {child: mixture.weight(child) for child in children}
        for child, share in _split_budget(budget, weights, capacities).items():
            allocate_subtree(child, children[child], share)

    allocate_subtree((), list(leaf_capacities), total_budget)
    return budgets


def _split_budget(
    budget: int, weights: dict[Path, Fraction], capacities: dict[Path, int]
) -> dict[Path, int]:
    """Split a budget among siblings by weight, capped at each one's capacity.

    Siblings are processed by ascending capacity-to-weight ratio, so shortfalls go to the rest.
    """
    shares = {}
    remaining_weight = sum(weights.values())
    for child in sorted(weights, key=lambda child: capacities[child] / weights[child]):
        shares[child] = min(
            capacities[child], math.ceil(budget * weights[child] / remaining_weight)
        )
        budget = budget - shares[child]
        remaining_weight = remaining_weight - weights[child]
    return shares


def _leaf_key(mixture: Mixture, lang: Column, source: Column) -> Column:
    domain_map = create_map(
        *(lit(name) for pair in mixture.domain_of.items() for name in pair)
    )
    domain = try_element_at(domain_map.cast("map<string, string>"), source)
    return struct(coalesce(domain, lit(mixture.default_domain)), lang, source).cast(
        _LEAF_TYPE
    )


def _shuffle_key(id_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2^63)."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch, id_hash), 1)


def _compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``full_epochs``, partial-epoch budget (``wanted``) and slice ``width``."""
    leaf_stats = (
        token_counts.groupBy("leaf")
        .agg(F.sum("tokens"), count("*"))
        .take(MAX_LEAVES + 1)
    )
    if len(leaf_stats) > MAX_LEAVES:
        raise ValueError(
            f"the tree has more than {MAX_LEAVES} leaves; group the sources first"
        )
    budgets = allocate_token_budgets(
        {tuple(leaf): tokens for leaf, tokens, _ in leaf_stats}, mixture
    )
    plans = [
        (
            tuple(leaf),
            *divmod(budgets[tuple(leaf)], tokens),
            (2**63 - 1) // math.isqrt(num_rows),
        )
        for leaf, tokens, num_rows in leaf_stats
    ]
    schema = f"leaf {_LEAF_TYPE}, full_epochs int, wanted bigint, width bigint"
    return local_table(token_counts.sparkSession, plans, schema)


def _with_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Add the cutoff of each leaf's final, partial epoch.

    ``last_draw`` is the sort key at the cutoff, ``last_tokens`` is the token count at that key, and
    ``room`` is the budget remaining for those tokens.

    The key range of n documents is split into sqrt(n) slices. The first pass finds the slice where
    the budget runs out and the second finds the document, which limits each window partition to
    about sqrt(n) rows.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", order_col, "wanted").agg(
            F.sum("tokens").alias("tokens")
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        )
        totals = totals.withColumn(
            "wanted", col("wanted") - (running_total - col("tokens"))
        )
        return totals.filter(col("wanted").between(1, col("tokens")))

    keyed_docs = token_counts.join(broadcast(budgets), "leaf")
    keyed_docs = keyed_docs.withColumn(
        "draw", _shuffle_key(col("key"), col("full_epochs"), seed)
    )
    keyed_docs = keyed_docs.withColumn("slice", expr("draw div width"))
    cutoff_slices = materialize(find_cutoff(keyed_docs, "slice").drop("tokens"))
    cutoffs = find_cutoff(
        keyed_docs.drop("wanted").join(broadcast(cutoff_slices), ["leaf", "slice"]),
        "draw",
    )
    cutoffs = materialize(cutoffs.toDF("leaf", "last_draw", "room", "last_tokens"))
    return budgets.select("leaf", "full_epochs").join(
        broadcast(cutoffs), "leaf", "left"
    )

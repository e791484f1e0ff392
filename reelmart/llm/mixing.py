"""Mix sources to target weights with hierarchical token budgets, using only Spark built-ins.

Documents are grouped in a tree, for example by domain, language and source. The token budget is
allocated top-down, with siblings splitting their parent's budget by weight. Budget that a node
cannot fill is redistributed to its siblings, and goes to the parent's siblings only once those are
exhausted. Each leaf then samples its documents in epochs, with a new seeded random order per epoch,
until its budget is met.

Only the final, partial epoch needs ordering, and only around its cutoff. The cutoff is found by
summing tokens over bins of the random sort key, which avoids sorting any leaf or shuffling text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.frames import pack_columns, read_table, unpack_columns, whole_text
from reelmart.operators.skew import Skew
from reelmart.session import broadcast_if_small
from reelmart.sources.folders import Scratch

# Corpus mixture configuration: the sources in each domain and the target weights at each level.
DOMAIN_SOURCES = {
    "curated": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6"),
    "forums": ("src7", "src8", "src9", "src10", "src11"),
}
OTHER_DOMAIN = "web"
DOMAIN_WEIGHTS = {"web": 0.45, "curated": 0.2, "news": 0.2, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05
SOURCE_WEIGHTS = {"src0": 3.0}
CORPUS_SHARE = 0.8


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: its grouping column and the relative weights of sibling nodes.

    Keys in `weights` are either a node's value or a tuple giving its full path from the root. Paths
    take precedence. All other nodes, including null, use `default`. A weight of 0 excludes a node.
    """

    name: str
    weights: Mapping[object, float] = field(default_factory=dict)
    default: float = 1.0
    column: Column | None = None

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def value(self) -> Column:
        """Return this level's grouping expression: `column` if set, else the column `name`."""
        return F.col(self.name) if self.column is None else self.column

    def weight(self, path: Sequence[Column]) -> Column:
        """Return the weight of the node at `path`, which lists values from the root down."""
        cases = F.when(F.lit(False), 0.0)
        for key in sorted(self.weights, key=lambda key: not isinstance(key, tuple)):
            pairs = (
                zip(path, key, strict=True)
                if isinstance(key, tuple)
                else [(path[-1], key)]
            )
            matches = reduce(
                and_, (column.eqNullSafe(value) for column, value in pairs)
            )
            cases = cases.when(matches, float(self.weights[key]))
        return cases.otherwise(float(self.default))


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: the tree levels, token budget and maximum epochs per leaf.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a mixture needs a level, and no budget or limit may be negative"
            )


def word_count(text_column: str = "text") -> Column:
    """Count whitespace-separated words, as a proxy when token counts are unavailable."""
    return F.regexp_count(whole_text(text_column), F.lit(r"\S+"))


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, token_count: Column | str
) -> DataFrame:
    """Return each leaf's path, `rows`, `tokens` and `budget`, as used by `mix_sources`."""
    budgets = _allocate_budgets(
        _aggregate_leaves(_measure_documents(docs, mixture, token_count, F.lit(0))),
        mixture,
    )
    return budgets.select("path.*", "rows", "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    token_count: Column | str,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return a row per sampled document and epoch, with a zero-based `epoch` and sort key `draw`.

    Within each leaf, whole documents are selected in (`epoch`, `draw`) order until the budget is
    met, so a leaf overshoots by less than one document. The result depends on the seed and
    `key_columns`, never on partitioning. Rows with equal keys tie and are included or excluded
    together. Null is a regular node value. A null or negative `token_count` counts as 0, and leaves
    with no tokens produce no rows. Existing `epoch` and `draw` columns are replaced.
    """
    doc_hash = F.xxhash64(F.lit(mixture.seed), *key_columns)
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.stash(
            _measure_documents(docs, mixture, token_count, doc_hash)
        )
        skew = Skew.measure(doc_sizes, "leaf")
        plan = scratch.stash(
            _plan_epochs(
                _allocate_budgets(scratch.stash(_aggregate_leaves(doc_sizes)), mixture)
            )
        )
        leaf_count = plan.count()

        def join_on_leaf(df: DataFrame, leaf_df: DataFrame) -> DataFrame:
            leaf_df = broadcast_if_small(leaf_df, leaf_count)
            return skew.join(df, leaf_df, ["leaf"], spread_by=["ticket"])

        last_epoch_hash = F.xxhash64("ticket", "full_epochs")
        candidates = join_on_leaf(doc_sizes, plan).withColumn("draw", last_epoch_hash)
        candidates = candidates.withColumn(
            "bin", F.floor(F.col("draw") / 2.0**64 * F.col("bins"))
        )
        cutoff_bins = _find_budget_cutoff(candidates, "bin").withColumnRenamed(
            "bin", "last_bin"
        )
        cutoff_bin_docs = join_on_leaf(candidates.drop("rest"), cutoff_bins).where(
            "bin = last_bin"
        )
        cutoff_hashes = _find_budget_cutoff(cutoff_bin_docs, "draw").select(
            "leaf", "draw"
        )
        cutoffs = plan.join(cutoff_hashes, "leaf", "left").select(
            "leaf", "full_epochs", "draw"
        )
        cutoffs = scratch.keep(scratch.stash(cutoffs))

    epoch_count = F.col("full_epochs") + F.when(
        last_epoch_hash <= F.col("draw"), 1
    ).otherwise(0)
    mixed = join_on_leaf(
        pack_columns(docs, leaf=_node_key(_leaf_path(mixture)), ticket=doc_hash),
        cutoffs,
    )
    mixed = mixed.withColumn(
        "epoch",
        F.explode(F.when(epoch_count > 0, F.sequence(F.lit(0), epoch_count - 1))),
    )
    return unpack_columns(
        mixed, epoch=F.col("epoch"), draw=F.xxhash64("ticket", "epoch")
    )


def build_corpus_mixture() -> Mixture:
    """Build the mixture for `documents`: a budget of 80% of the corpus and at most two epochs."""
    domain = F.when(F.lit(False), OTHER_DOMAIN)
    for name, sources in DOMAIN_SOURCES.items():
        domain = domain.when(F.col("source").isin(*sources), name)
    levels = [
        MixtureLevel("domain", DOMAIN_WEIGHTS, column=domain.otherwise(OTHER_DOMAIN)),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", SOURCE_WEIGHTS),
    ]
    return Mixture(levels, corpus_share=CORPUS_SHARE)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corpus mixture and return one row per sampled document and epoch."""
    mixture = build_corpus_mixture()
    mixed = mix_sources(read_table(spark, data_dir, "documents"), mixture, word_count())
    return mixed.select(
        "doc_id",
        *(level.value().alias(level.name) for level in mixture.levels),
        word_count().cast("long").alias("n_tokens"),
        "epoch",
        "draw",
    )


def _leaf_path(mixture: Mixture) -> Column:
    return F.struct(*(level.value().alias(level.name) for level in mixture.levels))


def _node_key(path: Column) -> Column:
    """Hash `path` into a fixed-size, non-null join key."""
    return F.md5(F.to_json(path))


def _measure_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | str, doc_hash: Column
) -> DataFrame:
    return docs.select(
        _leaf_path(mixture).alias("path"),
        _node_key(_leaf_path(mixture)).alias("leaf"),
        F.greatest(token_count, F.lit(0)).cast("long").alias("size"),
        doc_hash.alias("ticket"),
    )


def _aggregate_leaves(doc_sizes: DataFrame) -> DataFrame:
    totals = F.count("*").alias("rows"), F.sum("size").alias("tokens")
    return doc_sizes.groupBy("leaf", "path").agg(*totals)


def _allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Roll up each leaf's token supply, then allocate the budget top-down, level by level."""
    names = [level.name for level in mixture.levels]
    path = [F.col("path")[name].alias(name) for name in names]
    keys = [
        F.lit(""),
        *(_node_key(F.struct(*path[: depth + 1])) for depth in range(len(path))),
    ]
    weights = [
        level.weight(path[: depth + 1]) for depth, level in enumerate(mixture.levels)
    ]
    is_included = reduce(and_, (weight > 0 for weight in weights))
    supply = F.when(
        is_included, F.floor(F.col("tokens") * mixture.max_epochs)
    ).otherwise(0)

    node_budgets = None
    for parent, node, weight in zip(keys, keys[1:], weights):
        siblings = leaves.groupBy(
            parent.alias("parent"), node.alias("node"), weight.alias("weight")
        ).agg(F.sum(supply).alias("supply"), F.sum("tokens").alias("tokens"))
        if node_budgets is not None:
            siblings = siblings.join(
                node_budgets.withColumnRenamed("node", "parent"), "parent"
            )
        else:
            corpus_tokens = F.sum("tokens").over(Window.partitionBy("parent"))
            total_budget = F.coalesce(
                F.lit(mixture.total_tokens),
                F.floor(corpus_tokens * mixture.corpus_share),
            )
            siblings = siblings.withColumn("budget", total_budget)
        node_budgets = _split_among_siblings(siblings.where(F.col("supply") > 0))
    return leaves.join(
        node_budgets.withColumnRenamed("node", "leaf"), "leaf", "left"
    ).fillna(0, "budget")


def _split_among_siblings(siblings: DataFrame) -> DataFrame:
    """Allocate each `node` its weight times a common rate, capped at its supply (water-filling).

    Siblings reach their cap in ascending order of supply / weight. Treating any sibling as the
    first uncapped one gives a feasible rate, remaining budget / remaining weight, and the maximum
    of these is the common rate. Tokens left after rounding down go to the largest remainders.
    """
    parent_window = Window.partitionBy("parent")
    ratio_asc_window = parent_window.orderBy(F.col("supply") / F.col("weight"), "node")
    ratio_desc_window = parent_window.orderBy(
        F.desc(F.col("supply") / F.col("weight")), F.desc("node")
    )
    supply = F.col("supply")
    budget = F.col("budget")
    floor_share = F.floor("share")
    remaining_budget = budget - F.sum(supply).over(ratio_asc_window) + supply
    unallocated = budget - F.sum(floor_share).over(parent_window)
    rank = F.row_number().over(
        parent_window.orderBy(
            floor_share == supply, floor_share - F.col("share"), "node"
        )
    )
    return (
        siblings.withColumn(
            "rate", remaining_budget / F.sum("weight").over(ratio_desc_window)
        )
        .withColumn(
            "share",
            F.least(supply, F.max("rate").over(parent_window) * F.col("weight")),
        )
        .select(
            "node",
            F.least(supply, floor_share + (rank <= unallocated).cast("long")).alias(
                "budget"
            ),
        )
    )


def _plan_epochs(budgets: DataFrame) -> DataFrame:
    """Compute each leaf's `full_epochs`, remaining budget (`rest`) and number of `bins`.

    Using sqrt(rows) bins keeps both the bin count and the rows per bin small.
    """
    return budgets.where(F.col("budget") > 0).select(
        "leaf",
        F.expr("budget div tokens").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        F.ceil(F.sqrt("rows")).alias("bins"),
    )


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find the `order_column` value at which each leaf's cumulative size reaches `rest`.

    In the result, `rest` is the budget remaining just before that value.
    """
    sizes = df.groupBy("leaf", "rest", order_column).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - F.col("size")
    sizes = sizes.withColumn("rest", F.col("rest") - preceding_size)
    return sizes.where(F.col("rest").between(1, F.col("size"))).drop("size")

"""Gradient-boosted decision trees for a binary label, trained and applied as DataFrame queries.

Features are discretized into quantile bins, and rows with identical bins are aggregated. Each tree
level then takes one aggregation of the log loss gradients by node, feature and bin. Only that
histogram is collected to the driver, and the settings bound its size. A trained model is a SQL
expression.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, expr, lit, percentile

from tillbook.sources.scratch import cached

_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. ``ridge`` is the leaf L2 penalty; a split's gain must exceed ``min_gain``."""

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass
class _Tree:
    """A tree rooted at node 1. Node ``n`` has children ``2n`` (<= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def node_sql(self) -> str:
        return self._case(1, str)

    def value_sql(self) -> str:
        return self._case(1, lambda node: f"{self.values[node]!r}D")

    def _case(self, node: int, render_leaf) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        left = self._case(2 * node, render_leaf)
        right = self._case(2 * node + 1, render_leaf)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A trained model, stored as one SQL expression per tree for its log-odds contribution."""

    trees: tuple[str, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of label 1. Rows must have the feature columns."""
        log_odds = " + ".join(self.trees) or "0D"
        return expr(f"1 / (1 + exp(-({log_odds})))")


def train_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit ``label`` (0 or 1) on numeric, non-null ``features``. With no rows, predict 0.5."""
    binned_df = _build_binned_cells(examples, features, settings.bins)
    model = BoostedTrees()
    num_cells = binned_df.count()
    if not num_cells:
        return model
    with cached(binned_df.repartition(num_cells // _CELLS_PER_TASK + 1)) as binned_df:
        for _ in range(settings.trees):
            tree = _grow_tree(
                binned_df.withColumn("predicted", model.probability()),
                features,
                settings,
            )
            model = BoostedTrees((*model.trees, tree.value_sql()))
    return model


def _build_binned_cells(
    examples: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Round each feature up to a quantile, and count the rows and positives per bin combination."""
    probabilities = [i / num_bins for i in range(1, num_bins + 1)]
    quantiles = examples.agg(
        *(percentile(name, probabilities) for name in features)
    ).first()

    def bin_feature(name: str, bounds: list[float] | None) -> Column:
        bin_edges = lit(sorted(set(bounds or [0.0])))
        return array_min(F.filter(bin_edges, lambda bound: bound >= col(name))).alias(
            name
        )

    return examples.groupBy(*map(bin_feature, features, quantiles)).agg(
        count("*").alias("rows"), F.sum("label").alias("positives")
    )


def _grow_tree(
    binned_df: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> _Tree:
    """Grow one tree level by level, using Newton steps for the leaf values."""
    tree = _Tree()
    stack_args = ", ".join(f"'{name}', `{name}`" for name in features)

    def set_value(node: int, gradient: float, hessian: float) -> None:
        tree.values[node] = (
            settings.learning_rate * gradient / (hessian + settings.ridge)
        )

    for level in range(settings.depth):
        histogram_df = (
            binned_df.selectExpr(
                f"{tree.node_sql()} AS node",
                "positives - rows * predicted AS gradient",
                "rows * predicted * (1 - predicted) AS curvature",
                f"stack({len(features)}, {stack_args}) AS (feature, bound)",
            )
            .where(f"node >= {2**level}")
            .groupBy("node", "feature", "bound")
            .agg(
                F.sum("gradient").alias("gradient"),
                F.sum("curvature").alias("curvature"),
            )
        )
        bins_by_node = defaultdict(lambda: defaultdict(list))
        for row in sorted(histogram_df.collect()):
            bins_by_node[row.node][row.feature].append(row)
        previous_split_count = len(tree.splits)
        for node, bins_by_feature in bins_by_node.items():
            set_value(node, *_sum_gradients_and_hessians(bins_by_feature[features[0]]))
            candidates = (
                split
                for bins in bins_by_feature.values()
                for split in _enumerate_splits(bins, settings)
            )
            gain, split, left, right = max(candidates, default=(0, None, None, None))
            if gain > settings.min_gain:
                tree.splits[node] = split
                set_value(2 * node, *left)
                set_value(2 * node + 1, *right)
        if len(tree.splits) == previous_split_count:
            break
    return tree


def _enumerate_splits(bins: list[Row], settings: BoostingSettings):
    """Yield the gain, (feature, threshold) and left and right sums of each split of a feature."""

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.ridge) / 2

    for split_index in range(1, len(bins)):
        left = _sum_gradients_and_hessians(bins[:split_index])
        right = _sum_gradients_and_hessians(bins[split_index:])
        # Round so that floating-point summation order across tasks cannot break a tie.
        gain = round(
            score_leaf(*left)
            + score_leaf(*right)
            - score_leaf(*_sum_gradients_and_hessians(bins)),
            6,
        )
        yield gain, (bins[0].feature, bins[split_index - 1].bound), left, right


def _sum_gradients_and_hessians(bins: list[Row]) -> tuple[float, float]:
    return sum(row.gradient for row in bins), sum(row.curvature for row in bins)

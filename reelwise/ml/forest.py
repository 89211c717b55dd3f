"""Random forests trained on the `features` and `label` columns and stored as a table of nodes.

Small forests are trained with MLlib. Because MLlib assembles every node on the driver, larger forests are trained
with `ml.subtrees`, which follows the same rules.

Tree depth is capped at 30, even if a greater or unlimited depth is requested. Trees are trained without a minimum
split size, so that limit is applied at scoring time: a row stops at the first node that is too small to split.
Depth limits work the same way, and a smaller forest uses the first trees of a larger one. A single fit therefore
covers all variants with the same criterion and minimum leaf size.

Features are binned once, before all fits. Fully grown trees have about as many nodes as training rows, so `max_rows`
can cap the size of the training sample. Scoring covers every row and needs no shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED, hash_fraction, seeded_hash
from reelwise.functions.lists import array_literal
from reelwise.matrices import map_matrices, to_sparse_vectors
from reelwise.ml.bins import BINS, learn_edges, to_bins, with_bins
from reelwise.ml.passes import pack_blocks
from reelwise.ml.stage import Setting, Stage, TableModel
from reelwise.ml.subtrees import Growth
from reelwise.operators.relational import union_all
from reelwise.runtime import (
    broadcast_value,
    run_concurrently,
    resolve_output_folder,
    materialize,
    pack,
    repartition_if_small,
    materialize_parquet,
)

MAX_DEPTH = 30
MAX_ROWS = 50_000
ROWS_PER_TASK = 5_000
# Maximum rows * trees for training with MLlib.
MAX_MLLIB_TREE_ROWS = 200_000
# Trees are trained in concurrent fits of this many trees, or more while rows * trees stays within TREE_ROWS_PER_FIT.
MIN_TREES_PER_FIT = 25
TREE_ROWS_PER_FIT = 100_000
MAX_BROADCAST_NODES = 8_000_000
# Approximate number of nodes collected to the driver at a time.
NODES_PER_FETCH = 500_000
# Rows that reach a leaf stay there, and are dropped from the active set at this interval of levels.
LEVELS_PER_SWEEP = 6
TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
SAVED_NODES = """treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. `min_split` and `min_leaf` count bootstrap draws."""

    trees: int = 100
    criterion: str = "gini"
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.min_leaf < 1
            or self.criterion not in ("gini", "entropy")
        ):
            raise ValueError(f"Unsupported forest settings: {self}.")

    @property
    def depth(self) -> int:
        """The effective depth limit, capped at `MAX_DEPTH`."""
        return MAX_DEPTH if self.max_depth is None else min(self.max_depth, MAX_DEPTH)

    @property
    def family(self) -> str:
        """The grouping key for variants that can share trained trees."""
        return f"{self.criterion}-{self.min_leaf}"


class _ForestSettings(Stage):
    variants = Setting(
        "the fields of a `ForestShape` per name", {"default": asdict(ForestParams())}
    )
    key_col = Setting("the column that identifies a row", "row_id")

    @property
    def _shapes(self) -> dict[str, ForestParams]:
        return {
            name: ForestParams(**fields)
            for name, fields in self.settings.variants.items()
        }


class Forest(_ForestSettings, Estimator):
    """Fits one forest per named variant. The result depends on the data and the seed, not on the partitioning."""

    max_rows = Setting(
        "trees are grown on a random sample of at most about this many rows; None for all",
        MAX_ROWS,
    )
    binned = Setting(
        "whether the features are bins already, as when many fits share them", False
    )
    in_tasks = Setting(
        "whether small forests are grown in tasks too, which costs far less per fit than MLlib",
        False,
    )
    seed = Setting("the random seed", SEED)

    @classmethod
    def of(cls, shapes: Mapping[str, ForestParams], **settings) -> "Forest":
        """Create an estimator from a mapping of variant names to hyperparameters."""
        return cls(
            variants={name: asdict(shape) for name, shape in shapes.items()}, **settings
        )

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        settings = self.settings
        n_available = dataset.count()
        if n_available == 0:
            raise ValueError("There are no rows to grow a forest on.")
        n_rows = min(n_available, settings.max_rows or n_available)
        row_hash = hash_fraction(settings.key_col, purpose="forest", seed=settings.seed)
        sample = dataset.filter(row_hash * n_available < n_rows).select(
            settings.key_col, "features", "label"
        )
        edges = (
            None
            if settings.binned
            else learn_edges(sample, settings.key_col, settings.seed)
        )
        if settings.in_tasks or exceeds_mllib_limit(
            n_rows, sum(shape.trees for shape in self._largest_of_each_family())
        ):
            nodes, n_nodes = self._by_subtrees(sample, edges, n_rows)
        else:
            nodes, n_nodes = self._by_mllib(sample, edges, n_rows, row_hash)
        return ForestModel(
            nodes, variants=settings.variants, key_col=settings.key_col, n_nodes=n_nodes
        )

    def _by_subtrees(
        self, sample: DataFrame, edges: np.ndarray | None, n_rows: int
    ) -> tuple[DataFrame, int]:
        settings = self.settings
        binned = sample if edges is None else with_bins(sample, edges)
        row_hash = seeded_hash(
            settings.key_col, purpose="forest draws", seed=settings.seed
        ).alias("number")
        label = F.when(F.col("label").isin(0, 1), F.col("label")).otherwise(
            F.raise_error("A label must be 0 or 1.")
        )
        rows = binned.select(
            row_hash,
            F.col("features").cast("array<tinyint>"),
            label.cast("tinyint").alias("label"),
        )
        blocks = pack_blocks(pack(repartition_if_small(rows), n_rows, ROWS_PER_TASK))
        n_features = len(sample.first().features)
        trainers = {
            shape.family: Growth(
                shape.trees,
                shape.criterion,
                shape.depth,
                shape.min_leaf,
                n_features,
                settings.seed,
            )
            for shape in self._largest_of_each_family()
        }
        roots = max(trainers.values(), key=lambda trainer: trainer.trees).roots(blocks)

        def train_family(family: str) -> DataFrame:
            nodes = trainers[family].nodes(blocks, roots)
            nodes = nodes.withColumn(
                "threshold",
                _unbin_threshold(F.col("feature"), F.col("threshold"), edges),
            )
            return nodes.select(F.lit(family).alias("family"), "*")

        fits = (partial(train_family, family) for family in trainers)
        nodes = materialize_parquet(
            union_all(run_concurrently(sample.sparkSession, *fits))
        )
        return nodes, nodes.count()

    def _by_mllib(
        self, sample: DataFrame, edges: np.ndarray | None, n_rows: int, row_hash: Column
    ) -> tuple[DataFrame, int]:
        settings = self.settings

        def to_binned_vectors(features: np.ndarray) -> pa.Array:
            return to_sparse_vectors(
                features if edges is None else to_bins(edges, features)
            )

        rows = materialize(
            sample.repartition(math.ceil(n_rows / ROWS_PER_TASK), row_hash)
            .sortWithinPartitions(row_hash)
            .select(
                map_matrices(to_binned_vectors, VectorUDT(), "features").alias(
                    "features"
                ),
                "label",
            )
            .withMetadata("label", TWO_CLASSES)
        )

        trees_per_fit = max(MIN_TREES_PER_FIT, TREE_ROWS_PER_FIT // n_rows)
        folder = resolve_output_folder(rows.sparkSession, None)
        fits = [
            partial(
                _train_and_save_trees,
                rows,
                replace(shape, trees=len(tree_ids)),
                int(tree_ids[0]),
                settings.seed,
                folder,
            )
            for shape in self._largest_of_each_family()
            for tree_ids in np.array_split(
                range(shape.trees), math.ceil(shape.trees / trees_per_fit)
            )
        ]
        n_nodes = sum(run_concurrently(rows.sparkSession, *fits))
        return _read_nodes(rows.sparkSession, folder, edges), n_nodes

    def _largest_of_each_family(self) -> list[ForestParams]:
        largest: dict[str, ForestParams] = {}
        for shape in self._shapes.values():
            current = largest.get(shape.family, shape)
            n_trees = max(shape.trees, current.trees)
            depth = max(shape.depth, current.depth)
            largest[shape.family] = replace(shape, trees=n_trees, max_depth=depth)
        return list(largest.values())


class ForestModel(_ForestSettings, TableModel):
    """Outputs one row per input row and `variant`, with the `probability` of class 1.

    The nodes are broadcast once. Forests with more than `MAX_BROADCAST_NODES` nodes are scored in several passes,
    each using a subset of the trees.
    """

    n_nodes = Setting("the number of rows of the table", 1)

    def probabilities(self, dataset: DataFrame) -> DataFrame:
        """Score `dataset` and return only the key, `variant` and `probability` columns."""
        return self.transform(dataset).select(
            self.settings.key_col, "variant", "probability"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shapes = self._shapes
        trees_by_pass = self._fetched_once(self._broadcast_trees)
        with_votes = dataset.withColumn(
            "_votes", F.array_repeat(F.lit(0.0), len(shapes))
        )
        for pass_idx, trees in enumerate(trees_by_pass):
            votes = map_matrices(
                partial(_accumulate_votes, trees, [*shapes.values()]),
                "array<double>",
                "features",
                "_votes",
            )
            with_votes = (
                materialize(with_votes) if pass_idx else with_votes
            ).withColumn("_votes", votes)
        scores = with_votes.select(
            "*", F.posexplode_outer("_votes").alias("variant", "probability")
        ).drop("_votes")
        return scores.withColumn(
            "variant", F.get(array_literal(shapes, "string"), "variant")
        )

    def _broadcast_trees(self) -> list[list[Broadcast]]:
        """Collect and broadcast the trees in chunks, and return the broadcasts grouped by scoring pass."""
        n_passes = math.ceil(self.settings.n_nodes / MAX_BROADCAST_NODES)
        n_chunks = max(n_passes, math.ceil(self.settings.n_nodes / NODES_PER_FETCH))
        chunks = (
            self.table.filter(F.zeroifnull("tree") % n_chunks == i).toArrow()
            for i in range(n_chunks)
        )
        broadcasts = [
            broadcast_value(self.table.sparkSession, _TreeArrays(nodes))
            for nodes in chunks
            if len(nodes)
        ]
        return [
            broadcasts[pass_idx::n_passes]
            for pass_idx in range(min(n_passes, len(broadcasts)))
        ]


def exceeds_mllib_limit(n_rows: int, trees: int) -> bool:
    """Return whether a forest of this size is too large to train with MLlib."""
    return n_rows * trees > MAX_MLLIB_TREE_ROWS


def _train_and_save_trees(
    rows: DataFrame, shape: ForestParams, first_tree: int, seed: int, folder: str
) -> int:
    """Train and save a batch of MLlib trees, numbered from `first_tree`, and return their total node count."""
    classifier = RandomForestClassifier(
        numTrees=shape.trees,
        impurity=shape.criterion,
        maxDepth=shape.depth,
        minInstancesPerNode=shape.min_leaf,
        maxBins=BINS,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=int(np.random.SeedSequence([seed, first_tree]).generate_state(1)[0]),
    )
    model = classifier.fit(rows)
    model.save(f"{folder}/{shape.family}/{first_tree}")
    return model.totalNumNodes


def _read_nodes(
    spark: SparkSession, folder: str, edges: np.ndarray | None
) -> DataFrame:
    """Read the nodes of all saved trees. If bin `edges` are given, convert thresholds back to feature values."""
    node = F.col("nodeData")
    path_parts = F.split(F.col("_metadata.file_path"), "/")
    feature = node["split"]["featureIndex"]
    threshold = F.get(node["split"]["leftCategoriesOrThreshold"], 0)
    size = node["impurityStats"][0] + node["impurityStats"][1]
    return (
        spark.read.schema(SAVED_NODES)
        .parquet(f"{folder}/*/*/data")
        .select(
            F.element_at(path_parts, -4).alias("family"),
            (F.col("treeID") + F.element_at(path_parts, -3).cast("int")).alias("tree"),
            node["id"].alias("node"),
            feature.alias("feature"),
            _unbin_threshold(feature, threshold, edges).alias("threshold"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            size.cast("int").alias("size"),
            F.coalesce(F.try_divide(node["impurityStats"][1], size), F.lit(0.5)).alias(
                "share"
            ),
        )
    )


def _unbin_threshold(
    feature: Column, threshold: Column, edges: np.ndarray | None
) -> Column:
    """Map a threshold between two bins to their shared edge, or return it unchanged if `edges` is None."""
    if edges is None:
        return threshold
    edges_by_feature = array_literal(
        (row[np.isfinite(row)].tolist() for row in edges), "array<double>"
    )
    return F.get(F.get(edges_by_feature, feature), F.floor(threshold).cast("int"))


def _accumulate_votes(
    trees: list[Broadcast],
    shapes: list[ForestParams],
    rows: np.ndarray,
    votes: np.ndarray,
) -> np.ndarray:
    return votes + sum(chunk.value.vote(shapes, rows) for chunk in trees)


class _TreeArrays:
    """Array representation of a node table, with parents before children.

    Both child pointers of a leaf refer to the leaf itself, and a root is its own parent.
    """

    def __init__(self, nodes: pa.Table) -> None:
        n_leaves = np.count_nonzero(nodes["feature"].fill_null(0).to_numpy() < 0)
        if sum(column.null_count for column in nodes.columns) != n_leaves:
            raise RuntimeError(
                f"This version of MLlib does not save its trees' nodes as {SAVED_NODES}."
            )
        nodes = nodes.sort_by(
            [("family", "ascending"), ("tree", "ascending"), ("node", "ascending")]
        )
        arrays = (
            column.to_numpy()
            for column in nodes.drop_columns(["family", "tree"]).columns
        )
        node_id, feature, self.threshold, left, right, self.size, self.share = arrays
        tree_key = (node_id == 0).cumsum() << 32
        self.roots = np.flatnonzero(node_id == 0)
        splits = np.flatnonzero(feature >= 0)
        self.feature = feature.clip(min=0)
        self.parent = np.arange(len(node_id), dtype=np.int32)
        self.children = np.column_stack([self.parent, self.parent])
        for goes_left, child in enumerate([right, left]):
            self.children[splits, goes_left] = (tree_key + node_id).searchsorted(
                (tree_key + child)[splits]
            )
        self.parent[self.children[splits]] = splits[:, None]
        self.families, self.numbers = (
            nodes[name].take(self.roots).to_numpy() for name in ("family", "tree")
        )

    def vote(self, shapes: list[ForestParams], rows: np.ndarray) -> np.ndarray:
        """Return these trees' contribution to the mean class 1 probability, indexed by (row, variant).

        Each family's trees are traversed once for all of its variants.
        """
        if len(rows) == 1:
            # NumPy sums a single column in a different order, which would change the last bit of the row's score.
            return self.vote(shapes, rows.repeat(2, axis=0))[:1]
        votes = np.zeros((len(rows), len(shapes)))
        families = {}
        for i, shape in enumerate(shapes):
            families.setdefault(shape.family, {}).setdefault(
                (shape.depth, shape.min_split), []
            ).append(i)
        for family, limits in families.items():
            max_trees = max(shape.trees for shape in shapes if shape.family == family)
            tree_mask, (depths, min_splits) = (self.families == family) & (
                self.numbers < max_trees
            ), map(set, zip(*limits))
            by_depth = self._walk(self.roots[tree_mask], rows, depths)
            by_min_split = {
                min_split: self._climb(by_depth[max(depths)], min_split)
                for min_split in min_splits
            }
            for (depth, min_split), variant_indices in limits.items():
                probs = self.share.take(
                    np.minimum(by_depth[depth], by_min_split[min_split])
                ).reshape(-1, len(rows))
                for i in variant_indices:
                    votes[:, i] = (
                        probs[self.numbers[tree_mask] < shapes[i].trees].sum(axis=0)
                        / shapes[i].trees
                    )
        return votes

    def _walk(
        self, roots: np.ndarray, rows: np.ndarray, depths: set[int]
    ) -> dict[int, np.ndarray]:
        """Traverse the trees and return each row's terminal node per depth limit, ordered by tree and then by row."""
        terminals = roots.repeat(len(rows))
        values = rows.ravel()
        by_depth = {}
        current = terminals.copy()
        active = np.arange(len(terminals))
        offsets = np.tile(np.arange(len(rows)) * rows.shape[1], len(roots))
        for depth in range(max(depths) + 1):
            if depth in depths:
                terminals[active] = current
                by_depth[depth] = terminals.copy()
            goes_left = values.take(
                offsets + self.feature.take(current)
            ) <= self.threshold.take(current)
            previous = current
            current = self.children.take(2 * current + goes_left).astype(np.intp)
            if (depth + 1) % LEVELS_PER_SWEEP == 0:
                terminals[active], advanced = current, np.flatnonzero(
                    current != previous
                )
                current = current.take(advanced)
                active = active.take(advanced)
                offsets = offsets.take(advanced)
        return by_depth

    def _climb(self, nodes: np.ndarray, min_split: int) -> np.ndarray:
        """Return each node's highest ancestor that is too small to split, or the node itself if there is none."""
        nodes, active = nodes.copy(), np.arange(len(nodes))
        while len(active):
            current = nodes.take(active)
            parents = self.parent.take(current)
            to_prune = np.flatnonzero(
                (self.size.take(parents) < min_split) & (parents != current)
            )
            active = active.take(to_prune)
            nodes[active] = parents.take(to_prune)
        return nodes

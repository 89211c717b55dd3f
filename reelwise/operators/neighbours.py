"""K-nearest-neighbour search and voting over the array column `features`.

The index has two levels: points are clustered into cells, and cells are stored as blocks of bounded size.

Exact search first probes each query's nearest cell and uses the k-th distance there as the search radius (`reach`).
It then probes every other cell whose bounding box intersects that radius, returning only the points within it.

Approximate search first scans the product quantisation codes of cells whose distance is within a margin (the gap) of
the nearest cell's. Queries near a cell centre therefore probe few cells, and those near a boundary probe more. This
yields a fixed-size shortlist of candidates per query. Each query is then sent only to the blocks containing its
candidates, which are re-ranked by exact distance. The gap and shortlist size are calibrated against an exact search
on a small sample of queries.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.hashing import hash_bucket
from reelwise.functions.lists import explode_range
from reelwise.matrices import find_k_nearest, lengths, row_slices, to_matrix
from reelwise.operators.cell_index import CellIndex
from reelwise.operators.frequencies import count_rows
from reelwise.operators.product_codes import fit_quantiser, shelve
from reelwise.operators.ranking import top_k
from reelwise.operators.relational import join_column_blocks, stack
from reelwise.operators.sampling import sample_exactly
from reelwise.operators.tiles import apply_in_tiles
from reelwise.runtime import materialize

log = logging.getLogger(__name__)

BLOCK_ROWS = 32_768
QUERIES_PER_TILE = 3_072
TRIAL_QUERIES = 400
# Fraction of the allowed recall loss allocated to unprobed cells. The rest is allocated to shortlist truncation.
MISSES_BY_CELL = 0.7
# Neighbours within this distance are exact matches. With distance weighting, only they vote when any exist.
SAME_POINT = 1e-6


@dataclass(frozen=True)
class VoteConfig:
    """Voting parameters: neighbour count `k`, Minkowski power `p` and `weighting` ('uniform' or 'distance')."""

    k: int = 5
    p: int = 2
    weighting: str = "uniform"

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or self.p not in (1, 2)
            or self.weighting not in ("uniform", "distance")
        ):
            raise ValueError(f"Unsupported neighbour settings: {self}.")


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    key: str,
    k: int,
    p: int = 2,
    recall: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's `k` nearest points, with the query `key`, `rank`, `distance` and `neighbour_<column>` columns.

    Ties are broken by the lower key. With `recall` below 1, about that fraction of the true neighbours is
    found; distances are always exact. Both inputs are read several times, so materialize them first.
    """
    search = _KnnSearch(key, k, p)
    point_key = f"neighbour_{key}"
    queries = queries.select(key, "features").withColumn("reach", F.lit(math.inf))
    points = points.withColumnsRenamed(
        {name: f"neighbour_{name}" for name in points.columns if name != "features"}
    )
    points, n_points = _drop_excess_duplicates(points, point_key, k)
    # Use brute force when there are too few points for an index to speed up exact search. The result is the same.
    if n_points == 0 or (recall >= 1 and n_points <= 2 * block_rows):
        blocks = points.withColumns(
            {"block": hash_bucket(point_key, 2, purpose="block"), "cell": F.lit(0)}
        )
        probes = queries.withColumn("block", explode_range(2)).withColumn(
            "cells", F.lit([0])
        )
        return search.best(search.scan(probes, blocks))

    index = CellIndex.build(points, n_points, point_key, block_rows)
    return (
        search.exact(queries, index)
        if recall >= 1
        else search.approximate(queries, index, recall)
    )


def compute_vote_shares(
    neighbours: DataFrame, key: str, vote_configs: Mapping[str, VoteConfig]
) -> DataFrame:
    """Return the vote share of class 1 as `probability`, per key and named voting `variant`."""
    rank = F.col("rank")
    distance = F.col("distance")
    label = F.col("neighbour_label")

    def compute_share(config: VoteConfig) -> Column:
        if config.weighting == "uniform":
            return F.avg(F.when(rank <= config.k, label))
        weight = F.when(
            (rank <= config.k) & (distance > SAME_POINT),
            F.try_divide(F.lit(1.0), distance),
        )
        exact_match_share = F.avg(
            F.when((rank <= config.k) & (distance <= SAME_POINT), label)
        )
        return F.coalesce(
            exact_match_share, F.try_divide(F.sum(weight * label), F.sum(weight))
        )

    shares = neighbours.groupBy(key).agg(
        F.array(*map(compute_share, vote_configs.values())).alias("shares")
    )
    share_by_variant = {
        name: F.col("shares")[position] for position, name in enumerate(vote_configs)
    }
    return shares.select(key, stack(share_by_variant, "variant", "probability"))


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["features"])


@dataclass(frozen=True)
class _KnnSearch:
    """K-nearest-neighbour search with Minkowski power `p`. Each query has a search radius `reach`, initially infinite."""

    key: str
    k: int
    p: int

    def exact(self, queries: DataFrame, index: CellIndex) -> DataFrame:
        routed = materialize(
            queries.withColumn("cells", index.nearest_cells(0, self.k))
        )
        initial_candidates = materialize(self.scan(index.visits(routed), index.blocks))
        kth_distance = F.get(
            F.array_sort(F.collect_list("distance")), self.k - 1
        ).alias("distance")
        bounded = routed.join(
            initial_candidates.groupBy(self.key).agg(kth_distance), self.key, "left"
        )
        bounded = bounded.withColumn("reach", F.coalesce("distance", "reach"))
        remaining_cells = F.array_except(
            index.cells_within(F.col("reach"), self.p), "cells"
        )
        rerouted = materialize(bounded.withColumn("cells", remaining_cells))
        return self.best(
            initial_candidates.unionByName(
                self.scan(index.visits(rerouted), index.blocks)
            )
        )

    def approximate(
        self, queries: DataFrame, index: CellIndex, recall: float
    ) -> DataFrame:
        point_key = f"neighbour_{self.key}"
        quantiser = fit_quantiser(index, point_key)
        code_index = shelve(index, point_key, quantiser)

        sample = sample_exactly(queries, self.key, TRIAL_QUERIES)
        sample = materialize(
            sample.withColumn("cells", index.nearest_cells(math.inf, self.k))
        )
        blocks = index.blocks.withColumn("neighbour_cell", F.col("cell"))
        ground_truth = materialize(
            self.best(self.scan(index.visits(sample), blocks)).drop("rank")
        )
        gap = self._gap_needed(
            sample, ground_truth, index, 1 - MISSES_BY_CELL * (1 - recall)
        )

        def build_shortlist(rows: DataFrame, size: int) -> DataFrame:
            routed = materialize(
                rows.withColumn("cells", index.nearest_cells(gap, self.k))
            )
            coarse_search = replace(self, k=size)
            return coarse_search.best(
                coarse_search.scan(
                    code_index.visits(routed), code_index.blocks, quantiser.points_of
                )
            )

        shortlist_size = self._length_needed(
            lambda size: build_shortlist(sample, size),
            ground_truth,
            recall,
            index.sizes.sum(),
        )
        log.info(
            "Searching cells within a gap of %.4g for shortlists of %d points",
            gap,
            shortlist_size,
        )
        return self.best(
            self._measure(
                queries, build_shortlist(queries, shortlist_size), index.blocks
            )
        )

    def _gap_needed(
        self,
        sample: DataFrame,
        ground_truth: DataFrame,
        index: CellIndex,
        recall: float,
    ) -> float:
        """Return the smallest gap whose cells contain a `recall` fraction of the sample's true neighbours."""
        cell_counts = count_rows(ground_truth, self.key, "neighbour_cell")
        gap_counts = (
            cell_counts.join(sample, self.key)
            .select(index.gap_to(F.col("neighbour_cell")), "n")
            .collect()
        )
        return _weighted_quantile(gap_counts, recall)

    def _length_needed(
        self,
        build_shortlist: Callable[[int], DataFrame],
        ground_truth: DataFrame,
        recall: float,
        most: int,
    ) -> int:
        """Return the smallest shortlist size that achieves `recall` on the sample. Coarser codes need larger shortlists."""
        size = self.k
        join_keys = [self.key, f"neighbour_{self.key}"]
        while size < most:
            size *= 4
            ranks = (
                ground_truth.select(*join_keys)
                .join(build_shortlist(size), join_keys, "left")
                .fillna({"rank": size + 1})
            )
            required_size = _weighted_quantile(
                count_rows(ranks, "rank").collect(), recall
            )
            if required_size <= size:
                return max(self.k, int(required_size))
        return size

    def _measure(
        self, queries: DataFrame, shortlists: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Compute exact distances to shortlisted points, sending each query once to each block with a candidate."""
        key = self.key
        point_key = f"neighbour_{self.key}"
        p = self.p
        candidates = shortlists.groupBy(key).agg(
            F.collect_list(F.struct("home", point_key)).alias("listed")
        )
        probes = materialize(
            join_column_blocks(queries.select(key, "features"), candidates, key=key)
        )
        probes = probes.withColumn("block", F.explode(F.array_distinct("listed.home")))
        probes = probes.withColumn(
            "listed",
            F.filter("listed", lambda entry: entry.home == F.col("block"))[point_key],
        )
        payload_schema = blocks.drop("block", "cell", "features").schema
        schema = StructType([probes.schema[key], *payload_schema]).add(
            "distance", "double"
        )

        def kernel(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            features = _to_feature_matrix(query_batch)
            points = _to_feature_matrix(block)
            query_idx = pc.list_parent_indices(query_batch["listed"]).to_numpy()
            point_idx = pc.index_in(
                pc.list_flatten(query_batch["listed"]),
                block[point_key].combine_chunks(),
            ).to_numpy()
            distances = [
                lengths(points[point_idx[chunk]] - features[query_idx[chunk]], p)
                for chunk in row_slices(len(query_idx), 256)
            ]
            result = (
                block.select(payload_schema.names)
                .take(point_idx)
                .append_column(key, query_batch[key].take(query_idx))
            )
            return result.append_column(
                "distance", pa.array(np.concatenate(distances).round(12))
            )

        # Probes are cheap here, so use large tiles to minimise block replication.
        return apply_in_tiles(
            probes, blocks, key, kernel, schema, BLOCK_ROWS, BLOCK_ROWS
        )

    def scan(
        self,
        probes: DataFrame,
        blocks: DataFrame,
        get_vectors: Callable[[pa.Table], np.ndarray] = _to_feature_matrix,
    ) -> DataFrame:
        """Return up to `k` nearest points per probe, limited to its `cells` and the query's search radius `reach`."""
        key, k, p = self.key, self.k, self.p
        payload_schema = blocks.drop("block", "cell", "features", "code").schema
        schema = StructType([probes.schema[key], *payload_schema]).add(
            "distance", "double"
        )

        def kernel(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by(f"neighbour_{key}")
            indices, distances = _nearest_in_cells(
                query_batch, block, get_vectors, k, p
            )
            in_radius = np.isfinite(distances) & (
                distances <= query_batch["reach"].to_numpy()[:, None]
            )
            result = block.select(payload_schema.names).take(indices[in_radius])
            result = result.append_column(
                key, query_batch[key].take(in_radius.nonzero()[0])
            )
            return result.append_column("distance", pa.array(distances[in_radius]))

        probes = probes.select(key, "features", "reach", "block", "cells")
        return apply_in_tiles(
            probes, blocks, key, kernel, schema, QUERIES_PER_TILE, BLOCK_ROWS
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        return top_k(
            candidates, ["distance", f"neighbour_{self.key}"], self.k, [self.key]
        )


def _nearest_in_cells(
    queries: pa.Table,
    block: pa.Table,
    get_vectors: Callable[[pa.Table], np.ndarray],
    k: int,
    p: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `find_k_nearest` with each query restricted to its `cells`. Missing neighbours have infinite distance."""
    features = _to_feature_matrix(queries)
    point_cells = block["cell"].to_numpy()
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    query_idx = pc.list_parent_indices(queries["cells"]).to_numpy()
    indices = np.zeros((len(features), k), np.int64)
    distances = np.full((len(features), k), np.inf)
    radii = queries["reach"].to_numpy()
    for cell in np.unique(probed_cells):
        rows, cell_points = query_idx[probed_cells == cell], np.flatnonzero(
            point_cells == cell
        )
        for point_idx in (
            cell_points[chunk] for chunk in row_slices(len(cell_points), BLOCK_ROWS)
        ):
            max_distances = np.minimum(radii[rows], distances[rows, -1])
            chunk_idx, chunk_distances = find_k_nearest(
                features[rows], get_vectors(block.take(point_idx)), k, p, max_distances
            )
            merged = np.hstack([indices[rows], point_idx[chunk_idx]]), np.hstack(
                [distances[rows], chunk_distances]
            )
            top_idx = np.lexsort(merged)[:, :k]
            indices[rows], distances[rows] = (
                np.take_along_axis(values, top_idx, axis=1) for values in merged
            )
    return indices, distances


def _weighted_quantile(value_counts: list[tuple[float, int]], level: float) -> float:
    """Return the `level` quantile of (value, count) pairs using the inverted CDF, or 0 if there are none."""
    values, counts = np.array(value_counts or [(0, 1)]).T
    return float(np.quantile(values, level, weights=counts, method="inverted_cdf"))


def _drop_excess_duplicates(
    points: DataFrame, key: str, k: int
) -> tuple[DataFrame, int]:
    """Return the points and their count, keeping `k` duplicates per vector at most, as the rest cannot rank in the top `k`."""
    features_hash = F.xxhash64("features")
    n_points, max_duplicates = (
        count_rows(points, features_hash)
        .agg(F.sum(F.least("n", F.lit(k))), F.max("n"))
        .fillna(0)
        .first()
    )
    if max_duplicates > k:
        capped = top_k(
            points.withColumn("digest", features_hash), [key], k, ["digest", "features"]
        )
        points = materialize(capped.select(*points.columns))
    return points, n_points

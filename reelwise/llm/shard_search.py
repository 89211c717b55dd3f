"""Similarity search over bounded shards of shingle sets, both within a shard and for probes from other shards."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.lists import explode_range
from reelwise.llm.divide_skip import InvertedIndex
from reelwise.llm.frames import join_lookup, store
from reelwise.runtime import get_shuffle_parallelism

LINKS_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "n_links": pa.int64(), "partners": pa.list_(pa.int64())}
)
INITIAL_PROBE_SIZE = 4
PROBE_GROWTH_FACTOR = 16


def search_shards(
    sets: DataFrame,
    probe_routes: DataFrame,
    min_percent: int,
    wave_visitors: int,
    count_links: bool = False,
    skip_unvisited: bool = False,
) -> DataFrame:
    """Return materialized `LINKS_SCHEMA` rows: a spanning forest, not all pairs. Link counts are exact only with `count_links`.

    `sets` has rows (shard, set_id, size, n_copies, shared), and `probe_routes` maps sets (set_id) to the other shards
    they probe (host). A hot shard is replicated once per probe batch (wave) of about `wave_visitors` probes.
    """
    probe_routes = store(probe_routes)
    min_batches = 0 if skip_unvisited else 1
    load_aggs = F.count("*").alias("weight"), F.ceil(
        F.count("*") / wave_visitors
    ).alias("value")
    batch_counts = (
        probe_routes.groupBy(F.col("host").alias("key"))
        .agg(*load_aggs)
        .where(F.col("value") > min_batches)
    )

    def with_batch_count(df: DataFrame, shard_col: str) -> DataFrame:
        joined_df = join_lookup(
            df, "n_waves", F.col(shard_col), batch_counts, spread_by=F.col("set_id")
        )
        return joined_df.fillna({"n_waves": min_batches}).where("n_waves > 0")

    set_cols = ["set_id", "size", "n_copies", "shared"]
    probe_batch_id = F.pmod(F.xxhash64("set_id", "host"), "n_waves")
    indexed_df = with_batch_count(sets, "shard").select(
        "shard", explode_range(F.col("n_waves")), F.lit(False), *set_cols
    )
    probes_df = sets.join(with_batch_count(probe_routes, "host"), "set_id").select(
        "host", probe_batch_id, F.lit(True), *set_cols
    )
    partitioned_df = (
        indexed_df.union(probes_df)
        .toDF(*_ShingleSet._fields)
        .repartition(get_shuffle_parallelism(sets.sparkSession), "shard", "wave")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", "wave", "is_visitor", "size", "set_id"
    )
    search = partial(_search_batches, min_percent=min_percent, count_links=count_links)
    return store(sorted_df.mapInArrow(search, from_arrow_schema(LINKS_SCHEMA)))


class _ShingleSet(NamedTuple):
    shard: int
    wave: int
    is_visitor: bool
    set_id: int
    size: int
    n_copies: int
    shared: np.ndarray


class _Shard:
    """A shard's indexed sets in ascending size order, with the link counts and connected components found so far."""

    def __init__(
        self, indexed_sets: list[_ShingleSet], min_percent: int, count_links: bool
    ):
        self.min_percent = min_percent
        self.count_links = count_links
        self.index = InvertedIndex([entry.shared for entry in indexed_sets])
        self.ids, self.sizes, self.n_copies = np.array(
            [(entry.set_id, entry.size, entry.n_copies) for entry in indexed_sets]
        ).T
        self.n_links, self.trees = np.zeros_like(self.ids), self.ids.copy()

    def link(
        self, query: _ShingleSet, end: int | None = None
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Search the indexed sets before `end`, yielding the linked document count and one set id per matched component."""
        min_percent = self.min_percent
        sizes = self.sizes[:end]
        start, end = sizes.searchsorted(
            [-(-query.size * min_percent // 100), query.size * 100 // min_percent + 1]
        ).tolist()
        matches = np.empty(0, np.int64)
        candidates = np.arange(start, end)
        # One link per component is enough for connectivity, so check a few candidates first: a match may prune the rest.
        probe_size = len(candidates) if self.count_links else INITIAL_PROBE_SIZE
        while len(candidates):
            matches = np.append(matches, self._similar(query, candidates[:probe_size]))
            candidates = candidates[probe_size:]
            if len(matches) and len(candidates):
                candidates = candidates[
                    ~np.isin(self.trees[candidates], self.trees[matches], kind="sort")
                ]
            probe_size *= PROBE_GROWTH_FACTOR
        if len(matches):
            self.n_links[matches] += query.n_copies
            component_ids = sorted(set(self.trees[matches].tolist()))
            merged_ids = (
                component_ids if query.is_visitor else [*component_ids, query.set_id]
            )
            self.trees[np.isin(self.trees, merged_ids)] = min(merged_ids)
            yield query.set_id, int(self.n_copies[matches].sum()), component_ids

    def _similar(self, query: _ShingleSet, candidates: np.ndarray) -> np.ndarray:
        min_percent = self.min_percent
        min_overlap = -(
            -min_percent
            * (query.size + int(self.sizes[candidates[0]]))
            // (100 + min_percent)
        )
        matches, overlaps = self.index.search(query.shared, min_overlap, candidates)
        return matches[
            100 * overlaps
            >= min_percent * (query.size + self.sizes[matches] - overlaps)
        ]


def _search_batches(
    batches: Iterator[pa.RecordBatch], min_percent: int, count_links: bool
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    probe_batches = groupby(
        (_ShingleSet(*row) for batch in columns for row in zip(*batch)),
        attrgetter("shard", "wave"),
    )
    for rows in batched(
        (
            row
            for _, sets in probe_batches
            for row in _search_probe_batch(sets, min_percent, count_links)
        ),
        10_000,
    ):
        yield pa.record_batch(list(zip(*rows)), schema=LINKS_SCHEMA)


def _search_probe_batch(
    sets: Iterator[_ShingleSet], min_percent: int, count_links: bool
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield `LINKS_SCHEMA` rows for a shard's indexed sets, which must come first in `sets`, and one batch of probes."""
    groups = (group for _, group in groupby(sets, attrgetter("is_visitor")))
    indexed_sets = list(next(groups))
    shard = _Shard(indexed_sets, min_percent, count_links)
    for position, indexed_set in enumerate(indexed_sets):
        if indexed_set.wave == 0:
            yield from shard.link(indexed_set, end=position)
    for probe in next(groups, ()):
        yield from shard.link(probe)
    yield from (
        (set_id, n, [])
        for set_id, n in zip(shard.ids.tolist(), shard.n_links.tolist())
        if n
    )

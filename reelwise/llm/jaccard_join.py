"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

1. Shingles are ordered by rarity. Documents that share too few shingles to reach the threshold are
   pruned, and documents with identical shingle sets are deduplicated before the search.
2. The remaining sets are partitioned into bounded shards by their smallest shingle, which near-duplicates usually share.
3. Prefix filtering: two sets can only be similar if their prefixes (rarest shingles) overlap. Each set therefore probes
   only its own shard and the shards with such an overlap. A hot shard is replicated once per batch of probing sets.
4. Each shard builds an inverted index, and DivideSkip finds the sets that reach the overlap a probing set requires.
5. Each shard emits link counts and a spanning forest, never all pairs. Connected components are computed from the forests.

Counting all links takes quadratic time in a cluster of distinct near-duplicates. Computing only the components does not:
the search skips sets that are already connected, and a cluster that spans many shards is first grouped
with a single probe per set, so its members need not be compared with each other again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import explode_range
from reelwise.llm.components import connected_components
from reelwise.llm.frames import join_lookup, store, unique_column_name
from reelwise.llm.shard_search import search_shards
from reelwise.llm.shingles import build_shingle_profiles


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width in words and minimum similarity. The other settings tune performance and never affect the result."""

    width: int = 5
    min_percent: int = 80
    block_bytes: int = 2**22
    shard_shingles: int = 2**20
    shard_sets: int = 2**13
    wave_visitors: int = 2**12
    widespread_shards: int = 6
    part_lists: int = 64


# Counting links compares each probing set with a whole shard, so use smaller shards and probe batches.
COUNTING = JoinSettings(shard_shingles=2**16, wave_visitors=512)


def jaccard_components(
    docs: DataFrame, settings: JoinSettings | None = None, count_links: bool = True
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, n_links (if `count_links` is set) and n_rows for each document.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least `min_percent`. component_id
    is the smallest doc_id in the connected component, and n_links is the number of directly linked documents.

    A text that is null or has no words has an empty set and no links. Texts are never truncated. Rows with the same
    doc_id are treated as one document with the union of their shingles, and rows with a null doc_id are dropped.
    Other columns are ignored. Empty input produces empty output.
    """
    settings = settings or (COUNTING if count_links else JoinSettings())
    if settings.width < 1 or not 0 < settings.min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the least similarity must be from 1 to 100 percent."
        )
    profiles = store(
        build_shingle_profiles(
            docs, settings.width, settings.min_percent, settings.block_bytes
        )
    )
    sets = store(_distinct_sets(profiles))
    sharded = _assign_shards(
        sets.filter("shared IS NOT NULL"), F.array_min("shared"), settings
    )
    links = (_find_all_links if count_links else _find_spanning_links)(
        sharded.withColumn("rank", F.col("shard")), settings
    )

    components = _compute_components(links)
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    enriched_sets = sets.join(
        components.toDF("set_id", "component"), "set_id", "left"
    ).join(link_counts, "set_id", "left")
    component_info = F.struct(
        F.coalesce("component", "set_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
    lookup = enriched_sets.select(
        F.col("fingerprint").alias("key"),
        F.col("n_copies").alias("weight"),
        component_info.alias("value"),
    )
    result = join_lookup(
        profiles, "found", F.col("fingerprint"), lookup, spread_by=F.col("doc_id")
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("found.component_id", "doc_id").alias("component_id"),
        F.coalesce("found.n_links", F.lit(0)).alias("n_links"),
        "n_rows",
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_component(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, with all its columns unchanged.

    If several rows have that id, keep the one whose JSON sorts first. Rows with a null doc_id are all kept without comparison.
    """
    duplicates = jaccard_components(docs, settings, count_links=False).filter(
        "doc_id != component_id OR n_rows > 1"
    )
    is_duplicate = F.col("doc_id") != F.col("component_id")
    lookup = store(
        duplicates.select(
            F.col("doc_id").alias("key"),
            F.col("n_rows").alias("weight"),
            is_duplicate.alias("value"),
        )
    )
    flag_col = unique_column_name(docs, "is_copy")
    flagged = join_lookup(
        docs, flag_col, F.col("doc_id").cast("long"), lookup, spread_by=F.col("text")
    )
    unique_rows = flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
    if lookup.filter(~F.col("value")).isEmpty():
        return unique_rows
    duplicate_id_rows = (
        flagged.filter(~F.col(flag_col))
        .drop(flag_col)
        .select(F.struct("*").alias("row"))
    )
    first_rows = duplicate_id_rows.groupBy("row.doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(first_rows.select("row.*"))


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return the distinct sets that occur in several documents or may link to another set, keyed by smallest doc_id."""
    sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("n_copies"),
            F.max("n_shingles").alias("size"),
            F.first("shared", ignorenulls=True).alias("shared"),
        )
    )
    return sets.filter("n_copies > 1 OR shared IS NOT NULL")


def _assign_shards(
    sets: DataFrame, shard_key: Column, settings: JoinSettings
) -> DataFrame:
    """Assign sets to shards by `shard_key`, salting oversized keys across as many shards as they need."""
    n_parts = F.ceil(
        F.greatest(
            F.sum("size") / settings.shard_shingles, F.count("*") / settings.shard_sets
        )
    )
    key_stats = sets.groupBy(shard_key.alias("key")).agg(
        F.count("*").alias("weight"), n_parts.alias("value")
    )
    sets = join_lookup(
        sets,
        "n_parts",
        shard_key,
        key_stats.filter("value > 1"),
        spread_by=F.col("set_id"),
    )
    salt = F.pmod(F.xxhash64("set_id"), F.coalesce("n_parts", F.lit(1)))
    return sets.withColumn("shard", F.xxhash64(shard_key, salt)).drop("n_parts")


def _compute_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.col("set_id").alias("a"), F.explode("partners").alias("b"))
    )


def _find_all_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    prefix_index = store(_build_prefix_index(sets, settings.min_percent))
    probes = _find_candidate_shards(
        *_salt_skewed_shingles(prefix_index, prefix_index, settings)
    )
    return search_shards(
        sets, probes, settings.min_percent, settings.wave_visitors, count_links=True
    )


def _find_spanning_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find links that yield the same components as `_find_all_links`, skipping only pairs known to be connected.

    A set with a frequent shingle first probes the hub, the shard with the longest posting list for such a shingle.
    Each cluster found there is moved to its own shards, all with the same rank, before the remaining probes run.
    This doubles the steps, so a shingle only gets a hub if more than `wave_visitors` of its sets are in other shards.
    """
    prefix_index = store(_build_prefix_index(sets, settings.min_percent))
    longest_list = F.max(F.struct(F.size("set_ids").alias("length"), "shard"))
    n_outside_hub = F.sum(F.size("set_ids")) - longest_list["length"]
    hubs = store(
        _aggregate_frequent_shingles(
            prefix_index,
            F.when(n_outside_hub > settings.wave_visitors, longest_list),
            settings,
        ).dropna()
    )
    if hubs.isEmpty():
        return search_shards(
            sets,
            _find_candidate_shards(prefix_index, prefix_index),
            settings.min_percent,
            settings.wave_visitors,
        )

    with_hub = join_lookup(
        prefix_index, "hub", F.col("shingle"), hubs, spread_by=F.col("shard")
    ).filter("hub IS NOT NULL")
    hub_candidates = with_hub.select(
        "shard", F.explode("set_ids").alias("set_id"), "hub"
    ).groupBy("shard", "set_id")
    hub_probes = (
        hub_candidates.agg(F.max("hub")["shard"].alias("host"))
        .filter("host != shard")
        .drop("shard")
    )
    hub_links = search_shards(
        sets,
        hub_probes,
        settings.min_percent,
        settings.wave_visitors,
        skip_unvisited=True,
    )

    sets = _reshard_by_family(sets, _compute_components(hub_links), settings)
    prefix_index = store(_build_prefix_index(sets, settings.min_percent))
    with_min_rank = join_lookup(
        prefix_index,
        "lead",
        F.col("shingle"),
        _aggregate_frequent_shingles(prefix_index, F.min("rank"), settings),
        F.col("shard"),
    )
    probes = _find_candidate_shards(
        *_salt_skewed_shingles(
            with_min_rank.filter("NOT rank <=> lead"), prefix_index, settings
        )
    )
    return hub_links.union(
        search_shards(sets, probes, settings.min_percent, settings.wave_visitors)
    )


def _aggregate_frequent_shingles(
    prefix_index: DataFrame, agg_expr: Column, settings: JoinSettings
) -> DataFrame:
    """Build a lookup table of `agg_expr` for each shingle that occurs in at least `widespread_shards` shards."""
    by_shingle = prefix_index.groupBy(F.col("shingle").alias("key")).agg(
        F.count("*").alias("weight"), agg_expr.alias("value")
    )
    return by_shingle.filter(F.col("weight") >= settings.widespread_shards)


def _reshard_by_family(
    sets: DataFrame, clusters: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Reshard the sets so each cluster has its own shards. Larger clusters rank lower, so the smaller side probes them."""
    cluster_sizes = clusters.groupBy(F.col("component").alias("key")).agg(
        F.count("*").alias("weight")
    )
    members = sets.drop("shard", "rank").join(
        clusters.toDF("set_id", "component"), "set_id", "left"
    )
    cluster_id = F.coalesce("component", "set_id")
    in_cluster = F.col("n_relatives").isNotNull()
    members = store(
        join_lookup(
            members,
            "n_relatives",
            cluster_id,
            cluster_sizes.withColumn("value", F.col("weight")),
            F.col("set_id"),
        )
    )
    resharded = _assign_shards(
        members,
        F.when(in_cluster, cluster_id).otherwise(F.array_min("shared")),
        settings,
    )
    group = F.when(in_cluster, cluster_id).otherwise(F.col("shard"))
    return resharded.withColumn(
        "rank",
        F.struct((-F.zeroifnull("n_relatives")).alias("order"), group.alias("group")),
    )


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build posting lists (shingle, shard, rank, set_ids) of the sets in each shard whose prefix contains the shingle.

    A similar set must contain at least T of a set's shingles, so their rarest common shingle cannot be among the last T - 1.
    """
    prefix_length = (
        F.size("shared")
        - F.expr(f"(size * {min_percent} + 99) DIV 100").cast("int")
        + 1
    )
    postings = sets.select(
        "shard",
        "rank",
        "set_id",
        F.explode(F.slice("shared", F.lit(1), prefix_length)).alias("shingle"),
    )
    return postings.groupBy("shingle", "shard", "rank").agg(
        F.collect_list("set_id").alias("set_ids")
    )


def _salt_skewed_shingles(
    probe_lists: DataFrame, prefix_index: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot shingles in `probe_lists`, and replicate their `prefix_index` rows for every salt value."""
    agg_exprs = F.count("*").alias("weight"), F.ceil(
        F.count("*") / settings.part_lists
    ).alias("value")
    hot_shingles = (
        probe_lists.groupBy(F.col("shingle").alias("key"))
        .agg(*agg_exprs)
        .filter("value > 1")
    )
    if hot_shingles.isEmpty():
        return probe_lists, prefix_index

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt = join_lookup(
            df, "n_parts", F.col("shingle"), hot_shingles, spread_by=F.col("shard")
        ).withColumn("part", salt)
        return with_salt.withColumn("shingle", F.xxhash64("shingle", "part"))

    n_parts = F.coalesce("n_parts", F.lit(1))
    return add_salt(probe_lists, F.pmod("shard", n_parts)), add_salt(
        prefix_index, explode_range(n_parts)
    )


def _find_candidate_shards(
    probe_lists: DataFrame, prefix_index: DataFrame
) -> DataFrame:
    """Return (set_id, host) rows pairing each set in `probe_lists` with every lower-ranked shard that indexes its shingle."""
    target_shards = prefix_index.select(
        "shingle", F.col("shard").alias("host"), F.col("rank").alias("host_rank")
    )
    shard_pairs = (
        probe_lists.join(target_shards, "shingle")
        .filter("host_rank < rank")
        .groupBy("shard", "host")
    )
    probe_sets = shard_pairs.agg(
        F.array_distinct(F.flatten(F.collect_list("set_ids"))).alias("set_ids")
    )
    return probe_sets.select(F.explode("set_ids").alias("set_id"), "host")

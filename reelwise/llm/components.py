"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import join_lookup, store


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every linked node except each component's smallest, which is the component id.

    `links` has the columns a and b. The number of iterations is logarithmic in component size. Each step is
    materialized, and no task ever has to hold a whole component or all of one node's neighbours.
    """
    canonical_edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = store(canonical_edges)
    while True:
        node_stats = store(_compute_node_stats(edges))
        if node_stats.filter("n_lower > 0 AND weight > 1").isEmpty():
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, node_stats))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's degree, its number of edges to smaller nodes, and the smallest of those nodes."""
    endpoints = F.array(
        F.struct(F.col("high").alias("key"), F.col("low").alias("lower")),
        F.struct(F.col("low").alias("key"), F.lit(None).cast("long").alias("lower")),
    )
    agg_exprs = (
        F.count("*").alias("weight"),
        F.count("lower").alias("n_lower"),
        F.min("lower").alias("value"),
    )
    return edges.select(F.inline(endpoints)).groupBy("key").agg(*agg_exprs)


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    internal_nodes = node_stats.filter("n_lower > 0 AND weight > n_lower")
    joined_df = join_lookup(
        edges, "lowest", F.col("low"), internal_nodes, spread_by=F.col("high")
    )
    return store(
        joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias("key")).agg(
        F.count("*").alias("weight"), F.min("low").alias("value")
    )
    joined_df = join_lookup(
        edges,
        "lowest",
        F.col("high"),
        min_neighbours.filter("weight > 1"),
        spread_by=F.col("low"),
    )
    high = F.when(F.col("lowest") < F.col("low"), F.col("low")).otherwise(F.col("high"))
    return store(
        joined_df.select(
            high.alias("high"), F.coalesce("lowest", "low").alias("low")
        ).distinct()
    )

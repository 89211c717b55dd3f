"""Deterministic sampling, splits, folds and bootstrapping. Results depend on the data and seed, not on partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED, in_md5_sample, hash_fraction, seeded_hash
from reelwise.matrices import to_lists
from reelwise.operators.ranking import with_row_numbers
from reelwise.operators.relational import repeat_rows
from reelwise.operators.tiles import group_balanced
from reelwise.runtime import get_shuffle_parallelism

ROWS_PER_DRAW_BLOCK = 1_024
OVERSAMPLING_FACTOR = 5
SLOTS = 16_384


def sample_fraction(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row with probability `fraction`, without requiring a key column.

    Hashing row contents alone would select all duplicates of a row or none. Instead, duplicates are counted
    and their expected sample count is stochastically rounded. To avoid shuffling most of the table, a hash
    pre-filter first reduces it to `OVERSAMPLING_FACTOR` times the sample size. Heavily duplicated rows bypass
    the pre-filter. They are detected as hot slots in a fixed-size hash histogram that is aggregated map-side.
    """
    slot = F.pmod(seeded_hash(*df.columns, purpose="slot", seed=seed), SLOTS)
    slot_counts = dict(df.groupBy(slot).count().collect())
    mean_count = sum(slot_counts.values()) / SLOTS
    hot_slots = [
        slot_id
        for slot_id, count in slot_counts.items()
        if count > mean_count + 5 * math.sqrt(mean_count) + OVERSAMPLING_FACTOR
    ]
    prefilter_rate = F.when(slot.isin(hot_slots), 1.0).otherwise(
        min(1.0, OVERSAMPLING_FACTOR * fraction)
    )
    candidates = df.filter(
        hash_fraction(*df.columns, purpose="shortlist", seed=seed) < prefilter_rate
    )
    duplicate_counts = candidates.groupBy(*df.columns).agg(
        F.count("*").alias("_copies")
    )
    expected_count = F.try_divide(F.col("_copies") * fraction, prefilter_rate)
    sample_count = F.floor(
        expected_count + hash_fraction(*df.columns, purpose="sample", seed=seed)
    )
    return repeat_rows(duplicate_counts.withColumn("_copies", sample_count), "_copies")


def sample_exactly(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows, or all rows if there are fewer. Intended for samples that fit in a single task."""
    return df.orderBy(seeded_hash(key, purpose="exact sample", seed=seed), key).limit(
        size
    )


def hash_split(
    df: DataFrame, key: str, test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a `split` column, 'test' for about `test_fraction` of the keys. Each row is assigned independently."""
    return df.withColumn(
        "split",
        F.when(in_md5_sample(F.col(key), test_fraction, seed), "test").otherwise(
            "train"
        ),
    )


def exact_split(
    df: DataFrame, key: str, test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a `split` column, 'test' for exactly `test_fraction` of the rows, rounded up."""
    ratio = Fraction(test_fraction).limit_denominator(10_000)
    numbered = with_row_numbers(
        df, [], [seeded_hash(key, purpose="split", seed=seed), key]
    )
    is_test = (
        F.col("position") * ratio.denominator < F.col("group_size") * ratio.numerator
    )
    return numbered.select(
        *df.columns, F.when(is_test, "test").otherwise("train").alias("split")
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, folds: int
) -> DataFrame:
    """Add a `fold` column, assigned round-robin per label in key order so all folds have the same class balance."""
    numbered = with_row_numbers(df, [label], [key])
    return numbered.select(
        *df.columns, (F.col("position") % folds).cast("int").alias("fold")
    )


def bootstrap_counts(
    df: DataFrame, key: str, replicates: int, seed: int | Sequence[int] = 0
) -> DataFrame:
    """Return a `draws` array per key with the number of times each bootstrap replicate sampled the row.

    Each replicate makes N draws with replacement from all N rows; a count of 0 means the row is out-of-bag.
    Rows are numbered and split into blocks. Each block independently computes its share of every replicate's
    draws and distributes them over its rows. Only the keys are shuffled, regardless of the number of replicates.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        block_start = block["position"][0].as_py()
        block_size = block.num_rows
        block_draws = _sample_block_counts(
            block_start, block["group_size"][0].as_py(), replicates, seed
        )
        row_indices = _make_range_rng(
            seed, block_start, block_start + block_size
        ).integers(block_size, size=block_draws.sum())
        flat_indices = row_indices * replicates + np.repeat(
            np.arange(replicates), block_draws
        )
        counts = np.bincount(flat_indices, minlength=block_size * replicates).astype(
            np.int32
        )
        return pa.table(
            {key: block[key], "draws": to_lists(counts.reshape(block_size, replicates))}
        )

    numbered = with_row_numbers(df.select(key), [], [key])
    blocks = numbered.withColumn(
        "block", F.floor(F.col("position") / ROWS_PER_DRAW_BLOCK)
    )
    grouped = group_balanced(
        blocks, ["block"], F.col("block"), get_shuffle_parallelism(df.sparkSession)
    )
    return grouped.applyInArrow(
        sample_block,
        f"{key} {df.schema[key].dataType.simpleString()}, draws array<int>",
    )


def _sample_block_counts(
    block_start: int, n_rows: int, replicates: int, seed: int | Sequence[int]
) -> np.ndarray:
    """Return the number of draws per replicate that fall in the block starting at `block_start`.

    Bisects the row range down to the block, splitting the draws binomially at each step. Each split is
    seeded by its row range, so all blocks compute the same split without coordination.
    """
    start = 0
    stop = n_rows
    draws = np.full(replicates, n_rows)
    while stop - start > ROWS_PER_DRAW_BLOCK:
        middle = (
            start
            + max(1, (stop - start) // ROWS_PER_DRAW_BLOCK // 2) * ROWS_PER_DRAW_BLOCK
        )
        left_draws = _make_range_rng(seed, start, stop).binomial(
            draws, (middle - start) / (stop - start)
        )
        start, stop, draws = (
            (start, middle, left_draws)
            if block_start < middle
            else (middle, stop, draws - left_draws)
        )
    return draws


def _make_range_rng(
    seed: int | Sequence[int], start: int, stop: int
) -> np.random.Generator:
    return np.random.default_rng(np.random.SeedSequence(seed, spawn_key=(start, stop)))

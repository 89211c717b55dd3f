"""Word embeddings stored as a distributed table, and document embeddings computed by mean pooling.

Alternating least squares (ALS) factorises the document-token counts as implicit feedback (Hu, Koren and
Volinsky, 2008), so co-occurring tokens get similar vectors. Counts and vectors stay partitioned throughout.
The table has one row per training token, with no vocabulary limit, and no rows for unseen tokens.

Small tables are fitted with MLlib. For medium tables MLlib only provides the random initialisation, and
`ml.factorisation` computes the same vectors, up to rounding, from smaller linear systems. Both approaches shuffle
copies of every document vector, so large tables are fitted from per-token sums instead.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED, hash_bucket
from reelwise.matrices import row_slices, to_lists, to_matrix
from reelwise.ml.factorisation import (
    EXACT_TOKENS,
    Solver,
    fit_exact_token_vectors,
    fit_token_vectors,
)
from reelwise.ml.stage import ColumnStage, Setting, TableModel
from reelwise.operators.frequencies import count_rows
from reelwise.operators.hot_keys import skew_join
from reelwise.operators.ranking import with_running_totals
from reelwise.operators.relational import explode_elements, join_salted
from reelwise.runtime import broadcast_value, create_literal_df, materialize

WORD_VECTORS = "token string, n bigint, vector array<double>"
MAX_BROADCAST_TOKENS = 50_000
MLLIB_BLOCKS = 8
# MLlib shuffles less data up to roughly this many (token, document) counts.
MAX_MLLIB_COUNTS = 1_500_000
# Each MLlib iteration shuffles a vector per document regardless of length, so many short documents scale poorly.
MAX_MLLIB_DOCUMENTS = 100_000
# MLlib also solves a full linear system per document and token. Above this many, it is only used for initialisation.
MAX_FULL_SYSTEMS = 20_000
# Components are rounded to multiples of this, so vector sums are exact and independent of summation order.
RESOLUTION = 2.0**-32


class DocumentEmbedder(ColumnStage, Estimator):
    """Learns an unsupervised embedding for every token in a column of token lists."""

    size = Setting("the number of dimensions of a word vector", 100)
    passes = Setting(
        "passes over the counts, each of which fits all documents' vectors and then all tokens'",
        10,
    )
    confidence = Setting(
        "how much more a token's presence in a document weighs than its absence", 10.0
    )
    penalty = Setting(
        "the penalty on a vector's squared length, per count that it explains", 0.3
    )
    part_documents = Setting(
        "a token in more documents than this is fitted in parts, which are averaged",
        100_000,
    )
    seed = Setting("the random seed", SEED)

    def _fit(self, dataset: DataFrame) -> "DocumentEmbedderModel":
        params = self.settings
        # Identical token lists share a document ID. Rare hash collisions also merge documents, which only adds noise.
        documents = dataset.select(
            params.input_col, F.hash(params.input_col).alias("document")
        )
        tokens = explode_elements(documents, params.input_col, "token", "document")
        counts = materialize(count_rows(tokens, "token", "document"))
        n_counts = counts.count()
        table = (
            self._factorise(counts, n_counts)
            if n_counts
            else create_literal_df(dataset.sparkSession, [], WORD_VECTORS)
        )
        return DocumentEmbedderModel(table, **self._columns, size=params.size)

    def _factorise(self, counts: DataFrame, n_counts: int) -> DataFrame:
        params = self.settings
        part_offset = F.col("parts_before")
        aggs = F.sum("n").alias("n"), F.ceil(
            F.count("*") / params.part_documents
        ).alias("parts")
        vocabulary = materialize(
            with_running_totals(
                counts.groupBy("token").agg(*aggs), [], ["token"], ["parts"]
            )
        )
        part_id = part_offset + hash_bucket(
            "document", F.col("parts"), purpose="token part"
        )
        ratings = join_salted(
            counts,
            vocabulary.select("token", "parts", part_offset),
            "token",
            spread_by="document",
        )
        ratings = ratings.select(
            "document",
            part_id.cast("int").alias("part"),
            F.log2(F.col("n") + 1).alias("rating"),
        )

        part_ids = F.explode(
            F.sequence(part_offset, part_offset + F.col("parts") - 1)
        ).alias("id")
        token_parts = vocabulary.select("token", "n", "parts", part_ids)
        (n_documents,) = counts.agg(F.approx_count_distinct("document")).first()
        if n_counts > MAX_MLLIB_COUNTS or n_documents > MAX_MLLIB_DOCUMENTS:
            vectors = self._by_sums(ratings, token_parts, n_counts, n_documents)
        elif params.passes and n_documents + vocabulary.count() > MAX_FULL_SYSTEMS:
            ratings = materialize(ratings)
            vectors = fit_exact_token_vectors(
                self._solver(),
                ratings,
                n_counts,
                self._by_mllib(ratings, 0).userFactors,
            )
        else:
            vectors = self._by_mllib(ratings, params.passes).itemFactors
        by_token = token_parts.join(vectors.hint("merge"), "id").groupBy("token", "n")
        mean_vectors = by_token.agg(
            _aggregate_elementwise(Summarizer.mean, "features").alias("vector")
        )
        rounded = F.transform(
            "vector", lambda component: F.rint(component / RESOLUTION) * RESOLUTION
        )
        return materialize(mean_vectors.withColumn("vector", rounded))

    def _by_sums(
        self,
        ratings: DataFrame,
        token_parts: DataFrame,
        n_counts: int,
        n_documents: int,
    ) -> DataFrame:
        params = self.settings
        count_per_part = F.col("n") / F.col("parts")
        # In these tokens' normal equations, the term for documents containing them can outweigh the all-documents term.
        frequent_parts = token_parts.filter(
            count_per_part * params.confidence * params.size > n_documents
        )
        top_part_ids = [
            row.id
            for row in frequent_parts.orderBy(-count_per_part, "id").take(EXACT_TOKENS)
        ]
        return fit_token_vectors(self._solver(), ratings, n_counts, top_part_ids)

    def _solver(self) -> Solver:
        params = self.settings
        return Solver(
            params.size, params.passes, params.confidence, params.penalty, params.seed
        )

    def _by_mllib(self, ratings: DataFrame, passes: int) -> ALSModel:
        params = self.settings
        repartitioned_df = ratings.repartition(MLLIB_BLOCKS, "document")
        als = ALS(
            rank=params.size,
            maxIter=passes,
            userCol="document",
            itemCol="part",
            seed=params.seed,
        )
        als.setImplicitPrefs(True).setAlpha(params.confidence).setRegParam(
            params.penalty
        ).setNumBlocks(MLLIB_BLOCKS)
        return als.fit(repartitioned_df.sortWithinPartitions("document", "part"))


class DocumentEmbedderModel(ColumnStage, TableModel):
    """Adds the mean vector of each row's tokens found in the `WORD_VECTORS` table, or zeros if none are found.

    Vectors for the `MAX_BROADCAST_TOKENS` most frequent tokens are broadcast. Any remaining (tail) tokens are looked
    up with a join, which only shuffles the rows that contain them. Both paths produce the same result.
    """

    size = Setting("the number of dimensions")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params, (lookup, is_complete) = self.settings, self._fetched_once(
            self._broadcast_commonest
        )
        mean_udf = F.arrow_udf(
            lambda documents: _mean_vectors(*_sum_token_vectors(documents, lookup)),
            "array<double>",
        )
        if is_complete:
            return dataset.withColumn(params.output_col, mean_udf(params.input_col))

        tail_udf = F.arrow_udf(
            lambda documents: _unlisted(documents, lookup), "array<string>"
        )
        annotated_df = dataset.withColumn("_unlisted", tail_udf(params.input_col))
        indexed_df = materialize(
            annotated_df.withColumn("_row", F.monotonically_increasing_id())
        )
        tail_tokens = explode_elements(indexed_df, "_unlisted", "token", "_row")
        has_tail = F.size("_unlisted") > 0
        matched_df = skew_join(
            tail_tokens,
            _downcast_vectors(self.table),
            "token",
            spread_by=["_row"],
            is_wide=True,
        )
        # Repartition first: a row's tokens are spread across tasks, so map-side aggregation would enlarge the shuffle.
        repartitioned_df = matched_df.drop("token").repartition("_row")
        by_row = repartitioned_df.withColumn(
            "vector", F.coalesce("doubles", "floats")
        ).groupBy("_row")
        sums_df = by_row.agg(
            _aggregate_elementwise(Summarizer.sum, "vector").alias("_sum"),
            F.count("*").alias("_n"),
        )
        joined_df = indexed_df.filter(has_tail).join(
            sums_df.hint("merge"), "_row", "left"
        )

        def mean_with_tail(
            documents: pa.Array, tail_sums: pa.Array, tail_counts: pa.Array
        ) -> pa.Array:
            (sums, counts), n_tail = (
                _sum_token_vectors(documents, lookup),
                tail_counts.fill_null(0).to_numpy(),
            )
            tail_matrix = tail_sums.flatten().to_numpy().reshape(-1, sums.shape[1])
            sums[n_tail > 0] += np.rint(tail_matrix / RESOLUTION) * RESOLUTION
            return _mean_vectors(sums, counts + n_tail)

        tail_df = joined_df.withColumn(
            params.output_col,
            F.arrow_udf(mean_with_tail, "array<double>")(
                params.input_col, "_sum", "_n"
            ),
        )
        broadcast_only_df = indexed_df.filter(~has_tail).withColumn(
            params.output_col, mean_udf(params.input_col)
        )
        return broadcast_only_df.unionByName(tail_df.drop("_sum", "_n")).drop(
            "_row", "_unlisted"
        )

    def _broadcast_commonest(self) -> tuple[Broadcast, bool]:
        """Return a broadcast of the most frequent tokens and their vectors, and whether it covers the vocabulary."""
        order = [F.desc("n"), "token"]
        limit = MAX_BROADCAST_TOKENS + 1
        # Select the top tokens without their vectors, because every partition sends its top rows to a single task.
        top_tokens = (
            self.table.select("token", "n")
            .orderBy(order)
            .limit(limit)
            .select(F.col("token").alias("_chosen"))
        )
        top_rows = self.table.join(
            F.broadcast(top_tokens),
            F.col("token").eqNullSafe(F.col("_chosen")),
            "left_semi",
        )
        top_rows = top_rows.orderBy(order).limit(limit).toArrow()
        broadcast_rows = top_rows[:MAX_BROADCAST_TOKENS]
        vectors = to_matrix(broadcast_rows["vector"]).reshape(-1, self.settings.size)
        lookup = broadcast_value(
            self.table.sparkSession, (broadcast_rows["token"].combine_chunks(), vectors)
        )
        return lookup, len(top_rows) == len(broadcast_rows)


def _downcast_vectors(df: DataFrame) -> DataFrame:
    """Return each token's vector as `floats` if the cast is lossless, as for unsplit tokens, or else as `doubles`."""
    floats = F.col("vector").cast("array<float>")
    lossless = floats.cast("array<double>") == F.col("vector")
    return df.select(
        "token",
        F.when(lossless, floats).alias("floats"),
        F.when(~lossless, F.col("vector")).alias("doubles"),
    )


def _aggregate_elementwise(
    agg_fn: Callable[[Column], Column], array_col: str
) -> Column:
    """Apply a `Summarizer` aggregate element-wise to an array column."""
    return vector_to_array(agg_fn(array_to_vector(F.col(array_col))))


def _lookup_token_indices(
    documents: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's vocabulary index (-1 if absent) and the index of its document."""
    token_idx = pc.index_in(documents.flatten(), vocabulary).fill_null(-1).to_numpy()
    return token_idx, np.arange(len(documents)).repeat(
        pc.list_value_length(documents).fill_null(0)
    )


def _sum_token_vectors(
    documents: pa.ListArray, listed: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and count of each document's tokens that are in the broadcast vocabulary."""
    vocabulary, vectors = listed.value
    token_idx, doc_idx = _lookup_token_indices(documents, vocabulary)
    matched = np.flatnonzero(token_idx >= 0)
    sums = np.zeros((len(documents), vectors.shape[1]))
    for chunk in row_slices(len(matched), 4_096):
        chunk_docs, starts = np.unique(doc_idx[matched[chunk]], return_index=True)
        sums[chunk_docs] += np.add.reduceat(vectors[token_idx[matched[chunk]]], starts)
    return sums, np.bincount(doc_idx[matched], minlength=len(documents))


def _unlisted(documents: pa.ListArray, listed: Broadcast) -> pa.ListArray:
    """Return each document's tokens that are missing from the broadcast vocabulary."""
    token_idx, doc_idx = _lookup_token_indices(documents, listed.value[0])
    offsets = doc_idx[token_idx < 0].searchsorted(np.arange(len(documents) + 1))
    return pa.ListArray.from_arrays(offsets, documents.flatten().filter(token_idx < 0))


def _mean_vectors(sums: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return to_lists(sums / counts.clip(min=1)[:, None])

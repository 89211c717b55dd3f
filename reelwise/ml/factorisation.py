"""Alternating least squares (ALS) on implicit feedback, optimised for far more documents than tokens.

The objective is the same as MLlib's, but MLlib shuffles each document vector to every block containing one of its
tokens on every iteration. Here document vectors stay local to their task, and only per-token aggregates are shuffled.
Each iteration has two steps:

1. Each document block receives its token vectors, solves its documents exactly, and emits per-token partial sums.
2. Each token shard aggregates the partial sums and updates its token vectors.

The most frequent tokens are solved exactly, which requires one matrix of sums per token. A rarer token's matrix is
small relative to the Gram matrix of all documents, so only an upper bound on it is sent. The resulting update always
decreases the objective, and is 0 only at the exact solution.

When there are few enough documents to shuffle, `fit_exact_token_vectors` solves tokens the same way as documents. This
is MLlib's iteration, but with one unknown per interaction instead of one per dimension when that gives a smaller
system.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import hash_bucket
from reelwise.matrices import (
    pack_arrays,
    row_slices,
    to_lists,
    to_matrix,
    unpack_arrays,
)
from reelwise.operators.tiles import group_balanced
from reelwise.runtime import run_concurrently, materialize

EXACT_TOKENS = 2_048
# More blocks speed up an iteration, but each emits per-token sums, so use sqrt(n_counts / COUNTS_UNIT) blocks.
COUNTS_UNIT = 200_000
MAX_BLOCK_COUNTS = 4_000_000
COUNTS_PER_STEP = 4_096
# Exact iterations are chained in one query plan; checkpoint at this interval to truncate the lineage.
PASSES_PER_PLAN = 5
MESSAGES = "receiver long, sender long, payload binary"
VECTORS = "id int, features array<float>"
# Sentinel sender ID for a block's or shard's own state, which sorts before all incoming messages.
OWN = -1

_Arrays = Sequence[np.ndarray]
_Message = tuple[int, int, _Arrays]
_Kernel = Callable[[int, dict[int, _Arrays]], Iterable[_Message]]


@dataclass(frozen=True)
class Solver:
    """ALS kernels that tasks run on each block or shard. See `DocumentEmbedder` for the parameters."""

    size: int
    passes: int
    confidence: float
    penalty: float
    seed: int

    def pack(
        self,
        block: int,
        interactions: pa.Table,
        n_shards: int,
        commonest: Sequence[int],
    ) -> Iterator[_Message]:
        """Pack a block's tokens by shard and its interactions by document, with documents sorted by length."""
        documents, token_ids, ratings = (
            interactions[name].to_numpy() for name in ("document", "part", "rating")
        )
        keys, tokens = np.unique(
            (token_ids.astype(np.int64) % n_shards) << 32 | token_ids,
            return_inverse=True,
        )
        _, documents, lengths = np.unique(
            documents, return_inverse=True, return_counts=True
        )
        order = (
            lengths.argsort(stable=True).argsort()[documents] * len(keys) + tokens
        ).argsort()
        ids = keys.astype(np.int32)
        ends = (keys >> 32).searchsorted(np.arange(n_shards + 1))
        weights = (self.confidence * ratings[order]).astype(np.float32)
        yield block, OWN, (
            ids,
            ends,
            np.isin(ids, commonest),
            np.sort(lengths),
            np.int32(tokens[order]),
            weights,
        )

    def start(self, shard: int, requests: dict[int, _Arrays]) -> Iterator[_Message]:
        """Initialise a shard with random unit vectors, token IDs, requesting blocks and each block's token indices."""
        ids = np.unique(
            np.concatenate([token_ids for (token_ids,) in requests.values()])
        )
        vectors = np.random.default_rng([self.seed, shard]).standard_normal(
            (len(ids), self.size), np.float32
        )
        indices = (
            ids.searchsorted(token_ids).astype(np.int32)
            for (token_ids,) in requests.values()
        )
        yield shard, OWN, (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            ids,
            np.array([*requests]),
            *indices,
        )

    def _solve_documents(
        self,
        vectors: np.ndarray,
        gram: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the least-squares vector for each document and the fitted value for each interaction.

        Short documents are solved with one unknown per token. The objective is symmetric, so swapping the roles of
        documents and tokens solves for the token vectors.
        """
        eigvals, eigvecs = (
            values.astype(np.float32) for values in np.linalg.eigh(gram)
        )
        rotated = vectors @ eigvecs
        offsets = lengths.cumsum() - lengths
        documents = np.empty((len(lengths), self.size), np.float32)
        fitted = np.empty(len(tokens), np.float32)
        for length in np.unique(lengths).tolist():
            doc_idx, scale = (
                np.flatnonzero(lengths == length),
                (eigvals.clip(min=0) + self.penalty * length) ** -0.5,
            )
            identity = np.eye(min(length, self.size), dtype=np.float32)
            for batch in (
                doc_idx[chunk]
                for chunk in row_slices(
                    len(doc_idx), math.ceil(COUNTS_PER_STEP / length)
                )
            ):
                entries = offsets[batch, None] + np.arange(length)
                factors = rotated[tokens[entries]] * scale
                weight = weights[entries, None]
                if length < self.size:
                    solution = factors.mT @ np.linalg.solve(
                        identity + weight * (factors @ factors.mT), 1 + weight
                    )
                else:
                    solution = np.linalg.solve(
                        identity + factors.mT @ (weight * factors),
                        factors.mT @ (1 + weight),
                    )
                documents[batch], fitted[entries] = (
                    solution[..., 0] * scale,
                    (factors @ solution)[..., 0],
                )
        return documents @ eigvecs.T, fitted

    def report(self, block: int, received: dict[int, _Arrays]) -> Iterator[_Message]:
        """Solve a block's documents and send their partial sums to each shard.

        A message holds the documents' Gram matrix and, per token, a negative gradient term and either the token's
        weighted Gram matrix or an upper bound on it.
        """
        _, ends, is_exact, lengths, tokens, weights = received.pop(OWN)
        grams, vectors = zip(*received.values())
        documents, fitted = self._solve_documents(
            np.concatenate(vectors), sum(grams), lengths, tokens, weights
        )
        doc_idx = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
        errors = 1 + weights * (1 - fitted)
        gram = _gram_matrix(documents)
        tril_mask = np.tri(self.size, dtype=bool)
        inverse = np.linalg.inv(gram + self.penalty * np.eye(self.size))
        bounds = np.bincount(
            tokens,
            weights * np.einsum("ij,ij->i", documents @ inverse, documents)[doc_idx],
        )

        order = tokens.argsort(stable=True)
        neg_grads = np.zeros((len(is_exact), self.size), np.float32)
        counts = np.bincount(tokens)
        rare_entries = order[~is_exact.repeat(counts)]
        offsets = np.append(0, counts.cumsum())
        for entries in (
            rare_entries[chunk]
            for chunk in row_slices(len(rare_entries), COUNTS_PER_STEP)
        ):
            batch_tokens, starts = np.unique(tokens[entries], return_index=True)
            neg_grads[batch_tokens] += np.add.reduceat(
                documents[doc_idx[entries]] * errors[entries, None], starts
            )
        for shard, span in enumerate(map(slice, ends, ends[1:])):
            exact_idx = np.flatnonzero(is_exact[span])
            triangles = np.empty((len(exact_idx), tril_mask.sum()), np.float32)
            for triangle, token in zip(triangles, span.start + exact_idx):
                entries = order[offsets[token] : offsets[token + 1]]
                doc_vectors = documents[doc_idx[entries]]
                neg_grads[token] = errors[entries] @ doc_vectors
                doc_vectors *= np.sqrt(weights[entries, None])
                triangle[:] = (doc_vectors.T @ doc_vectors)[tril_mask]
            yield shard, block, (
                gram,
                counts[span],
                neg_grads[span],
                bounds[span],
                exact_idx,
                triangles,
            )

    def move_tokens(
        self, shard: int, partials: dict[int, _Arrays]
    ) -> Iterator[_Message]:
        """Aggregate the blocks' partial sums and update each of the shard's vectors to or towards its optimum."""
        vectors, ids, blocks, *indices = partials.pop(OWN)
        gram = sum(sums[0] for sums in partials.values())
        identity = np.eye(self.size)
        eigvals, eigvecs = np.linalg.eigh(gram)
        whitening = eigvecs / np.sqrt(eigvals + self.penalty)
        neg_grads = -vectors @ gram
        bounds = np.zeros(len(ids))
        penalties = np.zeros(len(ids))
        matrices = {}
        for idx, (
            block_gram,
            counts,
            block_neg_grads,
            block_bounds,
            exact_idx,
            triangles,
        ) in zip(indices, partials.values()):
            # A block's bounds are multiples of its Gram matrix, which is at most this fraction of the global one.
            fraction = np.linalg.eigvalsh(
                whitening.T @ (block_gram + self.penalty * identity) @ whitening
            )[-1]
            neg_grads[idx] += block_neg_grads
            bounds[idx] += fraction * block_bounds
            penalties[idx] += self.penalty * counts
            for token, triangle in zip(idx[exact_idx], triangles.astype(float)):
                matrices[token] = matrices.get(token, 0) + triangle

        neg_grads -= penalties[:, None] * vectors
        updates = (
            (neg_grads @ eigvecs / (eigvals + penalties[:, None]))
            @ eigvecs.T
            / (1 + bounds[:, None] / 2)
        )
        matrix = np.empty_like(gram)
        tril_mask = np.tri(self.size, dtype=bool)
        for token, triangle in matrices.items():
            matrix[tril_mask] = matrix.T[tril_mask] = triangle
            updates[token] = np.linalg.solve(
                gram + matrix + penalties[token] * identity, neg_grads[token]
            )
        yield shard, OWN, (
            (vectors + updates).astype(np.float32),
            ids,
            blocks,
            *indices,
        )

    def solve(self, block: int, received: dict[int, _Arrays]) -> Iterator[_Message]:
        """Yield the least-squares vectors of a document or token block, with their IDs."""
        ids, lengths, other_idx, weights, _ = received[OWN]
        grams, vectors = zip(
            *(payload for sender, payload in received.items() if sender != OWN)
        )
        solution, _ = self._solve_documents(
            np.concatenate(vectors), sum(grams), lengths, other_idx, weights
        )
        yield block, block, (solution, ids)

    def solve_and_share(
        self, block: int, received: dict[int, _Arrays]
    ) -> Iterator[_Message]:
        """Solve a block and send its vectors to the blocks of the other side."""
        ((_, _, solution),) = self.solve(block, received)
        return _send_block_vectors(block, {OWN: received[OWN], block: solution})

    def pack_side(
        self, block: int, interactions: pa.Table, n_blocks: int
    ) -> Iterator[_Message]:
        """Pack a block's IDs, their interactions, and a routing mask indexed by (block of the other side, ID).

        Interactions index the other side's vectors in arrival order: by block, then by ID.
        """
        own_ids, other_ids, ratings = (
            interactions[name].to_numpy() for name in ("own", "other", "rating")
        )
        other_blocks = other_ids.astype(np.int64) % n_blocks
        keys, other_idx = np.unique(
            (other_blocks << 32) + other_ids, return_inverse=True
        )
        ids, own_idx, lengths = np.unique(
            own_ids, return_inverse=True, return_counts=True
        )
        order = (own_idx * len(keys) + other_idx).argsort()
        routing = np.zeros((n_blocks, len(ids)), bool)
        routing[other_blocks, own_idx] = True
        yield block, OWN, (
            ids,
            lengths,
            np.int32(other_idx[order]),
            np.float32(self.confidence * ratings[order]),
            routing,
        )


def fit_token_vectors(
    solver: Solver, interactions: DataFrame, n_counts: int, commonest: Sequence[int]
) -> DataFrame:
    """Fit ALS on `n_counts` (document, part, rating) rows and return each token's `id` and `features` vector."""
    n_blocks = _choose_block_count(n_counts)
    apply_by_receiver = partial(_apply_by_receiver, n_blocks)
    process = partial(_process_messages, n_blocks)
    bucketed = interactions.withColumn(
        "receiver", hash_bucket("document", n_blocks, purpose="document block")
    )
    blocks = materialize(
        apply_by_receiver(
            bucketed, partial(solver.pack, n_shards=n_blocks, commonest=commonest)
        )
    )
    shards = materialize(
        process(_map_blocks(blocks, _request_vectors, MESSAGES), solver.start)
    )
    for _ in range(solver.passes):
        partials = process(
            blocks.union(_map_blocks(shards, _serve_vector_requests, MESSAGES)),
            solver.report,
        )
        shards = materialize(process(shards.union(partials), solver.move_tokens))
    return _map_blocks(shards, _to_vector_table, VECTORS)


def fit_exact_token_vectors(
    solver: Solver, interactions: DataFrame, n_counts: int, start: DataFrame
) -> DataFrame:
    """Like `fit_token_vectors`, but run one or more exact iterations from the document vectors in `start`.

    `start` has the `VECTORS` schema. `interactions` is read twice, so materialize it first.
    """
    n_blocks = _choose_block_count(n_counts)

    def apply_by_id(
        rows: DataFrame,
        id_col: str,
        kernel: Callable[[int, pa.Table], Iterable[_Message]],
    ) -> DataFrame:
        return _apply_by_receiver(
            n_blocks,
            rows.withColumn("receiver", F.pmod(id_col, F.lit(n_blocks))),
            kernel,
        )

    def build_blocks(own_col: str, other_col: str) -> DataFrame:
        renamed = interactions.select(
            F.col(own_col).alias("own"), F.col(other_col).alias("other"), "rating"
        )
        return materialize(
            apply_by_id(renamed, "own", partial(solver.pack_side, n_blocks=n_blocks))
        )

    def run_step(
        blocks: DataFrame, messages: DataFrame, kernel: _Kernel = solver.solve_and_share
    ) -> DataFrame:
        # Gram matrices are sent to every block number, so skip the blocks that hold no IDs.
        return _process_messages(
            n_blocks,
            blocks.union(messages),
            lambda block, inbox: kernel(block, inbox) if OWN in inbox else [],
        )

    builders = partial(build_blocks, "document", "part"), partial(
        build_blocks, "part", "document"
    )
    doc_blocks, token_blocks = run_concurrently(interactions.sparkSession, *builders)
    doc_messages = run_step(
        doc_blocks, apply_by_id(start, "id", _sort_vectors_by_id), _send_block_vectors
    )
    for iteration in range(1, solver.passes):
        token_messages = run_step(token_blocks, doc_messages)
        doc_messages = run_step(
            doc_blocks,
            (
                token_messages
                if iteration % PASSES_PER_PLAN
                else materialize(token_messages)
            ),
        )
    return _map_blocks(
        run_step(token_blocks, doc_messages, solver.solve), _to_vector_table, VECTORS
    )


def _choose_block_count(n_counts: int) -> int:
    return math.ceil(
        max(math.sqrt(n_counts / COUNTS_UNIT), n_counts / MAX_BLOCK_COUNTS)
    )


def _apply_by_receiver(
    n_blocks: int,
    rows: DataFrame,
    kernel: Callable[[int, pa.Table], Iterable[_Message]],
) -> DataFrame:
    grouped = group_balanced(rows, ["receiver"], F.col("receiver"), n_blocks)
    return grouped.applyInArrow(
        lambda key, group: _to_message_table(kernel(key[1].as_py(), group)), MESSAGES
    )


def _process_messages(n_blocks: int, messages: DataFrame, kernel: _Kernel) -> DataFrame:
    return _apply_by_receiver(
        n_blocks,
        messages,
        lambda receiver, group: kernel(receiver, _unpack_by_sender(group)),
    )


def _sort_vectors_by_id(block: int, vectors: pa.Table) -> Iterator[_Message]:
    yield block, block, [to_matrix(vectors.sort_by("id")["features"])]


def _send_block_vectors(block: int, received: dict[int, _Arrays]) -> Iterator[_Message]:
    """Send this block's Gram matrix to every block of the other side, along with the vectors that block needs."""
    (*_, routing), (vectors, *_) = received[OWN], received[block]
    gram = _gram_matrix(vectors)
    return (
        (receiver, block, (gram, vectors[mask]))
        for receiver, mask in enumerate(routing)
    )


def _request_vectors(
    block: int, ids: np.ndarray, ends: np.ndarray, *_: np.ndarray
) -> pa.Table:
    return _to_message_table(
        (shard, block, [token_ids])
        for shard, token_ids in enumerate(np.split(ids, ends[1:-1]))
    )


def _serve_vector_requests(
    shard: int,
    vectors: np.ndarray,
    _: np.ndarray,
    blocks: np.ndarray,
    *wanted: np.ndarray,
) -> pa.Table:
    gram = _gram_matrix(vectors)
    return _to_message_table(
        (block, shard, (gram, vectors[idx]))
        for block, idx in zip(blocks.tolist(), wanted)
    )


def _to_vector_table(
    _: int, vectors: np.ndarray, ids: np.ndarray, *__: np.ndarray
) -> pa.Table:
    return pa.table({"id": ids, "features": to_lists(vectors)})


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(float)
    return vectors_f64.T @ vectors_f64


def _map_blocks(
    stored: DataFrame, kernel: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to the ID and unpacked arrays of each block or shard, and concatenate the resulting tables."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from kernel(
                row["receiver"], *unpack_arrays(row["payload"])
            ).to_batches()

    return stored.mapInArrow(map_partition, schema)


def _to_message_table(messages: Iterable[_Message]) -> pa.Table:
    schema = pa.schema(
        {"receiver": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
    )
    rows = (
        [[receiver], [sender], [pack_arrays(*arrays, in_planes=True)]]
        for receiver, sender, arrays in messages
    )
    return pa.Table.from_batches((pa.record_batch(row, schema) for row in rows), schema)


def _unpack_by_sender(messages: pa.Table) -> dict[int, _Arrays]:
    senders = messages["sender"].to_numpy()
    return {
        int(senders[i]): unpack_arrays(messages["payload"][i].as_py())
        for i in senders.argsort()
    }

"""Conversions between array columns and NumPy matrices, and vectorised distance computations for Spark tasks."""

import json
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(1, len(arrays)))


def to_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each row of `matrix` to an Arrow list, optionally keeping only the entries where `mask` is true."""
    row_lengths = (
        np.full(len(matrix), matrix.shape[1]) if mask is None else mask.sum(axis=1)
    )
    offsets = np.concatenate([[0], np.cumsum(row_lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel() if mask is None else matrix[mask]
    )


def to_sparse_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert each row to an MLlib sparse vector, as a struct that matches the `VectorUDT` schema.

    MLlib checks every stored value on each pass over a table, so omitting zeros is faster.
    """
    nonzero, (n_rows, n_cols) = matrix != 0, matrix.shape
    indices = to_lists(
        np.broadcast_to(np.arange(n_cols, dtype=np.int32), matrix.shape), nonzero
    )
    values = to_lists(matrix.astype(float), nonzero)
    fields = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_cols, np.int32),
        indices,
        values,
    ]
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])


def pack_arrays(*arrays: np.ndarray, in_planes: bool = False) -> bytes:
    """Serialise arrays to one zstd-compressed binary value.

    Spark transfers the value without per-element overhead, and zeros compress to almost nothing. Dense arrays
    compress better with `in_planes`, a byte shuffle that stores the first byte of every value, then the second, etc.
    """
    codec = pa.Codec("zstd", compression_level=1)
    header = []
    chunks = []
    for array in arrays:
        raw_bytes = np.ascontiguousarray(array).ravel().view(np.uint8)
        planes = (
            np.ascontiguousarray(raw_bytes.reshape(-1, array.itemsize).T)
            if in_planes
            else [raw_bytes]
        )
        compressed = [codec.compress(plane, asbytes=True) for plane in planes]
        header.append((array.dtype.str, array.shape, *map(len, compressed)))
        chunks += compressed
    return b"".join([json.dumps(header).encode(), b"\n", *chunks])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by `pack_arrays`."""
    codec = pa.Codec("zstd")
    start = packed.index(b"\n") + 1
    arrays = []
    for dtype, shape, *sizes in json.loads(packed[:start]):
        planes = []
        n_bytes = math.prod(shape) * np.dtype(dtype).itemsize // len(sizes)
        for size in sizes:
            planes.append(
                np.frombuffer(
                    codec.decompress(memoryview(packed)[start : start + size], n_bytes),
                    np.uint8,
                )
            )
            start += size
        raw_bytes = np.column_stack(planes).ravel() if len(planes) > 1 else planes[0]
        arrays.append(raw_bytes.view(dtype).reshape(shape))
    return arrays


def map_matrices(
    func: Callable[..., np.ndarray | pa.Array],
    result_type: DataType | str,
    *array_cols: Column | str,
    rows_per_call: int = 512,
) -> Column:
    """Apply `func` to array columns in chunks of rows, passing each column as a matrix.

    `func` must return one entry per row: a vector for a scalar result type, or a matrix for an array type.
    """

    def process_chunk(*matrices: np.ndarray) -> pa.Array:
        result = func(*matrices)
        if isinstance(result, pa.Array):
            return result
        return pa.array(result) if result.ndim == 1 else to_lists(result)

    def process_batch(*columns: pa.Array) -> pa.Array:
        matrices = [to_matrix(column) for column in columns]
        chunks = row_slices(len(columns[0]), rows_per_call)
        return pa.concat_arrays(
            [process_chunk(*(matrix[chunk] for matrix in matrices)) for chunk in chunks]
        )

    return F.arrow_udf(process_batch, result_type)(*array_cols)


def make_squared_distance_fn(right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes squared Euclidean distances to the rows of `right` in one matrix product."""

    def squared_norms(rows: np.ndarray) -> np.ndarray:
        # Scale down by the rounding error so that the distance between identical rows is exactly 0.
        return np.einsum("ij,ij->i", rows, rows) * (1 - 2e-15)

    right_terms = np.vstack([-2 * right.T, np.ones(len(right)), squared_norms(right)])

    def distance_fn(left: np.ndarray) -> np.ndarray:
        sq_distances = (
            np.column_stack([left, squared_norms(left), np.ones(len(left))])
            @ right_terms
        )
        sq_distances[sq_distances < 0] = 0
        return sq_distances

    return distance_fn


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return make_squared_distance_fn(right)(left)


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    distance_fn = make_squared_distance_fn(centres)
    chunks = row_slices(len(points), max(64, 2**17 // len(centres)))
    return np.concatenate(
        [distance_fn(points[chunk]).argmin(axis=1) for chunk in chunks], dtype=np.int32
    )


def find_k_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    p: int,
    reach: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest neighbours, breaking ties by lowest index.

    Candidates are selected with fast, low-precision distances, allowing for rounding error, and then re-ranked by
    exact distance. Points clearly outside the search radius `reach` are pruned; unfilled slots have infinite distance.
    """
    k = min(k, len(points))
    reach = np.broadcast_to(reach, len(queries))
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    if k == 0:
        return indices, distances
    columns = np.ascontiguousarray(points.T, np.float32)
    point_magnitudes = (np.abs(columns) ** p).sum(axis=0)
    relative_error = 2 * len(columns) * np.finfo(np.float32).eps
    quantized = (
        _QuantizedPoints(points)
        if p == 1 and _QuantizedPoints.suits(queries, points)
        else None
    )
    for chunk in row_slices(len(queries), 128):
        batch = queries[chunk]
        if quantized:
            approx, rounding_error = quantized.distances(batch)
        else:
            approx = _approximate_distances(
                batch.astype(np.float32), columns, point_magnitudes, p
            )
            rounding_error = 0
        query_magnitudes = (np.abs(batch) ** p).sum(axis=1)
        error_bound = (
            relative_error * (query_magnitudes + point_magnitudes.max())
            + 2 * rounding_error
        )
        threshold = (
            (reach[chunk] + 1e-9) ** p - query_magnitudes * (p == 2) + error_bound
        ).astype(np.float32)
        exceeds_k = np.count_nonzero(~(approx > threshold[:, None]), axis=1) > k
        threshold[exceeds_k] = (
            np.partition(approx[exceeds_k], k - 1, axis=1)[:, k - 1]
            + error_bound[exceeds_k]
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(~(approx > threshold[:, None])), len(points)
        )
        # Stop quantising if too few candidates are pruned: an extreme outlier makes the step too coarse.
        if len(query_idx) > approx.size / 4:
            quantized = None
        exact = np.empty(len(query_idx))
        for pairs in row_slices(len(query_idx), 256):
            exact[pairs] = lengths(
                points[point_idx[pairs]] - batch[query_idx[pairs]], p
            ).round(12)
        rank = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
        top_k = np.lexsort((exact, query_idx))[rank < k]
        slots = (query_idx[rank < k], rank[rank < k])
        indices[chunk][slots], distances[chunk][slots] = point_idx[top_k], exact[top_k]
    return indices, distances


def lengths(vectors: np.ndarray, p: int) -> np.ndarray:
    return (
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        if p == 2
        else np.abs(vectors).sum(axis=1)
    )


def _approximate_distances(
    queries: np.ndarray, columns: np.ndarray, magnitudes: np.ndarray, p: int
) -> np.ndarray:
    """Return scores that rank the points by distance to each query. `columns` is the transposed point matrix."""
    if p == 2:
        approx = (-2 * queries) @ columns
    else:
        # For a sparse query, the point's L1 norm only needs correcting in the query's non-zero dimensions,
        # where |x - q| - |x| = q - 2 min(x, q) + 2 min(x, 0).
        approx = queries.sum(axis=1, keepdims=True) - 2 * _overlaps(queries, columns)
        if not columns.min(initial=0) >= 0:
            approx += (np.float32(2) * (queries != 0)) @ np.minimum(columns, 0)
    approx += magnitudes
    return approx


def _overlaps(queries: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sum the element-wise minima of each (query, point) pair over the query's non-zeros, in cache-sized tiles."""
    overlaps = np.empty((len(queries), columns.shape[1]), np.float32)
    sparse_queries = [
        (np.flatnonzero(query), query[query != 0, None]) for query in queries
    ]
    ones = np.ones(len(columns), np.float32)
    for chunk in row_slices(
        columns.shape[1],
        max(1, 2**17 * len(queries) // max(1, np.count_nonzero(queries))),
    ):
        tile = np.ascontiguousarray(columns[:, chunk])
        for query_overlaps, (indices, values) in zip(
            overlaps[:, chunk], sparse_queries
        ):
            minima = tile.take(indices, axis=0)
            np.dot(
                ones[: len(indices)],
                np.minimum(minima, values, out=minima),
                out=query_overlaps,
            )
    return overlaps


class _QuantizedPoints:
    """Dense points quantised to integers small enough for a Manhattan distance to accumulate in 16 bits."""

    TILE_POINTS = 512

    @classmethod
    def suits(cls, queries: np.ndarray, points: np.ndarray) -> bool:
        """Check that there are enough pairs to justify quantising, the queries are dense and all values are finite."""
        is_worthwhile = (
            len(queries) >= 32
            and len(points) >= cls.TILE_POINTS
            and points.shape[1] <= 1_024
        )
        is_dense = np.count_nonzero(queries) > queries.size / 2
        return (
            is_worthwhile
            and is_dense
            and np.isfinite(queries).all()
            and np.isfinite(points).all()
        )

    def __init__(self, points: np.ndarray) -> None:
        self.lows = points.min(axis=0).astype(float)
        self.highs = points.max(axis=0).astype(float)
        self.step = (self.highs - self.lows).max() / (
            (2**16 - 1) // points.shape[1]
        ) or 1.0
        codes, errors = zip(
            *(
                self._round(points[chunk])
                for chunk in row_slices(len(points), self.TILE_POINTS)
            )
        )
        self.tiles = [
            np.pad(tile.T, [(0, 0), (0, self.TILE_POINTS - len(tile))]).copy()
            for tile in codes
        ]
        self.sums = np.concatenate(codes).sum(axis=1, dtype=np.float32)
        self.most_moved = max(map(np.max, errors))

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate Manhattan distances by (query, point), and an error bound for each query."""
        clipped = queries.clip(self.lows, self.highs)
        (codes, errors), minima = self._round(clipped), np.empty_like(self.tiles[0])
        overlaps = np.empty(
            (len(queries), len(self.tiles), self.TILE_POINTS), np.uint16
        )
        for query, query_overlaps in zip(codes, overlaps):
            # Repeat the query because NumPy compares same-shape arrays much faster than it broadcasts.
            repeated = query.repeat(self.TILE_POINTS).reshape(minima.shape)
            for tile, tile_overlaps in zip(self.tiles, query_overlaps):
                np.add.reduce(
                    np.minimum(tile, repeated, out=minima),
                    dtype=np.uint16,
                    out=tile_overlaps,
                )
        approx = (
            np.float32(-2) * overlaps.reshape(len(queries), -1)[:, : len(self.sums)]
        )
        approx += self.sums
        approx += codes.sum(axis=1, dtype=np.float32, keepdims=True)
        approx *= np.float32(self.step)
        approx += np.float32(lengths(queries - clipped, 1))[:, None]
        return approx, errors + self.most_moved

    def _round(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantised rows and the L1 quantisation error of each."""
        scaled = (rows - self.lows) / self.step
        codes = np.rint(scaled)
        return codes.astype(np.uint16), lengths(scaled - codes, 1) * self.step


def row_slices(n_rows: int, size: int) -> list[slice]:
    """Return consecutive slices of at most `size` rows, used to keep intermediate matrices small."""
    return [slice(start, start + size) for start in range(0, n_rows, size)]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(values / 2)) / 2

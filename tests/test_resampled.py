"""Tests for the array serialization used when fitting models on many weighted resamples at once."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from reelwise.matrices import pack_arrays, unpack_arrays
from reelwise.operators.relational import repeat_rows
from reelwise.plans.features import tokenize

N_BLOCKS = 3


def test_pack_arrays_round_trips_and_compresses_sparse_arrays():
    arrays = [
        np.eye(300),
        np.arange(12, dtype=np.int8).reshape(3, 4).T,
        np.empty((0, 5)),
        np.array([True, False]),
    ]
    for original, unpacked in zip(
        arrays, unpack_arrays(pack_arrays(*arrays)), strict=True
    ):
        np.testing.assert_array_equal(original, unpacked, strict=True)
    assert len(pack_arrays(arrays[0])) < arrays[0].nbytes / 100

import numpy as np
import pytest

from quayside.llm import linear


@pytest.mark.parametrize("density", [0, 0.4])
@pytest.mark.parametrize("entries_per_slice", [1, 7, 10_000])
def test_sparse_products_match_dense_for_any_slice_size(
    monkeypatch, density, entries_per_slice
):
    monkeypatch.setattr(linear, "ENTRIES_PER_SLICE", entries_per_slice)
    rng = np.random.default_rng(0)
    dense = rng.random((30, 9)) < density
    values = rng.normal(size=30)
    weights = rng.normal(size=9)
    sparse = linear.SparseBinaryMatrix.of([np.flatnonzero(row) for row in dense], 9)
    assert np.allclose(sparse.transposed_times(values), values @ dense)
    assert np.allclose(sparse.times(weights), dense @ weights)

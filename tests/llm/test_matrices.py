import numpy as np
import pytest

from tickmark.llm import matrices


@pytest.mark.parametrize("count", [1, 192, 1001, 1152, 1344, 3072])
@pytest.mark.parametrize("order", ["C", "F"])
def test_products_and_sums_match_numpy(count, order):
    rng = np.random.default_rng(1)
    columns = rng.integers(-9, 10, (5, count)).astype(np.float32, order)
    matrix = rng.integers(-9, 10, (3, 5)).astype(np.float32)
    product = matrices.matmul(matrix, columns)
    row_indices = rng.integers(0, 3, count)
    assert np.array_equal(product, matrix @ columns)
    assert np.array_equal(matrices.transposed_matmul(columns, matrix.T), product.T)
    assert np.array_equal(
        matrices.sum_outer_products(product, columns.T), product @ columns.T
    )
    assert np.array_equal(matrices.column_sums(columns), columns.sum(axis=0))
    gathered = product.ravel("K")[matrices.flat_indices(product, row_indices)]
    assert np.array_equal(gathered, product[row_indices, np.arange(count)])


@pytest.mark.parametrize("counts", [[], [1], [700], [1, 2, 3, 4, 5, 1, 64, 65, 9]])
def test_sums_by_key_matches_numpy_scatter_add(counts):
    rng = np.random.default_rng(1)
    keys = rng.permutation(np.repeat(np.arange(len(counts)) * 8192, counts))
    table = rng.integers(-9, 10, (20, 3)).astype(np.float32)
    row_indices, weights = rng.integers(0, 20, (2, len(keys)))
    actual, expected = np.zeros((2, 70_000, 3), np.float32)
    matrices.put_rows(
        actual,
        *matrices.sums_by_key(keys, table, row_indices, weights.astype(np.float32)),
    )
    np.add.at(expected, keys, weights[:, None] * table[row_indices])
    assert np.array_equal(actual, expected)

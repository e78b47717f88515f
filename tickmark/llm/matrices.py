"""Matrix products and grouped sums for long, narrow matrices, using NumPy's fastest shapes.

Large products are computed tile by tile and stored in column-major order, so each tile is
contiguous in memory. Summation order is preserved because training amplifies rounding differences.
"""

import numpy as np

# BLAS multiplies up to this many columns without copying. Above it, the copy doubles the runtime.
TILING_THRESHOLD = 1000
TILE_COLUMNS = 192
# Chunk size for long sums. The last two chunks are split evenly, matching OpenBLAS with AVX-512.
RUN_TERMS = 448
# Number of floats per SIMD register. Products with fewer rows are slower.
LANES = 16


def tile_columns(matrix: np.ndarray, size: int) -> np.ndarray:
    """Return a view of the matrix as a stack of tiles with `size` columns each."""
    return matrix.reshape(len(matrix), -1, size).swapaxes(0, 1)


def matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right`."""
    if not _should_tile(right.shape[1]):
        return left @ right
    return concat_products(np.asfortranarray(left), tile_columns(right, TILE_COLUMNS))


def transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right`, stored in row-major order."""
    return matmul(right.T, left).T if _should_tile(left.shape[1]) else left.T @ right


def concat_products(left: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Compute the batched product `left @ tiles` and concatenate the results horizontally."""
    n_rows = left.shape[-2]
    n_cols = len(tiles) * tiles.shape[2]
    result = np.empty(
        (n_rows, n_cols), tiles.dtype, "F" if _should_tile(n_cols) else "C"
    )
    result_tiles = tile_columns(result, tiles.shape[2])
    if _should_tile(n_cols):
        np.matmul(tiles.mT, left.mT, out=result_tiles.mT)
    else:
        np.matmul(left, tiles, out=result_tiles)
    return result


def sum_outer_products(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute `columns @ rows`, the sum of outer products of corresponding columns and rows."""
    n_terms = len(rows)
    if not _should_tile(n_terms):
        return columns @ rows
    bounds = [*range(0, n_terms - RUN_TERMS, RUN_TERMS)]
    bounds += [(bounds[-1] + n_terms) // 2, n_terms]
    return sum(
        columns[:, chunk] @ rows[chunk] for chunk in map(slice, bounds, bounds[1:])
    )


def column_sums(matrix: np.ndarray) -> np.ndarray:
    """Compute `matrix.sum(axis=0)`, avoiding NumPy's slow reduction of short contiguous columns."""
    if not _should_tile(matrix.shape[1]):
        return matrix.sum(axis=0)
    return matmul(np.ones((LANES, len(matrix)), matrix.dtype), matrix)[0]


def flat_indices(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the index into `matrix.ravel("K")` of the given row in each column."""
    row_stride, col_stride = np.array(matrix.strides) // matrix.itemsize
    return row_indices * row_stride + np.arange(len(row_indices)) * col_stride


def put_rows(table: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Assign `table[row_indices] = values`, copying each row as a single element."""
    row_dtype = f"V{table.shape[1] * table.itemsize}"
    table.view(row_dtype).put(row_indices, values.view(row_dtype))


def sums_by_key(
    keys: np.ndarray, table: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `keys` and the sum of `weights * table[indices]` for each."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    return sums_by_run(
        keys.take(order), table, indices.take(order), weights.take(order)
    )


def sums_by_run(
    keys: np.ndarray, table: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `sums_by_key` for input where equal keys are already contiguous.

    Runs are padded to a power of two and bucketed by size, so each bucket takes one matrix product.
    """
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    (bounds,) = is_boundary.nonzero()
    exponents = np.frexp(bounds[1:] - bounds[:-1] - 1)[1]
    order = exponents.astype(np.uint8).argsort(kind="stable")
    starts = bounds.take(order)
    ends = bounds[1:].take(order)
    sizes = 1 << exponents.take(order)
    positions = (starts + sizes - sizes.cumsum()).repeat(sizes)
    positions += np.arange(len(positions))
    indices = indices.take(positions, mode="clip")
    weights = weights.take(positions, mode="clip")
    weights *= positions < ends.repeat(sizes)

    sums = np.empty((len(starts), 1, table.shape[1]), table.dtype)
    run, offset = 0, 0
    for exponent, n_runs in enumerate(np.bincount(exponents).tolist()):
        size = 1 << exponent
        bucket = slice(offset, offset + n_runs * size)
        terms = table.take(indices[bucket].reshape(n_runs, size), axis=0)
        multiply = np.matmul if exponent else np.multiply
        multiply(
            weights[bucket].reshape(n_runs, 1, size),
            terms,
            out=sums[run : run + n_runs],
        )
        run, offset = run + n_runs, bucket.stop
    return keys.take(starts), sums[:, 0]


def _should_tile(count: int) -> bool:
    return count > TILING_THRESHOLD and count % TILE_COLUMNS == 0

"""Arrow batch utilities that make task memory depend on a size limit rather than on partition size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of consecutive equal values."""
    starts = find_run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each part's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_bytes(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` bytes in a text column. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_run_bounds(offsets(sizes)[:-1] // target_bytes):
            yield batch.slice(start, end - start)


def batch_by_key(
    batches: Batches, key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, with as many complete groups per batch as needed to reach ``min_rows``."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = find_run_starts(keys)[int(keys[0] == last_key) :]
        start = 0
        while (idx := boundaries.searchsorted(start + min_rows - buffered_rows)) < len(
            boundaries
        ):
            yield pa.concat_batches(
                [*buffer, batch.slice(start, boundaries[idx] - start)]
            )
            buffer = []
            buffered_rows = 0
            start = boundaries[idx]
        buffer.append(batch.slice(start))
        buffered_rows = buffered_rows + len(keys) - start
        last_key = keys[-1]
    if buffered_rows:
        yield pa.concat_batches(buffer)


def to_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return the rows of a list column as views of a single NumPy array."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    row_offsets = list_array.offsets.to_pylist()
    return [values[start:end] for start, end in zip(row_offsets, row_offsets[1:])]


def to_matrix(
    list_array: pa.ListArray, filler: int | float, min_width: int = 0
) -> np.ndarray:
    """Convert a list column to a matrix at least ``min_width`` wide. ``filler`` sets the padding and dtype."""
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.full((len(list_array), max(lengths.max(), min_width)), filler)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column from one or more NumPy arrays."""
    return pa.ListArray.from_arrays(
        offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )

"""Rows of unequal length as one flat array plus offsets, the form in which tasks handle them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOW_32 = 2**32 - 1


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row along the first axis; zero for an empty row."""
    kind = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=kind)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets that cut ``values`` into runs of equal ones."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of signed 32-bit keys. Sorting plain values is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & LOW_32


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows that weigh at most ``limit`` together; a heavier row stands alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values, offsets: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow list array without nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of each row as one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array, kind=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of text or binary values, read as numbers of one ``kind``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return values, (offsets - offsets[0]) // values.itemsize

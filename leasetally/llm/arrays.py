"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_texts(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in order, in even batches of about `batch_bytes`. Texts are never split; nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts):
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        batch_ids = (
            offsets[:-1] * max(1, round(offsets[-1] / batch_bytes)) // offsets[-1]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        ):
            yield texts[start:end].to_pylist()


def to_integer_batches(
    rows: Iterator[tuple], names: list[str], batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert rows of integers to Arrow record batches of at most `batch_size` rows."""
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.record_batch(list(np.array(batch_rows, np.int64).T), names=names)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range to 64 bits, in 8-byte chunks. `data` needs 8 bytes of padding after the last range."""
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    range_idx, chunk_idx = expand_run_lengths(chunk_counts)
    remaining = (lengths[range_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts[range_idx] + 8 * chunk_idx
    ]
    trimmed = chunks << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        splitmix64(trimmed + splitmix64(remaining)),
        lengths_to_offsets(chunk_counts)[:-1],
    )

"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task, in bytes: bounds the working arrays of long documents.
SLICE_BYTES = 2 << 20


def sliced(batch: pa.RecordBatch, lengths: np.ndarray, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the ``lengths`` of the rows in each piece sum to about ``size``."""
    steps = np.cumsum(lengths) // size
    start = 0
    for end in [*(np.flatnonzero(np.diff(steps)) + 1), batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that column ``column`` holds a bounded amount of text in each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        yield from sliced(batch, lengths.to_numpy(zero_copy_only=False))


def whole_groups(
    batches: Iterator[pa.RecordBatch], limit: int | None = None
) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Regroup batches of numeric columns sorted by the first column, a key.

    Yields ``(arrays, oversized)``. Arrays of an ordinary chunk hold every row
    of each of their keys. A key with more than ``limit`` rows is passed on in
    pieces marked as oversized, so no group is ever held whole beyond the limit.
    """
    held: list[np.ndarray] | None = None
    large = None
    for batch in batches:
        fresh = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(fresh[0]):
            continue
        held = fresh if held is None else [np.concatenate(p) for p in zip(held, fresh, strict=True)]
        if large is not None:
            more = int(np.searchsorted(held[0], large, "right"))
            if more:
                yield [c[:more] for c in held], True
            held = [c[more:] for c in held]
            if not len(held[0]):
                continue
            large = None
        last = int(np.searchsorted(held[0], held[0][-1], "left"))
        if last:
            yield [c[:last] for c in held], False
            held = [c[last:] for c in held]
        if limit is not None and len(held[0]) > limit:
            large = held[0][-1]
            yield held, True
            held = [c[:0] for c in held]
    if held is not None and len(held[0]):
        yield held, False


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from arrays in its column order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )

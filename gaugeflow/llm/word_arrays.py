"""Words of many texts at once, as positions in the bytes of an Arrow column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Words:
    """Every word of a column of texts: where it lies in ``codes``, its text's row and its place among ``distinct`` words."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    codes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return codes, offsets - offsets[0]


def split_words(codes: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Split texts into runs of bytes that ``word_bytes``, 256 flags, calls part of a word; no word spans two texts."""
    inside = word_bytes[codes]
    borders = np.unique(offsets[(offsets > 0) & (offsets < len(codes))])
    change = np.zeros(len(codes) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    change[[0, -1]] = inside[[0, -1]] if len(codes) else False
    # A word that ends where its text does, and another that begins there, share one position.
    twice = borders[inside[borders] & inside[borders - 1]]
    edges = np.flatnonzero(change)
    if len(twice):
        edges = np.insert(edges, np.repeat(np.searchsorted(edges, twice), 2), np.repeat(twice, 2))
    starts, ends = edges[::2], edges[1::2]
    places = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=places[1:])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(codes[inside])])
    coded = words.dictionary_encode()
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return Words(codes, starts, ends, rows, coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def distinct_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of ``codes``, the place of each code among them, and their counts, without sorting."""
    coded = pa.array(codes).dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64)
    return coded.dictionary.to_numpy(), places, np.bincount(places, minlength=len(coded.dictionary))


def all_but(separators: bytes) -> np.ndarray:
    """Flags of the bytes that are none of ``separators``."""
    flags = np.ones(256, bool)
    flags[list(separators)] = False
    return flags

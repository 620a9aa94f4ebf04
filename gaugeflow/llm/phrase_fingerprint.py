"""Document fingerprints from Lempel-Ziv phrases.

A document is parsed into dictionary phrases the way LZ78 compresses it: each
phrase is the longest one seen so far and one more byte. Texts that would
compress well together share phrases, so the overlap of two phrase sets
measures likeness without aligning the texts. A fingerprint keeps the smallest
hashes of the set, which estimate that overlap.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.substring_hashes import SubstringHashes, shared_start

#: Phrase hashes kept per document; the likeness of large documents errs by about 0.04.
SIGNATURE_SIZE = 128


class PhraseParse:
    """The LZ78 parse of some bytes: ``ends`` tells where each phrase stops.

    ``like`` is the parse of a similar text: the phrases of what both have in
    common at their start are taken over. A repeated last phrase ends with the
    data.
    """

    def __init__(self, data: bytes, like: PhraseParse | None = None):
        self.data = data
        taken = bisect_right(like.ends, shared_start(data, like.data)) if like else 0
        if taken and taken == len(like.ends) > len(like.longer):  # a repeated phrase made no entry
            taken -= 1
        self.ends = like.ends[:taken] if taken else []
        # 256 * phrase + next byte: the phrase that it makes, itself times 256; in order of their making.
        self.longer: dict[int, int] = dict(islice(like.longer.items(), taken)) if taken else {}
        longer, add, get = self.longer, self.ends.append, self.longer.get
        start = self.ends[-1] if taken else 0
        phrase, made = 0, 256 * taken
        for at, byte in enumerate(data[start:] if start else data, start + 1):
            edge = phrase + byte
            phrase = get(edge)
            if phrase is None:
                made += 256
                longer[edge] = made
                phrase = 0
                add(at)
        if phrase:
            add(len(data))

    def signature(self, size: int = SIGNATURE_SIZE) -> np.ndarray:
        """The ``size`` smallest 32-bit hashes of the phrases, ascending; none for no data."""
        if not self.data:
            return np.zeros(0, np.uint32)
        cuts = np.array([0, *self.ends])
        hashes = SubstringHashes(np.frombuffer(self.data, np.uint8))(cuts[:-1], cuts[1:])
        hashes = np.sort((hashes >> np.uint64(32)).astype(np.uint32))
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))][:size]


def signature_likeness(a: np.ndarray, b: np.ndarray, size: int = SIGNATURE_SIZE) -> float:
    """The estimated share of phrases that two documents have in common, of all they have; 1 for two empty ones."""
    both = np.sort(np.concatenate((a, b)))
    if not len(both):
        return 1.0
    again = both[1:] == both[:-1]
    known = np.arange(1, len(both)) - np.cumsum(again)  # different hashes before each entry but the first
    least = min(size, int(known[-1] if len(known) else 0) + 1)
    return float(np.count_nonzero(again & (known < least))) / least


def add_fingerprints(df: DataFrame, texts: Mapping[str, str], size: int = SIGNATURE_SIZE) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps each text column to its fingerprint's name.

    A fingerprint is the signature in hexadecimal, eight digits a hash. A text
    that a task has just seen, in any of the columns, is not parsed again, and
    a text that begins like the row's first one continues that one's parse.
    Null counts as empty.
    """
    kept = [c for c in df.columns if c not in texts and c not in texts.values()]

    # Arrow hands out the texts one by one: long batches are never held as Python strings.
    @F.arrow_udf(", ".join(f"f{i} string" for i in range(len(texts))))
    def parse(*columns: pa.Array) -> pa.Array:
        seen: dict[str, tuple[PhraseParse, str]] = {}
        found: list[list[str]] = [[] for _ in columns]
        for row in zip(*columns, strict=True):
            first = None
            for text, out in zip(row, found, strict=True):
                text = text.as_py() or ""
                if text not in seen:
                    if len(seen) > 8:
                        seen.clear()
                    parse = PhraseParse(text.encode("utf-8", "surrogatepass"), first)
                    seen[text] = parse, parse.signature(size).astype(">u4").tobytes().hex()
                first = first or seen[text][0]
                out.append(seen[text][1])
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in found], [f"f{i}" for i in range(len(found))])

    rows = df.select(*kept, parse(*[F.col(c).cast("string") for c in texts]).alias("__found"))
    return rows.select(*kept, *[F.col(f"__found.f{i}").alias(name) for i, name in enumerate(texts.values())])


def fingerprint_likeness(a: str | Column, b: str | Column, size: int = SIGNATURE_SIZE) -> Column:
    """Likeness, 0 to 1, of two fingerprint columns: ``signature_likeness`` as a column; null counts as empty."""

    def hashes(x: str | Column) -> Column:
        return F.regexp_extract_all(F.coalesce(x, F.lit("")), F.lit(".{8}"), F.lit(0))

    # Eight digits each: hashes sort as text like their values.
    least = F.slice(F.array_sort(F.array_union(hashes(a), hashes(b))), 1, size)
    shared = F.array_intersect(F.array_intersect(least, hashes(a)), hashes(b))
    return F.coalesce(F.try_divide(F.size(shared).cast("double"), F.size(least)), F.lit(1.0))

"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles, so similar documents differ in few bits. Fingerprints within a
maximum bit distance are linked, and linked documents form a component.

To find the links, a fingerprint is cut into more blocks than the maximum
distance: two fingerprints within it agree on at least the surplus of whole
blocks. Every choice of so many blocks is a key; the surplus grows with the
number of fingerprints, so keys lengthen and groups stay small. Equal keys meet
in one task, which indexes them in BK-trees -- children keyed by their integer
distance to the parent -- and follows only edges that the distance allows.
Copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import record_batch, text_slices
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.group_links import linked_in_groups

HASH_SEED = 42
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16
#: Up to so many fingerprints are compared directly, without growing a tree.
_LEAF = 32
#: Unrelated fingerprints that share a key, on average, before keys lengthen; and how many keys a fingerprint may have.
_SHARED, _KEYS = 256, 100


def shingle_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words than a shingle counts as one shingle; one without words
    has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    cuts = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(cuts), _BLOCK):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in cuts[at : at + _BLOCK]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(cuts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = 4) -> DataFrame:
    """``<key>, fingerprint`` (long) of every row; null text counts as empty."""
    schema = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            prints = [shingle_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield record_batch(schema, batch.column(0), np.array(prints, np.int64))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key long, fingerprint long").withColumnRenamed("key", key)


def fingerprint_hex(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of positions ``a[i]`` and ``b[i]``; ``label`` maps a position to the least of its set."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


class BkTree:
    """A BK-tree over distinct 64-bit values, grown level by level.

    A node is ``(position, {distance: child})`` or, at the ends, an array of
    few positions that are compared directly.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.root: list = []
        grow = [(np.arange(len(values)), self.root)]
        while grow:
            members, place = grow.pop()
            if len(members) <= _LEAF:
                place.append(members)
                continue
            edges: dict[int, list] = {}
            place.append((members[0], edges))
            distance = np.bitwise_count(values[members[1:]] ^ values[members[0]])
            for d in np.unique(distance):
                edges[int(d)] = []
                grow.append((members[1:][distance == d], edges[int(d)]))

    def matches(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of (query position, tree position) within ``radius``, node by node."""
        visit = [(self.root, np.arange(len(queries)))]
        while visit:
            place, asked = visit.pop()
            node = place[0]
            if isinstance(node, np.ndarray):
                near = np.bitwise_count(queries[asked][:, None] ^ self.values[node][None, :]) <= radius
                q, m = np.nonzero(near)
                yield asked[q], node[m]
                continue
            at, edges = node
            distance = np.bitwise_count(queries[asked] ^ self.values[at]).astype(np.int64)
            close = asked[distance <= radius]
            yield close, np.full(len(close), at)
            for edge, child in edges.items():
                follow = asked[np.abs(distance - edge) <= radius]
                if len(follow):
                    visit.append((child, follow))


def key_masks(n: int, max_bits: int) -> list[int]:
    """Bits, as signed masks, whose values are the keys of ``n`` fingerprints.

    Any two fingerprints that differ in at most ``max_bits`` bits agree under one of the masks.
    """
    agree = 1
    while n >> 64 * agree // (max_bits + agree) > _SHARED and comb(max_bits + agree + 1, agree + 1) <= _KEYS:
        agree += 1
    cuts = np.linspace(0, 64, max_bits + agree + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(blocks, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near_fingerprints(radius: int):
    """Link, within each key, fingerprints that differ in at most ``radius`` bits."""

    def find(keys: np.ndarray, ids: np.ndarray, _: np.ndarray):
        values, label = ids.view(np.uint64), np.arange(len(ids))
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        # Few rows: a tree would be a single leaf, so all small groups are compared side by side at once.
        at, left = np.arange(len(keys)), np.repeat(starts + sizes, sizes)
        at, left = at[np.repeat(sizes, sizes) <= _LEAF], left[np.repeat(sizes, sizes) <= _LEAF]
        for step in range(1, _LEAF):
            at, left = at[at + step < left], left[at + step < left]
            if not len(at):
                break
            near = at[np.bitwise_count(values[at] ^ values[at + step]) <= radius]
            label = join_labels(label, near, near + step)
        for start, size in zip(starts[sizes > _LEAF], sizes[sizes > _LEAF], strict=True):
            group = values[start : start + size]
            tree = BkTree(group)
            for block in range(0, size, 4096):
                for q, m in tree.matches(group[block : block + 4096], radius):
                    label = join_labels(label, q + start + block, m + start)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return linked, label[linked], label[linked]

    return find


def fingerprint_components(prints: DataFrame, key: str, fingerprint: str, max_bits: int = 4) -> DataFrame:
    """``<key>, fingerprint, component_id`` for every row of ``prints``.

    ``component_id`` is the smallest key among all rows reachable over links
    of at most ``max_bits`` differing bits; a null key never names a component
    that has another key.
    """
    rows = prints.select(F.col(key).alias("key"), F.col(fingerprint).cast("long").alias("fingerprint"))
    classes = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    masks = key_masks(rows.agg(F.approx_count_distinct("fingerprint")).first()[0], max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    dealt = classes.select(F.explode(keys).alias("key"), F.col("fingerprint").alias("id"), F.lit(0).cast("long").alias("mark"))
    links = linked_in_groups(dealt, _near_fingerprints(max_bits))
    found = connected_components(links, "id", "parent").withColumnRenamed("node", "fingerprint")
    members = found.join(classes, "fingerprint")
    least = members.groupBy("component").agg(F.min("least").alias("joined"))
    joined = members.join(least, "component").select("fingerprint", "joined")
    named = classes.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("joined", "least").alias("component_id"))
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicate_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint every document and label it with its near-duplicate component.

    Returns ``<key>, fingerprint, component_id``, one row per input row.
    Null and blank texts share fingerprint zero and so form one component. An
    empty table gives an empty result; repeated rows stay repeated.
    """
    from gaugeflow.workspace import cut_lineage

    # Read by the search and by the final labels: computed once.
    return fingerprint_components(cut_lineage(fingerprints(docs, key, text, shingle_words)), key, "fingerprint", max_bits)

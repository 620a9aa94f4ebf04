"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors at unit length with a high cosine lie close together, and Gaussian
projections of close points are close numbers. A table of hashes shifts and
cuts several such projections into steps of one width; vectors that fall into
the same steps share a bucket. Every bucket of every table is compared by
exact cosines, so no pair below the threshold is ever linked, and there are as
many tables as it takes for a pair just at the threshold to be missed with a
stated small probability.

Equal vectors are compared once. A pair that meets in several tables is
counted in the first of them, so links are counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from gaugeflow.llm.arrow_rows import record_batch, whole_groups
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.simhash import join_labels
from gaugeflow.llm.substring_hashes import mixed
from gaugeflow.workspace import cut_lineage

#: Width of a step, in standard deviations of a projection of a unit vector.
WIDTH = 2.0
#: Unrelated vectors that share a bucket with one vector, about: tables grow more selective with the data.
BUCKET_ROWS = 500
#: Distinct vectors of one bucket that a single task compares; larger buckets are cut into shards that meet pair by pair.
BUCKET_LIMIT = 20_000
#: Buckets of up to so many vectors are compared side by side, all at once.
_SMALL = 16
_PAIRS = 1 << 21

_SCHEMA = "key long, id long, n long, side int, place int, hashes binary, vector binary"
_FIELDS = [("key", pa.int64()), ("id", pa.int64()), ("n", pa.int64()), ("side", pa.int32()), ("place", pa.int32()), ("hashes", pa.binary()), ("vector", pa.binary())]
_FOUND = pa.schema([*_FIELDS, ("parent", pa.int64()), ("links", pa.int64())])


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two points ``distance`` apart into the same step."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def hash_plan(rows: int, min_cosine: float, miss: float) -> tuple[int, int]:
    """Projections per table and tables, for so many vectors and so small a chance to miss a pair at the threshold.

    Unrelated vectors are taken to be at right angles.
    """
    per_table = max(2, math.ceil(math.log(max(rows / BUCKET_ROWS, 1)) / -math.log(meeting_chance(math.sqrt(2)))))
    together = meeting_chance(math.sqrt(max(2 - 2 * min_cosine, 1e-12))) ** per_table
    return per_table, max(1, math.ceil(math.log(miss) / math.log(max(1 - together, 1e-12))))


def bucket_hashes(unit: np.ndarray, per_table: int, tables: int) -> np.ndarray:
    """One bucket per row and table, from Gaussian projections that depend on the vectors' length only."""
    random = np.random.default_rng(unit.shape[1])
    projection = random.normal(size=(unit.shape[1], tables * per_table))
    steps = np.floor(unit @ projection / WIDTH + random.random(tables * per_table)).astype(np.int64).astype(np.uint64)
    found = np.zeros((len(unit), tables), np.uint64)
    for i in range(per_table):
        found = mixed(found + steps[:, i::per_table] + np.uint64(i + 1))
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _dealt(per_table: int, tables: int, kind: str):
    """Repeat every vector once per table, under the key of its bucket there."""
    schema = pa.schema(_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                labels, ids, counts = (batch.column(i).to_numpy() for i in range(3))
                column = batch.column(3)
                lengths = np.diff(column.offsets.to_numpy())
                flat = column.flatten().to_numpy(zero_copy_only=False)
                starts = np.cumsum(lengths) - lengths
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    vectors = flat[starts[rows][:, None] + np.arange(length)]
                    hashes = bucket_hashes(_unit(vectors.astype(np.float64)), per_table, tables)
                    stored, kept = [x.tobytes() for x in vectors.astype(kind)], [x.tobytes() for x in hashes]
                    for place in range(tables):
                        own = labels[rows].view(np.uint64) + np.uint64(place) + np.uint64(int(length) << 20)
                        key = mixed(mixed(own) + hashes[:, place]).view(np.int64)
                        same = np.zeros(len(rows), np.int32)
                        yield record_batch(schema, key, ids[rows], counts[rows], same, same + place, kept, stored)

    return run


class _Bucket:
    """Rows sorted by key, whose links are found key by key."""

    def __init__(self, keys, sides, places, hashes, unit, counts, min_cosine):
        self.keys, self.sides, self.places, self.hashes, self.unit = keys, sides, places, hashes, unit
        self.counts, self.min_cosine = counts, min_cosine
        self.links, self.label = np.zeros(len(keys), np.int64), np.arange(len(keys))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link rows ``a[i]`` and ``b[i]``, unless they have met in an earlier table or belong to one shard met elsewhere."""
        fresh = np.ones(len(a), bool)
        place = self.places[a]
        for earlier in range(int(place.max(initial=0))):
            fresh &= (self.hashes[a, earlier] != self.hashes[b, earlier]) | (place <= earlier)
        a, b = a[fresh], b[fresh]
        np.add.at(self.links, a, self.counts[b])
        np.add.at(self.links, b, self.counts[a])
        self.label = join_labels(self.label, a, b)

    def search(self) -> None:
        starts = np.flatnonzero(np.concatenate(([True], self.keys[1:] != self.keys[:-1])))
        sizes = np.diff(np.append(starts, len(self.keys)))
        at, left = np.arange(len(self.keys)), np.repeat(starts + sizes, sizes)
        small = np.repeat(sizes, sizes) <= _SMALL
        at, left = at[small], left[small]
        for step in range(1, _SMALL):
            at, left = at[at + step < left], left[at + step < left]
            for block in range(0, len(at), 1 << 15):
                a = at[block : block + (1 << 15)]
                near = np.einsum("ij,ij->i", self.unit[a], self.unit[a + step]) >= self.min_cosine
                self._meet(a[near], a[near] + step)
        for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL], strict=True):
            group = self.unit[start : start + size]
            rows = max(1, _PAIRS // int(size))
            for first in range(0, size, rows):
                a, b = np.nonzero(group[first : first + rows] @ group[first:].T >= self.min_cosine)
                later = b > a
                self._meet(a[later] + start + first, b[later] + start + first)

    def _meet(self, a: np.ndarray, b: np.ndarray) -> None:
        # Sides 1 and 2 mark two shards that meet; side 0 meets its own.
        meets = (self.sides[a] == 0) | (self.sides[a] != self.sides[b])
        if meets.any():
            self.add(a[meets], b[meets])


def _compared(min_cosine: float, tables: int, kind: str, limit: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, oversized in whole_groups(batches, limit):
            keys, ids, counts, sides, places, hashes, vectors = columns
            if oversized:
                none = pa.nulls(len(keys), pa.int64())
                yield record_batch(_FOUND, *columns, none, none)
                continue
            shared = np.zeros(len(keys), bool)
            same = keys[1:] == keys[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
            for length in np.unique(lengths[shared]):  # a key holds vectors of one length
                rows = np.flatnonzero(shared & (lengths == length))
                unit = _unit(np.frombuffer(b"".join(vectors[rows]), kind).reshape(len(rows), -1).astype(np.float64))
                met = np.frombuffer(b"".join(hashes[rows]), np.uint64).reshape(len(rows), tables)
                bucket = _Bucket(keys[rows], sides[rows], places[rows], met, unit, counts[rows], min_cosine)
                bucket.search()
                linked = np.flatnonzero(bucket.links)
                at, none = rows[linked], pa.nulls(len(linked), pa.binary())
                parent = ids[rows[bucket.label[linked]]]
                yield record_batch(_FOUND, keys[at], ids[at], counts[at], sides[at], places[at], none, none, parent, bucket.links[linked])

    return run


def near_duplicate_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label", min_cosine: float = 0.98, miss: float = 1e-4
) -> DataFrame:
    """``<key>, n_links, component_id, kept`` for every row of ``rows``.

    Rows are linked when their values of ``within`` are equal and not null and
    the cosine of their vectors is at least ``min_cosine``; ``miss`` is the
    chance to overlook a pair just at that threshold, and closer pairs are
    missed less often. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key reachable over links, and ``kept``
    marks the rows that name their component.

    Vectors that are null, empty or all zero, or hold a null or non-finite
    component, link with nothing, and neither do vectors of different lengths.
    Repeated rows are copies and linked with each other; different vectors
    under one key are taken as one node, whose links add up. An empty table
    gives an empty result.
    """
    kind = "<f4" if isinstance(rows.schema[vector].dataType.elementType, FloatType) else "<f8"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("within").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    named = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(within).alias("within"))
    # Adding zero turns minus zero into zero, so equal vectors hash alike; unusable rows get a place of their own.
    plain = F.transform("vector", lambda x: x + F.lit(0).cast("float" if kind == "<f4" else "double"))
    named = named.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("vector", F.when(F.col("usable"), plain))
    marks = [
        F.when(F.col("usable"), F.xxhash64("within", "vector")).otherwise(F.xxhash64("id")).alias("mark"),
        F.when(F.col("usable"), F.xxhash64("vector", "within")).alias("check"),
    ]
    classes = named.where("usable").groupBy("within", "vector").agg(F.min(F.col("id").cast("long")).alias("id"), F.count(F.lit(1)).alias("n"))
    classes = cut_lineage(classes.select(F.xxhash64("within").alias("label"), "id", "n", "vector", F.xxhash64("within", "vector").alias("mark"), F.xxhash64("vector", "within").alias("check")))

    per_table, tables = hash_plan(classes.count(), min_cosine, miss)
    dealt = classes.select("label", "id", "n", "vector").mapInArrow(_dealt(per_table, tables, kind), _SCHEMA)
    schema = _SCHEMA + ", parent long, links long"
    first = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(min_cosine, tables, kind, BUCKET_LIMIT), schema)
    first = cut_lineage(first)
    large = first.where("links IS NULL")
    shards = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BUCKET_LIMIT).cast("int").alias("shards"))
    cells = large.drop("parent", "links", "side").join(shards, "key").withColumn("mine", F.pmod(F.xxhash64("id", "vector"), F.col("shards")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.expr("sequence(0, shards - 1)")))
    side = F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).cast("int")
    cell = F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other"))
    cells = cells.select(cell.alias("key"), "id", "n", side.alias("side"), "place", "hashes", "vector")
    second = cells.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(min_cosine, tables, kind, None), schema)
    found = first.where("links IS NOT NULL").select("id", "parent", "links").unionByName(cut_lineage(second.select("id", "parent", "links")))

    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = direct.join(connected_components(found, "id", "parent").withColumnRenamed("node", "id"), "id")
    groups = classes.select("mark", "check", "id", "n").join(joined, "id", "left").where("n > 1 OR links IS NOT NULL")
    groups = groups.select("mark", "check", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    result = named.select("id", *marks).join(groups, ["mark", "check"], "left")
    component = F.coalesce("component", F.col("id").cast("long"))
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )

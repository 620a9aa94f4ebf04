"""Find links inside groups of rows that share a key, with bounded groups.

Similarity joins by signature reduce to the same step: rows are dealt by a
key that any two similar rows share at least once, and rows are compared only
within their key. Here a task compares the groups it was dealt; a key with
more rows than a task should hold is cut into shards, and every two shards
meet in a task of their own, so no pair is lost and no task grows with the
hottest key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import record_batch, whole_groups
from gaugeflow.workspace import cut_lineage

#: Rows of one key that a single task compares.
GROUP_LIMIT = 20_000

_SCHEMA = "key long, id long, mark long, tree long, parent long, oversized boolean"
_ARROW = pa.schema([(c, pa.int64()) for c in ("key", "id", "mark", "tree", "parent")] + [("oversized", pa.bool_())])

#: Gets sorted keys with their rows' ids and marks; returns positions of linked rows, each one's tree and its parent there.
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _compare(find: Finder, limit: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys, ids, marks), oversized in whole_groups(batches, limit):
            fresh = np.ones(len(keys), bool)  # rows arrive sorted by key and id: repeats are neighbours
            fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            if oversized:
                none = pa.nulls(int(fresh.sum()), pa.int64())
                yield record_batch(_ARROW, keys[fresh], ids[fresh], marks[fresh], none, none, np.ones(len(none), bool))
                continue
            keys, ids, marks = keys[fresh], ids[fresh], marks[fresh]
            shared = np.zeros(len(keys), bool)
            same = keys[1:] == keys[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            if not shared.any():
                continue
            keys, ids, marks = keys[shared], ids[shared], marks[shared]
            at, tree, parent = find(keys, ids, marks)
            yield record_batch(_ARROW, keys[at], ids[at], marks[at], ids[tree], ids[parent], np.zeros(len(at), bool))

    return run


def linked_in_groups(rows: DataFrame, find: Finder, limit: int = GROUP_LIMIT) -> DataFrame:
    """Rows that ``find`` links to another row of their key, as trees.

    ``rows`` has longs ``key, id, mark``. Returns checkpointed
    ``key, id, mark, tree, parent``: each linked row with the root of its tree
    and the row it hangs on (the root on itself), so a group of *n* similar
    rows gives *n* rows, never all its pairs.
    """
    dealt = rows.select("key", "id", "mark").repartition("key").sortWithinPartitions("key", "id")
    first = cut_lineage(dealt.mapInArrow(_compare(find, limit), _SCHEMA))
    large = first.where("oversized").select("key", "id", "mark").distinct()
    shards = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("n"))
    mine = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    cells = large.join(shards, "key").withColumn("mine", mine).withColumn("other", F.explode(F.expr("sequence(0, n - 1)")))
    cells = cells.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("key"), "id", "mark")
    met = cells.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_compare(find, None), _SCHEMA)
    columns = ["key", "id", "mark", "tree", "parent"]
    return first.where("not oversized").select(*columns).unionByName(cut_lineage(met.select(*columns)))

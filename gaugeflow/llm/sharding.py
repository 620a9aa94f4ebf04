"""Deal records over weighted shards by rendezvous hashing.

Every shard draws a score for a record's key, scaled by the shard's weight, and
the highest score takes the record. The draw depends on nothing but key and
shard, so a new shard takes only the records that it wins and none moves
between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.workspace import cut_lineage


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shards receive keys in proportion to their weights.

    A weight of zero takes a shard out without moving any other record. Equal
    keys, null ones included, go to one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0])
    column = F.col(key) if isinstance(key, str) else key

    def score(s: Column) -> Column:
        # The upper 53 bits of the hash as a number strictly between 0 and 1.
        draw = (F.shiftrightunsigned(F.xxhash64(column, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-s["weight"] / F.log(draw)).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], carry: Sequence[str] = ()) -> DataFrame:
    """``<key>, <carry...>, shard, slot`` of every record; ``slot`` numbers a shard's records from 0 without gaps.

    Only the key and the ``carry`` columns are read and moved. Slots are
    counted per shard and stored partition and then offset, so neither a large
    shard nor a key that repeats is ever held in one task.
    """
    kept = [key, *carry]
    rows = records.select(*kept, rendezvous_shard(key, weights).alias("shard"), F.monotonically_increasing_id().alias("__row"))
    rows = cut_lineage(rows).withColumn("__part", F.shiftright("__row", 33))  # row numbers must not change below
    parts = rows.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("shard").orderBy("__part")) - F.col("n")
    parts = parts.select("shard", "__part", ahead.alias("__ahead"))
    within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__row")) - 1
    return rows.withColumn("__within", within).join(parts, ["shard", "__part"]).select(
        *kept, "shard", (F.col("__ahead") + F.col("__within")).alias("slot")
    )

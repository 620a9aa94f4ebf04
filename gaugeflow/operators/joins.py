"""The as-of lookup: the latest row of a key at or before a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.timewindow import BUCKET
from gaugeflow.sources.tables import feature_keys, scan_table


def lookup_as_of(
    requests: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    request_time: str,
    feature_time: str,
    value_cols: Sequence[str],
    bucket_days: int = 366,
) -> DataFrame:
    """Attach to each request the latest feature row at or before its time.

    Output: the request columns, ``feature_time`` and ``value_cols`` of that
    row, NULL when the key has no feature row that early. A later row never
    leaks into an earlier request; a feature dated on the request day counts.

    The work is split by ``(key, time bucket)``: inside a bucket the requests
    and features are merged by one ordered window; a request whose bucket
    has no earlier feature takes the last feature of the buckets before,
    found on a table with one row per key and bucket. No step needs all of a
    key's rows in one task, and features need one row per key and time.
    """
    ft = F.col(feature_time)
    packed = F.struct(ft.alias("_t"), *[F.col(v) for v in value_cols])
    feats = features.where(ft.isNotNull()).select(
        *keys, ft.alias("_time"), packed.alias("_feature"), F.lit(0).alias("_is_request")
    )
    reqs = requests.select(
        *keys,
        F.col(request_time).alias("_time"),
        F.lit(None).cast(feats.schema["_feature"].dataType).alias("_feature"),
        F.lit(1).alias("_is_request"),
        F.struct(*[F.col(c) for c in requests.columns]).alias("_request"),
    )
    feats = feats.withColumn("_request", F.lit(None).cast(reqs.schema["_request"].dataType))
    both = feats.unionByName(reqs).withColumn(
        BUCKET, F.floor(F.unix_date("_time") / F.lit(bucket_days)).cast("long")
    )
    # Latest feature of each (key, bucket), then carried forward over buckets.
    last_in_bucket = (
        both.where(F.col("_is_request") == 0)
        .groupBy(*keys, BUCKET)
        .agg(F.max_by("_feature", "_time").alias("_bucket_last"))
    )
    req_buckets = both.where(F.col("_is_request") == 1).select(*keys, BUCKET).distinct()
    per_bucket = req_buckets.join(last_in_bucket, [*keys, BUCKET], "full")
    carry_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, BUCKET, F.last("_bucket_last", ignorenulls=True).over(carry_w).alias("_carried")
    )
    # Inside a bucket: features sort before requests of the same time.
    w = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy("_time", "_is_request")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = both.select(
        *keys, BUCKET, "_is_request", "_request",
        F.last("_feature", ignorenulls=True).over(w).alias("_in_bucket"),
    ).where(F.col("_is_request") == 1)
    out = merged.join(carried, [*keys, BUCKET], "left")
    found = F.coalesce("_in_bucket", "_carried")
    return out.select(
        *[F.col(f"_request.{c}").alias(c) for c in requests.columns],
        found["_t"].alias(feature_time),
        *[found[v].alias(v) for v in value_cols],
    )


def lookup_in_feature_table(requests: DataFrame, schema: str, name: str, request_time: str, value_cols: Sequence[str]) -> DataFrame:
    """``lookup_as_of`` in a stored feature table, by the keys that the table records; ``requests`` has them under the same names."""
    keys, time_key = feature_keys(requests.sparkSession, schema, name)
    return lookup_as_of(requests, scan_table(requests.sparkSession, schema, name), keys, request_time, time_key, value_cols)

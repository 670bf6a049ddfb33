"""As-of lookup: for each probe row, the latest change of the same key at or before its time.

Spark has no as-of join, and a window over each key would put a hot key (a settlement
account with a third of all rows) into one task. Here time is cut into buckets (an hour by
default, so even the hottest key's bucket is a small slice of its rows). Within a
(key, bucket) group a running `last(ignorenulls)` window carries the latest change forward; the value entering each group comes from a small table holding the
last change of every (key, bucket), carried across buckets with a window over that table.
Work per task is bounded by one key's volume within one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def asof_latest(
    probes: DataFrame,
    changes: DataFrame,
    key: str,
    value: str,
    probe_id: str,
    ts: str = "ts_ms",
    seq: str = "seq",
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Return (probe_id, value) for every probe: the `value` of the change of the same key
    with the greatest (ts, seq) among those with ts at or before the probe's ts; null (and
    the probe kept) when there is none. A null value of a change is a real value."""
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint")
    p = probes.select(F.col(key), F.col(ts), bucket.alias("_b"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_seq"), F.col(probe_id).alias("_pid"),
                      F.lit(None).alias("_v"))
    c = changes.select(F.col(key), F.col(ts), bucket.alias("_b"), F.lit(0).alias("_kind"),
                       F.col(seq).alias("_seq"), F.lit(None).cast(probes.schema[probe_id].dataType).alias("_pid"),
                       F.struct(F.col(value).alias("v")).alias("_v"))
    p = p.withColumn("_v", F.col("_v").cast(c.schema["_v"].dataType))
    # Last change of each (key, bucket), then what enters each bucket from earlier ones.
    last_in_bucket = (c.groupBy(key, "_b").agg(F.max_by("_v", F.struct(ts, "_seq")).alias("_last")))
    probe_buckets = p.select(key, "_b").distinct().withColumn("_last", F.lit(None).cast(last_in_bucket.schema["_last"].dataType))
    marks = last_in_bucket.unionByName(probe_buckets).groupBy(key, "_b").agg(F.first("_last", ignorenulls=True).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    entering = marks.select(key, "_b", F.last("_last", ignorenulls=True).over(wb).alias("_enter"))
    # Within each (key, bucket): a change at the same ts comes before the probe.
    rows = p.unionByName(c)
    w = Window.partitionBy(key, "_b").orderBy(ts, "_kind", "_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("_seen", F.last("_v", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    out = seen.join(entering, [key, "_b"], "left")
    return out.select(F.col("_pid").alias(probe_id), F.coalesce("_seen", "_enter").getField("v").alias(value))

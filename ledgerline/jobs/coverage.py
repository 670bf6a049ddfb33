"""Follow changes through the stream, the landing bucket and the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.jobs.landing import landed_rows
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src


def _change_sources(spark: SparkSession, root: str) -> DataFrame:
    """One row per table and change number: which sources hold the change, and when it was captured.

    Streamed changes carry the coordinates of their first message. `lost` marks changes
    that only the stream has although landing had gone on past their capture time.
    """
    parts = []
    for t in S.TABLES:
        copies = {"in_raw": src.raw_log(spark, root, t), "in_landed": landed_rows(spark, root, t)}
        parts += [rows.select(F.lit(t).alias("table_name"), "seq", "ts_ms", F.lit(source).alias("source")) for source, rows in copies.items()]
    streamed = msg.decode(src.change_messages(spark, root)).select("table_name", "seq", "ts_ms", F.lit("in_stream").alias("source"), F.struct(*msg.COORDINATES).alias("message"))
    copies = reduce(DataFrame.unionByName, parts).unionByName(streamed, allowMissingColumns=True)
    holds = lambda source: F.max(F.col("source") == source).alias(source)
    changes = copies.where("seq is not null").groupBy("table_name", "seq").agg(
        holds("in_raw"), holds("in_landed"), holds("in_stream"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"), F.min("message").alias("message"))
    # One row a table, so it goes to the changes: joined by shuffling, a table's changes would all meet in one task.
    # Rows without a change number tell how far landing came, too.
    landed_to = reduce(DataFrame.unionByName, parts).where("source = 'in_landed'").groupBy("table_name").agg(F.max("ts_ms").alias("landed_to"))
    lost = F.col("in_stream") & ~F.col("in_raw") & ~F.col("in_landed") & F.coalesce(F.col("first_ts_ms") < F.col("landed_to"), F.lit(False))
    return changes.join(F.broadcast(landed_to), "table_name", "left").withColumn("lost", lost).drop("landed_to")


def change_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Number of changes per table and combination of sources that hold them, and how many landing lost."""
    return _change_sources(spark, root).groupBy("table_name", "in_raw", "in_landed", "in_stream").agg(
        F.count(F.lit(1)).alias("changes"), F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"), F.count_if("lost").alias("lost"))


def lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """The messages of changes that landing lost, so that they can be landed again."""
    return _change_sources(spark, root).where("lost").select("table_name", "seq", "message.*")

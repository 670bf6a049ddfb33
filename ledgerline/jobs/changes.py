"""Jobs over the change stream read as a table: filtering, quarantine, lag and bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.history import latest_per_key
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src

INCLUDE = ("public.account", "public.transactions")


def cdc_table_filter(spark: SparkSession, root: str, include=INCLUDE) -> DataFrame:
    """Messages of the listed schema.table names under the banking topic prefix."""
    return msg.table_filter(src.change_messages(spark, root), include).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages on the table topics that cannot be decoded, with the reason."""
    return msg.quarantine(src.change_messages(spark, root))


def capture_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lag quantiles between capture and broker append, per table topic."""
    return msg.capture_lag(msg.decode(src.change_messages(spark, root)))


BOOTSTRAP_AT_MS = 1779408000000


def cdc_bootstrap(spark: SparkSession, root: str, at_ms: int = BOOTSTRAP_AT_MS) -> DataFrame:
    """The loaded current state of accounts as snapshot records ('r' at `at_ms`), followed
    by the streamed account changes, so a consumer can start from an empty table."""
    cols = ["account_id", "customer_id", "account_type", "balance", "currency"]
    current = latest_per_key(src.raw_log(spark, root, "account"), "account_id")
    snapshot = current.select(
        F.col("account_id").cast("bigint"), F.col("customer_id").cast("bigint"), "account_type",
        F.col("balance").cast(S.MONEY_BALANCE), "currency", F.lit("r").alias("op"),
        F.lit(at_ms).cast("bigint").alias("ts_ms"), F.lit("snapshot").alias("origin"))
    streamed = msg.rows_of(msg.decode(src.change_messages(spark, root)), "account").select(
        *cols, "op", "ts_ms", F.lit("stream").alias("origin"))
    return snapshot.unionByName(streamed)

"""Profiles of raw change logs: counts, replays, change kinds, capture-time drift.

Per-table reports are one global aggregate per log, unioned, so each log is scanned once
and only a few rows per table leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.columns import utc_day_of_millis

# Relative standard deviation of the approximate distinct counts (HyperLogLog++ with 2^15
# registers, 0.57 % standard error): the 2 % bound holds at 3.5 standard errors. Below
# about 80,000 distinct values the estimate uses linear counting and is near exact.
APPROX_RSD = 0.008


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_table(logs: dict[str, DataFrame], fn) -> DataFrame:
    """Apply `fn(table_name, log)` to each log and stack the results with a table_name column."""
    return _union([fn(t, logs[t]).select(F.lit(t).alias("table_name"), "*") for t in S.TABLES if t in logs])


def distinct_ops(logs: dict[str, DataFrame]) -> DataFrame:
    """Each table's distinct op values."""
    return per_table(logs, lambda t, df: df.select("op").distinct())


def distinct_keys(logs: dict[str, DataFrame]) -> DataFrame:
    """Distinct primary keys per table; distinct owners for accounts."""
    def one(t, df):
        owners = F.count_distinct("customer_id") if t == "account" else F.lit(None).cast("bigint")
        return df.agg(F.count_distinct(S.PRIMARY_KEY[t]).alias("keys"), owners.alias("owners"))
    return per_table(logs, one)


def row_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """All, update and delete rows per table."""
    return per_table(logs, lambda t, df: df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("op") == "u").alias("updates"),
        F.count_if(F.col("op") == "d").alias("deletes")))


def replays(logs: dict[str, DataFrame]) -> DataFrame:
    """Changes (distinct seq), seq values held more than once, and the surplus rows."""
    def one(t, df):
        per_seq = df.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
        return per_seq.agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("n") > 1).alias("replayed_changes"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_rows"))
    return per_table(logs, one)


def event_time_offsets(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows whose stored event_time is null or at least 1 ms away from ts_ms, grouped by the
    offset in whole minutes (toward zero)."""
    def one(t, df):
        diff_us = F.unix_micros("event_time") - F.col("ts_ms") * F.lit(1000)
        bad = df.select(diff_us.alias("d")).where(F.col("d").isNull() | (F.abs("d") >= 1000))
        return (bad.groupBy(F.expr("d div 60000000").cast("bigint").alias("offset_minutes"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return per_table(logs, one)


def approx_distinct_keys(logs: dict[str, DataFrame]) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers, accounts and transactions, one row."""
    est = lambda t: logs[t].agg(F.approx_count_distinct(S.PRIMARY_KEY[t], APPROX_RSD).cast("double").alias(t))
    parts = [est(t).select(
        *(F.col(t).alias(o) if o == t else F.lit(None).cast("double").alias(o) for o in S.TABLES)) for t in S.TABLES]
    return (_union(parts).agg(*(F.max(t).alias(t) for t in S.TABLES))
            .select(F.col("customers"), F.col("account").alias("accounts"), F.col("transactions")))


def approx_daily_active(raw_account: DataFrame) -> DataFrame:
    """Estimated distinct accounts with a balance change ('u' row) per UTC day."""
    return (raw_account.where(F.col("op") == "u")
            .groupBy(utc_day_of_millis("ts_ms").alias("day"))
            .agg(F.approx_count_distinct("account_id", APPROX_RSD).cast("double").alias("active_accounts")))


def daily_closing(raw_account: DataFrame) -> DataFrame:
    """Closing stored balance per account and UTC day (latest by ts_ms, then seq) and the
    number of distinct changes that day."""
    rows = raw_account.where(F.col("op").isNull() | (F.col("op") != "d"))
    return (rows.groupBy("account_id", utc_day_of_millis("ts_ms").alias("day"))
            .agg(F.max_by("balance", F.struct("ts_ms", "seq")).cast(S.MONEY_BALANCE).alias("closing_balance"),
                 F.count_distinct("seq").alias("changes")))

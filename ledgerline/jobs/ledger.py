"""Ledger jobs: postings, running balances, overdrafts, reconciliation and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ledger as L
from ledgerline.operators import profiling as P
from ledgerline.operators.transfers import largest_deposits, loops, trace
from ledgerline.plans import models as M
from ledgerline.sources import tables as src


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return L.postings(M.current_transactions(src.raw_log(spark, root, "transactions")))


def ledger_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of every current transaction."""
    return _postings(spark, root)


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance after each posting from the account's opening balance, in booking order."""
    return L.running_balance(_postings(spark, root), L.openings(src.raw_log(spark, root, "account")))


def overdraft_audit(spark: SparkSession, root: str) -> DataFrame:
    """Debits that took an account below zero."""
    return L.overdrafts(running_balance(spark, root))


def balance_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose stored balance is not opening plus postings."""
    raw_a = src.raw_log(spark, root, "account")
    return L.reconcile(_postings(spark, root), L.openings(raw_a), M.stg_account(raw_a))


def busiest_accounts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n accounts with the most postings, with their turnover."""
    return L.busiest(_postings(spark, root), n)


def daily_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing stored balance of each account on each UTC day it changed."""
    return P.daily_closing(src.raw_log(spark, root, "account"))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts with a balance change per UTC day."""
    return P.approx_daily_active(src.raw_log(spark, root, "account"))


DORMANT_DAYS = 30


def dormant_accounts(spark: SparkSession, root: str, days: int = DORMANT_DAYS) -> DataFrame:
    """Current accounts without a posting in the `days` days before the newest transaction
    change in the log, with their live balance and last posting time (null if none).

    The last posting per account is an aggregate with a map-side partial step; the newest
    change is a scalar subquery evaluated once.
    """
    raw_t = src.raw_log(spark, root, "transactions")
    current = M.current_transactions(raw_t)
    last = L.postings(current, keep=("ts_ms",)).groupBy("account_id").agg(F.max("ts_ms").alias("_last_ms"))
    newest = raw_t.agg(F.max("ts_ms")).scalar()
    accounts = M.stg_account(src.raw_log(spark, root, "account")).withColumn(
        "_id", F.col("account_id").cast("bigint"))
    j = accounts.join(last.withColumnRenamed("account_id", "_id"), "_id", "left")
    idle = F.col("_last_ms").isNull() | (F.col("_last_ms") < newest - F.lit(days * 86_400_000))
    return j.where(idle).select(
        "account_id", "customer_id", "balance", F.timestamp_millis("_last_ms").alias("last_posting_at"))


def _typed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return M.current_transactions(src.raw_log(spark, root, "transactions")).withColumnRenamed("run_type", "transaction_type")


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Account statements: balances, money in and money out of each account and month."""
    current = M.current_transactions(src.raw_log(spark, root, "transactions"))
    return L.statements(L.postings(current, keep=("ts_ms",)), L.openings(src.raw_log(spark, root, "account")))


def unusual_amounts(spark: SparkSession, root: str, factor: int = 3, min_earlier: int = 5) -> DataFrame:
    """Transactions far larger than what their account moved before."""
    return L.unusual_amounts(_typed_transactions(spark, root), factor, min_earlier)


def balance_drift_points(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored balances of accounts that fail reconciliation left the ledger."""
    raw_a = src.raw_log(spark, root, "account")
    return L.drift_points(balance_reconcile(spark, root), _postings(spark, root), L.openings(raw_a), raw_a, src.read_table(spark, root, "posting_links"))


def transaction_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about the account just before each transaction, for fraud models."""
    return L.risk_features(_typed_transactions(spark, root), running_balance(spark, root))


def money_trace(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every account that the n largest deposits can have reached through later transfers."""
    transactions = _typed_transactions(spark, root).select("transaction_id", "transaction_type", "account_id", "related_account_id", "amount")
    return trace(transactions, largest_deposits(transactions, n))


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that bring money back to the account it left, directly or through one other account."""
    return loops(_typed_transactions(spark, root))


def daily_ledger_proof(spark: SparkSession, root: str) -> DataFrame:
    """The bank's books day by day: money held against new accounts and postings."""
    raw_a = src.raw_log(spark, root, "account")
    current = M.current_transactions(src.raw_log(spark, root, "transactions"))
    return L.daily_proof(raw_a, M.stg_account(raw_a), L.postings(current, keep=("ts_ms",)))

"""The banking models: staging views, SCD2 history, dimensions, the fact and the star.

Staging is the latest non-delete change per key of each raw change log, with ids as text.
The fact joins current transactions to the current owner of their account. Dimensions hold
every history version unless asked for current rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.columns import full_name, id_text, instant
from ledgerline.operators.history import latest_per_key, scd2_replay

STG_CUSTOMERS = ["customer_id", "first_name", "last_name", "email", "created_at", "op", "ts_ms", "event_time"]
STG_ACCOUNT = ["account_id", "customer_id", "account_type", "balance", "currency", "created_at", "op", "ts_ms", "event_time"]
STG_TRANSACTIONS = ["transaction_id", "account_id", "transaction_type", "amount", "related_account_id", "status",
                    "created_at", "op", "ts_ms", "event_time"]

CUSTOMER_TRACKED = ["first_name", "last_name", "email"]
ACCOUNT_TRACKED = ["customer_id", "account_type", "currency"]
SCD2_CUSTOMERS = ["customer_id", "first_name", "last_name", "email", "created_at", "ts_ms"]
SCD2_ACCOUNT = ["account_id", "customer_id", "account_type", "balance", "currency", "ts_ms"]


def shape_customers(latest: DataFrame) -> DataFrame:
    """Staged customer columns from latest raw rows (event_time from ts_ms)."""
    return latest.select(
        F.col("customer_id").cast("string").alias("customer_id"), "first_name", "last_name", "email", "created_at", "op", "ts_ms",
        instant("ts_ms").alias("event_time"), *[c for c in ("run_seq", "run_at") if c in latest.columns])


def shape_account(latest: DataFrame) -> DataFrame:
    """Staged account columns from latest raw rows: ids as text, event_time from ts_ms."""
    return latest.select(
        id_text("account_id").alias("account_id"), id_text("customer_id").alias("customer_id"), "account_type",
        F.col("balance").cast(S.MONEY_BALANCE).alias("balance"), "currency", "created_at", "op", "ts_ms",
        instant("ts_ms").alias("event_time"), *[c for c in ("run_seq", "run_at") if c in latest.columns])


def shape_transactions(latest: DataFrame) -> DataFrame:
    """Staged transaction columns: ids as text, run_type as transaction_type."""
    return latest.select(
        id_text("transaction_id").alias("transaction_id"), id_text("account_id").alias("account_id"),
        F.col("run_type").alias("transaction_type"), F.col("amount").cast(S.MONEY_AMOUNT).alias("amount"),
        id_text("related_account_id").alias("related_account_id"), "status", "created_at", "op", "ts_ms",
        instant("ts_ms").alias("event_time"))


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Current row of each customer: latest non-delete change by ts_ms, then seq."""
    return shape_customers(latest_per_key(raw_customers, "customer_id"))


def stg_account(raw_account: DataFrame) -> DataFrame:
    """Current row of each account with its live balance."""
    return shape_account(latest_per_key(raw_account, "account_id"))


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Current row of each transaction, ids as text, run_type renamed transaction_type."""
    return shape_transactions(latest_per_key(raw_transactions, "transaction_id"))


def current_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Current transactions with their native bigint ids (the ledger's input)."""
    return latest_per_key(raw_transactions, "transaction_id")


def fct_transactions(stg_txn: DataFrame, stg_acct: DataFrame) -> DataFrame:
    """Each current transaction with the current owner of its account (null if unknown).

    A left join on the text account id; the account side is one row per key, so no fact
    row is lost or repeated. Spark picks broadcast or sort-merge by size at run time.
    """
    owners = stg_acct.select("account_id", "customer_id")
    return (stg_txn.join(owners, "account_id", "left")
            .select(*S.FACT_COLUMNS))


def scd2_customers(raw_customers: DataFrame, runs: DataFrame) -> DataFrame:
    """Customer history after applying every run in `runs` (tracks names and email)."""
    return scd2_replay(raw_customers, runs, "customer_id", CUSTOMER_TRACKED, SCD2_CUSTOMERS, shape_customers)


def scd2_account(raw_account: DataFrame, runs: DataFrame) -> DataFrame:
    """Account history after every run: tracks owner, type and currency; balance is frozen
    at the value of the staged row that opened each version."""
    return scd2_replay(raw_account, runs, "account_id", ACCOUNT_TRACKED, SCD2_ACCOUNT, shape_account)


def dim_customers(history: DataFrame, current_only: bool = False) -> DataFrame:
    """Customer dimension from history: every version, or current ones only."""
    rows = history.where(F.col("valid_to").isNull()) if current_only else history
    return rows.select("customer_id", "first_name", "last_name", "email", instant("ts_ms").alias("event_time"))


def dim_account(history: DataFrame, current_only: bool = False) -> DataFrame:
    """Account dimension from history: every version with its frozen balance, or current ones."""
    rows = history.where(F.col("valid_to").isNull()) if current_only else history
    return rows.select("account_id", "customer_id", "account_type", F.col("balance").cast(S.MONEY_BALANCE),
                       "currency", instant("ts_ms").alias("event_time"))


STAR_COLUMNS = ["transaction_id", "account_id", "customer_id", "transaction_type", "amount", "event_time",
                "full_name", "account_type", "currency"]


def star_join(fact: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each fact with its customer's display name and its account's type and currency.

    `customers` and `accounts` must hold one row per key (current rows), so the two left
    joins neither lose nor repeat facts.
    """
    names = customers.select("customer_id", full_name().alias("full_name"))
    acct = accounts.select("account_id", "account_type", "currency")
    return fact.join(names, "customer_id", "left").join(acct, "account_id", "left").select(*STAR_COLUMNS)


def star_from_staged(stg_txn: DataFrame, stg_acct: DataFrame, stg_cust: DataFrame) -> DataFrame:
    """The star built straight from staging: one join to the accounts brings both the
    fact's owner and the account's type and currency, then one join adds the name.
    Equal to `star_join(fct_transactions(stg_txn, stg_acct), stg_cust, stg_acct)`."""
    acct = stg_acct.select("account_id", "customer_id", "account_type", "currency")
    names = stg_cust.select("customer_id", full_name().alias("full_name"))
    return stg_txn.join(acct, "account_id", "left").join(names, "customer_id", "left").select(*STAR_COLUMNS)


def slice_facts(star: DataFrame, start=None, end=None, account_types=None, transaction_types=None) -> DataFrame:
    """The dashboard slicers, combined with AND: start <= event_time < end, and exact
    membership of account_type and transaction_type. An absent slicer keeps everything."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("event_time") < F.lit(end).cast("timestamp"))
    if account_types is not None:
        cond = cond & F.col("account_type").isin(list(account_types))
    if transaction_types is not None:
        cond = cond & F.col("transaction_type").isin(list(transaction_types))
    return star.where(cond)

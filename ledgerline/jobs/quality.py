"""Data-quality and profiling jobs over the raw change logs and the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import staged
from ledgerline.operators import profiling as P
from ledgerline.operators import quality as Q
from ledgerline.operators.history import latest_per_key
from ledgerline.plans import models as M
from ledgerline.session import work_dir
from ledgerline.sources import tables as src


def distinct_ops(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of change present in each raw change log."""
    return P.distinct_ops(src.raw_logs(spark, root))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct primary keys (and account owners) in each raw change log."""
    return P.distinct_keys(src.raw_logs(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """All, update and delete rows of each raw change log."""
    return P.row_counts(src.raw_logs(spark, root))


def replay_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes, changes held more than once, and surplus rows per raw change log."""
    return P.replays(src.raw_logs(spark, root))


def event_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose stored event_time disagrees with ts_ms, by offset in minutes."""
    return P.event_time_offsets(src.raw_logs(spark, root))


def approx_kpi_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers, accounts and transactions in the raw logs."""
    return P.approx_distinct_keys(src.raw_logs(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current rows breaking the source database's NOT NULL, length and CHECK rules."""
    s = staged(spark, root)
    return Q.source_constraints(s["customers"], s["account"],
                                s["transactions"].withColumnRenamed("transaction_type", "run_type"))


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without their customer and transactions without their account."""
    s = staged(spark, root)
    return (Q.orphans(s["account"], s["customers"], "account", "account_id", "customer_id", "customer_id")
            .unionByName(Q.orphans(s["transactions"], s["account"], "transactions", "transaction_id",
                                   "account_id", "account_id")))


def transfer_violations(spark: SparkSession, root: str) -> DataFrame:
    """Transactions breaking the transfer rules, with the first broken rule."""
    s = staged(spark, root)
    return Q.transfer_violations(s["transactions"], s["account"])


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Keys removed when deleted customers cascade to their accounts and transactions.

    A deleted customer is one whose latest change (deletes included) is a delete. Only
    accounts whose log ever names a deleted customer can be removed, so only their
    history is ranked; likewise only transactions whose log ever names a removed
    account. The ranking work follows the affected keys, not the whole logs. The deleted
    customers and their accounts feed several branches and are small, so each is
    checkpointed once.
    """
    work_dir(spark)
    raw_c = src.raw_log(spark, root, "customers")
    latest = latest_per_key(raw_c, "customer_id", deletes="keep")
    deleted = (latest.where(F.col("op") == "d").select(F.col("customer_id").cast("string").alias("customer_id"))
               .checkpoint(eager=True))
    raw_a = src.raw_log(spark, root, "account")
    touched_a = (raw_a.join(deleted.select(F.col("customer_id").cast("bigint").alias("customer_id")), "customer_id",
                            "left_semi").select("account_id").distinct())
    accounts = M.stg_account(raw_a.join(touched_a, "account_id", "left_semi")).checkpoint(eager=True)
    removed = accounts.join(deleted, "customer_id", "left_semi").select("account_id")
    raw_t = src.raw_log(spark, root, "transactions")
    touched_t = (raw_t.join(removed.select(F.col("account_id").cast("bigint").alias("account_id")), "account_id",
                            "left_semi").select("transaction_id").distinct())
    transactions = M.stg_transactions(raw_t.join(touched_t, "transaction_id", "left_semi"))
    return Q.cascade(deleted, accounts, transactions)


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    """Display names held by more than one customer."""
    return Q.namesakes(staged(spark, root)["customers"])

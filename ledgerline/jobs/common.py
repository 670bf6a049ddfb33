"""Inputs shared by the jobs: staged tables, histories and the fact built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import models as M
from ledgerline.sources import tables as src


def successful_runs(spark: SparkSession, root: str) -> DataFrame:
    """The refresh runs that applied: state 'success' (a failed run publishes nothing)."""
    return src.refresh_runs(spark, root).where(F.col("state") == "success").select("run_id", "run_at")


def staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three staged tables, keyed by source table name."""
    raw = src.raw_logs(spark, root)
    return {
        "customers": M.stg_customers(raw["customers"]),
        "account": M.stg_account(raw["account"]),
        "transactions": M.stg_transactions(raw["transactions"]),
    }


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The staged transactions: the fact without its owner, which most measures don't need."""
    return M.stg_transactions(src.raw_log(spark, root, "transactions"))


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact over the whole raw logs."""
    raw = src.raw_logs(spark, root)
    return M.fct_transactions(M.stg_transactions(raw["transactions"]), M.stg_account(raw["account"]))


def star(spark: SparkSession, root: str) -> DataFrame:
    """The star rows (fact with display name, account type and currency)."""
    s = staged(spark, root)
    return M.star_from_staged(s["transactions"], s["account"], s["customers"])


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer history after every successful refresh run."""
    return M.scd2_customers(src.raw_log(spark, root, "customers"), successful_runs(spark, root))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Account history after every successful refresh run."""
    return M.scd2_account(src.raw_log(spark, root, "account"), successful_runs(spark, root))

"""Rebuild the source tables as they were at an instant, from every captured change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.jobs.landing import landed_rows
from ledgerline.operators import quality as Q
from ledgerline.operators.history import latest_per_key
from ledgerline.plans.refresh import instant_micros
from ledgerline.session import join_path, run_dir
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src

RULES = {"customers": Q.customer_rules, "account": Q.account_rules, "transactions": Q.transaction_rules}
# A row's reference, and the table that must hold it.
REFERS_TO = {"account": ("customer_id", "customers"), "transactions": ("account_id", "account")}
RESTORE_AT = "2026-05-30T00:00:00Z"


def restore_source_tables(spark: SparkSession, root: str, at: str = RESTORE_AT, out: str | None = None) -> DataFrame:
    """Write the source tables as of `at`, ready to load, and return every key's outcome.

    Changes come from the raw tables, the landed objects and the stream. A key's latest
    change decides: 'deleted', 'invalid' (breaks a rule of its table), 'orphan' (refers to a row
    that isn't restored) or 'restored'. Under `out`, `<table>` holds the restored rows with the source
    table's columns, and `rejected/<table>` the invalid and orphan ones with their outcome. What
    was written is checked against all rules and references before this returns.
    """
    out = out or run_dir(spark, "restored")
    until = instant_micros(at) // 1000
    streamed = msg.decode(src.change_messages(spark, root))
    outcomes = []
    for t in S.TABLES:
        key, columns = S.PRIMARY_KEY[t], S.RAW_SCHEMA[t].names
        log = reduce(DataFrame.unionByName, [x.select(*columns) for x in (src.raw_log(spark, root, t), landed_rows(spark, root, t), msg.rows_of(streamed, t))])
        rows = latest_per_key(log.where(F.col(key).isNotNull() & (F.col("ts_ms").isNull() | (F.col("ts_ms") <= until))), key, deletes="keep")
        broken = reduce(lambda a, b: a | b, [rule for _, rule in RULES[t]()])
        outcome = F.when(F.col("op") == "d", "deleted").when(broken, "invalid")
        if t in REFERS_TO:
            reference, parent = REFERS_TO[t]
            there = spark.read.parquet(join_path(out, parent)).select(F.col(S.PRIMARY_KEY[parent]).cast("bigint").alias("_there"))
            rows = rows.join(there, F.col(reference) == F.col("_there"), "left")
            outcome = outcome.when(F.col("_there").isNull(), "orphan")
        judged = join_path(out, "judged", t)
        rows.withColumn("outcome", F.coalesce(outcome, F.lit("restored"))).select(*columns, "outcome").write.parquet(judged)
        rows = spark.read.parquet(judged)
        rows.where("outcome = 'restored'").select(*S.ROW_COLUMNS[t]).write.parquet(join_path(out, t))
        rows.where("outcome in ('invalid', 'orphan')").write.parquet(join_path(out, "rejected", t))
        outcomes.append(rows.select(F.lit(t).alias("table_name"), F.col(key).cast("string").alias("key_id"), "seq", "outcome"))
    _check(*[spark.read.parquet(join_path(out, t)) for t in S.TABLES])
    return reduce(DataFrame.unionByName, outcomes)


def _check(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> None:
    """Raise if restored tables break a rule or reference of the source."""
    broken = Q.source_constraints(customers, accounts, transactions).select("table_name", "rule")
    parents = customers.select(F.col("customer_id").cast("bigint").alias("customer_id"))
    for orphans in (Q.orphans(accounts, parents, "account", "account_id", "customer_id", "customer_id"),
                    Q.orphans(transactions, accounts, "transactions", "transaction_id", "account_id", "account_id")):
        broken = broken.unionByName(orphans.select("table_name", F.lit("orphan").alias("rule")))
    first = broken.first()
    if first:
        raise RuntimeError(f"restored {first['table_name']} breaks {first['rule']}")

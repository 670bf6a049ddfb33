"""Data-quality checks: duplicate keys and the gate, constraints, orphans, transfer rules,
cascading deletes and namesakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import full_name

# The published models and their keys, in the order the gate checks them.
GATE_ORDER = (("fct_transactions", "transaction_id"), ("dim_customers", "customer_id"), ("dim_account", "account_id"))


class QualityGateError(RuntimeError):
    """Raised after the gate report when a model holds repeated or null keys."""


def duplicate_key_values(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values occurring more than once, with their number of occurrences."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_id"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def key_health(df: DataFrame, key: str) -> DataFrame:
    """One row: number of rows, key values occurring more than once and rows with a null key."""
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"))


def gate_report(models: dict[str, DataFrame]) -> DataFrame:
    """Counts for every model in check order; passed when both counts are 0."""
    parts = [key_health(models[m], k).select(F.lit(m).alias("model"), F.lit(i).alias("_order"), "*")
             for i, (m, k) in enumerate(GATE_ORDER)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return in_check_order(out.withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0))
                          .drop("_order"))


def in_check_order(report: DataFrame) -> DataFrame:
    """Sort report rows by the gate's model order."""
    order = F.lit(len(GATE_ORDER))
    for i, (m, _) in reversed(list(enumerate(GATE_ORDER))):
        order = F.when(F.col("model") == m, F.lit(i)).otherwise(order)
    return report.orderBy(order)


def enforce_gate(report_rows: Sequence) -> None:
    """Fail naming the first failing model in check order, after every count is known."""
    for row in report_rows:
        if not row["passed"]:
            raise QualityGateError(
                f"quality gate failed on {row['model']}: {row['duplicate_keys']} repeated keys, {row['null_keys']} null keys")


def _rule(name: str, failed: Column) -> Column:
    return F.when(failed, F.lit(name))


def constraint_violations(table: str, staged: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per broken rule: all rules are evaluated in one pass into an array, exploded."""
    failed = F.filter(F.array(*[_rule(n, c) for n, c in rules]), lambda x: x.isNotNull())
    return staged.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_id"),
                         F.explode(failed).alias("rule"))


def _not_null(c: str) -> tuple[str, Column]:
    return f"{c}_null", F.col(c).isNull()


def _too_long(c: str, n: int) -> tuple[str, Column]:
    # Length in Unicode code points; a null passes.
    return f"{c}_length", F.coalesce(F.char_length(c) > n, F.lit(False))


def _check(name: str, cond: Column) -> tuple[str, Column]:
    return name, F.coalesce(cond, F.lit(False))


def customer_rules() -> list[tuple[str, Column]]:
    """NOT NULL and length rules of the customers table."""
    return [_not_null("first_name"), _not_null("last_name"), _not_null("email"),
            _too_long("first_name", 100), _too_long("last_name", 100), _too_long("email", 100)]


def account_rules() -> list[tuple[str, Column]]:
    """NOT NULL, length and CHECK rules of the account table."""
    return [_not_null("customer_id"), _not_null("account_type"), _not_null("balance"), _not_null("currency"),
            _too_long("account_type", 50), _too_long("currency", 3),
            _check("balance_negative", F.col("balance") < 0)]


def transaction_rules() -> list[tuple[str, Column]]:
    """NOT NULL, length and CHECK rules of the transactions table."""
    return [_not_null("account_id"), _not_null("run_type"), _not_null("amount"), _not_null("status"),
            _too_long("run_type", 50), _too_long("status", 20),
            _check("amount_not_positive", F.col("amount") <= 0)]


def source_constraints(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """NOT NULL, length and CHECK violations of the current rows of all three tables.

    `transactions` carries the source column name run_type (staged rows rename it back).
    """
    return (constraint_violations("customers", customers, "customer_id", customer_rules())
            .unionByName(constraint_violations("account", accounts, "account_id", account_rules()))
            .unionByName(constraint_violations("transactions", transactions, "transaction_id", transaction_rules())))


def orphans(child: DataFrame, parent: DataFrame, table: str, key: str, ref: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row (a left anti join)."""
    return (child.where(F.col(ref).isNotNull())
            .join(parent.select(F.col(parent_key).alias(ref)), ref, "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_id"), F.col(ref).alias("parent_id")))


def transfer_violations(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The first broken transfer rule per transaction (ids as text)."""
    known = accounts.select(F.col("account_id").alias("related_account_id"), F.lit(True).alias("_known"))
    t, rel = F.col("transaction_type"), F.col("related_account_id")
    # Most transactions name no other account: they need no lookup, and would meet in one task.
    named = transactions.where(rel.isNotNull()).join(known, "related_account_id", "left")
    j = named.unionByName(transactions.where(rel.isNull()).withColumn("_known", F.lit(None).cast("boolean")))
    is_transfer = F.coalesce(t == "transfer", F.lit(False))
    violation = (F.when(is_transfer & rel.isNull(), "missing_target")
                 .when(is_transfer & (rel == F.col("account_id")), "self_transfer")
                 .when(is_transfer & F.col("_known").isNull(), "unknown_target")
                 .when(~is_transfer & rel.isNotNull(), "unexpected_target"))
    return (j.select("transaction_id", "transaction_type", "account_id", "related_account_id", violation.alias("violation"))
            .where(F.col("violation").isNotNull()))


def cascade(deleted_customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Keys removed when deleted customers cascade to their accounts and those accounts'
    transactions (semi joins; related_account_id does not cascade)."""
    gone_accounts = accounts.join(deleted_customers.select("customer_id"), "customer_id", "left_semi")
    gone_txns = transactions.join(gone_accounts.select("account_id"), "account_id", "left_semi")
    return (deleted_customers.select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("key_id"))
            .unionByName(gone_accounts.select(F.lit("account").alias("table_name"), F.col("account_id").alias("key_id")))
            .unionByName(gone_txns.select(F.lit("transactions").alias("table_name"),
                                          F.col("transaction_id").alias("key_id"))))


def namesakes(customers: DataFrame) -> DataFrame:
    """Display names held by two or more customers."""
    return (customers.select(full_name().alias("full_name"), "customer_id").where(F.col("full_name").isNotNull())
            .groupBy("full_name").agg(F.count_distinct("customer_id").alias("customers"))
            .where(F.col("customers") >= 2))

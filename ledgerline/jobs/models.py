"""Jobs that publish the models: staging, history, dimensions, the fact and the star.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import id_text
from ledgerline.jobs.common import account_history, customer_history, fact, star, successful_runs
from ledgerline.operators.asof import asof_latest
from ledgerline.operators.history import latest_per_key
from ledgerline.plans import models as M
from ledgerline.sources import tables as src


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current row of each customer, published as the view stg_customers."""
    df = M.stg_customers(src.raw_log(spark, root, "customers"))
    df.createOrReplaceTempView("stg_customers")
    return df


def stg_account(spark: SparkSession, root: str) -> DataFrame:
    """Current row of each account with its live balance, published as stg_account."""
    df = M.stg_account(src.raw_log(spark, root, "account"))
    df.createOrReplaceTempView("stg_account")
    return df


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current row of each transaction, published as stg_transactions."""
    df = M.stg_transactions(src.raw_log(spark, root, "transactions"))
    df.createOrReplaceTempView("stg_transactions")
    return df


def cdc_apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts with deletes applied: a key whose latest change is a delete is gone."""
    raw = src.raw_log(spark, root, "account")
    return M.shape_account(latest_per_key(raw, "account_id", deletes="apply"))


def key_lookup(spark: SparkSession, root: str, key: str = "1") -> DataFrame:
    """The current row of one account, compared as text ('01' matches nothing).

    The staged id is the text of the bigint key, so a key that is canonical digit text is
    turned back into a bigint filter that reaches the Parquet scan before the ranking.
    """
    raw = src.raw_log(spark, root, "account")
    if key.isascii() and key.isdigit() and str(int(key)) == key:
        raw = raw.where(F.col("account_id") == F.lit(int(key)))
    out = M.stg_account(raw).where(F.col("account_id") == F.lit(key))
    return out.select("account_id", "customer_id", "account_type", "balance", "currency", "ts_ms", "event_time")


def fct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact: current transactions with the current owner of their account."""
    return fact(spark, root)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The star model: each fact with its customer's display name and its account's type and currency."""
    return star(spark, root)


SLICERS = dict(start="2026-04-01T00:00:00Z", end="2026-05-01T00:00:00Z",
               account_types=("savings",), transaction_types=("transfer", "withdrawal"))


def slice_facts(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """The star under the dashboard's date, account-type and transaction-type slicers."""
    s = {**SLICERS, **slicers}
    return M.slice_facts(star(spark, root), **s).drop("currency")


def scd2_customers(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 customer history over every successful refresh run."""
    return customer_history(spark, root)


def scd2_account(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 account history over every successful refresh run (balance frozen per version)."""
    return account_history(spark, root)


def dim_customers(spark: SparkSession, root: str, current_only: bool = False) -> DataFrame:
    """Customer dimension: every history version (or only current ones), without validity columns."""
    return M.dim_customers(customer_history(spark, root), current_only)


def dim_account(spark: SparkSession, root: str, current_only: bool = False) -> DataFrame:
    """Account dimension: every history version with its frozen balance (or only current ones)."""
    return M.dim_account(account_history(spark, root), current_only)


HISTORY_KEYS = tuple(str(k) for k in range(100, 110))


def history_lookup(spark: SparkSession, root: str, keys=HISTORY_KEYS) -> DataFrame:
    """All versions of a list of customers (ids compared exactly as text)."""
    raw = src.raw_log(spark, root, "customers").where(F.col("customer_id").isin(list(keys)))
    h = M.scd2_customers(raw, src.refresh_runs(spark, root).where(F.col("state") == "success").select("run_id", "run_at"))
    return h.select("customer_id", "first_name", "last_name", "email", "valid_from", "valid_to")


def customers_as_of(spark: SparkSession, root: str, at: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """The customer version valid at instant `at`, for every customer known then.

    Only runs up to `at` matter: replaying them leaves open exactly the versions valid at
    `at` (a later run can only close them after `at`). So the replay reads only changes
    with ts_ms at or before `at`, a filter that reaches the Parquet scan.
    """
    t = F.lit(at).cast("timestamp")
    runs = successful_runs(spark, root).where(F.col("run_at") <= t)
    at_ms = spark.range(1).select(F.unix_millis(t)).first()[0]
    raw = src.raw_log(spark, root, "customers").where(F.col("ts_ms") <= F.lit(at_ms))
    h = M.scd2_customers(raw, runs)
    return h.where(F.col("valid_to").isNull()).select("customer_id", "first_name", "last_name", "email", "valid_from")


def account_owner_changes(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive account versions whose owner differs (null-safe)."""
    h = account_history(spark, root)
    w = Window.partitionBy("account_id").orderBy("valid_from")
    prev = F.lag("customer_id").over(w)
    has_prev = F.lag("valid_from").over(w).isNotNull()
    return (h.select("account_id", prev.alias("old_customer_id"), F.col("customer_id").alias("new_customer_id"),
                     F.col("valid_from").alias("changed_at"), has_prev.alias("_has_prev"))
            .where(F.col("_has_prev") & ~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id")))
            .drop("_has_prev"))


def fact_owner_moves(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose current owner differs from the account's owner when the transaction happened.

    The owner at event time is an as-of lookup: the latest non-delete account change at or
    before the transaction's ts_ms (then greatest seq), split into hourly buckets so that
    a hot account spreads over many tasks. Accounts that never changed
    owner stay out of it.
    """
    raw_t = src.raw_log(spark, root, "transactions")
    raw_a = src.raw_log(spark, root, "account")
    s_txn = latest_per_key(raw_t, "transaction_id")
    f = M.fct_transactions(M.shape_transactions(s_txn), M.stg_account(raw_a))
    changes = raw_a.where(F.col("op").isNull() | (F.col("op") != "d")).select(
        "account_id", "ts_ms", "seq", F.col("customer_id").alias("owner"))
    owners = changes.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("ts_ms").alias("first_ms"), F.min("owner").alias("least"), F.max("owner").alias("greatest"),
        (F.count("owner") < F.count(F.lit(1))).alias("has_null"))
    owners = owners.withColumn("moved", F.coalesce((F.col("least") != F.col("greatest")) | F.col("has_null"), F.lit(True)))
    # An account with one owner differs only before its first change, when it had none.
    probes = s_txn.select("transaction_id", "account_id", "ts_ms").join(
        owners.select("account_id", "first_ms", "moved"), "account_id").where("moved or ts_ms < first_ms")
    changes = changes.join(owners.where("moved").select("account_id"), "account_id", "left_semi")
    at_event = asof_latest(probes, changes, "account_id", "owner", "transaction_id").select(
        id_text("transaction_id").alias("transaction_id"), id_text("owner").alias("owner_at_event"))
    return (f.where(F.col("account_id").isNotNull()).join(at_event, "transaction_id", "inner")
            .where(~F.col("owner_at_event").eqNullSafe(F.col("customer_id")))
            .select("transaction_id", "account_id", "owner_at_event", F.col("customer_id").alias("current_owner")))


def customer_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked customer column that changed between consecutive history versions:
    old and new value and the run (valid_from of the later version) that recorded it.

    Consecutive versions are paired with `lag` over each customer's few versions, and the
    changed columns are unpivoted in place with an array of structs.
    """
    h = customer_history(spark, root)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = h.select("customer_id", "valid_from", F.lag("valid_from").over(w).alias("_prev_from"),
                     *[F.col(c) for c in M.CUSTOMER_TRACKED],
                     *[F.lag(c).over(w).alias(f"_old_{c}") for c in M.CUSTOMER_TRACKED])
    changes = F.array(*[F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(c)),
                               F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"),
                                        F.col(c).alias("new_value")))
                        for c in M.CUSTOMER_TRACKED])
    return (pairs.where(F.col("_prev_from").isNotNull())
            .select("customer_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"),
                    F.col("valid_from").alias("changed_at"))
            .select("customer_id", "c.column_name", "c.old_value", "c.new_value", "changed_at"))

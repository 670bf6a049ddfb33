"""Dashboard jobs: headline numbers, charts, rankings and slicers over the star model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.columns import money_total
from ledgerline.jobs.common import staged, star, successful_runs, transactions
from ledgerline.jobs.models import SLICERS
from ledgerline.operators import metrics as K
from ledgerline.operators.segments import segment
from ledgerline.plans import models as M
from ledgerline.session import work_dir
from ledgerline.sources import tables as src


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total volume, customers, transactions and accounts.

    Customers and accounts are those of the dimensions as the last successful refresh
    published them: every key with a change other than a delete up to that run. Facts cover
    all changes.
    """
    last_run = successful_runs(spark, root).agg(F.unix_millis(F.max("run_at"))).scalar()

    def published(table: str) -> DataFrame:
        rows = src.raw_log(spark, root, table).where("op is null or op <> 'd'").where(F.col("ts_ms") <= last_run)
        return rows.select(S.PRIMARY_KEY[table]).distinct()

    return K.kpis(transactions(spark, root), published("customers"), published("account"), unique_keys=True)


def sliced_dashboard_kpis(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Headline numbers under the slicers: fact slicers move volume and count; only the
    account-type slicer moves the account count; the customer count never moves."""
    sl = {**SLICERS, **slicers}
    s = staged(spark, root)
    facts = M.slice_facts(M.star_from_staged(s["transactions"], s["account"], s["customers"]), **sl)
    accounts = s["account"]
    if sl.get("account_types") is not None:
        accounts = accounts.where(F.col("account_type").isin(list(sl["account_types"])))
    return K.kpis(facts, s["customers"], accounts, unique_keys=True)


def money_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Volume and count per UTC day and transaction type."""
    return K.money_flow(transactions(spark, root), "day")


def money_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Volume and count per UTC month and transaction type."""
    return K.money_flow(transactions(spark, root), "month")


def net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Money in (deposits) against money out (withdrawals and transfers) per UTC day."""
    return K.net_flow(transactions(spark, root), "day")


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each transaction type among all facts."""
    return K.type_distribution(transactions(spark, root))


def volume_by_customer_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Volume and count by customer display name and account type (namesakes merged)."""
    return K.volume_by_name_and_type(star(spark, root))


def most_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number of facts per customer display name, with a null group for unmatched facts."""
    return K.activity_by_name(star(spark, root))


def top_customers_by_volume(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n display names with the largest transaction volume, ranked."""
    return K.top_names(star(spark, root), "volume", n)


def top_customers_by_activity(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n display names with the most transactions, ranked."""
    return K.top_names(star(spark, root), "transactions", n)


def balance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts and total live balance per account type and currency."""
    a = staged(spark, root)["account"]
    return a.groupBy("account_type", "currency").agg(F.count(F.lit(1)).alias("accounts"),
                                                      money_total("balance").alias("total_balance"))


def customer_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and currency: number of current accounts and their total live balance.

    Accounts are aggregated per (owner, currency) before the join to customers, so the
    join sees one row per group rather than one per account.
    """
    s = staged(spark, root)
    per_owner = (s["account"].where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "currency")
                 .agg(F.count(F.lit(1)).alias("accounts"), money_total("balance").alias("total_balance")))
    return (per_owner.join(s["customers"].select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "currency", "accounts", "total_balance"))


def transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfer count and volume by sending and receiving customer (current owners)."""
    s = staged(spark, root)
    owners = s["account"].select("account_id", "customer_id")
    t = s["transactions"].where((F.col("transaction_type") == "transfer") & F.col("account_id").isNotNull()
                                & F.col("related_account_id").isNotNull())
    j = (t.join(owners.withColumnRenamed("customer_id", "from_customer"), "account_id", "left")
         .join(owners.select(F.col("account_id").alias("related_account_id"), F.col("customer_id").alias("to_customer")),
               "related_account_id", "left"))
    return j.groupBy("from_customer", "to_customer").agg(F.count(F.lit(1)).alias("transfers"),
                                                         money_total("amount").alias("volume"))


def top_customers_by_account_type(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n display names with the largest volume, split by account type: each top name's
    volume and transaction count per account type, with the name's overall rank.

    One aggregate per (name, account type) feeds both the ranking (its per-name totals)
    and the split. It is checkpointed (to the session's checkpoint folder), so the star is
    built once; only aggregated rows are ranked and joined.
    """
    work_dir(spark)
    split = K.volume_by_name_and_type(star(spark, root).where(F.col("full_name").isNotNull())).checkpoint(eager=True)
    totals = split.groupBy("full_name").agg(F.sum("volume").cast("decimal(38,2)").alias("volume"))
    w = Window.orderBy(F.col("volume").desc(), F.col("full_name").asc())
    top = (totals.orderBy(F.col("volume").desc(), F.col("full_name").asc()).limit(n)
           .select(F.row_number().over(w).cast("int").alias("rank"), "full_name"))
    return (split.join(top, "full_name", "inner")
            .select("rank", "full_name", "account_type", "volume", "transactions"))


def customer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Customers in k segments by how often they transact, how much they move and how much they hold.

    Segments are numbered from 1 by ascending average volume. Transactions are totalled per
    account before they meet their owner, so a busy account is one row.
    """
    s = staged(spark, root)
    moved = s["transactions"].groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"), money_total("amount").alias("volume"))
    held = s["account"].select("account_id", "customer_id", "balance").join(moved, "account_id", "left").groupBy("customer_id").agg(
        F.sum("transactions").alias("transactions"), F.sum("volume").alias("volume"), F.sum("balance").alias("balance"))
    rows = s["customers"].select("customer_id").join(held, "customer_id", "left").select(
        "customer_id", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        *[F.coalesce(c, F.lit(0)).cast(S.MONEY_TOTAL).alias(c) for c in ("volume", "balance")])
    names = ["transactions", "volume", "balance"]
    logs = rows.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"f_{c}") for c in names])
    spread = logs.agg(*[f(f"f_{c}").alias(f"{n}_{c}") for c in names for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    scaled = logs.withColumns({f"f_{c}": (F.col(f"f_{c}") - F.lit(spread[f"m_{c}"])) / F.lit(spread[f"s_{c}"]) if spread[f"s_{c}"] else F.lit(0.0) for c in names})
    found = segment(scaled, [f"f_{c}" for c in names], k)
    # One row a segment.
    order = found.groupBy("segment").agg(F.avg("volume").alias("v")).select("segment", F.row_number().over(Window.orderBy("v", "segment")).alias("number"))
    return found.join(F.broadcast(order), "segment").select("customer_id", *names, F.col("number").alias("segment"))

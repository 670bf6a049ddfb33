"""Dashboard measures over the fact, the dimensions and the star.

Every measure is an aggregate with a map-side partial step, so a hot group (one display
name or one day holding a third of all facts) is pre-aggregated in every task before the
shuffle. Ranked outputs sort only the already aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import money_total, utc_day, utc_month


def kpis(fact: DataFrame, customers: DataFrame, accounts: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Total volume, distinct customers, fact rows and distinct accounts, as one row.

    One aggregate over the union of the three inputs' needed columns, so there is no join.
    With `unique_keys` the customer and account inputs hold one row per key (staged rows),
    so their distinct counts are plain counts and need no distinct aggregation.
    """
    null_s, null_m = F.lit(None).cast("string"), F.lit(None).cast("decimal(18,2)")
    rows = (fact.select(F.col("amount").cast("decimal(18,2)").alias("amount"), F.lit(1).alias("is_fact"),
                        null_s.alias("customer_id"), null_s.alias("account_id"))
            .unionByName(customers.select(null_m.alias("amount"), F.lit(0).alias("is_fact"),
                                          F.col("customer_id").cast("string"), null_s.alias("account_id")))
            .unionByName(accounts.select(null_m.alias("amount"), F.lit(0).alias("is_fact"), null_s.alias("customer_id"),
                                         F.col("account_id").cast("string"))))
    count = F.count if unique_keys else F.count_distinct
    return rows.agg(
        money_total("amount").alias("total_volume"),
        count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("is_fact"), F.lit(0)).cast("bigint").alias("total_transactions"),
        count("account_id").alias("total_accounts"))


def money_flow(fact: DataFrame, grain: str = "day") -> DataFrame:
    """Volume and count per UTC day or month and transaction type."""
    if grain not in ("day", "month"):
        raise ValueError("grain is 'day' or 'month'")
    bucket = utc_day("event_time") if grain == "day" else utc_month("event_time")
    return (fact.groupBy(bucket.alias(grain), "transaction_type")
            .agg(money_total("amount").alias("volume"), F.count(F.lit(1)).alias("transactions")))


def _sum_where(cond: Column) -> Column:
    return F.coalesce(money_total(F.when(cond, F.col("amount"))), F.lit(0).cast("decimal(38,2)"))


def net_flow(fact: DataFrame, grain: str = "day") -> DataFrame:
    """Money in (deposits) against money out (withdrawals and transfers) per period."""
    bucket = utc_day("event_time") if grain == "day" else utc_month("event_time")
    t = F.col("transaction_type")
    out = fact.groupBy(bucket.alias(grain)).agg(
        _sum_where(t == "deposit").alias("inflow"),
        _sum_where(t.isin("withdrawal", "transfer")).alias("outflow"))
    return out.withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(38,2)"))


def type_distribution(fact: DataFrame) -> DataFrame:
    """Count and share of each transaction type; the total is a window over the few groups."""
    counts = fact.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy())
    return counts.withColumn("share", F.col("transactions") / total)


def volume_by_name_and_type(star: DataFrame) -> DataFrame:
    """Volume and fact count per display name and account type (nulls form groups)."""
    return (star.groupBy("full_name", "account_type")
            .agg(money_total("amount").alias("volume"), F.count(F.lit(1)).alias("transactions")))


def activity_by_name(star: DataFrame) -> DataFrame:
    """Fact count per display name (a null group for unmatched facts)."""
    return star.groupBy("full_name").agg(F.count(F.lit(1)).alias("transactions"))


def top_names(star: DataFrame, measure: str, n: int) -> DataFrame:
    """The n non-null display names with the largest volume or transaction count.

    Ties go to the smaller name in code point order (Spark compares strings by UTF-8
    bytes, which orders the same as code points).
    """
    named = star.where(F.col("full_name").isNotNull())
    if measure == "volume":
        groups = named.groupBy("full_name").agg(money_total("amount").alias("volume"))
    elif measure == "transactions":
        groups = named.groupBy("full_name").agg(F.count(F.lit(1)).alias("transactions"))
    else:
        raise ValueError("measure is 'volume' or 'transactions'")
    ranked = groups.orderBy(F.col(measure).desc(), F.col("full_name").asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col("full_name").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "full_name", measure)

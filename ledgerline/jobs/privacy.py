"""Erasure of personal data of customers who were deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.jobs.common import customer_history
from ledgerline.operators.history import latest_per_key
from ledgerline.plans import models as M
from ledgerline.session import join_path, run_dir
from ledgerline.sources import tables as src


def deleted_customers(raw_customers: DataFrame) -> DataFrame:
    """Ids of customers whose latest change is a delete; one created again afterwards isn't deleted."""
    return latest_per_key(raw_customers, "customer_id", deletes="keep").where("op = 'd'").select("customer_id")


def erase(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """`rows` with names and email null for deleted customers; all else stays as stored."""
    marked = rows.join(deleted.withColumn("_deleted", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("_deleted").isNull(), F.col(c)).alias(c) if c in M.CUSTOMER_TRACKED else F.col(c) for c in rows.columns])


def erase_deleted_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the customer log and history anew without personal data of deleted customers; return the log.

    Both are written under `out` (a new folder by default) as raw_customers.parquet and
    customer_history.parquet, and checked as written. The old ones stay, for the caller
    to replace once this returns. Erasing the result again changes nothing.
    """
    out = out or run_dir(spark, "erased")
    log = src.raw_log(spark, root, "customers")
    # Deleted customers are few; the list is written once and read by all that follows.
    deleted_customers(log).write.parquet(join_path(out, "deleted_customers"))
    deleted = spark.read.schema("customer_id string").parquet(join_path(out, "deleted_customers"))
    for name, rows in (("raw_customers", log), ("customer_history", customer_history(spark, root))):
        path = join_path(out, f"{name}.parquet")
        erase(rows, deleted).write.parquet(path)
        left = spark.read.schema(rows.schema).parquet(path).join(deleted, "customer_id", "left_semi").where(F.coalesce(*M.CUSTOMER_TRACKED).isNotNull())
        if not left.isEmpty():
            raise RuntimeError(f"{name} still holds personal data of deleted customers")
    return spark.read.schema(S.RAW_CUSTOMERS).parquet(join_path(out, "raw_customers.parquet"))

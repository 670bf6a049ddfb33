"""What each refresh run changed in the transaction fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.columns import id_text
from ledgerline.jobs.common import successful_runs
from ledgerline.operators.history import assign_runs, latest_per_key
from ledgerline.plans import models as M
from ledgerline.session import join_path, run_dir
from ledgerline.sources import tables as src
from ledgerline.storage import has_files

CHANGED = [c for c in S.FACT_COLUMNS if c != "transaction_id"]


def fact_changes(raw_transactions: DataFrame, raw_account: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of the fact that each run inserted or updated, as (run_id, change, fact columns).

    A fact can change in runs that saw a change of its transaction or of its account's
    owner. Both are short lists of versions, each valid from one run to the next version, and a
    fact's states are the overlaps of the two. No run's whole fact is built.
    """
    live = F.expr("op is null or op <> 'd'")
    until = lambda key: F.coalesce(F.lead("run_seq").over(Window.partitionBy(key).orderBy("run_seq")), F.lit(2**31 - 1))
    seen = latest_per_key(assign_runs(raw_transactions.where(live), runs), ["transaction_id", "run_seq"], deletes="keep")
    versions = seen.withColumn("until", until("transaction_id"))
    facts = M.shape_transactions(versions.withColumn("status", F.struct("status", "run_seq", "until")))
    facts = facts.select("*", "status.run_seq", "status.until").withColumn("status", F.col("status.status"))
    owners = latest_per_key(assign_runs(raw_account.where(live), runs), ["account_id", "run_seq"], deletes="keep").select("account_id", "customer_id", "run_seq")
    # Updates that keep the owner are most of an account's changes.
    by_run = Window.partitionBy("account_id").orderBy("run_seq")
    owners = owners.withColumn("same", F.lag("run_seq").over(by_run).isNotNull() & F.lag("customer_id").over(by_run).eqNullSafe(F.col("customer_id"))).where("not same")
    unknown = owners.groupBy("account_id").agg(F.lit(None).cast("bigint").alias("customer_id"), F.lit(0).alias("run_seq"))
    owners = owners.drop("same").unionByName(unknown).withColumn("owned_until", until("account_id"))
    owners = owners.select(id_text("account_id").alias("owned"), id_text("customer_id").alias("customer_id"), F.col("run_seq").alias("owned_from"), "owned_until")
    overlap = (F.col("account_id") == F.col("owned")) & (F.col("owned_from") < F.col("until")) & (F.col("run_seq") < F.col("owned_until"))
    states = facts.join(owners, overlap, "left").withColumn("run_seq", F.greatest("run_seq", F.coalesce("owned_from", F.lit(0))))
    before = Window.partitionBy("transaction_id").orderBy("run_seq")
    is_new = F.lag("run_seq").over(before).isNull()
    differs = reduce(lambda a, b: a | b, [~F.lag(c).over(before).eqNullSafe(F.col(c)) for c in CHANGED])
    changes = states.withColumn("change", F.when(is_new, "insert").when(differs, "update")).where("change is not null")
    numbers = runs.select("run_id", F.row_number().over(Window.orderBy("run_at", "run_id")).alias("run_seq"))
    return changes.join(numbers, "run_seq").select("run_id", "change", *S.FACT_COLUMNS)


def fact_change_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store what every successful run changed in the fact, in a folder per run, and return it.

    A reader goes on after the last run it applied by reading later run_id folders. With an
    `out` that holds earlier runs, only the others are written.
    """
    out = join_path(out or run_dir(spark, "fact-changes"), "changes")
    changes = fact_changes(src.raw_log(spark, root, "transactions"), src.raw_log(spark, root, "account"), successful_runs(spark, root))
    schema = changes.schema
    if has_files(spark, out):
        stored = spark.read.parquet(out).select("run_id").distinct()
        changes = changes.join(stored, "run_id", "left_anti")
    changes.repartition("run_id").write.mode("append").partitionBy("run_id").parquet(out)
    return spark.read.schema(schema).parquet(out).select(*schema.names)

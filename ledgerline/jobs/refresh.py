"""Refresh jobs: one daily run, the replay of the run schedule, the incremental fact merge
and the whole job from stream and landing bucket to the published fact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.jobs.common import successful_runs
from ledgerline.jobs.landing import committed_rows, load_landed
from ledgerline.jobs.streams import land_change_stream
from ledgerline.operators import quality as Q
from ledgerline.operators.history import upsert
from ledgerline.plans import models as M
from ledgerline.plans.refresh import advance_staging, run_refresh
from ledgerline.session import join_path, run_dir
from ledgerline.sources import tables as src
from ledgerline.streaming import landing as SL

DAILY_RUN_AT = "2026-05-22T02:00:00Z"


def daily_refresh(spark: SparkSession, root: str, run_at: str = DAILY_RUN_AT, target: str | None = None,
                  enforce: bool = True) -> DataFrame:
    """One refresh with empty prior history and fact; the gate report.

    New landed objects are loaded first; staging covers the raw tables and the loaded rows. For
    runs that go on from stored state, see `jobs.daily`.
    """
    target = target or run_dir(spark, "daily-refresh")
    load_landed(spark, src.landed_files(spark, root), join_path(target, "lake"))
    logs = {t: src.raw_log(spark, root, t).unionByName(committed_rows(spark, join_path(target, "lake"), t).drop("path"))
            for t in S.TABLES}
    report, _ = run_refresh(spark, logs, "1", run_at, target, enforce=enforce)
    return report.select("model", "duplicate_keys", "null_keys", "passed")


def _second_versions(history: DataFrame, key: str) -> DataFrame:
    """Per run, the number of keys whose second version opened at that run."""
    w = Window.partitionBy(key).orderBy("valid_from")
    return (history.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 2)
            .groupBy(F.col("valid_from").alias("run_at")).agg(F.count(F.lit(1)).alias("_new_dupes")))


def refresh_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The gate after every successful run, replayed in run_at order as one plan.

    Dimensions hold every version, so a dimension's repeated keys after run k are the keys
    whose second version opened at or before k: a running sum over the small per-run table.
    The fact is upserted by transaction_id from one staged row per key, so none of its keys
    can repeat.
    """
    runs = successful_runs(spark, root)
    raw_c, raw_a = src.raw_log(spark, root, "customers"), src.raw_log(spark, root, "account")
    hc = M.scd2_customers(raw_c, runs)
    ha = M.scd2_account(raw_a, runs)
    per_model = [("dim_customers", _second_versions(hc, "customer_id")), ("dim_account", _second_versions(ha, "account_id"))]
    parts = [runs.select("run_id", "run_at", F.lit("fct_transactions").alias("model"), F.lit(0).cast("bigint").alias("duplicate_keys"))]
    for model, dupes in per_model:
        w = Window.orderBy("run_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        j = runs.join(dupes, "run_at", "left").withColumn(
            "duplicate_keys", F.sum(F.coalesce(F.col("_new_dupes"), F.lit(0))).over(w).cast("bigint"))
        parts.append(j.select("run_id", "run_at", F.lit(model).alias("model"), "duplicate_keys"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("passed", F.col("duplicate_keys") == 0)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in the fact and the all-versions dimensions
    after every successful run."""
    runs = successful_runs(spark, root)
    hc = M.scd2_customers(src.raw_log(spark, root, "customers"), runs)
    ha = M.scd2_account(src.raw_log(spark, root, "account"), runs)
    raw = src.raw_logs(spark, root)
    fact = M.fct_transactions(M.stg_transactions(raw["transactions"]), M.stg_account(raw["account"]))
    parts = [Q.duplicate_key_values(fact, "transaction_id").select(F.lit("fct_transactions").alias("model"), "*"),
             Q.duplicate_key_values(M.dim_customers(hc), "customer_id").select(F.lit("dim_customers").alias("model"), "*"),
             Q.duplicate_key_values(M.dim_account(ha), "account_id").select(F.lit("dim_account").alias("model"), "*")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


MERGE_CUTOFF_MS = 1777593600000


def incremental_fact_source(raw_t: DataFrame, raw_a: DataFrame, target: DataFrame, cutoff_ms: int) -> DataFrame:
    """Facts to merge into a fact built from changes before `cutoff_ms`: transactions with
    a change at or after it, and every fact of an account whose owner changed, or that
    first appeared, at or after it.

    Only accounts with a change at or after the cutoff can have moved, so only their
    history is ranked, and owners are looked up only for the accounts of the source
    transactions; the work follows the changed data, not the whole log.
    """
    changed_txn = raw_t.where(F.col("ts_ms") >= cutoff_ms).select("transaction_id").distinct()
    changed_acct = raw_a.where(F.col("ts_ms") >= cutoff_ms).select("account_id").distinct()
    history = raw_a.join(changed_acct, "account_id", "left_semi")
    acct_now = M.stg_account(history)
    acct_then = M.stg_account(history.where(F.col("ts_ms") < cutoff_ms)).select(
        "account_id", F.col("customer_id").alias("_old_owner"), F.lit(True).alias("_known"))
    moved = (acct_now.join(acct_then, "account_id", "left")
             .where(F.col("_known").isNull() | ~F.col("_old_owner").eqNullSafe(F.col("customer_id")))
             .select("account_id"))
    of_moved = target.join(moved, "account_id", "left_semi").select(F.col("transaction_id").cast("bigint"))
    keys = changed_txn.unionByName(of_moved).distinct()
    stg_t = M.stg_transactions(raw_t.join(keys, "transaction_id", "left_semi"))
    referenced = stg_t.where(F.col("account_id").isNotNull()).select(
        F.col("account_id").cast("bigint").alias("account_id")).distinct()
    owners = M.stg_account(raw_a.join(referenced, "account_id", "left_semi"))
    return M.fct_transactions(stg_t, owners)


def fct_incremental_merge(spark: SparkSession, root: str, cutoff_ms: int = MERGE_CUTOFF_MS,
                          out: str | None = None) -> DataFrame:
    """Bring a fact built before `cutoff_ms` up to date by merging only the changed facts.

    The older fact and the merged one are separate versions; the merge never overwrites
    the version it reads, and repeating it changes nothing.
    """
    out = join_path(out, f"merge-{uuid.uuid4().hex[:12]}") if out else run_dir(spark, "fact-merge")
    raw_t, raw_a = src.raw_log(spark, root, "transactions"), src.raw_log(spark, root, "account")
    old = M.fct_transactions(M.stg_transactions(raw_t.where(F.col("ts_ms") < cutoff_ms)),
                             M.stg_account(raw_a.where(F.col("ts_ms") < cutoff_ms)))
    old.write.mode("overwrite").parquet(join_path(out, "v=1"))
    target = spark.read.parquet(join_path(out, "v=1"))
    incremental_fact_source(raw_t, raw_a, target, cutoff_ms).write.mode("overwrite").parquet(join_path(out, "source"))
    merged = upsert(target, spark.read.parquet(join_path(out, "source")), "transaction_id")
    merged.write.mode("overwrite").parquet(join_path(out, "v=2"))
    return spark.read.parquet(join_path(out, "v=2")).select(*S.FACT_COLUMNS)


SOURCE_RANK = {"raw": 2, "landed": 1, "stream": 0}


def combined_log(parts: dict[str, DataFrame], table: str) -> DataFrame:
    """The change log of one table from several sources, each typed like the raw log."""
    cols = [f.name for f in S.RAW_SCHEMA[table].fields]
    out = None
    for name, df in parts.items():
        d = df.select(*cols).withColumn("_source", F.lit(SOURCE_RANK[name]))
        out = d if out is None else out.unionByName(d)
    return out


def end_to_end_refresh(spark: SparkSession, root: str, out: str | None = None, run_at: str | None = None) -> DataFrame:
    """The whole job: land the change stream, load new landed objects once, then stage the
    union of raw, loaded and streamed changes and publish staging, history, dimensions,
    the fact and the gate report under `out`; returns the published fact.

    A change present in several sources has the same seq and counts once: ranking is by
    ts_ms, then seq (nulls lowest), then source, so copies collapse to one row. The run
    time defaults to the newest change seen (from the data, never the clock). Rerunning
    with the same `out` lands and loads nothing new and publishes the same fact.
    """
    out = out or run_dir(spark, "end-to-end")
    landed_stream = land_change_stream(spark, root, join_path(out, "stream"))
    load_landed(spark, src.landed_files(spark, root), join_path(out, "lake"))
    run_id = uuid.uuid4().hex[:12]
    staged = {}
    for t in S.TABLES:
        log = combined_log({"raw": src.raw_log(spark, root, t),
                            "landed": committed_rows(spark, join_path(out, "lake"), t),
                            "stream": SL.landed_rows(spark, landed_stream, t)}, t)
        staged[t] = advance_staging(spark, None, log, S.PRIMARY_KEY[t], join_path(out, "staged", t, f"run={run_id}"),
                                    order=("ts_ms", "seq", "_source"))
    if run_at is None:
        newest = None
        for t in S.TABLES:
            v = staged[t].agg(F.max("ts_ms")).first()[0]
            newest = v if newest is None or (v is not None and v > newest) else newest
        run_at = F.timestamp_millis(F.lit(newest or 0))
        run_at = spark.range(1).select(F.date_format(run_at, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")).first()[0]
    _, state = run_refresh(spark, {t: df.drop("_source") for t, df in staged.items()}, run_id, run_at,
                           join_path(out, "marts"), prestaged=True)
    return spark.read.parquet(state.fact).select(*S.FACT_COLUMNS)

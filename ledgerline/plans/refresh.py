"""The daily refresh: stage, extend history, rebuild dimensions, upsert the fact, gate.

Every published table is written under a target folder, in a folder per run
(`<table>/run=<run_id>`): history and the fact are new versions and the previous ones stay
readable; dimensions are rebuilt in full each run. Nothing earlier is overwritten. The gate counts repeated and null keys of the fact and both dimensions, writes
its report, and only then fails the run naming the first failing model.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators import quality as Q
from ledgerline.operators.history import latest_per_key, reject_duplicate_keys, scd2_merge, upsert
from ledgerline.plans import models as M
from ledgerline.plans.stored import FEW_KEYS, add_changes, read_stored, with_keys, write
from ledgerline.session import join_path
from ledgerline.storage import materialize


@dataclass
class RefreshState:
    """Paths of the latest published history and fact (None before the first run)."""

    customers_history: str | None = None
    account_history: str | None = None
    fact: str | None = None
    last_run_at: str | None = None
    dim_customers: str | None = None
    dim_account: str | None = None
    gate: str | None = None


def instant_micros(value: str) -> int:
    """Epoch microseconds of an ISO-8601 instant (UTC when no offset is given)."""
    t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _read(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def run_refresh(spark: SparkSession, raw: dict[str, DataFrame], run_id, run_at: str, target: str,
                state: RefreshState | None = None, enforce: bool = True,
                prestaged: bool = False) -> tuple[DataFrame, RefreshState]:
    """One refresh at `run_at` over change rows with ts_ms at or before it.

    With `prestaged`, `raw` already holds the latest non-delete row per key of each table
    (see `advance_staging`) and is used as it is. Returns the gate report and the new
    state. Raises ValueError for a run time not after the last applied one and
    QualityGateError after publishing the report of a failing run.
    """
    state = state or RefreshState()
    t = F.lit(run_at).cast("timestamp")
    if state.last_run_at is not None:
        later = spark.range(1).select((t > F.lit(state.last_run_at).cast("timestamp")).alias("ok")).first()["ok"]
        if not later:
            raise ValueError(f"run time {run_at} is not after the last applied run {state.last_run_at}")
    run = f"run={run_id}"
    if prestaged:
        stg_c = M.shape_customers(raw["customers"])
        stg_a = M.shape_account(raw["account"])
        stg_t = M.shape_transactions(raw["transactions"])
    else:
        # ts_ms <= run_at, as a plain column bound that reaches the Parquet scan.
        cutoff_ms = instant_micros(run_at) // 1000
        seen = {k: v.where(F.col("ts_ms") <= F.lit(cutoff_ms)) for k, v in raw.items()}
        # Each log is ranked once per run: staging is written and read back, then feeds
        # both history and the fact.
        stg_c = materialize(M.stg_customers(seen["customers"]), "stg_customers", "table",
                            join_path(target, "stg_customers", run))
        stg_a = materialize(M.stg_account(seen["account"]), "stg_account", "table",
                            join_path(target, "stg_account", run))
        stg_t = materialize(M.stg_transactions(seen["transactions"]), "stg_transactions", "table",
                            join_path(target, "stg_transactions", run))
    for name, df in (("stg_customers", stg_c), ("stg_account", stg_a), ("stg_transactions", stg_t)):
        df.createOrReplaceTempView(name)
    hc_path = join_path(target, "history_customers", run)
    ha_path = join_path(target, "history_account", run)
    scd2_merge(_read(spark, state.customers_history), stg_c.select(*M.SCD2_CUSTOMERS), "customer_id",
               M.CUSTOMER_TRACKED, t).write.mode("overwrite").parquet(hc_path)
    scd2_merge(_read(spark, state.account_history), stg_a.select(*M.SCD2_ACCOUNT), "account_id",
               M.ACCOUNT_TRACKED, t).write.mode("overwrite").parquet(ha_path)
    hist_c, hist_a = spark.read.parquet(hc_path), spark.read.parquet(ha_path)
    # Dimensions are rebuilt in full each run, into the run's own folder; the newest run's
    # folder is the published table.
    dc_path, da_path = join_path(target, "dim_customers", run), join_path(target, "dim_account", run)
    M.dim_customers(hist_c).write.mode("overwrite").parquet(dc_path)
    M.dim_account(hist_a).write.mode("overwrite").parquet(da_path)
    fact_path = join_path(target, "fct_transactions", run)
    # The source is written first, so the duplicate-key check and the merge read it
    # instead of computing the join twice. Without an earlier fact it is the fact.
    source_path = join_path(target, "fct_source", run) if state.fact else fact_path
    M.fct_transactions(stg_t, stg_a).write.mode("overwrite").parquet(source_path)
    merged = upsert(_read(spark, state.fact), spark.read.parquet(source_path), "transaction_id")
    if state.fact:
        merged.write.mode("overwrite").parquet(fact_path)
    models = {
        "fct_transactions": spark.read.parquet(fact_path),
        "dim_customers": materialize(spark.read.parquet(dc_path), "dim_customers"),
        "dim_account": materialize(spark.read.parquet(da_path), "dim_account"),
    }
    report_path = join_path(target, "gate", run)
    Q.gate_report(models).write.mode("overwrite").parquet(report_path)
    report = Q.in_check_order(spark.read.parquet(report_path))
    new_state = RefreshState(hc_path, ha_path, fact_path, run_at, dc_path, da_path, report_path)
    if enforce:
        Q.enforce_gate(report.collect())
    return report, new_state


def advance_staging(spark: SparkSession, previous: DataFrame | None, new_rows: DataFrame, key: str,
                    path: str, order=("ts_ms", "seq")) -> DataFrame:
    """Latest non-delete row per key of `previous` plus `new_rows`, written to `path`.

    Keeping the row with the greatest (ts_ms, seq) is associative, so folding only the
    changes that arrived since the last run into the previous result equals ranking the
    whole log again: each run costs the new rows plus one row per key, not the whole log.
    """
    rows = new_rows if previous is None else previous.unionByName(new_rows.select(*previous.columns))
    latest_per_key(rows, key, order=order).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STORED_KEY = {"fct_transactions": "transaction_id", "history_customers": "customer_id", "history_account": "account_id"}


def continue_refresh(spark: SparkSession, staged: dict[str, list[str]], tables: dict[str, list[str]], changes: dict[str, DataFrame],
                     run_at: str, target: str) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """The refresh at `run_at` that goes on from stored tables (see `plans.stored`), given the changes since the last one.

    Gives the tables that `run_refresh` gives over all changes. Only keys with changes are staged
    and merged into history, and only facts of changed transactions or of accounts that changed
    hands are merged into the fact; dimensions are rebuilt in full and the gate counts every row.
    `target` is a new folder. Returns the new staging and published tables.
    """
    t = F.lit(run_at).cast("timestamp")
    before, latest, now = {}, {}, {}
    for name, key in S.PRIMARY_KEY.items():
        new = write(latest_per_key(changes[name], key), join_path(target, "changes", name))
        before[name] = read_stored(spark, staged[name], key, only=new.select(key))
        path = join_path(target, "staged", name)
        latest[name] = advance_staging(spark, before[name], new, key, path)
        now[name] = add_changes(spark, staged[name], latest[name], path, key)

    out = dict(tables)
    for name, shape, columns, tracked, dimension in (
            ("customers", M.shape_customers, M.SCD2_CUSTOMERS, M.CUSTOMER_TRACKED, M.dim_customers),
            ("account", M.shape_account, M.SCD2_ACCOUNT, M.ACCOUNT_TRACKED, M.dim_account)):
        key, history = S.PRIMARY_KEY[name], f"history_{name}"
        rows = shape(latest[name]).select(*columns)
        merged = scd2_merge(read_stored(spark, tables[history], key, only=rows.select(key)), rows, key, tracked, t)
        # Most changes open no version (a balance isn't tracked); such keys keep their stored history.
        opened = merged.withColumn("_last", F.max("valid_from").over(Window.partitionBy(key))).where(F.col("_last") == t).drop("_last")
        path = join_path(target, history)
        out[history] = add_changes(spark, tables[history], write(opened, path), path, key)
        out[f"dim_{name}"] = [join_path(target, f"dim_{name}")]
        write(dimension(read_stored(spark, out[history], key)), *out[f"dim_{name}"])

    owners = before["account"].select("account_id", F.col("customer_id").alias("_owner"), F.lit(True).alias("_known"))
    moved = write(latest["account"].join(owners, "account_id", "left").where(
        F.col("_known").isNull() | ~F.col("_owner").eqNullSafe(F.col("customer_id"))).select("account_id"), join_path(target, "moved_accounts"))
    # Every stored version of a transaction is searched; one that has left the account since is only merged once more.
    versions = spark.read.schema(S.RAW_TRANSACTIONS).parquet(*now["transactions"])
    touched = write(latest["transactions"].select("transaction_id").unionByName(
        with_keys(versions, moved, "account_id", moved.count() <= FEW_KEYS).select("transaction_id")).distinct(), join_path(target, "touched_transactions"))
    rows = write(read_stored(spark, now["transactions"], "transaction_id", only=touched), join_path(target, "fct_source"))
    accounts = read_stored(spark, now["account"], "account_id", only=rows.select("account_id").distinct())
    fact, path = "fct_transactions", join_path(target, "fct_transactions")
    source = write(M.fct_transactions(M.shape_transactions(rows), M.shape_account(accounts)), path)
    reject_duplicate_keys(source, STORED_KEY[fact])
    out[fact] = add_changes(spark, tables[fact], source, path, STORED_KEY[fact])

    out["gate"] = [join_path(target, "gate")]
    write(Q.gate_report({fact: read_stored(spark, out[fact], STORED_KEY[fact]),
                         **{d: spark.read.parquet(*out[d]) for d in ("dim_customers", "dim_account")}}), *out["gate"])
    return now, out

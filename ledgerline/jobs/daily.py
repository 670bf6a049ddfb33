"""The daily job with stored state: each run goes on from what the last one published.

A run writes all it changed below a new folder of its own under `<target>/runs`. Its last write is one
small file in `<target>/manifest`, named by the run time, that lists the run's tables. The
newest of these files names the current published tables, so readers change over in one
step, and a run that broke off leaves nothing that counts. Runs may share a process or
have one each.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.jobs.common import successful_runs
from ledgerline.jobs.landing import LEDGER, load_landed
from ledgerline.operators import quality as Q
from ledgerline.plans.refresh import STORED_KEY, advance_staging, continue_refresh, instant_micros, run_refresh
from ledgerline.plans.stored import read_stored
from ledgerline.session import join_path, run_dir
from ledgerline.sources import tables as src
from ledgerline.storage import file_names, read_text, write_once

MANIFEST = "manifest"


def manifest(spark: SparkSession, target: str, name: str | None = None) -> dict | None:
    """What the newest run (or the run whose file is `name`) published; None before the first."""
    names = file_names(spark, join_path(target, MANIFEST))
    if not names or (name and name not in names):
        return None
    found = json.loads(read_text(spark, join_path(target, MANIFEST, name or names[-1])))
    # Runs used to store every table whole, and named one folder for each.
    return found | {part: {t: [x] if isinstance(x, str) else x for t, x in found[part].items()} for part in ("staged", "tables")}


def published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A current table: 'fct_transactions', 'dim_customers', 'dim_account', 'history_customers',
    'history_account' or 'gate'."""
    return read_stored(spark, manifest(spark, target)["tables"][table], STORED_KEY.get(table))


def _loaded(spark: SparkSession, loads: list[str], table: str) -> DataFrame:
    """Rows that runs loaded into one raw table."""
    schema = S.RAW_SCHEMA[table]
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[join_path(x, S.RAW_TABLE[table]) for x in loads])


def _publish(spark: SparkSession, root: str, target: str, run_at: str, name: str, last: dict | None) -> dict:
    """Load, stage, publish and check one run; returns its manifest."""
    folder = join_path(target, "runs", f"{name.removesuffix('.json')}-{uuid.uuid4().hex[:12]}")
    until = instant_micros(run_at) // 1000
    loads = last["loads"] if last else []
    objects = src.landed_files(spark, root).where(F.col("modification_time") <= F.lit(run_at).cast("timestamp"))
    if loads:
        known = spark.read.schema("path string").option("recursiveFileLookup", "true").parquet(*[join_path(x, LEDGER) for x in loads])
        objects = objects.join(known, "path", "left_anti")
    fresh = []
    if not objects.select("path").isEmpty():
        fresh = [join_path(folder, "loaded")]
        load_landed(spark, objects, fresh[0])

    def seen(since: int | None) -> Column:
        ts = F.col("ts_ms")
        return (ts <= until) & (ts > since) if since is not None else ts.isNull() | (ts <= until)

    # Rows of earlier loads that were ahead of the last run's time count now.
    since = last["until"] if last else None
    changes = {t: src.raw_log(spark, root, t).where(seen(since)).unionByName(_loaded(spark, loads, t).where(seen(since))).unionByName(
        _loaded(spark, fresh, t).where(seen(None))) for t in S.TABLES}
    if last and all(rows.isEmpty() for rows in changes.values()):
        # The same staging gives the same tables, so they stay the current ones.
        return last | {"run_at": run_at, "until": until, "loads": loads + fresh}
    marts = join_path(folder, "marts")
    if last:
        staged, tables = continue_refresh(spark, last["staged"], last["tables"], changes, run_at, marts)
    else:
        staged = {t: [join_path(folder, "staged", t)] for t in S.TABLES}
        latest = {t: advance_staging(spark, None, rows, S.PRIMARY_KEY[t], *staged[t]) for t, rows in changes.items()}
        _, state = run_refresh(spark, latest, name.removesuffix(".json"), run_at, marts, enforce=False, prestaged=True)
        tables = {"fct_transactions": [state.fact], "dim_customers": [state.dim_customers], "dim_account": [state.dim_account],
                  "history_customers": [state.customers_history], "history_account": [state.account_history], "gate": [state.gate]}
    return {"run_at": run_at, "until": until, "loads": loads + fresh, "staged": staged, "tables": tables}


def run_day(spark: SparkSession, root: str, target: str, run_at: str, enforce: bool = True) -> DataFrame:
    """One daily run at `run_at`, going on from the state stored under `target`.

    Loads the landed objects that no run has loaded, adds the changes captured since the last run
    to staging, extends history, upserts the fact, rebuilds the dimensions and checks them.
    Changes count from the first run whose time they don't exceed; rows appended to the raw
    tables later with an older capture time must come as landed objects. The new state is
    stored before a failing gate raises `QualityGateError`. Returns the gate report with row
    counts. Repeating a run returns its report and writes nothing; a time before the last run is an error.
    """
    name = f"{instant_micros(run_at):020d}.json"
    done = manifest(spark, target, name)
    if done is None:
        last = manifest(spark, target)
        if last and instant_micros(last["run_at"]) > instant_micros(run_at):
            raise ValueError(f"run time {run_at} is before the last run {last['run_at']}")
        done = _publish(spark, root, target, run_at, name, last)
        write_once(spark, join_path(target, MANIFEST, name), json.dumps(done, indent=1))
    report = Q.in_check_order(spark.read.parquet(*done["tables"]["gate"]))
    if enforce:
        Q.enforce_gate(report.collect())
    return report.select("model", "row_count", "duplicate_keys", "null_keys", "passed")


STORED_RUNS_FROM = "2026-05-22T00:00:00Z"


def stored_daily_runs(spark: SparkSession, root: str, target: str | None = None, start: str = STORED_RUNS_FROM) -> DataFrame:
    """The daily job at every successful run time of the schedule from `start` on, and what each run published.

    With a `target` that holds finished runs, only the others are made.
    """
    target = target or run_dir(spark, "daily-runs")
    runs = successful_runs(spark, root).where(F.col("run_at") >= F.lit(start).cast("timestamp")).orderBy("run_at", "run_id")
    reports = spark.createDataFrame([], "run_id int, model string, row_count bigint, duplicate_keys bigint, passed boolean")
    for run in runs.select("run_id", F.date_format(F.to_utc_timestamp("run_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("at")).collect():
        report = run_day(spark, root, target, run["at"], enforce=False)
        reports = reports.unionByName(report.select(F.lit(run["run_id"]).alias("run_id"), "model", "row_count", "duplicate_keys", "passed"))
    return reports

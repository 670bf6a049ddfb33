"""Jobs over the landing bucket: the once-only load, the rows it appends, audit and drift."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas as S
from ledgerline.functions.columns import file_name, landing_table
from ledgerline.session import join_path, run_dir
from ledgerline.sources import landing as LD
from ledgerline.sources import tables as src
from ledgerline.storage import path_exists


def _decoded(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Decoded objects, only those under `table`'s folder when given (filtered before the
    bytes are read, so each branch of a job decodes only its own objects)."""
    landed = src.landed_files(spark, root)
    if table is not None:
        landed = landed.where(landing_table("path") == table)
    return LD.decode_objects(landed)


def landed_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of one table that loading the landed objects appends, typed like its raw table."""
    rows = LD.loaded_values(_decoded(spark, root, table), table)
    return rows.select("path", *[f.name for f in S.RAW_SCHEMA[table].fields])


def landed_rows_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer change rows that loading the landed objects appends, typed like raw_customers."""
    return landed_rows(spark, root, "customers")


def landed_rows_account(spark: SparkSession, root: str) -> DataFrame:
    """Account change rows that loading the landed objects appends, typed like raw_account."""
    return landed_rows(spark, root, "account")


def landed_rows_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction change rows that loading the landed objects appends, typed like raw_transactions."""
    return landed_rows(spark, root, "transactions")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Objects per table and overall, split into Parquet and skipped objects (no content read)."""
    return LD.audit(src.landed_files(spark, root).select("path"))


def landed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects per table, id or money column and physical type kind."""
    return LD.schema_drift(_decoded(spark, root))


PREVIEW_PATTERN = r"^transactions_20260524_.*\.parquet$"


def file_preview(spark: SparkSession, root: str, pattern: str = PREVIEW_PATTERN, n: int = 5) -> DataFrame:
    """Rows of matching landed transaction objects, read in place without loading them."""
    landed = src.landed_files(spark, root).where(file_name("path").rlike(pattern))
    return LD.preview(LD.decode_objects(landed), pattern, n)


DEFAULTS_NOW = "2026-06-01T00:00:00Z"


def apply_defaults(spark: SparkSession, root: str, now: str = DEFAULTS_NOW) -> DataFrame:
    """Source column defaults for landed account and transaction rows whose object lacked
    the column: balance 0.00, currency 'USD', status 'COMPLETED', created_at `now`.
    A null stored in a present column stays null."""
    t_now = F.lit(now).cast("timestamp")

    def filled(column: str, default: Column) -> Column:
        present = F.col(f"kind_{column}").isNotNull()
        return F.when(present, F.col(column)).otherwise(default)

    acct = LD.loaded_values(_decoded(spark, root, "account"), "account", with_kinds=True).select(
        F.lit("account").alias("table_name"), "path", F.col("account_id").alias("key_id"), "seq",
        filled("balance", F.lit(0).cast(S.MONEY_BALANCE)).cast(S.MONEY_BALANCE).alias("balance"),
        filled("currency", F.lit("USD")).alias("currency"),
        F.lit(None).cast("string").alias("status"),
        filled("created_at", t_now).alias("created_at"))
    txn = LD.loaded_values(_decoded(spark, root, "transactions"), "transactions", with_kinds=True).select(
        F.lit("transactions").alias("table_name"), "path", F.col("transaction_id").alias("key_id"), "seq",
        F.lit(None).cast(S.MONEY_BALANCE).alias("balance"), F.lit(None).cast("string").alias("currency"),
        filled("status", F.lit("COMPLETED")).alias("status"),
        filled("created_at", t_now).alias("created_at"))
    return acct.unionByName(txn)


def late_landed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows older than the newest change of the same table already loaded.

    The newest loaded ts_ms of each table is a scalar subquery evaluated once.
    """
    parts = []
    for t in S.TABLES:
        decoded = _decoded(spark, root, t)
        newest = src.raw_log(spark, root, t).agg(F.max("ts_ms")).scalar()
        rows = LD.loaded_values(decoded, t).select(
            F.lit(t).alias("table_name"), "path", F.col(S.PRIMARY_KEY[t]).cast("bigint").alias("key_id"), "seq", "ts_ms")
        parts.append(rows.withColumn("lag_ms", newest - F.col("ts_ms")).where(F.col("lag_ms") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- the once-only load ------------------------------------------------------------------

LEDGER = "_loaded"


def load_landed(spark: SparkSession, landed: DataFrame, target: str) -> DataFrame:
    """Append the rows of new landed objects to `<target>/raw_<table>` and return one outcome
    row per new object (skipped, rejected or loaded).

    Objects whose path is already in the load ledger (`<target>/_loaded`) are not offered
    again, so a rerun over the same objects appends nothing and a new object loads on the
    next run. Each run writes under its own load_id: first the decoded objects (a written
    table, so the bytes are decoded once and lineage is cut), then the rows of each table,
    and last the ledger entry, which commits the run. Readers take only committed load_ids.
    """
    ledger = join_path(target, LEDGER)
    if path_exists(spark, ledger):
        landed = landed.join(spark.read.parquet(ledger).select("path"), "path", "left_anti")
    load_id = uuid.uuid4().hex[:16]
    staging = join_path(target, "_staging", f"load_id={load_id}")
    LD.decode_objects(landed).write.mode("overwrite").parquet(staging)
    decoded = spark.read.schema(LD.DECODED).parquet(staging)
    for t in S.TABLES:
        rows = LD.loaded_values(decoded, t).select("path", *[f.name for f in S.RAW_SCHEMA[t].fields])
        rows.write.mode("overwrite").parquet(join_path(target, S.RAW_TABLE[t], f"load_id={load_id}"))
    result = LD.outcomes(landed.select("path"), decoded)
    result.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").parquet(join_path(ledger, f"load_id={load_id}"))
    return spark.read.parquet(join_path(ledger, f"load_id={load_id}")).drop("load_id")


def committed_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows appended by committed loads to one raw table (empty if nothing loaded yet)."""
    schema = S.RAW_SCHEMA[table]
    ledger = join_path(target, LEDGER)
    path = join_path(target, S.RAW_TABLE[table])
    if not (path_exists(spark, ledger) and path_exists(spark, path)):
        return spark.createDataFrame([], T.StructType([T.StructField("path", T.StringType()), *schema.fields]))
    committed = spark.read.parquet(ledger).select("load_id").distinct()
    rows = spark.read.parquet(path)
    return rows.join(committed, "load_id", "left_semi").drop("load_id")


def landed_files_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the landed objects once into raw tables under `target` (a new folder below the
    session's working folder by default) and return each object's outcome."""
    target = target or run_dir(spark, "landed-load")
    return load_landed(spark, src.landed_files(spark, root), target)

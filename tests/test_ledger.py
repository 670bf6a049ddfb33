"""Ledger rules, the skew split of running balances, and the approximate counts."""

import decimal
import os
import re

import duckdb

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline.jobs import changes, ledger, quality
from ledgerline.operators.asof import asof_latest
from ledgerline.operators.running import running
from ledgerline.plans.models import current_transactions
from ledgerline.reference_sql import load
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src

D = decimal.Decimal


@pytest.fixture
def many_slices(spark):
    """Keep small shuffles in many partitions, so that running totals cross their borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_cross_slices(spark, many_slices):
    # Made-up rows: one key has most of them, and nulls stand at every border.
    rows = [(1 if i % 5 else i, i, None if i % 3 else i) for i in range(2000)] + [(None, i, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k bigint, at bigint, v bigint").repartition(7)
    got = {(r["k"], r["at"]): (r["total"], r["top"]) for r in running(df, "k", [F.col("at")], {"total": F.col("v")}, {"top": F.col("v")}).collect()}
    want, so_far = {}, {}
    for k, at, v in sorted(rows, key=lambda r: r[1]):
        total, top = so_far.get(k, (0, None))
        so_far[k] = want[k, at] = (total + (v or 0), top if v is None else v)
    assert got == want


def test_asof_split_by_day(spark):
    probes = spark.createDataFrame([(1, 7, 100), (2, 7, 86_400_000 * 3 + 5), (3, 8, 50), (4, 7, 200)],
                                   "pid bigint, k bigint, ts_ms bigint")
    changes_ = spark.createDataFrame([(7, 100, 1, 70), (7, 150, 2, None), (7, 86_400_000, 3, 71), (8, 60, 1, 80)],
                                     "k bigint, ts_ms bigint, seq bigint, owner bigint")
    for bucket_ms in (86_400_000, 3_600_000, 7):
        got = {r["pid"]: r["owner"] for r in asof_latest(probes, changes_, "k", "owner", "pid", bucket_ms=bucket_ms).collect()}
        assert got == {1: 70, 2: 71, 3: None, 4: None}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_counts_within_two_percent(spark, sf):
    folder = data_dir(sf)
    est = quality.approx_kpi_distinct_counts(spark, folder).first()
    for col, table, key in (("customers", "raw_customers", "customer_id"), ("accounts", "raw_account", "account_id"),
                            ("transactions", "raw_transactions", "transaction_id")):
        exact = src.read_table(spark, folder, table).select(key).distinct().count()
        assert abs(est[col] - exact) <= 0.02 * exact
    exact_days = {r["day"]: r["n"] for r in src.raw_log(spark, folder, "account").where("op = 'u'")
                  .groupBy(F.date_from_unix_date(F.floor(F.col("ts_ms") / 86400000).cast("int")).alias("day"))
                  .agg(F.count_distinct("account_id").alias("n")).collect()}
    got = {r["day"]: r["active_accounts"] for r in ledger.approx_daily_active_accounts(spark, folder).collect()}
    assert set(got) == set(exact_days)
    assert all(abs(got[d] - exact_days[d]) <= 0.02 * exact_days[d] for d in got)


def test_bootstrap_parts(spark):
    folder = data_dir("sf0.01")
    out = changes.cdc_bootstrap(spark, folder)
    snap = out.where("origin = 'snapshot'")
    assert snap.count() == src.raw_log(spark, folder, "account").where("op != 'd'").select("account_id").distinct().count()
    assert snap.where("op != 'r' OR ts_ms != 1779408000000").count() == 0
    streamed = out.where("origin = 'stream'")
    deletes = streamed.where("op = 'd'")
    assert deletes.where("customer_id IS NOT NULL OR account_id IS NULL").count() == 0


def streams_landed_accounts(spark, folder):
    m = src.change_messages(spark, folder)
    return msg.decode(m).where("table_name = 'account'").count()


def test_bootstrap_matches_duckdb(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    snap = con.sql(f"""
        SELECT account_id, customer_id, account_type, balance, currency, 'r', 1779408000000, 'snapshot'
        FROM read_parquet('{os.path.join(folder, "raw_account.parquet")}') WHERE op IS DISTINCT FROM 'd'
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
    """).fetchall()
    out = changes.cdc_bootstrap(spark, folder)
    got_snap = [tuple(r) for r in out.where("origin = 'snapshot'").collect()]
    a, b, na, nb = diff(got_snap, snap)
    assert (na, nb) == (0, 0), (a, b)
    streamed = out.where("origin = 'stream'")
    landed = streams_landed_accounts(spark, folder)
    assert streamed.count() == landed

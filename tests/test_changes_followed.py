"""Money traced through transfers, changes followed from source to source, and erasure."""

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.jobs import coverage, dashboard, feed, ledger, models, privacy, recovery
from ledgerline.jobs.landing import landed_rows
from ledgerline.operators.transfers import loops, trace
from ledgerline.sources import tables as src


def plain_trace(transactions, deposits):
    out = []
    for d in deposits:
        reached = {d[1]: (d[0], None)}
        for t, kind, source, target in sorted(transactions, key=lambda r: r[0]):
            if kind == "transfer" and None not in (source, target) and target not in reached and source in reached and reached[source][0] < t:
                reached[target] = (t, source)
        out += [(d[0], account, *by) for account, by in reached.items()]
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_money_trace_equals_a_pass_in_order(spark, sf):
    folder = data_dir(sf)
    current = ledger._typed_transactions(spark, folder).select("transaction_id", "transaction_type", "account_id", "related_account_id", "amount").collect()
    largest = sorted((-r[4], r[0], r[2]) for r in current if r[1] == "deposit" and r[2] is not None and r[4] is not None)[:10]
    want = plain_trace([tuple(r)[:4] for r in current], [(i, account) for _, i, account in largest])
    a, b, na, nb = diff([tuple(r) for r in ledger.money_trace(spark, folder).collect()], want)
    assert (na, nb) == (0, 0), (a, b)


def test_a_long_way_round_may_arrive_first(spark):
    # Made-up transfers: account 4 is reached by the chain before the direct transfer.
    rows = [(1, "deposit", 1, None), (2, "transfer", 1, 2), (3, "transfer", 2, 3), (4, "transfer", 3, 4), (9, "transfer", 1, 4), (5, "transfer", 4, 5),
            (0, "transfer", 1, 6), (10, "transfer", 7, 8), (11, "transfer", 5, 1)]
    df = spark.createDataFrame(rows, "transaction_id bigint, transaction_type string, account_id bigint, related_account_id bigint")
    got = trace(df, df.where("transaction_type = 'deposit'")).collect()
    assert sorted(tuple(r)[1:3] for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert sorted(map(str, got)) == sorted(str(r) for r in got) and len(got) == len(plain_trace(rows, [(1, 1)]))


def plain_loops(rows):
    rows = sorted((i, a, b, m) for i, a, b, m in rows if None not in (a, b) and a != b)
    best = {}
    for n, (i, a, b, m) in enumerate(rows):
        for k in range(n + 1, len(rows)):
            j, c, d, last = rows[k]
            if (c, d) == (b, a):
                best[j] = max(best.get(j, (0,)), (i, j, a, m, last))
            elif c == b:
                for z, e, f, last in rows[k + 1 :]:
                    if (e, f) == (d, a):
                        best[z] = max(best.get(z, (0,)), (i, j, a, m, last))
    return {(z, a, i, j, m, last) for z, (i, j, a, m, last) in best.items()}


def test_loops_equal_all_chains(spark):
    # Made-up transfers among a few accounts; account 0 is one side of most of them.
    r = random.Random(5)
    rows = [(i * 3, 0 if r.random() < 0.5 else r.randrange(12), r.choice([None, 0, *range(12)]), Decimal(r.randrange(9999)) / 100) for i in range(160)]
    df = spark.createDataFrame([(*x, "transfer") for x in rows] + [(1, 1, 2, None, "deposit")],
                               "transaction_id bigint, account_id bigint, related_account_id bigint, amount decimal(18,2), transaction_type string")
    got = [tuple(x) for x in loops(df.repartition(6)).collect()]
    want = plain_loops(rows)
    assert len(got) == len(want) > 50 and set(got) == want
    assert loops(df.where("transaction_type = 'deposit'")).isEmpty()


def test_changes_of_a_table_do_not_meet_in_one_task(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = coverage.change_coverage(spark, data_dir("sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_lost_change_is_listed_with_its_message(spark, scratch):
    # A made-up message with a change that neither bucket nor raw table has, older than what landed.
    folder = data_dir("sf0.001")
    for t in (*S.RAW_TABLE.values(), "landed_files"):
        os.symlink(os.path.join(folder, f"{t}.parquet"), os.path.join(scratch, f"{t}.parquet"))
    newest = landed_rows(spark, folder, "customers").agg(F.max("ts_ms")).first()[0]
    rows = [("banking.public.customers", 0, 10**9 + i, None, None,
             f'{{"after": {{"customer_id": 1}}, "source": {{"lsn": {10**12 + i}}}, "op": "u", "ts_ms": {newest + late}}}'.encode()) for i, late in enumerate([-1, 0])]
    made = spark.createDataFrame(rows, S.CHANGE_MESSAGES)
    src.change_messages(spark, folder).unionByName(made).write.parquet(os.path.join(scratch, "change_messages.parquet"))
    assert [tuple(r) for r in coverage.lost_changes(spark, scratch).collect()] == [("customers", 10**12, "banking.public.customers", 0, 10**9)]


def test_erasing_twice_changes_nothing(spark, scratch):
    folder = data_dir("odd")
    once = privacy.erase_deleted_customers(spark, folder, os.path.join(scratch, "once"))
    os.symlink(os.path.join(folder, "refresh_runs.parquet"), os.path.join(scratch, "once", "refresh_runs.parquet"))
    twice = privacy.erase_deleted_customers(spark, os.path.join(scratch, "once"), os.path.join(scratch, "twice"))
    a, b, na, nb = diff([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
    assert (na, nb) == (0, 0), (a, b)
    assert once.count() == src.raw_log(spark, folder, "customers").count()
    history = spark.read.parquet(os.path.join(scratch, "once", "customer_history.parquet"))
    gone = privacy.deleted_customers(src.raw_log(spark, folder, "customers"))
    assert gone.count() > 0
    assert history.join(gone, "customer_id", "left_semi").where("coalesce(first_name, last_name, email) is not null").count() == 0


def test_change_feed_adds_up_to_the_fact(spark, scratch):
    folder = data_dir("odd")
    changes = feed.fact_change_feed(spark, folder, scratch)
    newest = F.max(F.struct("run_id", *S.FACT_COLUMNS[1:])).alias("f")
    last = src.refresh_runs(spark, folder).where("state = 'success'").agg(F.max("run_at")).first()[0]
    want = models.fct_transactions(spark, folder).where(F.col("event_time") <= F.lit(last)).count()
    assert changes.groupBy("transaction_id").agg(newest).count() == want
    again = feed.fact_change_feed(spark, folder, scratch)
    a, b, na, nb = diff([tuple(r) for r in again.collect()], [tuple(r) for r in changes.collect()])
    assert (na, nb) == (0, 0), (a, b)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_restored_tables(spark, sf, scratch):
    folder = data_dir(sf)
    outcomes = recovery.restore_source_tables(spark, folder, out=scratch)
    got = {(r["table_name"], r["key_id"]): r["outcome"] for r in outcomes.collect()}
    assert len(got) == outcomes.count() and set(got.values()) >= {"deleted", "invalid", "orphan", "restored"}
    for t in S.TABLES:
        rows = spark.read.parquet(os.path.join(scratch, t))
        assert rows.columns == S.ROW_COLUMNS[t]
        assert {str(r[0]) for r in rows.select(S.PRIMARY_KEY[t]).collect()} == {k for (name, k), o in got.items() if name == t and o == "restored"}
    rejected = spark.read.parquet(os.path.join(scratch, "rejected", "account")).where("outcome = 'orphan'").collect()
    assert all(got.get(("customers", str(r["customer_id"]))) != "restored" for r in rejected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_segments_are_compact(spark, sf):
    rows = dashboard.customer_segments(spark, data_dir(sf)).toPandas()
    import numpy as np
    x = np.log1p(np.maximum(rows[["transactions", "volume", "balance"]].astype(float), 0))
    x = ((x - x.mean()) / x.std()).to_numpy()
    assert set(rows["segment"]) == {1, 2, 3, 4, 5} and rows["customer_id"].is_unique
    means = np.array([x[rows["segment"] == k].mean(0) for k in range(1, 6)])
    nearest = ((x[:, None] - means) ** 2).sum(2).argmin(1) + 1
    assert (nearest != rows["segment"]).mean() <= 0.01
    volumes = rows["volume"].astype(float).groupby(rows["segment"]).mean()
    assert volumes.is_monotonic_increasing
    assert (rows.groupby(["transactions", "volume", "balance"])["segment"].nunique() == 1).all()

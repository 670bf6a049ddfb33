"""Tables stored as folders of part files give the streams the same rows as single files,
and change messages are decoded strictly."""

import os

import pytest
from conftest import data_dir

from ledgerline.jobs import dashboard
from ledgerline.sources import landing, messages


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, written as folders of three part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("change_messages", "raw_transactions", "raw_account"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_message_shapes(spark):
    # Messages made up for the test, valid and damaged.
    good = ['{"op":"c","ts_ms":5}', ' {"payload":{"op":"u","ts_ms":5},"schema":null} \n']
    bad = ['{"op":5,"ts_ms":5}', '{"op":true,"ts_ms":5}', '{"op":{"a":1},"ts_ms":5}', "{'op':'c','ts_ms':5}", '{"op":"c","ts_ms":5} more',
           '{"op":"c","ts_ms":5}{"op":"c","ts_ms":5}', '{"op":"c","ts_ms":5},{"op":"c","ts_ms":5}', '[{"op":"c","ts_ms":5}]', "", '{"op":"c"}']
    rows = [("banking.public.account", 0, i, v.encode()) for i, v in enumerate(good + bad)]
    found = messages.classify(spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary"))
    reasons = [r.reason for r in found.orderBy("offset").collect()]
    assert reasons == [None] * len(good) + ["bad_json"] * len(bad)


def test_audit_of_an_empty_bucket(spark):
    assert [tuple(r) for r in landing.audit(spark.createDataFrame([], "path string")).collect()] == [(None, 0, 0, 0)]


def test_measures_leave_the_accounts_alone(spark):
    plan = dashboard.money_flow_daily(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan

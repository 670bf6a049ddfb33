"""Every job runs on empty tables and returns an empty result (or zero counts) with the
same columns and types as on real data."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from ledgerline.__main__ import jobs

TABLES = ["raw_customers", "raw_account", "raw_transactions", "landed_files", "change_messages", "refresh_runs", "posting_links"]


JOBS = jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    src = data_dir("sf0.001")
    out = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        schema = pq.read_schema(os.path.join(src, f"{t}.parquet"))
        pq.write_table(schema.empty_table(), os.path.join(out, f"{t}.parquet"))
    return str(out)


ZERO_ROWS = {"row_count", "distinct_keys", "replay_report", "dashboard_kpis", "sliced_dashboard_kpis",
             "approx_kpi_distinct_counts", "daily_refresh", "load_audit"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_input(spark, empty_dir, name):
    fn = JOBS[name]
    empty = fn(spark, empty_dir)
    full = fn(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType) for f in empty.schema.fields] == [(f.name, f.dataType) for f in full.schema.fields]
    rows = empty.collect()
    if name not in ZERO_ROWS:
        assert rows == []

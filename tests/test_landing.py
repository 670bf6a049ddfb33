"""Landed objects: typing across drifted files, whole-file rejection, once-only loading."""

import datetime as dt
import decimal
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.jobs import landing as J
from ledgerline.sources import landing as LD

BUCKET = "s3a://lake-landing"


def obj(table, name, arrays):
    buf = io.BytesIO()
    pq.write_table(pa.table(arrays), buf)
    return (f"{BUCKET}/{table}/{name}", dt.datetime(2026, 5, 23), len(buf.getvalue()), buf.getvalue())


def made_up_objects():
    # Made-up landing objects for the test: drifted id types, renamed, missing and extra
    # columns, a balance too large for decimal(10,2), a truncated object and a text note.
    ts = pa.array([1779500000000, 1779500000001], pa.int64())
    seq = pa.array([10, 11], pa.int64())
    common = {"op": pa.array(["c", "u"]), "ts_ms": ts, "seq": seq}
    objs = [
        obj("transactions", "transactions_a.parquet", {
            "transaction_id": pa.array([1, 2], pa.int64()), "account_id": pa.array([7, 8], pa.int64()),
            "run_type": pa.array(["transfer", "deposit"]), "amount": pa.array([75.0, 12.345]),
            "related_account_id": pa.array([7.0, None]), "status": pa.array(["COMPLETED", None]),
            "created_at": pa.array(["2024-01-02T00:00:00.000000Z", None]), **common}),
        obj("transactions", "transactions_b.parquet", {
            "TRANSACTION_ID": pa.array([3, 4], pa.int64()), "account_id": pa.array([None, None], pa.null()),
            "run_type": pa.array(["deposit", "deposit"]), "amount": pa.array([1.0, 2.0]),
            "related_account_id": pa.array([None, None], pa.null()), "source_lsn": pa.array([5, 6]), **common}),
        obj("transactions", "transactions_c.parquet", {
            "transaction_id": pa.array([5, 6], pa.int64()), "account_id": pa.array([7.5, 8.0]),
            "run_type": pa.array(["deposit", "deposit"]), "amount": pa.array([1.0, 2.0]), **common}),
        obj("account", "account_a.parquet", {
            "account_id": pa.array([7, 8], pa.int64()), "customer_id": pa.array([1.0, None]),
            "account_type": pa.array(["current", "savings"]), "balance": pa.array([100.0, 1e9]),
            "currency": pa.array(["USD", "USD"]), **common}),
        obj("account", "account_b.parquet", {
            "account_id": pa.array([9, 10], pa.int64()), "customer_id": pa.array([1, 2], pa.int64()),
            "account_type": pa.array(["current", "savings"]), **common}),
        obj("customers", "customers_a.parquet", {
            "customer_id": pa.array([7, 8], pa.int64()), "first_name": pa.array(["Ada ", "BEN"]),
            "last_name": pa.array(["Obi", "Roy"]), "email": pa.array(["a@x", None]), **common}),
    ]
    broken = obj("customers", "customers_broken.parquet", {"customer_id": pa.array([1])})
    objs.append((broken[0], broken[1], 10, broken[3][:10]))
    objs.append((f"{BUCKET}/customers/_upload_note.txt", dt.datetime(2026, 5, 23), 5, b"notes"))
    return objs


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(made_up_objects(), S.LANDED_FILES)


def outcomes_of(df):
    return {r["path"].rsplit("/", 1)[1]: (r["outcome"], r["rows"]) for r in df.collect()}


def test_outcomes_and_rejections(spark, landed, scratch):
    got = outcomes_of(J.load_landed(spark, landed, scratch))
    assert got == {
        "transactions_a.parquet": ("loaded", 2), "transactions_b.parquet": ("loaded", 2),
        "transactions_c.parquet": ("rejected", 0), "account_a.parquet": ("rejected", 0),
        "account_b.parquet": ("loaded", 2), "customers_a.parquet": ("loaded", 2),
        "customers_broken.parquet": ("rejected", 0), "_upload_note.txt": ("skipped", 0)}


def test_typed_rows(spark, landed):
    decoded = LD.decode_objects(landed)
    txn = {r["transaction_id"]: r for r in LD.loaded_values(decoded, "transactions").collect()}
    assert set(txn) == {1, 2, 3, 4}
    assert txn[1]["related_account_id"] == 7 and txn[1]["amount"] == decimal.Decimal("75.00")
    assert txn[2]["amount"] == decimal.Decimal("12.35")
    assert txn[1]["created_at"] == dt.datetime(2024, 1, 2)
    assert txn[3]["account_id"] is None and txn[3]["status"] is None
    assert txn[1]["event_time"] == dt.datetime(2026, 5, 23, 1, 33, 20)
    cust = {r["customer_id"]: r for r in LD.loaded_values(decoded, "customers").collect()}
    assert set(cust) == {"7", "8"} and cust["7"]["first_name"] == "Ada " and cust["8"]["email"] is None


def test_load_runs_once(spark, landed, scratch):
    first = J.load_landed(spark, landed, scratch)
    assert first.count() == 8
    rows_before = J.committed_rows(spark, scratch, "transactions").count()
    assert J.load_landed(spark, landed, scratch).count() == 0
    assert J.committed_rows(spark, scratch, "transactions").count() == rows_before
    extra = obj("transactions", "transactions_new.parquet", {
        "transaction_id": pa.array([99], pa.int64()), "op": pa.array(["c"]),
        "ts_ms": pa.array([1779500000000], pa.int64()), "seq": pa.array([99], pa.int64())})
    more = landed.unionByName(spark.createDataFrame([extra], S.LANDED_FILES))
    again = outcomes_of(J.load_landed(spark, more, scratch))
    assert again == {"transactions_new.parquet": ("loaded", 1)}
    assert J.committed_rows(spark, scratch, "transactions").count() == rows_before + 1


def test_defaults_only_for_missing_columns(spark, landed):
    decoded = LD.decode_objects(landed)
    acct = {r["account_id"]: r for r in LD.loaded_values(decoded, "account", with_kinds=True).collect()}
    assert set(acct) == {9, 10} and acct[9]["kind_balance"] is None and acct[9]["kind_account_id"] == "integer"


def brute_force_rows(folder, table):
    """Independent decode with pyarrow and Python decimals."""
    objects = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    schema = S.RAW_SCHEMA[table]
    out = []
    for o in objects:
        path = o["path"]
        if path.split("://", 1)[1].split("/")[1] != table or not path.endswith(".parquet"):
            continue
        try:
            t = pq.read_table(io.BytesIO(o["content"]))
        except Exception:
            continue
        cols = {}
        for i, f in enumerate(t.schema):
            cols.setdefault(f.name.lower(), t.column(i).to_pylist())
        rows, bad = [], False
        for r in range(t.num_rows):
            row = [path]
            for f in schema.fields:
                v = cols.get(f.name, [None] * t.num_rows)[r]
                if f.name == "event_time":
                    ts = cols["ts_ms"][r]
                    v = None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
                elif v is None:
                    pass
                elif f.name == "created_at":
                    v = dt.datetime.fromisoformat(v.replace("Z", "+00:00")).replace(tzinfo=None)
                elif f.dataType.typeName() == "decimal":
                    d = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
                    if d.adjusted() + 1 > f.dataType.precision - 2:
                        bad = True
                    v = d
                elif f.name.endswith("_id") or f.name in ("ts_ms", "seq"):
                    if float(v) != int(v):
                        bad = True
                    v = int(v)
                    if f.dataType.typeName() == "string":
                        v = str(v)
                row.append(v)
            rows.append(tuple(row))
        if not bad:
            out.extend(rows)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", S.TABLES)
def test_landed_rows_match_brute_force(spark, sf, table):
    folder = data_dir(sf)
    df = J.landed_rows(spark, folder, table)
    want = brute_force_rows(folder, table)
    a, b, na, nb = diff([tuple(r) for r in df.collect()], want)
    assert (na, nb) == (0, 0), (a, b)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_outcomes_count_rows(spark, sf, scratch):
    folder = data_dir(sf)
    out = J.landed_files_load(spark, folder, scratch)
    loaded = out.where(F.col("outcome") == "loaded").agg(F.sum("rows")).first()[0] or 0
    total = sum(len(brute_force_rows(folder, t)) for t in S.TABLES)
    assert loaded == total
    assert out.count() == spark.read.parquet(os.path.join(folder, "landed_files.parquet")).count()


def test_audit_laws(spark):
    out = J.load_audit(spark, data_dir("sf0.01")).collect()
    total = [r for r in out if r["table_name"] is None][0]
    parts = [r for r in out if r["table_name"] is not None]
    assert all(r["files"] == r["parquet_files"] + r["skipped_files"] for r in out)
    assert total["files"] == sum(r["files"] for r in parts)


def test_preview_is_smallest_seq(spark):
    folder = data_dir("sf0.01")
    got = J.file_preview(spark, folder).collect()
    want = sorted((r for r in brute_force_rows(folder, "transactions")
                   if r[0].rsplit("/", 1)[1].startswith("transactions_20260524_")),
                  key=lambda r: (r[-1] is None, r[-1]))[:5]
    assert [r["seq"] for r in got] == [r[-1] for r in want]


def readable_objects(folder):
    for o in pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist():
        if not o["path"].endswith(".parquet"):
            continue
        try:
            yield o, pq.read_table(io.BytesIO(o["content"]))
        except Exception:
            continue


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_schema_drift_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    want = {}
    for o, t in readable_objects(folder):
        table = o["path"].split("://", 1)[1].split("/")[1]
        types = {}
        for f in t.schema:
            types.setdefault(f.name.lower(), f.type)
        for c in LD.DRIFT_COLUMNS.get(table, []):
            ty = types.get(c)
            kind = ("missing" if ty is None else "integer" if pa.types.is_integer(ty)
                    else "floating" if pa.types.is_floating(ty) else "null" if pa.types.is_null(ty) else str(ty))
            want[(table, c, kind)] = want.get((table, c, kind), 0) + 1
    got = {(r["table_name"], r["column_name"], r["kind"]): r["files"] for r in J.landed_schema_drift(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_late_changes_match_brute_force(spark, sf):
    folder = data_dir(sf)
    want = []
    for t in S.TABLES:
        newest = max(r["ts_ms"] for r in pq.read_table(os.path.join(folder, f"{S.RAW_TABLE[t]}.parquet"),
                                                       columns=["ts_ms"]).to_pylist())
        names = [f.name for f in S.RAW_SCHEMA[t].fields]
        for r in brute_force_rows(folder, t):
            row = dict(zip(["path", *names], r))
            if row["ts_ms"] is not None and row["ts_ms"] < newest:
                key = row[S.PRIMARY_KEY[t]]
                want.append((t, row["path"], None if key is None else int(key), row["seq"], row["ts_ms"], newest - row["ts_ms"]))
    got = [tuple(r) for r in J.late_landed_changes(spark, folder).collect()]
    a, b, na, nb = diff(got, want)
    assert (na, nb) == (0, 0), (a, b)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_defaults_match_brute_force(spark, sf):
    folder = data_dir(sf)
    now = dt.datetime(2026, 6, 1)
    present = {}
    for o, t in readable_objects(folder):
        present[o["path"]] = {f.name.lower() for f in t.schema}
    want = []
    for table, key, cols in (("account", "account_id", {"balance": decimal.Decimal("0.00"), "currency": "USD"}),
                             ("transactions", "transaction_id", {"status": "COMPLETED"})):
        names = [f.name for f in S.RAW_SCHEMA[table].fields]
        for r in brute_force_rows(folder, table):
            row = dict(zip(["path", *names], r))
            have = present[row["path"]]
            filled = {c: (row[c] if c in have else d) for c, d in cols.items()}
            created = row["created_at"] if "created_at" in have else now
            want.append((table, row["path"], row[key], row["seq"], filled.get("balance"), filled.get("currency"),
                         filled.get("status"), created))
    got = [tuple(r) for r in J.apply_defaults(spark, folder).collect()]
    a, b, na, nb = diff(got, want)
    assert (na, nb) == (0, 0), (a, b)


def test_reads_a_bucket_folder(spark, scratch):
    # Made-up local bucket with one object per table folder and a text note.
    for path, _, _, content in made_up_objects():
        if "broken" in path:
            continue
        rel = path.split("://", 1)[1].split("/", 1)[1]
        os.makedirs(os.path.join(scratch, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(scratch, rel), "wb") as fh:
            fh.write(content)
    objects = LD.landing_objects(spark, scratch)
    assert objects.columns == ["path", "modification_time", "length", "content"]
    got = outcomes_of(J.load_landed(spark, objects, os.path.join(scratch, "_target")))
    assert got["transactions_a.parquet"] == ("loaded", 2) and got["account_a.parquet"] == ("rejected", 0)
    assert "_upload_note.txt" not in got
    tables = {r["table_name"] for r in LD.audit(objects).collect()}
    assert tables == {"customers", "account", "transactions", None}


def test_money_is_rounded_once(spark):
    rows = spark.createDataFrame([("1.00499999999999",), ("0.0049999999999999996",), ("1.005",), ("1e-05",), ("9999999999999999.0",), ("1e+16",)], "v string")
    got = [r[0] for r in rows.select(LD._money(F.col("v"), S.MONEY_AMOUNT)).collect()]
    assert got == [decimal.Decimal(x) for x in ("1.00", "0.00", "1.01", "0.00", "9999999999999999.00")] + [None]

"""Landed Parquet objects: decoding, typing, whole-file rejection and the once-only load.

Objects arrive as rows `(path, modification_time, length, content)`, one per object in the
landing bucket, under `<scheme>://<bucket>/<table>/<object>`. Each `.parquet` object holds
changes of one table with a schema inferred when it was written, so types drift between
objects: ids are integers, doubles (when some are null) or of null type, money is a double
and created_at is text.

Decoding is the only Python step: a `mapInArrow` helper reads each object's bytes with
Arrow and casts its columns to text, plus one header row per object with the physical kind
of every column; the work per object is a few column casts, not a loop over rows. Spark then does the rest with built-in expressions: column matching by
lower-case name, exact conversion to the raw-table types, the per-value fit checks and the
whole-file verdict (a window over the object's rows).
"""

from __future__ import annotations

import io

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas as S
from ledgerline.functions.columns import file_name, instant, landing_table

# Every raw-table column a landed object may carry, lower case (event_time is recomputed).
VALUE_COLUMNS = sorted({c for t in S.TABLES for c in S.ROW_COLUMNS[t]} | {"op", "ts_ms", "seq"})

DECODED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    *[T.StructField(c, T.StringType()) for c in VALUE_COLUMNS],
    # Header rows: the physical kind of each known column in the object, null if absent.
    *[T.StructField(f"kind_{c}", T.StringType()) for c in VALUE_COLUMNS],
])


def _kind(arrow_type) -> str:
    import pyarrow as pa
    if pa.types.is_integer(arrow_type):
        return "integer"
    if pa.types.is_floating(arrow_type):
        return "floating"
    if pa.types.is_null(arrow_type):
        return "null"
    return str(arrow_type)


def _decode_object(path: str, content: bytes, schema):
    """One object as an Arrow record batch: a header row (kinds) and one text row per
    stored row. Whole columns are cast to text at once; unreadable objects give a header
    with readable false."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    def unreadable():
        cols = {f.name: pa.nulls(1, f.type) for f in schema}
        cols["path"] = pa.array([path], pa.string())
        cols["readable"] = pa.array([False])
        return pa.RecordBatch.from_pydict(cols, schema=schema)

    try:
        table = pq.read_table(io.BytesIO(content))
    except Exception:
        return unreadable()
    names = {}
    for i, field in enumerate(table.schema):
        names.setdefault(field.name.lower(), i)
    n = table.num_rows
    cols = {
        "path": pa.repeat(pa.scalar(path, pa.string()), n + 1),
        "row_no": pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(range(n), pa.int64())]),
        "readable": pa.repeat(pa.scalar(True), n + 1),
    }
    for c in VALUE_COLUMNS:
        if c in names:
            column = table.column(names[c])
            try:
                text = pc.cast(column, pa.string()).combine_chunks()
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                return unreadable()
            cols[c] = pa.concat_arrays([pa.nulls(1, pa.string()), text])
            cols[f"kind_{c}"] = pa.concat_arrays([pa.array([_kind(column.type)]), pa.nulls(n, pa.string())])
        else:
            cols[c] = pa.nulls(n + 1, pa.string())
            cols[f"kind_{c}"] = pa.nulls(n + 1, pa.string())
    return pa.RecordBatch.from_pydict(cols, schema=schema)


def decode_batches(batches):
    """mapInArrow helper: for each object in each batch, its header and text rows.

    Doubles become their shortest round-trip text, integers their digits, so Spark can
    convert them to decimals and ids exactly.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(DECODED)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield _decode_object(path, contents[i].as_py(), schema)


def is_parquet(path: str | Column = "path") -> Column:
    """True for paths ending in .parquet (lower case)."""
    return F.col(path).endswith(".parquet") if isinstance(path, str) else path.endswith(".parquet")


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def decode_objects(landed: DataFrame) -> DataFrame:
    """Header and value rows of every `.parquet` object (see `decode_batches`).

    The Arrow batches handed to the helper are bounded by rows and by bytes
    (spark.sql.execution.arrow.maxBytesPerBatch), so large objects cannot pile up in one
    worker."""
    ship_by_value(__name__)
    return (landed.where(is_parquet("path")).select("path", "content")
            .mapInArrow(decode_batches, DECODED))


# --- typing and fit checks -------------------------------------------------------------

def _whole(text: Column) -> Column:
    """An id from text: integer digits or a whole double; null if it does not fit bigint."""
    v = text.try_cast(T.DecimalType(38, 9))
    return F.when(v == F.floor(v), v.try_cast(T.LongType()))


def _money(text: Column, dtype: T.DecimalType) -> Column:
    """Money from the shortest text of the stored double, rounded to cents.

    22 places hold every digit that a double has from half a cent up, so it is rounded once.
    """
    return F.round(text.try_cast(T.DecimalType(38, 22)), 2).try_cast(dtype)


def typed_values(decoded: DataFrame, table: str, keep_headers: bool = False) -> DataFrame:
    """Value rows of one table's objects typed like its raw change log, with `_bad` set on a
    row holding a non-null value that does not fit its raw column. With `keep_headers` the
    objects' header rows (row_no null, all values null) stay, with their kind columns."""
    schema = S.RAW_SCHEMA[table]
    rows = decoded.where(landing_table("path") == table)
    if not keep_headers:
        rows = rows.where(F.col("row_no").isNotNull())
    cols, bad = [], F.lit(False)
    for f in schema.fields:
        if f.name == "event_time":
            continue
        text = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            v = _money(text, f.dataType)
        elif f.name == "created_at":
            v = F.try_to_timestamp(text)
        elif isinstance(f.dataType, T.LongType) or (table == "customers" and f.name == "customer_id"):
            v = _whole(text)
        else:
            v = text
        bad = bad | (text.isNotNull() & v.isNull())
        if f.name == "customer_id" and table == "customers":
            v = v.cast("string")
        cols.append(v.cast(f.dataType).alias(f.name))
    kinds = [f"kind_{c}" for c in VALUE_COLUMNS] if keep_headers else []
    out = rows.select("path", "row_no", *cols, bad.alias("_bad"), *kinds)
    return out.withColumn("event_time", instant("ts_ms")).select(
        "path", "row_no", *[f.name for f in schema.fields], "_bad", *kinds)


def verdicts(decoded: DataFrame) -> DataFrame:
    """Per decoded object: readable, and rejected when unreadable or holding a bad value.

    Values are typed per table and the bad flags reduced per path; the reduction has a
    map-side partial step, so one row per object and task is shuffled.
    """
    flags = None
    for t in S.TABLES:
        f = typed_values(decoded, t).select("path", F.col("_bad"))
        flags = f if flags is None else flags.unionByName(f)
    per_path = flags.groupBy("path").agg(F.max("_bad").alias("_any_bad"))
    headers = decoded.where(F.col("row_no").isNull()).select("path", "readable")
    return (headers.join(per_path, "path", "left")
            .select("path", "readable",
                    (~F.col("readable") | F.coalesce(F.col("_any_bad"), F.lit(False))).alias("rejected")))


def loaded_values(decoded: DataFrame, table: str, with_kinds: bool = False) -> DataFrame:
    """Typed rows of one table from the objects a load accepts (no bad value anywhere).

    The file verdict is a window over the object's rows, so the rows are shuffled by path
    once and never joined back to a per-file table. With `with_kinds` the object's column
    kinds (from its header row) are carried to every row by the same window.
    """
    rows = typed_values(decoded, table, keep_headers=with_kinds)
    w = Window.partitionBy("path")
    rows = rows.withColumn("_file_bad", F.max("_bad").over(w))
    if with_kinds:
        for c in VALUE_COLUMNS:
            rows = rows.withColumn(f"kind_{c}", F.first(f"kind_{c}", ignorenulls=True).over(w))
        rows = rows.where(F.col("row_no").isNotNull())
    return rows.where(~F.col("_file_bad")).drop("_bad", "_file_bad")


def outcomes(landed: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per object: table_name, outcome (skipped / rejected / loaded) and rows loaded."""
    v = verdicts(decoded)
    counts = (decoded.where(F.col("row_no").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("_n")))
    objs = landed.select("path")
    j = objs.join(v, "path", "left").join(counts, "path", "left")
    outcome = (F.when(~is_parquet("path"), "skipped").when(F.col("rejected"), "rejected").otherwise("loaded"))
    rows = F.when((outcome == "loaded") & landing_table("path").isin(list(S.TABLES)), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return j.select("path", landing_table("path").alias("table_name"), outcome.alias("outcome"), rows.alias("rows"))


def audit(landed: DataFrame) -> DataFrame:
    """Objects per table and overall (table_name null): all, Parquet, and skipped ones."""
    p = landed.select(landing_table("path").alias("table_name"), is_parquet("path").alias("_pq"))
    counts = [F.count(F.lit(1)).alias("files"), F.count_if("_pq").alias("parquet_files"),
              F.count_if(~F.col("_pq")).alias("skipped_files")]
    # The total is an aggregate of its own, as an empty bucket has one too.
    total = p.agg(*counts).select(F.lit(None).cast("string").alias("table_name"), "files", "parquet_files", "skipped_files")
    return p.where(F.col("table_name").isNotNull()).groupBy("table_name").agg(*counts).unionByName(total)


# Id and money columns whose physical type drifts between objects.
DRIFT_COLUMNS = {
    "customers": ["customer_id"],
    "account": ["account_id", "customer_id", "balance"],
    "transactions": ["transaction_id", "account_id", "related_account_id", "amount"],
}


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Objects per table, column and physical kind (integer, floating, null or missing).

    Each readable object's header row is exploded into its table's (column, kind) pairs in
    one pass, then counted.
    """
    table = landing_table("path")
    pairs = None
    for t, cols in DRIFT_COLUMNS.items():
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.coalesce(F.col(f"kind_{c}"), F.lit("missing")).alias("kind")) for c in cols])
        pairs = F.when(table == t, arr) if pairs is None else pairs.when(table == t, arr)
    h = decoded.where(F.col("row_no").isNull() & F.col("readable"))
    return (h.select(table.alias("table_name"), F.explode(pairs).alias("p"))
            .groupBy("table_name", "p.column_name", "p.kind").agg(F.count(F.lit(1)).alias("files")))


def preview(decoded: DataFrame, pattern: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest seq among readable transaction objects whose file name
    matches `pattern` (rows without seq last, then by file name and transaction id).

    Values are typed as a load would type them, but nothing is appended and no verdict is
    needed. The name filter runs before decoding, so only matching objects are read.
    """
    rows = typed_values(decoded, "transactions").withColumn("file_name", file_name("path"))
    rows = rows.where(F.col("file_name").rlike(pattern))
    return (rows.orderBy(F.col("seq").asc_nulls_last(), "file_name", F.col("transaction_id").asc_nulls_last())
            .limit(n).select("file_name", "transaction_id", "account_id", "run_type", "amount",
                             "related_account_id", "seq"))


def landing_objects(spark, bucket_root: str, table: str | None = None) -> DataFrame:
    """Objects under a landing prefix as `(path, modification_time, length, content)` rows,
    read recursively with the binaryFile source (the shape the load jobs take).

    Spark's file listing leaves out names starting with `_` or `.`, so stray notes such as
    `_upload_*.txt` are not listed here; they would be skipped by a load anyway, but an
    audit of this listing does not count them.
    """
    from ledgerline.session import join_path

    root = join_path(bucket_root, table) if table else bucket_root
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))

"""Rewriting the landing bucket's many small objects as few large files with one schema.

Files lie in `<target>/runs/<run>/<table>/day=<UTC date>/part=<n>`. A run's last write is one
small file in `<target>/published`; the newest of these names the run that readers take, so a run
that broke off or failed its check leaves nothing that counts. The landed objects stay.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas as S
from ledgerline.functions.columns import landing_table, utc_day_of_millis
from ledgerline.operators.running import running
from ledgerline.session import join_path, run_dir
from ledgerline.sources import landing as LD
from ledgerline.sources import tables as src
from ledgerline.storage import file_names, read_text, write_once

PUBLISHED = "published"
MAX_ROWS_PER_FILE = 1_000_000


def _hash_total(*columns: str):
    """Equal for equal rows in any order; a lost, added or changed row alters it."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def _columns(table: str) -> list[str]:
    return ["path", *S.RAW_SCHEMA[table].names]


def _write_table(rows: DataFrame, table: str, folder: str, max_rows: int) -> None:
    """Write one table's rows by day, in files of `max_rows` rows and one with the rest.

    Rows are numbered by object and place in it: a running total over the objects says where
    each begins, so a day of any size is cut without passing through one task. Fails if the
    written rows aren't those given.
    """
    rows = rows.withColumn("day", utc_day_of_millis("ts_ms"))
    objects = rows.groupBy("day", "path").agg(F.count("*").alias("n"), _hash_total(*_columns(table)).alias("hashes"))
    objects = running(objects, "day", [F.col("path")], {"end": F.col("n")})
    starts = objects.select(F.col("day").alias("_day"), F.col("path").alias("_path"), (F.col("end") - F.col("n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("path", "day").orderBy("row_no")) - 1
    placed = rows.withColumn("_place", place).join(starts, (F.col("path") == F.col("_path")) & F.col("day").eqNullSafe(F.col("_day")))
    placed = placed.withColumn("part", F.floor((F.col("_start") + F.col("_place")) / max_rows).cast("int"))
    placed.repartition("day", "part").sortWithinPartitions("day", "part", "path", "row_no").select(
        *_columns(table), "day", "part").write.partitionBy("day", "part").parquet(folder)
    expected = objects.agg(F.sum("n"), F.sum("hashes")).first()
    written = _read(rows.sparkSession, folder, table).agg(F.count("*"), _hash_total(*_columns(table))).first()
    if (expected[0] or 0, expected[1]) != tuple(written):
        raise RuntimeError(f"{folder} doesn't hold the landed rows: {tuple(written)} instead of {tuple(expected)}")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = T.StructType([T.StructField("path", T.StringType()), *S.RAW_SCHEMA[table].fields,
                           T.StructField("day", T.DateType()), T.StructField("part", T.IntegerType())])
    return spark.read.schema(schema).parquet(folder)


def _newest(spark: SparkSession, target: str) -> tuple[int, dict | None]:
    """How many runs were published, and what the last one says."""
    names = file_names(spark, join_path(target, PUBLISHED))
    return len(names), json.loads(read_text(spark, join_path(target, PUBLISHED, names[-1]))) if names else None


def compacted_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The landed rows of one table from the published files, with the path of their object."""
    return _read(spark, join_path(_newest(spark, target)[1]["folder"], table), table).select(*_columns(table))


def rejected_objects(spark: SparkSession, target: str) -> DataFrame:
    """Paths of the Parquet objects that a load rejects; they were not rewritten."""
    return spark.read.schema("path string").parquet(join_path(_newest(spark, target)[1]["folder"], "rejected"))


def compact(spark: SparkSession, landed: DataFrame, target: str, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrite all rows that loading `landed` appends, and return what was written.

    One row per table and day: table_name, day (UTC date of ts_ms, null without one), rows,
    objects they come from, files. Repeated changes stay repeated. Over the objects
    that the newest published run read, nothing is written.
    """
    listing = landed.agg(F.count("*"), _hash_total("path", "length", "modification_time")).first()
    inputs = f"{listing[0]} objects {listing[1]} by {max_rows}"
    number, last = _newest(spark, target)
    if last is None or last["inputs"] != inputs:
        folder = join_path(target, "runs", f"{number:08d}-{uuid.uuid4().hex[:12]}")
        staging = join_path(folder, "decoded")
        LD.decode_objects(landed).withColumn("landed_table", landing_table("path")).write.partitionBy("landed_table").parquet(staging)
        decoded = spark.read.schema(T.StructType([*LD.DECODED.fields, T.StructField("landed_table", T.StringType())])).parquet(staging)
        LD.verdicts(decoded).where("rejected").select("path").write.parquet(join_path(folder, "rejected"))
        reports = []
        for t in S.TABLES:
            _write_table(LD.loaded_values(decoded.where(F.col("landed_table") == t), t), t, join_path(folder, t), max_rows)
            reports.append(_read(spark, join_path(folder, t), t).groupBy("day").agg(
                F.count("*").alias("rows"), F.countDistinct("path").alias("objects"), F.countDistinct("_metadata.file_path").alias("files")).select(
                F.lit(t).alias("table_name"), "day", "rows", "objects", "files"))
        reports[0].unionByName(reports[1]).unionByName(reports[2]).coalesce(1).write.parquet(join_path(folder, "report"))
        last = {"inputs": inputs, "folder": folder}
        write_once(spark, join_path(target, PUBLISHED, f"{number:08d}.json"), json.dumps(last))
    return spark.read.schema("table_name string, day date, rows bigint, objects bigint, files bigint").parquet(join_path(last["folder"], "report"))


def compact_landing(spark: SparkSession, root: str, target: str | None = None, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrite the landed objects as few large files per table and day; what was written."""
    return compact(spark, src.landed_files(spark, root), target or run_dir(spark, "compacted"), max_rows)

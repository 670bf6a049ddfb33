"""Keyed tables stored as one whole copy and the changes since.

A table is a list of folders. The first holds it whole; each later one holds every row of the keys
that one run changed. Of a key, the newest folder's rows count. A run thus writes what it changed,
and an earlier list still reads the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.history import upsert

# So many keys fit in the memory of each executor (some 60 bytes each); then the large side of a join stays where it is.
FEW_KEYS = 2_000_000
# A table is written whole again when its changes hold more than this share of its rows, or so many folders.
WHOLE_AGAIN = 0.25
MOST_FOLDERS = 100


def write(df: DataFrame, path: str) -> DataFrame:
    """The rows as written to a new folder."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(rows: DataFrame, keys: DataFrame, key: str, few: bool) -> DataFrame:
    """The rows whose `key` is in the one column of `keys`; null is a key too."""
    wanted = keys.toDF("_wanted")
    return rows.join(F.broadcast(wanted) if few else wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def read_stored(spark: SparkSession, folders: list[str], key: str, only: DataFrame | None = None) -> DataFrame:
    """The current rows of a stored table, or those of the keys in the one column of `only`."""
    whole = spark.read.parquet(folders[0])
    changes = None
    for age, folder in enumerate(reversed(folders[1:])):
        part = spark.read.schema(whole.schema).parquet(folder).withColumn("_age", F.lit(age))
        changes = part if changes is None else changes.unionByName(part)
    few = False
    if only is not None:
        few = only.count() <= FEW_KEYS
        whole = with_keys(whole, only, key, few)
        changes = None if changes is None else with_keys(changes, only, key, few)
    elif changes is not None:
        few = changes.count() <= FEW_KEYS
    if changes is None:
        return whole
    newest = changes.withColumn("_rank", F.rank().over(Window.partitionBy(key).orderBy("_age"))).where("_rank = 1").drop("_rank", "_age")
    return upsert(whole, newest, key, check=False, few=few)


def add_changes(spark: SparkSession, folders: list[str], changed: DataFrame, path: str, key: str) -> list[str]:
    """The stored table with the rows `changed`, written to the folder `path`, which hold all rows of their keys."""
    if changed.isEmpty():
        return folders
    whole = spark.read.parquet(folders[0])
    changes = spark.read.schema(whole.schema).parquet(*folders[1:], path)
    if len(folders) < MOST_FOLDERS and changes.count() <= WHOLE_AGAIN * whole.count():
        return [*folders, path]
    write(read_stored(spark, [*folders, path], key), f"{path}-whole")
    return [f"{path}-whole"]

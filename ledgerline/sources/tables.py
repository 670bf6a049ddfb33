"""Batch readers for the tables of a data folder (`<root>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas as S
from ledgerline.session import join_path


def table_path(root: str, name: str) -> str:
    """Path of a table in a data folder."""
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column selection and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def raw_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The loaded change log of one source table ('customers', 'account', 'transactions')."""
    return read_table(spark, root, S.RAW_TABLE[table])


def raw_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three loaded change logs, by source table name."""
    return {t: raw_log(spark, root, t) for t in S.TABLES}


def refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    """The refresh schedule."""
    return read_table(spark, root, "refresh_runs")


def change_messages(spark: SparkSession, root: str) -> DataFrame:
    """The change stream as a table of broker rows."""
    return read_table(spark, root, "change_messages")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Objects of the landing bucket with their bytes."""
    return read_table(spark, root, "landed_files")

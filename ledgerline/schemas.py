"""Declared schemas of the change logs, the change stream and the published models."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_BALANCE = T.DecimalType(10, 2)
MONEY_AMOUNT = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

# The three source tables, their primary keys and the raw change-log columns.
TABLES = ("customers", "account", "transactions")
PRIMARY_KEY = {"customers": "customer_id", "account": "account_id", "transactions": "transaction_id"}
RAW_TABLE = {"customers": "raw_customers", "account": "raw_account", "transactions": "raw_transactions"}

CHANGE_COLUMNS = [
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("seq", T.LongType()),
]

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    *CHANGE_COLUMNS,
])

RAW_ACCOUNT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("balance", MONEY_BALANCE),
    T.StructField("currency", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    *CHANGE_COLUMNS,
])

RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("amount", MONEY_AMOUNT),
    T.StructField("related_account_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    *CHANGE_COLUMNS,
])

RAW_SCHEMA = {"customers": RAW_CUSTOMERS, "account": RAW_ACCOUNT, "transactions": RAW_TRANSACTIONS}

# Source-row columns (the after-image) of each table, in DDL order.
ROW_COLUMNS = {
    name: [f.name for f in schema.fields if f.name not in ("op", "ts_ms", "event_time", "seq")]
    for name, schema in RAW_SCHEMA.items()
}

# The change stream as a broker hands it over.
CHANGE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

FACT_COLUMNS = [
    "transaction_id", "account_id", "customer_id", "transaction_type", "amount",
    "related_account_id", "status", "event_time",
]

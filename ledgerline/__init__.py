"""ledgerline: change-data-capture analytics for a core-banking database on Spark.

The library turns captured row changes of three source tables (customers, account,
transactions) into current-state staging tables, type 2 history, a star schema with an
upserted transaction fact, data-quality reports, ledger checks and dashboard measures.
Every step is a DataFrame plan; streams use Structured Streaming.
"""

__all__ = ["session"]

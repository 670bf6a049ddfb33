"""Column expressions shared by the models. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import schemas as S

MS_PER_DAY = 86_400_000


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def id_text(c: str | Column) -> Column:
    """An integer id as decimal digits ('7', never '7.0'); null stays null."""
    return col_(c).cast("bigint").cast("string")


def instant(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp instant, keeping the milliseconds."""
    return F.timestamp_millis(col_(ts_ms))


def utc_day_of_millis(ts_ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_day_of_millis(F.unix_millis(col_(ts)))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """Display name: first name, one space, last name, exactly as stored; null if a part is null."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def money_total(c: str | Column) -> Column:
    """Exact sum of a decimal money column, typed decimal(38,2)."""
    return F.sum(col_(c)).cast(S.MONEY_TOTAL)


def file_name(path: str | Column) -> Column:
    """The part of a path after the last slash."""
    return F.substring_index(col_(path), "/", -1)


def landing_table(path: str | Column) -> Column:
    """The folder after the bucket in `scheme://bucket/<table>/<object>`; for a path without
    a bucket (a local `file:/...` path) the object's parent folder."""
    p = col_(path)
    after_bucket = F.element_at(F.split(F.regexp_replace(p, "^[a-zA-Z0-9+.-]+://", ""), "/"), 2)
    return F.when(p.contains("://"), after_bucket).otherwise(F.element_at(F.split(p, "/"), -2))

"""Latest state per key, keyed upserts and type 2 history (SCD2).

All operators are DataFrame -> DataFrame. Ranking uses a row_number window that Spark
plans with a partial WindowGroupLimit: each map task keeps only its top row per key before
the shuffle, so a hot key (for example a settlement account with a third of all rows)
sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("ts_ms", "seq")


def _order_desc(order: Sequence[str]) -> list[Column]:
    # A null ranks below any value at every level of the order.
    return [F.col(c).desc_nulls_last() for c in order]


def latest_per_key(
    log: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = ORDER,
    deletes: str = "ignore",
    op_col: str = "op",
) -> DataFrame:
    """Keep the row with the greatest `order` per key.

    deletes='ignore': delete rows are set aside before ranking, so a deleted key keeps its
    last other row. deletes='apply': deletes take part in ranking and a key whose latest
    row is a delete disappears. deletes='keep': deletes take part and stay in the output.
    Rows that tie on every order column are copies of one change, so any of them will do.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if deletes not in ("ignore", "apply", "keep"):
        raise ValueError(f"unknown delete mode {deletes!r}")
    rows = log.where(F.col(op_col).isNull() | (F.col(op_col) != "d")) if deletes == "ignore" else log
    w = Window.partitionBy(*keys).orderBy(*_order_desc(order))
    ranked = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if deletes == "apply":
        ranked = ranked.where(F.col(op_col).isNull() | (F.col(op_col) != "d"))
    return ranked


def reject_duplicate_keys(df: DataFrame, key: str | Sequence[str], what: str = "source") -> None:
    """Raise if a key occurs more than once (one aggregate; only a count reaches the driver)."""
    keys = [key] if isinstance(key, str) else list(key)
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"{what} holds a repeated key {keys}")


def upsert(target: DataFrame | None, source: DataFrame, key: str | Sequence[str], check: bool = True, few: bool = False) -> DataFrame:
    """Merge by key: source rows replace target rows of the same key or are inserted; other
    target rows stay. With no target the source becomes the table. Repeating it changes nothing.
    A null key is a key like any other. With `few`, the source's keys fit in the memory of each executor.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if check:
        reject_duplicate_keys(source, keys)
    if target is None:
        return source
    replaced = source.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    kept = target.join(F.broadcast(replaced) if few else replaced, same, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def tracked_differs(tracked: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs null-safely between two aliased sides."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_merge(
    history: DataFrame | None,
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_at,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one run of type 2 history at time `run_at` (a Column or a value).

    New key: open a version. A tracked column differs null-safely from the open version:
    close it (valid_to = run_at) and open a new one. Otherwise nothing, and the stored row
    keeps its old values. Keys absent from `staged` stay open; closed rows pass through.
    """
    run = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    cols = list(columns or staged.columns)
    opened = staged.select(*cols).withColumn("valid_from", run).withColumn("valid_to", F.lit(None).cast("timestamp"))
    if history is None:
        return opened
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    # The marker shows staged presence even when every staged value is null.
    j = open_rows.alias("h").join(staged.select(*cols).withColumn("_staged", F.lit(True)).alias("s"), key, "full_outer")
    h_present = F.col("h.valid_from").isNotNull()
    s_present = F.col("s._staged").isNotNull()
    changed = h_present & s_present & tracked_differs(tracked, "h", "s")
    hist_cols = [c for c in history.columns if c not in ("valid_from", "valid_to")]

    def side(prefix: str) -> list[Column]:
        return [F.col(key) if c == key else F.col(f"{prefix}.{c}").alias(c) for c in hist_cols]

    keep_open = j.where(h_present & ~changed).select(*side("h"), F.col("h.valid_from"), F.col("h.valid_to"))
    close = j.where(changed).select(*side("h"), F.col("h.valid_from"), run.alias("valid_to"))
    new = j.where(s_present & (~h_present | changed)).select(
        *side("s"), run.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.unionByName(keep_open).unionByName(close).unionByName(new)


US_PER_DAY = 86_400_000_000


def run_buckets(runs: DataFrame) -> tuple[DataFrame, int]:
    """Map each UTC day to the run intervals (previous run_at, run_at] that overlap it.

    `runs` holds (run_id, run_at) of the runs that apply. The result has one row per
    overlapping (day, interval) pair, at most days + runs rows: it grows with the calendar
    span of the schedule, not with the data. Also returns the day of the first run; earlier
    rows belong to that run.
    """
    first_us = runs.agg(F.min(F.unix_micros("run_at"))).first()[0]
    w = Window.orderBy("run_at", "run_id")
    iv = (runs.select("run_id", "run_at", F.unix_micros("run_at").alias("hi_us"))
          .withColumn("lo_us", F.lag("hi_us").over(w))
          .withColumn("run_seq", F.row_number().over(w)))
    last_day = F.floor(F.col("hi_us") / F.lit(US_PER_DAY)).cast("bigint")
    first_day = F.coalesce(F.floor(F.col("lo_us") / F.lit(US_PER_DAY)).cast("bigint"), last_day)
    buckets = iv.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    # With no runs nothing is assigned; the first day is then irrelevant.
    return buckets, int((first_us or 0) // US_PER_DAY)


def assign_runs(log: DataFrame, runs: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Attach to each row the first run whose run_at is at or after its ts_ms.

    Adds run_id, run_at and run_seq (1 for the first run). Rows after the last run get no
    run and are left out. An equi-join on the UTC day against the interval table, then a
    range filter; rows before the first run are clamped to its day.
    """
    buckets, first_day = run_buckets(runs)
    ts_us = F.col(ts_ms) * F.lit(1000)
    day = F.greatest(F.floor(F.col(ts_ms) / F.lit(86_400_000)).cast("bigint"), F.lit(first_day).cast("bigint"))
    out = log.withColumn("_day", day).join(buckets, "_day", "inner")
    out = out.where((F.col("lo_us").isNull() | (ts_us > F.col("lo_us"))) & (ts_us <= F.col("hi_us")))
    return out.drop("_day", "lo_us", "hi_us")


def scd2_replay(
    log: DataFrame,
    runs: DataFrame,
    key: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    stage,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Type 2 history after applying every run in `runs` in order, as one plan.

    The staged state at run t is the latest non-delete row per key among rows with
    ts_ms <= t. It only changes at runs that saw new rows of the key, so the state at each
    such run is the latest row within that run's interval. A version opens at every run
    whose staged tracked values differ null-safely from the state at the key's previous
    run, and closes at the next opening. This equals applying `scd2_merge` run after run.
    `stage` maps a latest-row DataFrame to the staged columns.
    """
    rows = log.where(F.col("op").isNull() | (F.col("op") != "d"))
    bucketed = assign_runs(rows, runs)
    per_run = latest_per_key(bucketed, [key, "run_seq"], order=order, deletes="keep")
    staged = stage(per_run).select(*columns, "run_seq", "run_at")
    w = Window.partitionBy(key).orderBy("run_seq")
    prev_differs = F.lit(False)
    for c in tracked:
        prev_differs = prev_differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("run_seq").over(w).isNull()
    versions = staged.withColumn("_opens", first | prev_differs).where("_opens")
    return (versions
            .withColumn("valid_from", F.col("run_at"))
            .withColumn("valid_to", F.lead("run_at").over(w))
            .select(*columns, "valid_from", "valid_to"))

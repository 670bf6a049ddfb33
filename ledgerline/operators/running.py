"""Running totals per key that spread a hot key over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def running(rows: DataFrame, key: str, order: list[Column], sums: dict[str, Column] | None = None,
            greatest: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and running maxima of every row's key, up to and including the row.

    `order` must order the rows of a key fully. All rows are sorted at once, by key and order,
    into slices of about equal size. Totals run within a slice; a key that a border of
    slices cuts also gets the totals of its earlier slices. So a key's size doesn't matter, and
    there is no bound at which the plan changes. Sums ignore nulls and start at 0; a maximum
    is null until its first value.
    """
    sums, greatest = sums or {}, greatest or {}
    names = [*sums, *greatest]
    work_dir(rows.sparkSession)
    rows = rows.withColumns({**sums, **greatest})
    # Slices are fixed before they are read twice.
    rows = rows.repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    so_far = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumns({n: (F.sum if n in sums else F.max)(n).over(so_far) for n in names})
    slices = rows.groupBy(F.col("_slice").alias("_part"), F.col(key).alias("_key")).agg(
        *[(F.sum if n in sums else F.max)(n).alias(f"_{n}") for n in names])
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select("_part", "_key", F.count("_part").over(before).alias("_earlier"),
                            *[(F.sum if n in sums else F.max)(f"_{n}").over(before).alias(f"_{n}") for n in names]).where("_earlier > 0")
    # At most one row a slice: only the first key of a slice has earlier ones.
    joined = within.join(earlier, (F.col("_slice") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    total = {n: F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0)) for n in sums}
    highest = {n: F.greatest(n, f"_{n}") for n in greatest}
    return joined.withColumns({**total, **highest}).drop("_slice", "_part", "_key", "_earlier", *[f"_{n}" for n in names])

"""Compact groups of rows by the distance between their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def nearest(features: list[str], centres: list[tuple[float, ...]]) -> Column:
    """Struct of a row's distance (squared) to its nearest centre and that centre's number, from 0."""
    one = lambda i, c: F.struct(sum((F.col(f) - F.lit(float(x))) ** 2 for f, x in zip(features, c)).alias("distance"), F.lit(i).alias("segment"))
    return F.array_min(F.array(*[one(i, c) for i, c in enumerate(centres)]))


def segment(rows: DataFrame, features: list[str], k: int, stray: float = 0.005, max_rounds: int = 200) -> DataFrame:
    """Add `segment` (0 to k - 1): rows near each other by `features`, equal ones together.

    Starts from k equal shares of the sum of features, then moves every centre to the mean of
    its rows until at most a share `stray` of all rows is nearer to another segment's mean than to
    its own. A segment left empty takes the row farthest from its centre, so with at
    least k different rows there are k segments. Each round is one aggregate with k result rows.
    """
    work_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    total = sum(F.col(f) for f in features)
    cuts = rows.agg(F.percentile_approx(total, [i / k for i in range(1, k)], 10_000)).first()[0]
    if cuts is None:
        return rows.withColumn("segment", F.lit(0))
    share = sum((total > F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(0)
    means = [F.avg(f).alias(f) for f in features]
    centres = [tuple(r[f] for f in features) for r in rows.groupBy(share.alias("s")).agg(*means).orderBy("s").collect()]
    before = None
    for _ in range(max_rounds):
        here = nearest(features, centres)
        moved = F.lit(True) if before is None else here["segment"] != nearest(features, before)["segment"]
        found = rows.select(*features, here.alias("n"), moved.alias("moved")).groupBy("n.segment").agg(
            *means, F.count(F.lit(1)).alias("rows"), F.count_if("moved").alias("moved"), F.max(F.struct("n.distance", *features)).alias("far")).collect()
        far = max(found, key=lambda r: r["far"]["distance"])["far"]
        full = len(found) == k or far["distance"] < 1e-18
        if before is not None and full and sum(r["moved"] for r in found) <= stray * sum(r["rows"] for r in found):
            return rows.withColumn("segment", nearest(features, before)["segment"])
        before, centres = centres, [tuple(r[f] for f in features) for r in found]
        if not full:
            # One more centre at a time; what it takes from the others shows in the next round.
            before, centres = None, [*centres, tuple(far[f] for f in features)]
    raise RuntimeError(f"no compact segments after {max_rounds} rounds")

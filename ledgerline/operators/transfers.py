"""Where money can have gone: accounts reached through chains of transfers, and loops back to where it left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.running import running
from ledgerline.session import work_dir

REACHED = ["deposit_id", "account_id", "reached_by", "from_account_id"]


def largest_deposits(transactions: DataFrame, n: int) -> DataFrame:
    """The n deposits with the greatest amount, ties by smaller id."""
    known = transactions.where("transaction_type = 'deposit' and account_id is not null and amount is not null")
    return known.orderBy(F.desc("amount"), "transaction_id").limit(n)


def _transfers(transactions: DataFrame, *keep: str) -> DataFrame:
    """Transfers between two accounts: (source, target, id), and the columns in `keep`."""
    work_dir(transactions.sparkSession)
    return transactions.where("transaction_type = 'transfer' and account_id is not null and related_account_id is not null and account_id <> related_account_id").select(
        F.col("account_id").alias("source"), F.col("related_account_id").alias("target"), F.col("transaction_id").alias("id"), *keep).checkpoint(eager=True)


def trace(transactions: DataFrame, deposits: DataFrame) -> DataFrame:
    """Every account that each deposit can have reached, with the first transaction that did.

    A transfer passes money on if its id is greater than that of the transaction that reached
    its account. Each round follows the transfers of accounts that were just reached,
    or reached earlier than known before, and keeps the smallest transaction per deposit and
    account. Rounds end when nothing is new, after at most as many as the longest chain has
    transfers. Transfers between the same accounts shrink to one row in every task, also for
    an account that takes part in most of them. Returns (deposit_id, account_id, reached_by, from_account_id).
    """
    transfers = _transfers(transactions)
    reached = deposits.select(F.col("transaction_id").alias("deposit_id"), "account_id", F.col("transaction_id").alias("reached_by"),
                              F.lit(None).cast("bigint").alias("from_account_id")).checkpoint(eager=True)
    news = reached
    while not news.isEmpty():
        steps = news.join(transfers, (F.col("account_id") == F.col("source")) & (F.col("id") > F.col("reached_by")))
        first = steps.groupBy("deposit_id", F.col("target").alias("account_id")).agg(F.min(F.struct("id", "source")).alias("s"))
        first = first.select("deposit_id", "account_id", F.col("s.id").alias("reached_by"), F.col("s.source").alias("from_account_id"))
        best = F.min(F.struct("reached_by", "from_account_id", "known"))
        merged = reached.withColumn("known", F.lit(True)).unionByName(first.withColumn("known", F.lit(False))).groupBy("deposit_id", "account_id").agg(best.alias("b"))
        merged = merged.select("deposit_id", "account_id", "b.*").checkpoint(eager=True)
        reached, news = merged.select(*REACHED), merged.where("not known").select(*REACHED)
    return reached


def _triangles(transfers: DataFrame) -> DataFrame:
    """Accounts (a, b, c) with transfers a to b, b to c and c to a; every rotation is a row.

    Each triangle is found from its account with the fewest partners, so an account that
    trades with nearly all others is never the one whose partners are paired. With m pairs of
    partners, no account has more than the root of 2m partners left to pair.
    """
    pairs = transfers.groupBy(F.least("source", "target").alias("low"), F.greatest("source", "target").alias("high")).agg(
        F.max(F.col("source") < F.col("target")).alias("up"), F.max(F.col("source") > F.col("target")).alias("down")).checkpoint(eager=True)
    partners = pairs.select(F.explode(F.array("low", "high")).alias("account")).groupBy("account").agg(F.count("*").alias("partners"))
    ranked = pairs.join(partners.select(F.col("account").alias("low"), F.struct("partners", "account").alias("low_rank")), "low").join(
        partners.select(F.col("account").alias("high"), F.struct("partners", "account").alias("high_rank")), "high")
    first = F.col("low_rank") < F.col("high_rank")
    sides = ranked.select(F.when(first, F.col("low")).otherwise(F.col("high")).alias("u"), F.when(first, F.col("high")).otherwise(F.col("low")).alias("v"),
                          F.when(first, F.col("up")).otherwise(F.col("down")).alias("there"), F.when(first, F.col("down")).otherwise(F.col("up")).alias("back"))
    other = sides.select("u", F.col("v").alias("w"), F.col("there").alias("w_there"), F.col("back").alias("w_back"))
    corners = sides.join(other, "u").where("v < w and (there and w_back or w_there and back)")
    closed = corners.join(pairs, (F.col("v") == F.col("low")) & (F.col("w") == F.col("high")))
    turns = lambda a, b, c: F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(z).alias("c")) for x, y, z in ((a, b, c), (b, c, a), (c, a, b))])
    loops = F.concat(F.when(F.expr("there and up and w_back"), turns("u", "v", "w")).otherwise(F.array()),
                     F.when(F.expr("w_there and down and back"), turns("u", "w", "v")).otherwise(F.array()))
    return closed.select(F.explode(loops).alias("t")).select("t.*")


def loops(transactions: DataFrame) -> DataFrame:
    """Transfers that bring money back to the account it left, directly or through one other account.

    A loop is two or three transfers in the order of their ids, each from the account that the
    one before reached, without an account occurring twice. Returns one row per transfer that
    closes a loop, with the loop whose first transfer is the latest, then whose second is:
    (closing_id, account_id, first_id, second_id, first_amount, closing_amount).

    Loops are not listed. For accounts a, b and c, each transfer from b to c needs only the latest one
    from a to b before it; and each transfer from c to a only the best of those found before
    it. Both are running maxima, which spread a hot pair of accounts over many tasks.
    """
    transfers = _transfers(transactions, "amount")
    routes = _triangles(transfers).checkpoint(eager=True)
    leg = lambda x, y, first: routes.join(transfers, (F.col(x) == F.col("source")) & (F.col(y) == F.col("target"))).select(
        F.struct("a", "b", "c").alias("route"), "id", F.when(F.lit(first), F.struct(F.col("id").alias("first_id"), "amount")).alias("leg"))
    steps = running(leg("a", "b", True).unionByName(leg("b", "c", False)), "route", [F.col("id")], greatest={"latest": F.col("leg")})
    found = lambda first, second, amount: F.struct(first.alias("first_id"), second.cast("bigint").alias("second_id"), amount.alias("first_amount")).alias("found")
    ends = lambda a, c: F.struct(F.col(a).alias("a"), F.col(c).alias("c")).alias("ends")
    nothing = F.lit(None).cast("decimal(18,2)").alias("closing_amount")
    through = steps.where("leg is null and latest is not null").select(
        ends("route.a", "route.c"), "id", found(F.col("latest.first_id"), F.col("id"), F.col("latest.amount")), nothing, F.lit(False).alias("closes"))
    direct = transfers.select(ends("source", "target"), "id", found(F.col("id"), F.lit(None), F.col("amount")), nothing, F.lit(False).alias("closes"))
    closing = transfers.select(ends("target", "source"), "id", F.lit(None).cast(direct.schema["found"].dataType).alias("found"),
                               F.col("amount").cast("decimal(18,2)").alias("closing_amount"), F.lit(True).alias("closes"))
    best = running(through.unionByName(direct).unionByName(closing), "ends", [F.col("id")], greatest={"best": F.col("found")})
    return best.where("closes and best is not null").select(
        F.col("id").alias("closing_id"), F.col("ends.a").alias("account_id"), "best.first_id", F.coalesce("best.second_id", "id").alias("second_id"),
        F.col("best.first_amount").cast("decimal(18,2)").alias("first_amount"), "closing_amount")

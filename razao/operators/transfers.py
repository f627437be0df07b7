"""Transfers between one's own accounts, and the cash flow without them."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.dates import month_of

MOVES = pa.schema([(c, pa.string() if c == "account" else pa.int64()) for c in (
    "id", "account", "day", "cents", "amount", "start", "partner")])


class Credits:
    """The free credits of one amount and day, in id order.

    Debits ask for the first credit of another account. Credits they pass over
    are all of one account, as any other would have been taken: so either the
    first of these fits a debit or none does.
    """

    def __init__(self):
        self.rows, self.next, self.passed = [], 0, deque()

    def take(self, account: str | None) -> dict | None:
        if self.passed and self.passed[0]["account"] != account:
            return self.passed.popleft()
        while self.next < len(self.rows):
            credit = self.rows[self.next]
            self.next += 1
            if credit["account"] != account:
                return credit
            self.passed.append(credit)
        return None


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``partner`` in rows sorted by amount and day, credits first, then by id."""
    group, credits = None, Credits()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if (row["amount"], row["start"]) != group:
                done += credits.rows
                group, credits = (row["amount"], row["start"]), Credits()
            if row["cents"] > 0:
                credits.rows.append(row)
                continue
            if credit := credits.take(row["account"]):
                row["partner"], credit["partner"] = credit["id"], row["id"]
            done.append(row)
        yield pa.RecordBatch.from_pylist(done, MOVES)
    yield pa.RecordBatch.from_pylist(credits.rows, MOVES)


def transfer_rows(ledger: DataFrame, max_days: int = 3) -> DataFrame:
    """The ledger rows that belong to transfers, each with the id of its partner.

    A transfer is a debit and a credit of the same amount in another account,
    dated up to ``max_days`` later; null is an account of its own. Pairs with
    fewer days between are taken first, then those with the smaller debit id,
    then with the smaller credit id. Rows without a value or date take no part.

    There is one pass for each number of days between. It deals the rows that
    are still free by amount and day, so a common amount spreads over as many
    tasks as it has days, and a task holds the credits of one such day only.
    """
    cents = (F.col("value") * 100).cast("bigint")
    moves = ledger.where((F.col("value") != 0) & F.col("date").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "account",
        F.unix_date("date").cast("bigint").alias("day"), cents.alias("cents"),
        F.abs(cents).alias("amount"))
    two_way = moves.groupBy("amount").agg(
        F.min("cents").alias("low"), F.max("cents").alias("high")).where("low < 0 AND high > 0")
    free, found = moves.join(two_way, "amount", "left_semi"), None
    for days in range(max_days + 1):
        start = F.col("day") - F.when(F.col("cents") > 0, days).otherwise(0)
        dealt = free.withColumn("start", start).withColumn(
            "partner", F.lit(None).cast("bigint")).select(MOVES.names)
        paired = dealt.repartition("amount", "start").sortWithinPartitions(
            "amount", "start", F.col("cents") < 0, "id").mapInArrow(_pair, dealt.schema).checkpoint()
        free = paired.where(F.col("partner").isNull())
        taken = paired.where(F.col("partner").isNotNull())
        found = found.unionByName(taken) if found else taken
    return found.select(
        "id", "partner", "account", F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("value"))


def transfer_pairs(rows: DataFrame) -> DataFrame:
    """Each transfer once, as the ids of its debit and its credit."""
    return rows.where(F.col("value") < 0).select(
        F.col("id").alias("debit_id"), F.col("partner").alias("credit_id"))


def cash_flow(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Income and spending per account and month, apart from what ``transfers`` moved.

    Both tables are summed on their own and then added up, so no join is needed
    and null accounts count like others.
    """
    def sums(rows: DataFrame, names: tuple[str, str]) -> DataFrame:
        into, out = (F.coalesce(F.sum(F.when(F.col("value") * sign > 0, F.abs("value"))), F.lit(0))
                     for sign in (1, -1))
        return rows.groupBy("account", month_of("date").alias("month")).agg(
            into.alias(names[0]), out.alias(names[1]))

    both = sums(ledger, ("all_in", "all_out")).unionByName(
        sums(transfers, ("moved_in", "moved_out")), allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("all_in", "all_out", "moved_in", "moved_out")}
    columns = {
        "income": total["all_in"] - total["moved_in"],
        "spending": total["all_out"] - total["moved_out"],
        "moved_in": total["moved_in"], "moved_out": total["moved_out"]}
    return both.groupBy("account", "month").agg(
        *[c.cast("decimal(28,2)").alias(name) for name, c in columns.items()])

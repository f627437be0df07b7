"""Transfers between own accounts, and labels that contradict the hand labels."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

from razao.operators import categorizer, transfers
from razao.plans import reporting
from razao.tables import CATEGORIES_SCHEMA

LEDGER = "id long, account string, date date, value decimal(18,2)"
DAY = dt.date(2025, 1, 30)


def plain_pairs(rows):
    """Every possible pair in order of preference, each row used once."""
    possible = sorted(
        ((credit[2] - debit[2]).days, debit[0], credit[0])
        for debit in rows for credit in rows
        if debit[3] and credit[3] and debit[3] < 0 and credit[3] == -debit[3]
        and debit[1] != credit[1] and 0 <= (credit[2] - debit[2]).days <= 3)
    used, found = set(), set()
    for _, debit, credit in possible:
        if not used & {debit, credit}:
            used |= {debit, credit}
            found.add((debit, credit))
    return found


def test_transfers_equal_those_of_a_plain_search(spark):
    """Made-up rows: few amounts, days and accounts, so that most rows compete."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "A", "b", "", None]), DAY + dt.timedelta(rng.randrange(9)),
             rng.choice([None, Decimal("0.00"), Decimal("7.25")] + [Decimal(v) for v in (
                 "-10.00", "10.00") for _ in range(4)] + [Decimal("-7.25"), Decimal("3.10")]))
            for i in range(500)]
    ledger = spark.createDataFrame(rows, LEDGER)
    moved = transfers.transfer_rows(ledger)
    pairs = {tuple(r) for r in transfers.transfer_pairs(moved).collect()}
    assert len(pairs) > 100 and pairs == plain_pairs(rows)

    inside = {i for pair in pairs for i in pair}
    expected = defaultdict(lambda: [Decimal(0)] * 4)
    for i, account, date, value in rows:
        sums = expected[account, f"{date:%Y-%m}"]
        place = 2 * (i in inside) + ((value or 0) < 0)
        expected[account, f"{date:%Y-%m}"] = [
            s + abs(value or 0) * (n == place) for n, s in enumerate(sums)]
    got = transfers.cash_flow(ledger, moved)
    assert {(r[0], r[1]): list(r[2:]) for r in got.collect()} == dict(expected)
    assert [t for _, t in got.dtypes][2:] == ["decimal(28,2)"] * 4


def test_no_transfers_in_an_empty_ledger(spark):
    ledger = spark.createDataFrame([], LEDGER)
    assert transfers.cash_flow(ledger, transfers.transfer_rows(ledger)).count() == 0


def test_cash_flow_adds_up_to_the_account_report(spark, sf_small, scratch):
    flow = reporting.cash_flow_without_transfers(spark, sf_small, scratch).collect()
    totals = {(r["account"], r["month"]): r["total"] or 0
              for r in reporting.account_month_report(spark, sf_small).collect()}
    assert {(r.account, r.month): float(r.income - r.spending + r.moved_in - r.moved_out)
            for r in flow} == {k: float(v) for k, v in totals.items()}
    assert sum(r.moved_in for r in flow) == sum(r.moved_out for r in flow)
    written = spark.read.parquet(os.path.join(scratch, "transfers"))
    assert written.columns == ["debit_id", "credit_id"]


def labelled(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "id long, description string, category_id long, label_source string")


def test_hand_labels_contradict_the_model(spark):
    """Made-up labels: a clear key, an unclear one, and a new one with a known word."""
    names = spark.createDataFrame([(1, "Lazer"), (2, "Transporte"), (3, "Saúde")], CATEGORIES_SCHEMA)
    hand = ([("POSTO SHELL", 2, "manual")] * 20 + [("posto shell", 1, "manual")] * 5
            + [("CINEMA CENTRAL", 1, "manual")] * 19 + [("posto ipiranga", 2, "manual")] * 9
            + [("farmacia", 9, "manual")] * 30)  # its category no longer exists
    judged = [("Posto Shell", 1, "model"), ("posto shell", 2, "model"), ("cinema sul", 2, "model"),
              ("cinema central", 1, "model"), ("posto shell", 1, "default"), ("posto shell", 9, "model")]
    got = categorizer.mislabelled(labelled(spark, judged + hand), names).collect()
    assert Counter(map(tuple, got)) == Counter([(0, "Lazer", "Transporte"), (2, "Transporte", "Lazer")])


def test_too_few_hand_labels_list_nothing(spark):
    names = spark.createDataFrame([(1, "Lazer"), (2, "Saúde")], CATEGORIES_SCHEMA)
    rows = [("cinema", 1, "manual")] * 19 + [("cinema", 2, "model")] * 30
    got = categorizer.mislabelled(labelled(spark, rows), names)
    assert got.columns == ["id", "category", "suggested"] and got.count() == 0

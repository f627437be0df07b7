"""The ledger against received statements, and spending per merchant."""

import datetime as dt
import random
import string
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.operators import merchants, prefix, reconcile
from razao.plans import reporting

ROWS = ("file_id long, source_pos long, account string, date date, value decimal(18,2), "
        "description string")
LEDGER = "id long, account string, date date, value decimal(18,2), description string"


def plain_matches(statement_rows, ledger):
    """``statement_rows`` of (file, position, key) and ``ledger`` of (id, key)."""
    saved = defaultdict(list)
    for key, own in sorted(((k, i) for i, k in ledger), key=lambda x: x[1]):
        saved[key].append(own)
    out = []
    for file, position, key in sorted(statement_rows, key=lambda x: x[:2]):
        own = saved[key].pop(0) if saved[key] else None
        out.append((file, position, own, "matched" if own else "missing_in_ledger", *key))
    return out + [(None, None, own, "not_in_statements", *key)
                  for key, left in saved.items() for own in left]


@pytest.mark.parametrize("large", [prefix.LARGE_GROUP, 50])
def test_rows_match_one_to_one(spark, monkeypatch, large):
    """Made-up rows: one very common amount, nulls and repeats."""
    monkeypatch.setattr(prefix, "LARGE_GROUP", large)
    rng = random.Random(2)
    day = dt.date(2025, 1, 1)

    def key():
        if rng.random() < 0.5:
            return "a", day, Decimal("-10.00")
        return (rng.choice(["a", "A", "", None]), day + dt.timedelta(rng.randrange(3)),
                rng.choice([None, Decimal("1.00"), Decimal("2.50")]))

    received = [(i % 9, i, key()) for i in range(400)]
    saved = [(i, key()) for i in range(1, 400)]
    got = reconcile.reconcile(
        spark.createDataFrame([(f, p, *k, "x") for f, p, k in received], ROWS),
        spark.createDataFrame([(i, *k, "y") for i, k in saved], LEDGER))
    assert got.columns == ["file_id", "source_pos", "ledger_id", "status", "account", "date", "value"]
    assert Counter(map(tuple, got.collect())) == Counter(plain_matches(received, saved))


def test_rows_of_rare_amounts_move_once(spark):
    rows = spark.createDataFrame([(1, 1, "a", dt.date(2025, 1, 1), Decimal(1), "x")], ROWS)
    got = reconcile.reconcile(rows, spark.createDataFrame([], LEDGER))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line for line in plan.splitlines()) == 1


def test_totals_are_the_same_for_large_and_small_groups(spark, monkeypatch):
    # Made-up amounts in a large and a few small groups, with nulls.
    rows = spark.range(300).selectExpr(
        "if(id < 200, null, id % 7) g", "id % 2 side", "id",
        "cast(if(id % 5 = 0, null, id / 4) as decimal(18,2)) value")
    monkeypatch.setattr(prefix, "LARGE_GROUP", 100)
    for inclusive in (True, False):
        want, got = (prefix.running_total(rows, ["g", "side"], ["id"], F.col("value"), "total",
                                          inclusive, together=near) for near in (None, ["g"]))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_gaps_of_small_tables(spark):
    day = dt.date
    received = [(1, 1, None, day(2025, 1, 2)), (1, 2, None, day(2025, 2, 2)), (2, 1, "a", day(2025, 1, 5)),
                (3, 1, "a", day(2025, 1, 5)), (3, 2, "a", day(2025, 1, 6))]
    saved = [(1, None, day(2025, 2, 9)), (2, "", day(2025, 1, 1)), (3, "A", day(2025, 1, 1))]
    got = reconcile.statement_gaps(
        spark.createDataFrame([(*r, None, "x") for r in received], ROWS),
        spark.createDataFrame([(*r, None, "x") for r in saved], LEDGER))
    assert set(map(tuple, got.collect())) == {
        (None, "2025-01", "no_ledger_rows", 0, 1), ("a", "2025-01", "no_ledger_rows", 0, 2),
        ("", "2025-01", "no_file", 1, 0), ("A", "2025-01", "no_file", 1, 0)}


def misspelt(name, rng):
    """One slip of the fingers: a letter missing, doubled, wrong or swapped with the next."""
    at = rng.choice([i for i in range(1, len(name) - 1) if name[i:i + 2].isalpha()])
    return rng.choice([name[:at] + name[at + 1:], name[:at] + name[at] + name[at:],
                       name[:at] + rng.choice(string.ascii_lowercase) + name[at + 1:],
                       name[:at] + name[at + 1] + name[at] + name[at + 2:]])


def test_prefixes_instalments_and_misspellings_meet(spark):
    """Made-up merchants; the labelled pairs are a description and its merchant."""
    rng = random.Random(4)
    names = ["padaria sol nascente", "mercado boa safra", "mercado boa sorte", "posto trevo",
             "farmácia vida", "aluguel apto 302", "aluguel apto 303", "táxi ponto certo"]
    shapes = ["{}", "PIX ENVIADO - {}", "Compra cartão crédito - {} - parcela 3/12 - ref ref",
              "pix enviado - j. prado neves - {}", "{} (a1b2)", "COMPRA VIA PIX - {}  ", "PAG*{}"]
    rows, labels = [], {}
    for name in names:
        texts = [rng.choice(shapes).format(name) for _ in range(40)]
        texts += [shape.format(name.upper()) for shape in shapes]
        slips = [rng.choice(shapes[:4]).format(misspelt(name, rng)) for _ in range(4)]
        labels |= dict.fromkeys(slips, name)
        # Text decoded wrongly on purpose, as some banks send it.
        texts.append(name.encode().decode("cp1252", "replace") if "á" not in name else name)
        rows += [(t, name) for t in texts + slips]
    ledger = spark.createDataFrame(
        [(i, "a", dt.date(2025, 1, 1), Decimal("-1.00"), t) for i, (t, _) in enumerate(rows)]
        + [(900, "a", dt.date(2025, 2, 1), Decimal("5.00"), "Posto Trevo"),
           (901, "a", dt.date(2025, 2, 1), None, None)], LEDGER)
    got = {r.merchant: r for r in merchants.merchant_spending(ledger).collect()}
    wanted = Counter(name for _, name in rows)
    assert sum(r.spent for r in got.values()) == len(rows)
    found = sum(min(got[name].spent, wanted[name]) for name in names) - len(rows) + len(labels)
    assert found >= 0.9 * len(labels)
    assert set(names) <= set(got) and all(got[n].spent <= wanted[n] for n in names)
    assert got["posto trevo"].received == 5 and got[""].txn_count == 1


def test_misspellings_equal_a_comparison_of_all_names(spark):
    rng = random.Random(9)
    names = {"".join(rng.choice("ab1") for _ in range(rng.randrange(4, 8))): rng.choice([1, 3, 50, 600])
             for _ in range(150)}

    def forms(name):
        return {name, *(name[:i] + name[i + 1:] for i, c in enumerate(name) if c.isalpha())}

    def best(name):
        near = [(n, other) for other, n in names.items()
                if len(other) >= 5 and len(name) >= 5 and forms(name) & forms(other)]
        rows, other = max(near, default=(0, name))
        return other if rows >= 10 * names[name] else name

    def end(name):
        return name if best(name) == name else end(best(name))

    got = merchants.right_spellings(spark.createDataFrame(list(names.items()), "name string, rows long"))
    assert {r.name: r.merchant for r in got.collect()} == {name: end(name) for name in names}


def test_merchants_of_the_stored_ledger(spark, sf_small):
    ledger = spark.read.parquet(f"{sf_small}/ledger_entries.parquet")
    got = reporting.merchant_spending(spark, sf_small).agg(
        F.sum("txn_count").alias("n"), F.sum(F.col("received") - F.col("spent")).alias("total"),
        F.count("*").alias("merchants")).first()
    assert (got.n, got.total) == tuple(ledger.agg(F.count("*"), F.sum("value")).first())
    assert got.merchants < 80

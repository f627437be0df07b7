from itertools import combinations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from razao.operators import sales
from razao.plans import sales_jobs


def _pd(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def test_dashboard_measures_match_pandas(spark, sf_small):
    got = {(r.section, r.key, r.metric): r.value
           for r in sales_jobs.sales_dashboard_measures(spark, sf_small).collect()}
    li, od = _pd(sf_small, "lineitem"), _pd(sf_small, "orders")
    li["revenue"] = li.l_extendedprice * (1 - li.l_discount)
    od["month"] = pd.to_datetime(od.o_orderdate).dt.strftime("%Y-%m")
    lines = li.merge(od[["o_orderkey", "o_custkey", "month"]], left_on="l_orderkey",
                     right_on="o_orderkey")
    for month, g in lines.groupby("month"):
        assert got[("monthly", month, "revenue")] == pytest.approx(g.revenue.sum())
        assert got[("monthly", month, "units")] == pytest.approx(g.l_quantity.sum())
        assert got[("monthly", month, "orders")] == g.l_orderkey.nunique()
        assert got[("monthly", month, "customers")] == g.o_custkey.nunique()
        per_customer = g.groupby("o_custkey").l_orderkey.nunique()
        assert got[("monthly", month, "repeat_customer_share")] == pytest.approx(
            (per_customer > 1).mean())
    by_part = lines.groupby("l_partkey").revenue.sum().sort_values(ascending=False)
    top = {k for (s, k, m) in got if s == "best_sellers"}
    assert len(top) == min(10, len(by_part))
    assert {int(k.split(" ")[0]) for k in top} == set(by_part.head(10).index)
    cu = _pd(sf_small, "customer")
    per = od.groupby("o_custkey").agg(orders=("o_orderkey", "count"), spent=("o_totalprice", "sum"))
    per = per.merge(cu, left_index=True, right_on="c_custkey")
    for seg, g in per.groupby("c_mktsegment"):
        assert got[("customer_segments", seg, "customers")] == len(g)
        assert got[("customer_segments", seg, "avg_order_value")] == pytest.approx(
            g.spent.sum() / g.orders.sum())


def _rules_by_brute_force(baskets, min_support, min_confidence, max_size=3):
    n = len(baskets)
    counts = {}
    for items in baskets:
        for k in range(1, min(max_size, len(items)) + 1):
            for subset in combinations(sorted(items), k):
                counts[subset] = counts.get(subset, 0) + 1
    frequent = {s: c for s, c in counts.items() if c / n >= min_support}
    rules = {}
    for itemset, c in frequent.items():
        if len(itemset) < 2:
            continue
        for consequent in itemset:
            antecedent = tuple(x for x in itemset if x != consequent)
            conf = c / frequent[antecedent]
            if conf >= min_confidence:
                lift = conf / (frequent[(consequent,)] / n)
                rules[(" + ".join(antecedent), consequent)] = (c / n, conf, lift)
    return rules


def test_market_basket_rules_match_brute_force(spark, sf_small):
    li, part = _pd(sf_small, "lineitem"), _pd(sf_small, "part")
    merged = li.merge(part[["p_partkey", "p_brand"]], left_on="l_partkey", right_on="p_partkey")
    baskets = [set(g.p_brand.dropna()) for _, g in merged.groupby("l_orderkey")]
    want = _rules_by_brute_force(baskets, 0.01, 0.05)
    got = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift)
           for r in sales_jobs.market_basket_rules(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, (s, c, lift) in want.items():
        assert got[k] == pytest.approx((s, c, lift))


def test_beer_and_diapers(spark):
    # Made-up baskets for the test: beer and diapers bought together.
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 3), (5, 1), (6, 3), (6, 3)]
    lineitem = spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint")
    part = spark.createDataFrame([(1, "cerveja"), (2, "fraldas"), (3, "pão")],
                                 "p_partkey bigint, p_brand string")
    rules = {(r.antecedent, r.consequent): r for r in
             sales.market_basket_rules(lineitem, part, min_support=0.3, min_confidence=0.5)
             .collect()}
    fraldas = rules[("fraldas", "cerveja")]
    assert fraldas.confidence == pytest.approx(1.0)
    assert fraldas.lift == pytest.approx(1.5)
    assert ("cerveja", "fraldas") in rules and rules[("cerveja", "fraldas")].confidence == 0.75

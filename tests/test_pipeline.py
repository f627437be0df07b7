import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce
from razao.functions.text import description_key
from razao.operators import categories
from razao.plans import ingest, ledger_jobs, reporting


def _ledger_rows(folder):
    return pq.read_table(f"{folder}/ledger_entries.parquet").to_pylist()


def _key(text):
    if text is None:
        return None
    t = re.sub(r" \([^()]*\)$", "", bruteforce.strip(text).lower())
    return bruteforce.strip(t)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_import_matches_plain_python_readers(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    got = ingest.import_statements(spark, folder, store_root=scratch).collect()
    expected = []
    for reader in (bruteforce.read_csv, bruteforce.read_sheets, bruteforce.read_pdf,
                   bruteforce.read_ofx):
        expected += [r[:6] for r in reader(folder)[0]]
    def order(t):
        return tuple(map(str, t))

    assert sorted(((r.file_id, r.source_pos, r.date, r.description, r.value, r.external_id)
                   for r in got), key=order) == sorted(expected, key=order)
    max_id = max(r["id"] for r in _ledger_rows(folder))
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > max_id
    by_file = {}
    for r in sorted(got, key=lambda r: (r.file_id, r.source_pos)):
        by_file.setdefault(r.file_id, []).append(r.id)
    assert all(v == sorted(v) for v in by_file.values())
    outros = {c["id"] for c in pq.read_table(f"{folder}/categories.parquet").to_pylist()
              if c["name"] == "Outros"}
    assert {r.category_id for r in got} <= outros and {r.label_source for r in got} == {"default"}
    # Restarting with the same store imports nothing twice.
    again = ingest.import_statements(spark, folder, store_root=scratch)
    assert again.count() == 0


def _repair(text):
    def to_bytes(s):
        out = bytearray()
        for ch in s:
            o = ord(ch)
            if o <= 0xFF:
                out.append(o)
                continue
            try:
                out += ch.encode("cp1252")
            except UnicodeEncodeError:
                return None
        return bytes(out)

    while text is not None:
        raw = to_bytes(text)
        if raw is None:
            break
        try:
            decoded = raw.decode("utf-8")
        except UnicodeDecodeError:
            break
        if decoded == text:
            break
        text = decoded
    return text


def test_repair_double_encoding_matches_plain_python(spark, odd_dir):
    got = {r.id: (r.description_fixed, r.changed)
           for r in reporting.repair_double_encoding(spark, odd_dir).collect()}
    rows = _ledger_rows(odd_dir)
    for r in rows:
        fixed = _repair(r["description"])
        assert got[r["id"]] == (fixed, fixed != r["description"]), r["description"]
    assert any(changed for _, changed in got.values())


def test_repair_examples(spark):
    from razao.functions.text import repair_double_encoding

    # Deliberately mis-encoded text, made up for the test.
    cases = {"crÃ©dito": "crédito", "crÃƒÂ©dito": "crédito", "café": "café",
             "Ã": "Ã", "plain": "plain", "Ã§Ã£o €": "ção €"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.f for r in df.select("t", repair_double_encoding("t").alias("f")).collect()}
    assert got == {k: _repair(k) for k in cases}
    assert got["crÃ©dito"] == "crédito" and got["crÃƒÂ©dito"] == "crédito"


def test_approx_distinct_within_five_percent(spark, sf_medium):
    got = {r.month: (r.rows, r.distinct_keys)
           for r in reporting.approx_distinct_descriptions_by_month(spark, sf_medium).collect()}
    exact = {}
    for r in _ledger_rows(sf_medium):
        m = r["date"].strftime("%Y-%m")
        rows, keys = exact.setdefault(m, [0, set()])
        exact[m][0] += 1
        if r["description"] is not None:
            keys.add(_key(r["description"]))
    assert set(got) == set(exact)
    for m, (rows, keys) in exact.items():
        assert got[m][0] == rows
        assert abs(got[m][1] - len(keys)) <= 0.05 * len(keys)


def test_approx_quantiles_within_rank_tolerance(spark, sf_medium):
    cats = {c["id"]: c["name"] for c in
            pq.read_table(f"{sf_medium}/categories.parquet").to_pylist()}
    groups = {}
    for r in _ledger_rows(sf_medium):
        if r["category_id"] in cats and r["value"] is not None:
            groups.setdefault(cats[r["category_id"]], []).append(abs(float(r["value"])))
    got = reporting.approx_amount_quantiles_by_category(spark, sf_medium).collect()
    assert {r.category for r in got} == set(groups)

    def nearest_rank(values, q):
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in got:
        values = sorted(groups[r.category])
        assert r.rows == len(values)
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            lo = nearest_rank(values, max(q - 0.01, 0.0))
            hi = nearest_rank(values, min(q + 0.01, 1.0))
            assert lo <= v <= hi


def test_replay_of_the_stored_request_log(spark, sf_small):
    cats = [(c["id"], c["name"]) for c in
            pq.read_table(f"{sf_small}/categories.parquet").to_pylist()]
    reqs = sorted(pq.read_table(f"{sf_small}/category_requests.parquet").to_pylist(),
                  key=lambda r: r["request_id"])
    state = list(cats)
    for r in reqs:
        names = {n for _, n in state}
        if r["action"] == "add" and r["name"] and r["name"] not in names:
            state.append((max([i for i, _ in state], default=0) + 1, r["name"]))
        elif r["action"] == "remove":
            state = [(i, n) for i, n in state if n != r["name"]]
    got = ledger_jobs.apply_category_requests(spark, sf_small).collect()
    assert sorted((r.id, r.name) for r in got) == sorted(state)


def test_categorized_import_laws(spark, sf_small, scratch):
    rows = ledger_jobs.categorize_new_imports(spark, sf_small, store_root=scratch)
    ids = {c["id"] for c in pq.read_table(f"{sf_small}/categories.parquet").to_pylist()}
    keyed = rows.select("category_id", "label_source",
                        description_key("description").alias("key")).collect()
    assert all(r.category_id in ids and r.label_source == "model" for r in keyed)
    per_key = {}
    for r in keyed:
        per_key.setdefault(r.key, set()).add(r.category_id)
    assert all(len(v) == 1 for v in per_key.values())


def test_correct_and_retrain_laws(spark, sf_small, scratch):
    out = ledger_jobs.correct_and_retrain(spark, sf_small, store_root=scratch)
    ledger = spark.read.parquet(f"{sf_small}/ledger_entries.parquet")
    assert out.count() == ledger.count()
    ids = {c["id"] for c in pq.read_table(f"{sf_small}/categories.parquet").to_pylist()}
    got = out.collect()
    assert all(r.category_id is None or r.category_id in ids for r in got)
    manual_before = {r.id for r in ledger.where(F.col("label_source") == "manual").collect()}
    assert {r.id for r in got if r.label_source == "manual"} >= manual_before


def test_category_tables_are_idempotent(spark):
    base = spark.createDataFrame([(1, "A")], "id bigint, name string")
    reqs = spark.createDataFrame([(1, "add", "B")], "request_id bigint, action string, name string")
    once = categories.add_categories(base, reqs)
    twice = categories.add_categories(once, reqs)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())

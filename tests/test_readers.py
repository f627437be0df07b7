import pytest
from pyspark.sql import functions as F

import bruteforce
from razao.plans import ingest


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


PARSED = ["file_id", "source_pos", "date", "description", "value", "external_id", "account"]
REJECT = ["file_id", "source_pos", "reason", "raw"]


def _key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_csv_reader_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected_ok, expected_bad = bruteforce.read_csv(folder)
    got = ingest.read_csv_statements(spark, folder)
    assert sorted(_rows(got, PARSED), key=_key) == sorted(expected_ok, key=_key)
    rejects = ingest.statement_rejects(spark, folder).join(
        ingest.sources(spark, folder).statement_files
        .where(F.lower("path").endswith(".csv")).select("file_id"), "file_id", "left_semi")
    assert sorted(_rows(rejects, REJECT), key=_key) == sorted(expected_bad, key=_key)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pdf_reader_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected_ok, expected_bad = bruteforce.read_pdf(folder)
    got = ingest.extract_statement_lines(spark, folder)
    assert sorted(_rows(got, PARSED), key=_key) == sorted(expected_ok, key=_key)
    rejects = ingest.statement_rejects(spark, folder).where(F.col("reason") == "bad_date")
    pdf_ids = {r[0] for r in expected_ok} | {r[0] for r in expected_bad}
    got_bad = [r for r in _rows(rejects, REJECT) if r[0] in pdf_ids]
    assert sorted(got_bad, key=_key) == sorted(expected_bad, key=_key)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ofx_reader_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected_ok, _ = bruteforce.read_ofx(folder)
    got = ingest.read_ofx_statements(spark, folder)
    assert sorted(_rows(got, PARSED + ["ofx_account"]), key=_key) == sorted(expected_ok, key=_key)


def test_parse_dates_cases(spark):
    from razao.functions.dates import parse_date_text

    cases = {
        "2/3/2025": "2025-03-02", "13/02/2025": "2025-02-13", "02/13/2025": "2025-02-13",
        "2025-03-02": "2025-03-02", "02-03-2025": "2025-03-02", "2025/03/02": "2025-03-02",
        "03/04/2025": "2025-04-03", " 03/04/2025 ": "2025-04-03",
        "31/02/2025": None, "02/03/25": None, "2025-03-02 00:00:00": None, "": None,
        "ontem": None, "29/02/2024": "2024-02-29", "29/02/2023": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (str(r.d) if r.d else None)
           for r in df.select("raw", parse_date_text("raw").alias("d")).collect()}
    assert got == cases
    for raw, want in cases.items():
        py = bruteforce.parse_date(raw)
        assert (str(py) if py else None) == want


def test_parse_amounts_cases(spark):
    from decimal import Decimal

    from razao.functions.amounts import amount_status, parse_amount_text

    cases = {
        "R$ 1.234,56": (Decimal("1234.56"), "ok"), "-R$ 12,00": (Decimal("-12.00"), "ok"),
        "0.20": (Decimal("0.20"), "ok"), "1.234": (Decimal("1234.00"), "ok"),
        "12,00-": (None, "bad"), "abc": (None, "bad"), "": (None, "empty"),
        "  ": (None, "empty"), "-1.400,00": (Decimal("-1400.00"), "ok"),
        "1.234.56": (None, "bad"), "7,5": (Decimal("7.50"), "ok"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (r.v, r.s) for r in df.select(
        "raw", parse_amount_text("raw").alias("v"), amount_status("raw").alias("s")).collect()}
    assert got == cases
    for raw, want in cases.items():
        assert bruteforce.parse_amount(raw) == want


def test_decimal_mark_options_and_date_order(spark):
    from decimal import Decimal

    from razao.functions.amounts import parse_amount_text
    from razao.functions.dates import parse_date_text, transaction_age

    df = spark.createDataFrame([("0.20",), ("1.234,56",), ("1,234.56",)], "raw string")
    got = {r.raw: (r.a, r.c, r.d) for r in df.select(
        "raw", parse_amount_text("raw").alias("a"), parse_amount_text("raw", "comma").alias("c"),
        parse_amount_text("raw", "dot").alias("d")).collect()}
    assert got["0.20"] == (Decimal("0.20"), Decimal("20.00"), Decimal("0.20"))
    assert got["1.234,56"] == (Decimal("1234.56"), Decimal("1234.56"), None)
    assert got["1,234.56"] == (None, None, Decimal("1234.56"))
    us = spark.createDataFrame([("03/04/2025",)], "raw string").select(
        parse_date_text("raw", ["M/d/yyyy", "d/M/yyyy"]).alias("d"),
        transaction_age(F.to_date(F.lit("2025-03-01")), "2025-03-31").alias("age")).first()
    assert str(us.d) == "2025-03-04" and us.age == 30


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_file_profiles_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bruteforce.csv_files_profile(folder)
    enc = {r.file_id: (r.encoding, r.has_bom) for r in ingest.detect_encodings(spark, folder).collect()}
    assert enc == {k: (v[0], v[1]) for k, v in want.items()}
    dl = {r.file_id: r.delimiter for r in ingest.detect_delimiters(spark, folder).collect()}
    assert dl == {k: v[2] for k, v in want.items()}
    csv_only = bruteforce.csv_files_profile(folder, ("csv",))
    heads = {}
    for r in ingest.normalize_headers(spark, folder).collect():
        heads.setdefault(r.file_id, []).append((r.position, r.raw_name, r.normalized, r.field))
    expect = {k: [(i + 1, f, bruteforce.normalize(f),
                   bruteforce.ALIASES.get(bruteforce.normalize(f), bruteforce.normalize(f)))
                  for i, f in enumerate(v[3])] for k, v in csv_only.items()}
    assert {k: sorted(v) for k, v in heads.items()} == expect


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_distinct_dates_and_amounts_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    dates, amounts = set(), set()
    for enc, bom, delim, fields, data in bruteforce.csv_files_profile(folder, ("csv",)).values():
        names = [bruteforce.ALIASES.get(bruteforce.normalize(f), bruteforce.normalize(f))
                 for f in fields]
        for parts in data:
            if len(parts) != len(fields):
                continue
            if "date" in names:
                dates.add(parts[names.index("date")])
            if "value" in names:
                amounts.add(parts[names.index("value")])
    got_dates = {r.raw: r.parsed for r in ingest.parse_dates(spark, folder).collect()}
    assert got_dates == {d: bruteforce.parse_date(d) for d in dates}
    got_amounts = {r.raw: (r.value, r.status) for r in ingest.parse_amounts(spark, folder).collect()}
    assert got_amounts == {a: bruteforce.parse_amount(a) for a in amounts}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pdf_balance_check_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in ingest.pdf_balance_check(spark, folder).collect())
    assert got == sorted(bruteforce.pdf_balances(folder))


def test_import_preview_is_first_five_per_file(spark, sf_small):
    rows = []
    for reader in (bruteforce.read_csv, bruteforce.read_sheets, bruteforce.read_pdf,
                   bruteforce.read_ofx):
        rows += [r[:5] for r in reader(sf_small)[0]]
    per_file = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        per_file.setdefault(r[0], []).append(r)
    want = sorted(r for v in per_file.values() for r in v[:5])
    got = sorted(tuple(r) for r in ingest.import_preview(spark, sf_small).collect())
    assert got == want


def test_rejects_by_reason_matches_plain_python(spark, sf_small):
    files = {f["file_id"]: f for f in bruteforce.table(sf_small, "statement_files")}
    refused = []
    refused += [(r[0], r[2]) for r in bruteforce.read_csv(sf_small)[1]]
    refused += [(r[0], r[2]) for r in bruteforce.read_sheets(sf_small)[1]]
    refused += [(r[0], r[2]) for r in bruteforce.read_pdf(sf_small)[1]]
    refused += [(r[0], r[2]) for r in bruteforce.read_ofx(sf_small)[1]]
    refused += [(fid, "unsupported_format") for fid, f in files.items()
                if bruteforce.ext(f["path"]) not in ("csv", "xlsx", "xls", "pdf", "ofx")]
    want = {}
    for fid, reason in refused:
        f = files[fid]
        key = (f["received_at"].strftime("%Y-%m"), bruteforce.ext(f["path"]), reason)
        units, ids = want.get(key, (0, set()))
        want[key] = (units + 1, ids | {fid})
    got = {(r.month, r.format, r.reason): (r.units, r.files)
           for r in ingest.import_rejects_by_reason(spark, sf_small).collect()}
    assert got == {k: (u, len(ids)) for k, (u, ids) in want.items()}


FILES = ("file_id long, path string, account string, received_at timestamp, size_bytes long, "
         "statement_year int")


def test_spreadsheet_dates_do_not_follow_the_session_zone(spark, sf_small):
    want = sorted(tuple(r) for r in ingest.read_excel_statements(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = sorted(tuple(r) for r in ingest.read_excel_statements(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want

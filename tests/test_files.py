"""Round trips: statement tables written out as real files and loaded back."""

import datetime as dt
import os
import zipfile
import zlib
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
import pytest

from razao.sources import files as F_


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _col_letters(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, cells):
    """A minimal Office Open XML workbook holding ``cells`` (one dict per cell)."""
    sheets = sorted({c["sheet_no"] for c in cells}) or [1]
    shared, index = [], {}
    sheet_xml = {}
    for s in sheets:
        rows = {}
        for c in cells:
            if c["sheet_no"] == s:
                rows.setdefault(c["row_no"], []).append(c)
        parts = []
        for r in sorted(rows):
            cs = []
            for c in sorted(rows[r], key=lambda c: c["col_no"]):
                ref = f"{_col_letters(c['col_no'])}{r}"
                if c["cell_type"] == "text":
                    key = c["text_value"]
                    if key not in index:
                        index[key] = len(shared)
                        shared.append(key)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[key]}</v></c>')
                elif c["cell_type"] == "number":
                    cs.append(f'<c r="{ref}"><v>{c["number_value"]!r}</v></c>')
                else:
                    when = c["date_value"].astimezone(dt.timezone.utc).replace(tzinfo=None)
                    serial = (when - dt.datetime(1899, 12, 30)).total_seconds() / 86400
                    cs.append(f'<c r="{ref}" s="1"><v>{serial!r}</v></c>')
            parts.append(f'<row r="{r}">{"".join(cs)}</row>')
        sheet_xml[s] = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/'
                        f'main"><sheetData>{"".join(parts)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="S{s}" sheetId="{s}" r:id="rId{s}"/>' for s in sheets)
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships">' + "".join(
                       f'<Relationship Id="rId{s}" Target="worksheets/sheet{s}.xml"/>'
                       for s in sheets) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f'<si><t xml:space="preserve">{escape(t)}</t></si>' for t in shared) + "</sst>")
        for s, xml in sheet_xml.items():
            z.writestr(f"xl/worksheets/sheet{s}.xml", xml)


def _pdf_escape(line):
    return line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")


def write_pdf(path, pages):
    """A minimal PDF with one Flate-compressed text stream per page."""
    out = [b"%PDF-1.4\n"]
    for i, text in enumerate(pages, start=1):
        ops = ["BT", "/F1 9 Tf", "40 800 Td"]
        for j, line in enumerate((text or "").split("\n")):
            if j:
                ops.append("0 -11 Td")
            ops.append(f"({_pdf_escape(line)}) Tj")
        ops.append("ET")
        data = zlib.compress("\n".join(ops).encode("latin-1", "replace"))
        out.append(b"%d 0 obj\n<< /Length %d /Filter /FlateDecode >>\nstream\n" % (i, len(data))
                   + data + b"\nendstream\nendobj\n")
    out.append(b"%%EOF\n")
    with open(path, "wb") as fh:
        fh.write(b"".join(out))


@pytest.fixture(scope="module")
def written(spark, sf_small, tmp_path_factory):
    root = tmp_path_factory.mktemp("statements")
    manifest = _table(sf_small, "statement_files")
    names = {}
    lines, cells, pages, docs = {}, {}, {}, {}
    for r in _table(sf_small, "csv_lines"):
        lines.setdefault(r["file_id"], {})[r["line_no"]] = r["raw"]
    for r in _table(sf_small, "sheet_cells"):
        cells.setdefault(r["file_id"], []).append(r)
    for r in _table(sf_small, "pdf_pages"):
        pages.setdefault(r["file_id"], {})[r["page_no"]] = r["text"]
    for r in _table(sf_small, "ofx_documents"):
        docs[r["file_id"]] = r["body"]
    for f in manifest:
        ext = os.path.splitext(f["path"])[1]
        name = root / f"{f['file_id']}{ext}"
        names[str(name)] = f["file_id"]
        fmt = ext.lower().lstrip(".")
        if fmt in ("csv", "txt"):
            fl = lines.get(f["file_id"], {})
            utf16 = fl.get(1, b"")[:2] == b"\xff\xfe"
            end = b"\n\x00" if utf16 else b"\n"
            name.write_bytes(b"".join(fl[k] + end for k in sorted(fl)))
        elif fmt == "xlsx":
            write_xlsx(name, cells.get(f["file_id"], []))
        elif fmt == "pdf":
            fp = pages.get(f["file_id"], {})
            write_pdf(name, [fp[k] for k in sorted(fp)])
        elif fmt == "ofx":
            name.write_text(docs.get(f["file_id"], ""), encoding="utf-8")
        else:
            name.write_bytes(b"not a supported statement")
    src = F_.load_statement_folder(spark, str(root), account="conta", statement_year=2024)
    ids = {r.file_id: names[r.path.replace("file:", "")] for r in src.statement_files.collect()}
    return src, ids, lines, cells, pages, docs


def test_manifest_lists_every_file(written, sf_small):
    src, ids, *_ = written
    assert sorted(ids.values()) == sorted(f["file_id"] for f in _table(sf_small, "statement_files"))
    rows = src.statement_files.collect()
    assert all(r.account == "conta" for r in rows)
    assert all((r.statement_year == 2024) == r.path.lower().endswith(".pdf") for r in rows)


def test_lines_round_trip(written):
    src, ids, lines, *_ = written
    got = {}
    for r in src.csv_lines.collect():
        got.setdefault(ids[r.file_id], {})[r.line_no] = bytes(r.raw)
    assert got == {k: v for k, v in lines.items() if v}


def test_cells_round_trip(written, sf_small):
    src, ids, _, cells, *_ = written
    xlsx = {f["file_id"] for f in _table(sf_small, "statement_files")
            if f["path"].lower().endswith(".xlsx")}

    def norm(c):
        when = c["date_value"]
        if when is not None:
            when = when.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return (c["sheet_no"], c["row_no"], c["col_no"], c["cell_type"], c["text_value"],
                c["number_value"], when)

    got = {}
    for r in src.sheet_cells.collect():
        d = r.asDict()
        if d["date_value"] is not None:
            d["date_value"] = (d["date_value"] + dt.timedelta(milliseconds=500)).replace(
                microsecond=0, tzinfo=dt.timezone.utc)
        got.setdefault(ids[r.file_id], []).append(norm(d))
    want = {fid: sorted(norm(c) for c in cs) for fid, cs in cells.items() if fid in xlsx and cs}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_pages_round_trip(written):
    src, ids, _, _, pages, _ = written
    got = {}
    for r in src.pdf_pages.collect():
        got.setdefault(ids[r.file_id], {})[r.page_no] = r.text
    want = {}
    for fid, fp in pages.items():
        for i, k in enumerate(sorted(fp), start=1):
            text = (fp[k] or "").encode("latin-1", "replace").decode("latin-1")
            want.setdefault(fid, {})[i] = text
    assert got == want


def test_documents_round_trip(written):
    src, ids, *_, docs = written
    got = {ids[r.file_id]: r.body for r in src.ofx_documents.collect()}
    assert got == docs


def test_damaged_workbook_gives_no_cells():
    assert F_.sheet_cells(b"PK\x03\x04 truncated") == []
    assert F_.sheet_cells(b"") == []


def test_split_lines_keeps_blank_and_crlf_lines():
    assert F_.split_lines(b"a\r\n\nb") == [b"a\r", b"", b"b"]
    assert F_.split_lines("\ufeffx\ny\n".encode("utf-16-le")) == [
        "\ufeffx".encode("utf-16-le"), "y".encode("utf-16-le")]

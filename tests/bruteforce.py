"""Plain-Python readers of the statement tables, written straight from the rules.

They loop over rows one by one with the standard library, independently of
the Spark code, and serve as the expected results in the reader tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
import unicodedata
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

# Unicode White_Space, and the horizontal white space of Java's \h.
SPACE = "".join(map(chr, [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
HSPACE = "".join(map(chr, [32, 9, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B),
                           0x202F, 0x205F, 0x3000]))


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def ext(path):
    m = re.search(r"\.([^./\\]*)$", path)
    return m.group(1).lower() if m else ""


def strip(s):
    return s.strip(SPACE)


def cp1252_char(b):
    try:
        return bytes([b]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(b)


def encoding_of(lines):
    first = lines.get(1, b"")
    if first.startswith(b"\xff\xfe"):
        return "utf-16le", True
    if first.startswith(b"\xfe\xff"):
        return "utf-16be", True
    if first.startswith(b"\xef\xbb\xbf"):
        return "utf-8", True
    try:
        for raw in lines.values():
            raw.decode("utf-8")
        return "utf-8", False
    except UnicodeDecodeError:
        return "windows-1252", False


def decode(raw, enc):
    if enc == "utf-16le":
        s = raw.decode("utf-16-le", "replace")
    elif enc == "utf-16be":
        s = raw.decode("utf-16-be", "replace")
    elif enc == "utf-8":
        s = raw.decode("utf-8", "replace")
    else:
        s = "".join(cp1252_char(b) for b in raw)
    if s.startswith("\ufeff"):
        s = s[1:]
    if s.endswith("\r"):
        s = s[:-1]
    return s


def delimiter_of(header):
    bare = re.sub(r'"[^"]*"', "", header)
    counts = [bare.count(d) for d in [",", ";", "\t", "|"]]
    best = max(counts)
    return [",", ";", "\t", "|"][counts.index(best)]


def split(line, delim):
    return next(csv.reader([line], delimiter=delim, quotechar='"'))


def normalize(name):
    return strip(unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode().lower())


ALIASES = {"data": "date", "valor": "value", "description": "description",
           "descricao": "description", "historico": "description", "detalhes": "description",
           "identificador": "id"}
DESC_ORDER = ["description", "descricao", "historico", "detalhes"]


def parse_date(text):
    if text is None:
        return None
    t = strip(text)
    forms = [(r"(\d{1,2})/(\d{1,2})/(\d{4})", (1, 2, 3)), (r"(\d{1,2})/(\d{1,2})/(\d{4})", (2, 1, 3)),
             (r"(\d{4})-(\d{1,2})-(\d{1,2})", (3, 2, 1)), (r"(\d{1,2})-(\d{1,2})-(\d{4})", (1, 2, 3)),
             (r"(\d{4})/(\d{1,2})/(\d{1,2})", (3, 2, 1))]
    for pattern, (d, m, y) in forms:
        g = re.fullmatch(pattern, t, flags=re.ASCII)
        if g:
            try:
                return dt.date(int(g.group(y)), int(g.group(m)), int(g.group(d)))
            except ValueError:
                continue
    return None


def parse_amount(text):
    """(value, status) by the decimal-mark rule."""
    if text is None:
        return None, None
    s = text.replace("R$", "")
    s = "".join(ch for ch in s if ch not in SPACE)
    if s == "":
        return None, "empty"
    if "," not in s and re.search(r"\.\d{1,2}$", s, flags=re.ASCII):
        norm = s
    else:
        norm = s.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?\d+(\.\d{1,2})?", norm, flags=re.ASCII):
        return None, "bad"
    try:
        return Decimal(norm).quantize(Decimal("0.01")), "ok"
    except InvalidOperation:
        return None, "bad"


def read_csv(folder):
    """(accepted rows, rejects) of the .csv files."""
    files = {f["file_id"]: f for f in table(folder, "statement_files") if ext(f["path"]) == "csv"}
    lines = {}
    for row in table(folder, "csv_lines"):
        if row["file_id"] in files:
            lines.setdefault(row["file_id"], {})[row["line_no"]] = row["raw"]
    accepted, rejects = [], []
    for fid, flines in lines.items():
        enc, _ = encoding_of(flines)
        header = decode(flines.get(1, b""), enc)
        delim = delimiter_of(header)
        names = [normalize(n) for n in split(header, delim)] if header != "" else [""]
        fields = [ALIASES.get(n, n) for n in names]
        pos = {f: fields.index(f) for f in ("date", "value", "id") if f in fields}
        desc_pos = [names.index(a) for a in DESC_ORDER if a in names]
        for line_no in sorted(flines):
            if line_no == 1:
                continue
            text = decode(flines[line_no], enc)
            if text == "":
                continue
            parts = split(text, delim)
            if len(parts) != len(names):
                rejects.append((fid, line_no, "malformed_row", text))
                continue
            date = parse_date(parts[pos["date"]]) if "date" in pos else None
            if date is None:
                rejects.append((fid, line_no, "bad_date", text))
                continue
            if "value" in pos:
                value, status = parse_amount(parts[pos["value"]])
                if status == "bad":
                    rejects.append((fid, line_no, "bad_amount", text))
                    continue
            else:
                value = Decimal("0.00")
            desc = next((strip(parts[p]) for p in desc_pos if strip(parts[p]) != ""), "")
            ext_id = strip(parts[pos["id"]]) if "id" in pos else None
            if ext_id is not None:
                desc = f"{desc} ({ext_id})"
            accepted.append((fid, line_no, date, desc, value, ext_id, files[fid]["account"]))
    return accepted, rejects


STATEMENT_LINE = re.compile(
    rf"(?<![\d/])(\d{{2}}/\d{{2}}(?:/\d{{4}})?)[{re.escape(HSPACE)}]+(.+?)[{re.escape(HSPACE)}]+"
    r"(-?(?:\d{1,3}(?:\.\d{3})+|\d+),\d{2})(?!\d)", flags=re.ASCII)


def read_pdf(folder):
    files = {f["file_id"]: f for f in table(folder, "statement_files") if ext(f["path"]) == "pdf"}
    pages = {}
    for p in table(folder, "pdf_pages"):
        if p["file_id"] in files:
            pages.setdefault(p["file_id"], {})[p["page_no"]] = p["text"]
    accepted, rejects = [], []
    for fid, fpages in pages.items():
        n = 0
        for page_no in sorted(fpages):
            text = fpages[page_no]
            if text is None or text.strip() == "":
                continue
            for line in text.split("\n"):
                for m in STATEMENT_LINE.finditer(line):
                    n += 1
                    day, month = int(m.group(1)[0:2]), int(m.group(1)[3:5])
                    year = int(m.group(1)[6:10]) if len(m.group(1)) == 10 \
                        else files[fid]["statement_year"]
                    try:
                        date = dt.date(year, month, day) if year is not None else None
                    except ValueError:
                        date = None
                    if date is None:
                        rejects.append((fid, n, "bad_date", m.group(0)))
                        continue
                    value = Decimal(m.group(3).replace(".", "").replace(",", "."))
                    accepted.append((fid, n, date, strip(m.group(2)), value, None,
                                     files[fid]["account"]))
    return accepted, rejects


def _tag(block, tag):
    m = re.search(rf"<{tag}>([^<\r\n]*)", block)
    return strip(m.group(1)) if m else None


def read_ofx(folder):
    files = {f["file_id"]: f for f in table(folder, "statement_files") if ext(f["path"]) == "ofx"}
    accepted, rejects = [], []
    for doc in table(folder, "ofx_documents"):
        fid = doc["file_id"]
        if fid not in files:
            continue
        n = 0
        for stmt in re.findall(r"<STMTRS>.*?</STMTRS>", doc["body"], flags=re.S):
            acct = _tag(stmt, "ACCTID")
            for block in re.findall(r"<STMTTRN>.*?</STMTTRN>", stmt, flags=re.S):
                n += 1
                posted = _tag(block, "DTPOSTED") or ""
                m = re.match(r"(\d{8})", posted)
                try:
                    date = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
                except ValueError:
                    date = None
                amount = _tag(block, "TRNAMT")
                value = None
                if amount is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", amount):
                    value = Decimal(amount).quantize(Decimal("0.01"))
                if date is None:
                    rejects.append((fid, n, "bad_date", block))
                    continue
                if value is None:
                    rejects.append((fid, n, "bad_amount", block))
                    continue
                name, memo = _tag(block, "NAME"), _tag(block, "MEMO")
                desc = name if name else (memo if memo else "")
                accepted.append((fid, n, date, desc, value, _tag(block, "FITID"),
                                 files[fid]["account"], acct))
    return accepted, rejects


def _cell_text(cell):
    if cell is None:
        return None
    if cell["text_value"] is not None:
        return cell["text_value"]
    if cell["number_value"] is not None:
        return repr(cell["number_value"])
    return None


def read_sheets(folder):
    """(accepted rows, rejects as (file_id, source_pos, reason)) of the spreadsheets."""
    from decimal import ROUND_HALF_UP

    files = {f["file_id"]: f for f in table(folder, "statement_files")
             if ext(f["path"]) in ("xlsx", "xls")}
    cells, any_cell = {}, set()
    for c in table(folder, "sheet_cells"):
        any_cell.add(c["file_id"])
        if c["file_id"] in files and c["sheet_no"] == 1:
            cells.setdefault(c["file_id"], {}).setdefault(c["row_no"], {})[c["col_no"]] = c
    accepted = []
    rejects = [(fid, 0, "unreadable_file") for fid in files if fid not in any_cell]
    for fid, rows in cells.items():
        header = {col: normalize(c["text_value"]) for col, c in rows.get(1, {}).items()
                  if c["cell_type"] == "text" and c["text_value"] is not None}
        field = {col: ALIASES.get(n, n) for col, n in header.items()}

        def first_col(pred):
            found = sorted(c for c in field if pred(c))
            return found[0] if found else None

        date_col = first_col(lambda c: field[c] == "date")
        value_col = first_col(lambda c: field[c] == "value")
        id_col = first_col(lambda c: field[c] == "id")
        desc_cols = [first_col(lambda c, a=a: header[c] == a) for a in DESC_ORDER]
        desc_cols = [c for c in desc_cols if c is not None]
        for row_no in sorted(r for r in rows if r > 1):
            row = rows[row_no]
            dc = row.get(date_col) if date_col is not None else None
            date = None
            if dc is not None and dc["cell_type"] == "date" and dc["date_value"] is not None:
                date = dc["date_value"].astimezone(dt.timezone.utc).date()
            elif dc is not None and dc["cell_type"] == "text":
                date = parse_date(dc["text_value"])
            if date is None:
                rejects.append((fid, row_no, "bad_date"))
                continue
            if value_col is None:
                value = Decimal("0.00")
            else:
                vc = row.get(value_col)
                if vc is None:
                    value = None
                elif vc["cell_type"] == "number" and vc["number_value"] is None:
                    rejects.append((fid, row_no, "bad_amount"))
                    continue
                elif vc["cell_type"] == "number":
                    value = Decimal(repr(vc["number_value"])).quantize(
                        Decimal("0.01"), rounding=ROUND_HALF_UP)
                elif vc["cell_type"] == "text":
                    value, status = parse_amount(vc["text_value"])
                    if status == "bad":
                        rejects.append((fid, row_no, "bad_amount"))
                        continue
                else:
                    rejects.append((fid, row_no, "bad_amount"))
                    continue
            texts = [strip(_cell_text(row.get(c)) or "") for c in desc_cols]
            desc = next((t for t in texts if t != ""), "")
            ext_id = strip(_cell_text(row.get(id_col)) or "") if id_col is not None else None
            if ext_id is not None:
                desc = f"{desc} ({ext_id})"
            accepted.append((fid, row_no, date, desc, value, ext_id, files[fid]["account"]))
    return accepted, rejects


def csv_files_profile(folder, formats=("csv", "txt")):
    """Per text file with lines: (encoding, has_bom, delimiter, header fields, data lines)."""
    files = {f["file_id"]: f for f in table(folder, "statement_files") if ext(f["path"]) in formats}
    lines = {}
    for row in table(folder, "csv_lines"):
        if row["file_id"] in files:
            lines.setdefault(row["file_id"], {})[row["line_no"]] = row["raw"]
    out = {}
    for fid, flines in lines.items():
        enc, bom = encoding_of(flines)
        header = decode(flines.get(1, b""), enc)
        delim = delimiter_of(header)
        fields = split(header, delim) if header != "" else [""]
        data = []
        for n in sorted(flines):
            if n == 1:
                continue
            text = decode(flines[n], enc)
            if text != "":
                data.append(split(text, delim))
        out[fid] = (enc, bom, delim, fields, data)
    return out


def pdf_balances(folder):
    """(file_id, opening, closing, extracted, gap) of PDFs with both balance lines."""
    files = {f["file_id"] for f in table(folder, "statement_files") if ext(f["path"]) == "pdf"}
    pages = {}
    for p in table(folder, "pdf_pages"):
        if p["file_id"] in files and p["text"] is not None and strip(p["text"]) != "":
            pages.setdefault(p["file_id"], {})[p["page_no"]] = p["text"]
    amount = r"(-?(?:\d{1,3}(?:\.\d{3})+|\d+),\d{2})(?!\d)"
    accepted, _ = read_pdf(folder)
    sums = {}
    for r in accepted:
        sums[r[0]] = sums.get(r[0], Decimal("0")) + r[4]
    out = []
    for fid, fp in pages.items():
        opening = closing = None
        for n in sorted(fp):
            for line in fp[n].split("\n"):
                m = re.match(r"SALDO ANTERIOR " + amount, line)
                if m and opening is None:
                    opening = m.group(1)
                m = re.match(r"SALDO FINAL " + amount, line)
                if m and closing is None:
                    closing = m.group(1)
        if opening is None or closing is None:
            continue
        o = Decimal(opening.replace(".", "").replace(",", "."))
        c = Decimal(closing.replace(".", "").replace(",", "."))
        e = sums.get(fid, Decimal("0.00"))
        out.append((fid, o, c, e, c - o - e))
    return out

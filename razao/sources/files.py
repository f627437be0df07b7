"""Statement files on disk turned into the manifest and content tables.

Spark's ``binaryFile`` source lists and reads the files; each file's bytes are
decoded inside ``mapInPandas`` tasks, one file per row, into the tables the
readers consume: ``csv_lines`` (one row per physical line), ``sheet_cells``
(one row per non-empty spreadsheet cell), ``pdf_pages`` (one row per page of
text) and ``ofx_documents`` (the whole document). Files are independent, so
the work spreads over as many tasks as there are files.

Spreadsheets are read from the Office Open XML package (``.xlsx``) with the
standard library; legacy ``.xls`` and damaged packages yield no cells and
are refused downstream as unreadable. PDF text comes from ``pdfplumber`` when
it is installed, else from a small reader of uncompressed or Flate-compressed
text operators, enough for simple generated statements.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators.ids import assign_ids
from razao.sources.manifest import SHEET_FORMATS, TEXT_FORMATS, file_format

LINES_SCHEMA = "file_id bigint, line_no bigint, raw binary"
CELLS_SCHEMA = ("file_id bigint, sheet_no int, row_no int, col_no int, cell_type string, "
                "text_value string, number_value double, date_value timestamp")
PAGES_SCHEMA = "file_id bigint, page_no int, text string"


def binary_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every file under ``path``: its path, modification time, length and bytes."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def manifest(files: DataFrame, account: Column | str | None = None,
             statement_year: Column | int | None = None, first_id: int = 1) -> DataFrame:
    """The statement manifest of listed files, with dense ids in path order.

    ``account`` and ``statement_year`` are what the user types for the
    files (a literal or an expression of ``path``).
    """
    acct = (F.lit(account) if isinstance(account, str) or account is None else account)
    year = (F.lit(statement_year) if isinstance(statement_year, int) or statement_year is None
            else statement_year)
    rows = files.select(
        "path",
        acct.cast("string").alias("account"),
        F.col("modificationTime").cast("timestamp").alias("received_at"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.when(file_format("path") == "pdf", year.cast("int")).alias("statement_year"),
    )
    numbered = assign_ids(rows, ["path", "received_at"], F.lit(first_id), id_col="file_id")
    return numbered.select("file_id", "path", "account", "received_at", "size_bytes",
                           "statement_year")


def _with_ids(files: DataFrame, statement_files: DataFrame, formats) -> DataFrame:
    ids = statement_files.select("file_id", "path", F.col("received_at").alias("_received"))
    wanted = files.where(file_format("path").isin(*formats))
    return wanted.join(
        ids, (wanted["path"] == ids["path"])
        & (wanted["modificationTime"].cast("timestamp") == ids["_received"]), "inner"
    ).select("file_id", "content")


# --- lines of text files --------------------------------------------------

def split_lines(content: bytes) -> list[bytes]:
    """Physical lines of a file, in its own encoding, without line feeds."""
    if not content:
        return []
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        unit = b"\n\x00" if content[:2] == b"\xff\xfe" else b"\x00\n"
        lines, start = [], 0
        for i in range(0, len(content) - 1, 2):
            if content[i:i + 2] == unit:
                lines.append(content[start:i])
                start = i + 2
        tail = content[start:]
        if tail:
            lines.append(tail)
        return lines
    lines = content.split(b"\n")
    if lines and lines[-1] == b"":
        lines.pop()
    return lines


def _lines_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [(fid, i + 1, line) for fid, content in zip(batch["file_id"], batch["content"])
               for i, line in enumerate(split_lines(bytes(content)))]
        yield pd.DataFrame(out, columns=["file_id", "line_no", "raw"])


def csv_lines_from_files(files: DataFrame, statement_files: DataFrame) -> DataFrame:
    """One row per physical line of every CSV or TXT file."""
    return _with_ids(files, statement_files, TEXT_FORMATS).mapInPandas(_lines_of, LINES_SCHEMA)


# --- spreadsheet cells ----------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_number(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        # A custom format shows a date when, outside quoted text and
        # brackets, it has day, month, year or time letters and no digit
        # placeholders.
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = (bool(re.search(r"[dmyhs]", code))
                                            and not re.search(r"[0#?]", code))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid):
            styles.add(i)
    return styles


def sheet_cells(content: bytes) -> list[tuple]:
    """(sheet_no, row_no, col_no, type, text, number, date) of every non-empty cell."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError):
        return []
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("rel:Relationship", _NS)}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    date_styles = _date_styles(z)
    cells = []
    for sheet_no, sheet in enumerate(workbook.iterfind("m:sheets/m:sheet", _NS), start=1):
        target = targets.get(sheet.get(f"{{{_NS['r']}}}id"), "")
        name = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        try:
            root = ElementTree.fromstring(z.read(name))
        except (KeyError, ElementTree.ParseError):
            continue
        for c in root.iter(f"{{{_NS['m']}}}c"):
            ref = c.get("r", "")
            m = re.match(r"([A-Z]+)(\d+)", ref)
            if not m:
                continue
            row_no, col_no = int(m.group(2)), _column_number(ref)
            kind, style = c.get("t", "n"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            value = v.text if v is not None else None
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            if value is None or value == "":
                continue
            if kind == "s":
                cells.append((sheet_no, row_no, col_no, "text", shared[int(value)], None, None))
            elif kind in ("str", "inlineStr"):
                cells.append((sheet_no, row_no, col_no, "text", value, None, None))
            elif kind == "d":
                cells.append((sheet_no, row_no, col_no, "date", None, None,
                              dt.datetime.fromisoformat(value)))
            elif kind == "n" and style in date_styles:
                when = _EXCEL_EPOCH + dt.timedelta(days=float(value))
                cells.append((sheet_no, row_no, col_no, "date", None, None, when))
            elif kind == "n":
                cells.append((sheet_no, row_no, col_no, "number", None, float(value), None))
            else:
                cells.append((sheet_no, row_no, col_no, "text", value, None, None))
    return cells


def _cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "sheet_no", "row_no", "col_no", "cell_type", "text_value",
            "number_value", "date_value"]
    for batch in batches:
        out = [(fid, *cell) for fid, content in zip(batch["file_id"], batch["content"])
               for cell in sheet_cells(bytes(content))]
        frame = pd.DataFrame(out, columns=cols)
        frame["date_value"] = pd.to_datetime(frame["date_value"]).dt.tz_localize("UTC")
        yield frame


def sheet_cells_from_files(files: DataFrame, statement_files: DataFrame) -> DataFrame:
    """One row per non-empty cell of every spreadsheet."""
    return _with_ids(files, statement_files, SHEET_FORMATS).mapInPandas(_cells_of, CELLS_SCHEMA)


# --- PDF page text --------------------------------------------------------

def _simple_pdf_pages(content: bytes) -> list[str]:
    """Text of each page stream of a simple PDF, lines split at text moves."""
    pages = []
    for m in re.finditer(rb"<<(.*?)>>\s*stream\r?\n(.*?)\r?\nendstream", content, re.S):
        header, data = m.group(1), m.group(2)
        if b"/FlateDecode" in header:
            try:
                data = zlib.decompress(data)
            except zlib.error:
                continue
        if b"BT" not in data:
            continue
        lines, current = [], []
        for op in re.finditer(rb"\((?:\\.|[^\\)])*\)\s*Tj|\[(?:[^\]])*\]\s*TJ|T\*|Td|TD|'|ET",
                              data):
            token = op.group(0)
            if token in (b"T*", b"Td", b"TD", b"ET", b"'"):
                if current:
                    lines.append("".join(current))
                    current = []
                continue
            for s in re.findall(rb"\(((?:\\.|[^\\)])*)\)", token):
                text = re.sub(rb"\\([\\()])", rb"\1", s)
                current.append(text.decode("latin-1"))
        if current:
            lines.append("".join(current))
        pages.append("\n".join(lines))
    return pages


def pdf_page_texts(content: bytes) -> list[str]:
    try:
        import pdfplumber
    except ImportError:
        return _simple_pdf_pages(content)
    with pdfplumber.open(io.BytesIO(content)) as doc:
        return [page.extract_text() or "" for page in doc.pages]


def _pages_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [(fid, i + 1, text) for fid, content in zip(batch["file_id"], batch["content"])
               for i, text in enumerate(pdf_page_texts(bytes(content)))]
        yield pd.DataFrame(out, columns=["file_id", "page_no", "text"])


def pdf_pages_from_files(files: DataFrame, statement_files: DataFrame) -> DataFrame:
    """One row per page of text of every PDF."""
    return _with_ids(files, statement_files, ("pdf",)).mapInPandas(_pages_of, PAGES_SCHEMA)


# --- OFX documents --------------------------------------------------------

def ofx_documents_from_files(files: DataFrame, statement_files: DataFrame) -> DataFrame:
    """The text of every OFX document (UTF-8, damaged bytes replaced)."""
    docs = _with_ids(files, statement_files, ("ofx",))
    return docs.select("file_id", F.make_valid_utf8(F.col("content").cast("string")).alias("body"))


def load_statement_folder(spark: SparkSession, path: str, account: Column | str | None = None,
                          statement_year: Column | int | None = None,
                          known: DataFrame | None = None):
    """The manifest and content tables of every statement file under ``path``.

    ``known`` is a manifest of files already loaded: files with the same path
    and modification time are left out, and new ids continue after its
    largest ``file_id``.
    """
    from razao.sources.statements import StatementSources

    files = binary_files(spark, path)
    first_id = 1
    if known is not None:
        seen = known.select("path", F.col("received_at").alias("_seen_at"))
        files = files.join(seen, (files["path"] == seen["path"])
                           & (files["modificationTime"].cast("timestamp") == seen["_seen_at"]),
                           "left_anti")
        first_id = (known.agg(F.max("file_id")).first()[0] or 0) + 1
    statement_files = manifest(files, account, statement_year, first_id)
    return StatementSources(
        statement_files=statement_files,
        csv_lines=csv_lines_from_files(files, statement_files),
        sheet_cells=sheet_cells_from_files(files, statement_files),
        pdf_pages=pdf_pages_from_files(files, statement_files),
        ofx_documents=ofx_documents_from_files(files, statement_files),
    )
